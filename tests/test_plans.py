"""Physical plans: native expressions only, no cartesian products or nested-loop joins, and
filters and column pruning reach the parquet scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import Tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_lookups_are_equi_joins(spark, sf001):
    src = Tables(spark, sf001)
    dims = {n: spark.createDataFrame([], w.DIM_SCHEMAS[n]) for n in w.DIMENSIONS}
    facts, _ = w.build_facts(w.orders_extract(src, dt.date(2023, 12, 31)), dims)
    plan = _plan(facts)
    assert not [op for op in FORBIDDEN if op in plan]


def test_day_filter_and_pruning_reach_the_scan(spark, sf001):
    df = w.orders_extract(Tables(spark, sf001), dt.date(2023, 12, 31))
    plan = _plan(df)
    assert "EqualTo(order_date,2023-12-31)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and not [s for s in schemas if "comments" in s or "description" in s]
