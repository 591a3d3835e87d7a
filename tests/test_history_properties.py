"""Property: for any source history, the set-based Type 2 history equals applying the loads one by one."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators.history import Schedule, scd2_history
from ledgerlake.operators.scd import scd2_merge

DIM = "customer_key bigint, customer_name string, category_name string, start_date date, end_date date"
LOADS = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
NAMES = ["A", "b", "C ", "d"]
VALUES = ["x", "X", "y", None]


@st.composite
def histories(draw):
    """Per name, consecutive made-up versions over months 0..5 with random values and gaps."""
    rows = []
    for name in NAMES:
        month = draw(st.integers(0, 3))
        while month < 5 and draw(st.booleans()):
            length = draw(st.integers(1, 3))
            start = dt.datetime(2023, 12, 1) + dt.timedelta(days=31 * month)
            end = dt.datetime(2023, 12, 1) + dt.timedelta(days=31 * (month + length))
            rows.append((name, draw(st.sampled_from(VALUES)), start, end))
            month += length + draw(st.integers(0, 1))
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=histories())
def test_history_equals_one_load_at_a_time(spark, rows):
    versions = spark.createDataFrame(
        rows, "customer_name string, category_name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    loads = [(dt.datetime(d.year, d.month, d.day), d) for d in LOADS]
    hist = {tuple(r) for r in scd2_history(
        versions, Schedule(spark, loads), key_col="customer_key", name_col="customer_name", tracked=["category_name"]
    ).collect()}

    dim = spark.createDataFrame([], DIM)
    for moment, day in loads:
        stage = spark.createDataFrame(
            [(n, v) for n, v, a, b in rows if a <= moment < b], "customer_name string, category_name string"
        )
        dim, _ = scd2_merge(dim, stage, key_col="customer_key", name_col="customer_name",
                            tracked=["category_name"], as_of=day)
        dim = spark.createDataFrame(dim.collect(), DIM)
    assert hist == {tuple(r) for r in dim.collect()}
