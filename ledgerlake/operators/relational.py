"""Relational building blocks used by several jobs.

All are plain DataFrame compositions, chosen so that Catalyst can plan them well:

* :func:`latest_per_key` is ``row_number() == 1`` right after the window, which Spark turns
  into a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends at most one row
  per input partition across the network.
* :func:`running_total` pre-aggregates to one row per (entity, order value) before the
  window, so the window sorts at most one row per entity and day however many raw rows a
  hot entity has, and tied order values share one total (RANGE semantics).
* :func:`update_from`, :func:`delete_matching` and :func:`upsert_by_key` express the
  UPDATE / DELETE / delete-then-insert statements of a row store as joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def running_total(
    df: DataFrame,
    entity: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same entity with order value <= this row's.

    Rows tying on the order value share one total. NULL values are skipped; the total is NULL
    while every value so far is NULL.
    """
    daily = df.groupBy(*entity, order_col).agg(F.sum(value).alias("__day_total"))
    w = Window.partitionBy(*entity).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(*entity, order_col, F.sum("__day_total").over(w).alias(out))
    return df.join(totals, [*entity, order_col], "inner")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """UPDATE target SET col = source.col FROM source WHERE keys match.

    ``source`` must hold at most one row per key. Matched rows take the source values, NULLs
    included; unmatched rows keep theirs. ``assignments`` maps target column -> source column.
    """
    src = source.select(*on, *[F.col(s).alias(f"__new_{t}") for t, s in assignments.items()], F.lit(True).alias("__matched"))
    joined = target.join(src, list(on), "left")
    cols = []
    for c in target.columns:
        if c in assignments:
            cols.append(F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """DELETE target rows whose key appears in ``source``."""
    return target.join(source.select(*keys), list(keys), "left_anti")


def upsert_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is among the changes, then add every change row."""
    return delete_matching(target, changes, keys).unionByName(changes.select(*target.columns))
