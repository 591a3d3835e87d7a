"""Validity periods: rows that hold from ``valid_from`` until just before ``valid_to``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_MOMENT = dt.datetime(1, 1, 1)
LAST_MOMENT = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def effective_periods(versions: DataFrame, key: str) -> DataFrame:
    """Versions that end no later than the next one of the same key starts; copies and empty periods go."""
    following = Window.partitionBy(key).orderBy("valid_from")
    versions = versions.dropDuplicates([key, "valid_from"])
    ends = F.least("valid_to", F.lead("valid_from").over(following))
    return versions.withColumn("valid_to", ends).where("valid_from < valid_to")


def with_gaps(periods: DataFrame, key: str) -> DataFrame:
    """Add the time that a key's periods leave open, as periods with NULL in all other columns.

    ``periods`` of a key must not overlap. Together the result's periods cover all time once.
    """
    in_order = Window.partitionBy(key).orderBy("valid_from")
    first, last = F.lit(FIRST_MOMENT).cast("timestamp_ntz"), F.lit(LAST_MOMENT).cast("timestamp_ntz")
    others = [c for c in periods.columns if c not in (key, "valid_from", "valid_to")]
    before = F.when(F.lag("valid_from").over(in_order).isNull(), first)
    neighbours = periods.select(key, "valid_from", "valid_to", before.alias("open"), F.coalesce(F.lead("valid_from").over(in_order), last).alias("next"))
    gap = [F.struct(F.col(a).alias("valid_from"), F.col(b).alias("valid_to")) for a, b in (("open", "valid_from"), ("valid_to", "next"))]
    gaps = neighbours.select(key, F.inline(F.array(*gap))).where("valid_from < valid_to")
    return periods.unionByName(gaps.select("*", *(F.lit(None).cast(periods.schema[c].dataType).alias(c) for c in others)))


def intersect_periods(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Split each row of ``left`` wherever the matching row of ``right`` changes.

    The times of a left row that no right row covers, and left rows without a match, get NULLs from the
    right. ``right`` periods of a key must not overlap. Both have ``valid_from`` and ``valid_to``; other
    column names must differ.
    """
    others = [c for c in right.columns if c not in (on, "valid_from", "valid_to")]
    timeline = with_gaps(right, on).select(F.col(on).alias("__on"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"), *others)
    meets = (F.col(on) == F.col("__on")) & (F.col("valid_from") < F.col("__to")) & (F.col("__from") < F.col("valid_to"))
    # greatest and least skip NULLs, so a row without a match keeps its own period
    bounds = {"valid_from": F.greatest("valid_from", "__from"), "valid_to": F.least("valid_to", "__to")}
    return left.join(timeline, meets, "left").withColumns(bounds).select(*left.columns, *others)
