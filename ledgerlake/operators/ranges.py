"""Running totals over a sorted table that spread even one hot entity over many tasks.

A plain window brings all rows of an entity into one task. Here the rows are cut into sorted ranges,
each range is summed on its own, and the totals of the ranges before it are carried into it. Only the
range totals (one row per range and entity in it) are ever ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.storage import new_work_dir


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps see the same rows."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def running_sums(
    df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add to every row the sums over the rows up to and including it, separately per ``within`` group.

    ``order`` must put the rows of a group in a total order; rows that tie on all of it get running
    sums in an open sequence. NULL values add nothing, and a sum is NULL until its first value. ``sums``
    maps each added column to what it adds up; ``F.lit(1)`` numbers the rows. Rows with a NULL in a
    ``within`` column form a group of their own.
    """
    rows = store_once(
        df.withColumns({f"__{name}": value for name, value in sums.items()})
        .repartitionByRange(*(F.col(c) for c in within), *order)
        .withColumn("__range", F.spark_partition_id()),
        "ranges",
    )
    totals = rows.groupBy("__range", *within).agg(*(F.sum(f"__{name}").alias(name) for name in sums))
    earlier = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col("__range").alias("__r"),
        *(F.col(c).alias(f"__w_{c}") for c in within),
        *(F.sum(name).over(earlier).alias(f"__c_{name}") for name in sums),
    )
    same = [F.col("__range") == F.col("__r"), *(F.col(c).eqNullSafe(F.col(f"__w_{c}")) for c in within)]
    so_far = Window.partitionBy("__range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        own, before = F.sum(f"__{name}").over(so_far), F.col(f"__c_{name}")
        return F.coalesce(own + before, own, before).alias(name)

    return rows.join(carried, reduce(Column.__and__, same)).select(*df.columns, *map(total, sums))
