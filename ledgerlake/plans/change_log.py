"""A log of what each load did to the versioned dimensions.

Every count follows from the start and end dates of a dimension's versions, so one pass over the stored
history logs all its loads.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import text_key
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import Tables, new_work_dir, storage

LOG_COLUMNS = ["dimension", "load_date", "staged", "added", "returned", "changed", "unchanged", "ended"]


def load_changes(dim: DataFrame, name_col: str, dimension: str, load_dates: list[dt.date]) -> DataFrame:
    """One row per load date: business keys staged, and how many were added, returned, changed, kept or ended."""
    name = text_key(name_col)
    versions = Window.partitionBy(name).orderBy("start_date")
    before, after = F.lag("end_date").over(versions), F.lead("start_date").over(versions)
    left = F.date_add("end_date", 1)
    marked = dim.select(
        "start_date",
        F.when(F.lag("start_date").over(versions).isNull(), "added").when(F.date_add(before, 1) == F.col("start_date"), "changed")
        .otherwise("returned").alias("opened"),
        F.when(left.isNotNull() & ~F.coalesce(after == left, F.lit(False)), left).alias("left"),
    )
    opened = marked.select(F.col("start_date").alias("load_date"), F.col("opened").alias("change"))
    ended = marked.where("left is not null").select(F.col("left").alias("load_date"), F.lit("ended").alias("change"))
    kinds = ["added", "returned", "changed", "ended"]
    counts = opened.union(ended).groupBy("load_date").pivot("change", kinds).count()
    days = dim.sparkSession.createDataFrame([(d,) for d in load_dates], "load_date date")
    rows = days.join(counts, "load_date", "left").fillna(0, kinds)
    so_far = Window.orderBy("load_date")  # one row per load
    staged = F.sum(F.col("added") + F.col("returned") - F.col("ended")).over(so_far)
    return (
        rows.withColumns({"dimension": F.lit(dimension), "staged": staged})
        .withColumn("unchanged", F.col("staged") - F.col("added") - F.col("returned") - F.col("changed"))
        .select(*LOG_COLUMNS)
    )


def log_changes(changes: DataFrame, log: str) -> DataFrame:
    """Append the loads that the stored log does not have yet; return the whole log."""
    spark = changes.sparkSession
    if storage.exists(spark, log):
        changes = changes.join(spark.read.parquet(log).select("dimension", "load_date"), ["dimension", "load_date"], "left_anti")
    storage.append_rows(changes.coalesce(1), log)
    return spark.read.parquet(log).select(*LOG_COLUMNS)


def dimension_change_log_job(
    spark: SparkSession, root: str, out: str | None = None, first: dt.date = dt.date(2020, 1, 1), last: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Load the customer, product and supplier dimensions on the first day of every month and log each load."""
    out = out or new_work_dir(spark, "change_log")
    src, wh = Tables(spark, root), w.Warehouse(spark, out)
    loads = w.monthly_loads(first, last)
    dates = [d for _, d in loads]
    changes = [
        load_changes(w.replay_history(wh, spec, w.source_versions(src, spec), loads), spec.business_key[0], spec.name, dates)
        for spec in (w.CUSTOMERS, w.PRODUCTS, w.SUPPLIERS)
    ]
    return log_changes(reduce(DataFrame.union, changes), f"{out}/log")
