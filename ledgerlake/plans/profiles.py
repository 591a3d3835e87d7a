"""Daily summaries of the order lines that answer questions about any period.

A day's summary holds exact counts and sketches: HyperLogLog for distinct customers and items, KLL for
the quantiles of quantity and price. Sketches of several days merge into one without the lines, so two
years are compared from about seven hundred small rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import new_work_dir, scan_table, storage

#: Sketch sizes: distinct counts err by about 0.8 %, quantile positions by about 0.4 % of the rows.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800

PERIODS = [(dt.date(2022, 1, 1), dt.date(2022, 12, 31)), (dt.date(2023, 1, 1), dt.date(2023, 12, 31))]


def summarise_days(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One summary per order date that has lines."""
    lines = order_lines.select("order_id", "stock_item_id", "quantity", F.col("unit_price").cast("double").alias("price"))
    dated = lines.join(sales_orders.select("order_id", "order_date", "customer_id"), "order_id")
    return dated.groupBy("order_date").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantities"),
        F.count("price").alias("prices"),
        F.hll_sketch_agg("customer_id", DISTINCT_BITS).alias("customers"),
        F.hll_sketch_agg("stock_item_id", DISTINCT_BITS).alias("items"),
        F.kll_sketch_agg_bigint(F.col("quantity").cast("long"), QUANTILE_SIZE).alias("quantity"),
        F.kll_sketch_agg_double("price", QUANTILE_SIZE).alias("price"),
    )


def add_missing_days(sales_orders: DataFrame, order_lines: DataFrame, table: str) -> DataFrame:
    """Add summaries of the order dates that ``table`` does not have yet; return the whole table.

    Stored summaries are never changed, and the lines of their days are not summarised again.
    """
    spark = sales_orders.sparkSession
    if storage.exists(spark, table):
        known = spark.read.parquet(table).select("order_date")
        sales_orders = sales_orders.join(F.broadcast(known), "order_date", "left_anti")
    storage.append_rows(summarise_days(sales_orders, order_lines), table)
    return spark.read.parquet(table)


def profile(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The make-up of the order lines dated from ``first`` to ``last``, from stored summaries alone."""

    def quantile(kind: str, merged: str, rows: Column, rank: float) -> Column:
        value = F.call_function(f"kll_sketch_get_quantile_{kind}", F.col(merged), F.lit(rank))
        return F.when(rows > 0, value.cast("double"))

    days = summaries.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    total = days.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "null_quantities", "prices")),
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).alias(c) for c in ("customers", "items")),
        F.kll_merge_agg_bigint("quantity").alias("quantity"),
        F.kll_merge_agg_double("price").alias("price"),
    )
    quantities = F.col("lines") - F.col("null_quantities")
    return total.select(
        F.lit(first).alias("period_start"), F.lit(last).alias("period_end"), "lines", "null_quantities", "customers", "items",
        quantile("bigint", "quantity", quantities, 0.5).alias("quantity_p50"),
        quantile("bigint", "quantity", quantities, 0.95).alias("quantity_p95"),
        quantile("double", "price", F.col("prices"), 0.5).alias("price_p50"),
        quantile("double", "price", F.col("prices"), 0.95).alias("price_p95"),
    )


def order_profile_drift(
    sales_orders: DataFrame, order_lines: DataFrame, table: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS
) -> DataFrame:
    """One profile per period, after bringing the stored summaries up to date."""
    summaries = add_missing_days(sales_orders, order_lines, table)
    first, *others = (profile(summaries, *period) for period in periods)
    for other in others:
        first = first.union(other)
    return first


def order_profile_drift_job(
    spark: SparkSession, root: str, table: str | None = None, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS
) -> DataFrame:
    table = table or f"{new_work_dir(spark, 'order_profile')}/days"
    return order_profile_drift(scan_table(spark, root, "sales_orders"), scan_table(spark, root, "order_lines"), table, periods)
