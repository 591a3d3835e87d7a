"""Warehouse backfill: every order date of a range loaded in order, as set-based jobs.

Loading D1 < D2 < ... one night at a time repeats a full dimension merge per date. Because
each night stages "the masters valid at D's last instant" and merges with load date D+1,
the state after any prefix of nights follows from the source versions directly
(``ledgerlake.operators.history``): dimension versions, their start and end dates and their
surrogate keys come out exactly as the nightly loads would leave them. Facts of many dates
are then staged and resolved in one pass, each row against the versions current when its
own date was loaded.

Dimensions are built once for the whole range, and the order lines are staged in one pass and
stored by year. Facts are then loaded year by year: a year's partitions are replaced and its
dates recorded as completed, so a stopped backfill loses at most one year's facts and resumes
without duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import line_total_after_tax
from ledgerlake.functions.dates import as_date
from ledgerlake.operators.history import Schedule, scd1_history
from ledgerlake.operators.scd import MergeError
from ledgerlake.plans import warehouse as w
from ledgerlake.plans.reports import LINES_PER_TASK, late_dates, late_order_reload
from ledgerlake.sources import Tables, storage

DEFAULT_START, DEFAULT_END = dt.date(2020, 1, 1), dt.date(2023, 12, 31)


def order_dates(src: Tables, start: dt.date, end: dt.date) -> list[dt.date]:
    """Distinct order dates in [start, end], in order (at most one per calendar day)."""
    rows = (
        src.sales_orders.filter((F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end)))
        .select("order_date").distinct().orderBy("order_date").collect()
    )
    return [r.order_date for r in rows]


def nightly_loads(dates: list[dt.date]) -> list[tuple[dt.datetime, dt.date]]:
    """Each order date D is staged at its last instant and loaded with load date D+1."""
    return [(dt.datetime.combine(d, dt.time(23, 59, 59, 999999)), d + dt.timedelta(days=1)) for d in dates]


def city_versions(src: Tables) -> DataFrame:
    """The delivery city of every customer version, shaped like the city dimension, with validity."""
    v = w.customer_versions(src.customers, src.cities)
    return v.select(
        F.col("delivery_city").alias("city_name"), F.col("delivery_province_code").alias("province_code"),
        F.col("delivery_province_name").alias("province_name"), F.col("delivery_country").alias("country_name"),
        F.col("delivery_formal_name").alias("country_formal_name"), "valid_from", "valid_to",
    )


def load_cities(wh: w.Warehouse, src: Tables, loads: list[tuple[dt.datetime, dt.date]]) -> DataFrame:
    done = w.published_loads(wh, "cities")
    remaining = [ld for ld in loads if not done or ld[1] > done[-1]]
    if remaining:
        state = wh.dim("cities") if storage.current_version(wh.spark, wh.path("dim", "cities")) else None
        dim = scd1_history(
            city_versions(src), Schedule(wh.spark, remaining), key_col="city_key",
            business_key=list(w.CITIES.business_key), overwrite=list(w.CITIES.attributes), state=state,
        )
        w.quality.require_no_rows(w.quality.primary_key_violations(dim, "cities", ["city_key"]), "city keys")
        w.publish_load(wh, w.CITIES, dim.select(*w.CITIES.columns), remaining[-1][1])
    return wh.dim("cities")


def load_dimensions(src: Tables, wh: w.Warehouse, dates: list[dt.date]) -> None:
    """Dimensions and calendar through the last night of ``dates`` (already applied nights are skipped)."""
    loads = nightly_loads(dates)
    for spec in (w.CUSTOMERS, w.PRODUCTS, w.SUPPLIERS):
        w.replay_history(wh, spec, w.source_versions(src, spec), loads, chunk=len(loads))
    load_cities(wh, src, loads)
    wh.merge_and_load(w.SALESPEOPLE, w.salespeople_extract(src.people), loads[-1][1])
    wh.add_calendar(dates[0], dates[-1])


def run_backfill(src: Tables, wh: w.Warehouse, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Load every order date in [start, end] in date order; resumes after completed years.

    Returns all stored facts of the range joined back to their dimension rows. Dates before the first
    loaded one are refused: the dimensions no longer hold the versions of that time.
    """
    start, end = as_date(start), as_date(end)
    done = wh.done_dates()
    dates = order_dates(src, start, end)
    todo = sorted(set(dates) - set(done))
    if todo:
        if done and todo[0] < done[0]:
            raise MergeError(f"{todo[0]} lies before the first loaded date {done[0]}")
        load_dimensions(src, wh, todo)
        orders = src.sales_orders.filter(F.col("order_date").isin(todo))
        tasks = src.order_lines.count() // LINES_PER_TASK + 1
        staged = w.stage_orders(src, orders, tasks=tasks).withColumn("year", F.year("order_date"))
        staged = storage.replace(staged, wh.path("stage", "orders"), partition_by=["year"])
        for year in sorted({d.year for d in todo}):
            days = [d for d in todo if d.year == year]
            wh.load_orders(staged.filter(F.col("year") == year), days)
            wh.mark_done(*days)
    keys = [int(d.strftime("%Y%m%d")) for d in dates]
    return wh.facts_with_names().filter(F.col("date_key").between(min(keys), max(keys)) if keys else F.lit(False))


def warehouse_backfill_job(spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return run_backfill(Tables(spark, root), w.Warehouse(spark, w.new_work_dir(spark, "backfill")), start, end)


def reload_dates(src: Tables, wh: w.Warehouse, dates: list[dt.date]) -> DataFrame:
    """Rebuild the facts of already loaded dates (for example those with late edits) in one
    set-based pass against the stored dimensions, replacing only those dates' partitions."""
    if dates:
        wh.load_orders(w.stage_orders(src, src.sales_orders.filter(F.col("order_date").isin(list(dates)))), dates)
        wh.mark_done(*dates)
    keys = [int(d.strftime("%Y%m%d")) for d in dates]
    return wh.facts_with_names(keys)


def late_order_reload_job(spark: SparkSession, root: str, wh: w.Warehouse | None = None) -> DataFrame:
    """Report the order dates edited after their load and load them again into the warehouse (by
    default a new one, which then holds those dates alone)."""
    src = Tables(spark, root)
    report = late_order_reload(src.sales_orders, src.order_lines)
    late = late_dates(report)
    if late:
        if wh is None:
            wh = w.Warehouse(spark, w.new_work_dir(spark, "late_orders"))
            load_dimensions(src, wh, late)
        reload_dates(src, wh, late)
    return report


def revenue_by_customer_version(wh: w.Warehouse) -> DataFrame:
    """Facts and revenue of every stored customer version, and how many of its facts were loaded on a
    day when it was not current (none in a correct warehouse)."""
    days = wh.facts().groupBy("customer_key", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_before_tax").alias("before_tax"), F.sum("total_after_tax").alias("after_tax")
    )
    loaded = F.date_add(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), 1)
    misplaced = (loaded < F.col("start_date")) | (loaded > F.col("end_date"))

    def total(column, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return (
        wh.dim("customers").join(days, "customer_key", "left")
        .groupBy("customer_key", "customer_name", "start_date", "end_date")
        .agg(
            total("n", "bigint").alias("facts"),
            total("before_tax", "decimal(28,2)").alias("revenue_before_tax"),
            total("after_tax", "decimal(28,2)").alias("revenue_after_tax"),
            total(F.when(misplaced, F.col("n")), "bigint").alias("misplaced_facts"),
        )
    )


def warehouse_reconciliation(src: Tables, wh: w.Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Per order date of the range: source rows against stored facts and rejects, and revenue not loaded.

    An order without lines counts as one source row, since it is stored as a reject. The number of tasks
    follows the number of order lines: each task's memory stays the same however many there are.
    """
    one, money = F.lit(1), "decimal(28,2)"
    tasks = src.order_lines.count() // LINES_PER_TASK + 1

    def spread(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "order_id") if tasks > 1 else df

    lines = spread(src.order_lines.select("order_id", "quantity", "unit_price", "tax_rate")).groupBy("order_id").agg(
        F.count(one).alias("n"), F.sum(line_total_after_tax("quantity", "unit_price", "tax_rate")).alias("revenue")
    )
    orders = src.sales_orders.filter(F.col("order_date").between(F.lit(start), F.lit(end))).select("order_id", "order_date")
    source = spread(orders).join(lines, "order_id", "left").groupBy("order_date").agg(
        F.sum(F.coalesce("n", one)).alias("source_rows"), F.sum("revenue").cast(money).alias("source_revenue")
    )
    facts = wh.facts().groupBy(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("order_date")).agg(
        F.count(one).alias("facts"), F.sum("total_after_tax").cast(money).alias("fact_revenue")
    )
    rejects = wh.rejects().groupBy("order_date").agg(F.count(one).alias("rejects"))
    days = source.join(facts, "order_date", "left").join(rejects, "order_date", "left").fillna(0)
    return days.select(
        "order_date", "source_rows", "facts", "rejects", "source_revenue", "fact_revenue",
        (F.col("source_revenue") - F.col("fact_revenue")).cast(money).alias("unloaded_revenue"),
        (F.col("source_rows") == F.col("facts") + F.col("rejects")).alias("balanced"),
    )


def warehouse_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    src, wh = Tables(spark, root), w.Warehouse(spark, w.new_work_dir(spark, "reconciliation"))
    run_backfill(src, wh)
    return warehouse_reconciliation(src, wh, DEFAULT_START, DEFAULT_END)


def revenue_by_customer_version_job(spark: SparkSession, root: str) -> DataFrame:
    wh = w.Warehouse(spark, w.new_work_dir(spark, "customer_revenue"))
    run_backfill(Tables(spark, root), wh)
    return revenue_by_customer_version(wh)
