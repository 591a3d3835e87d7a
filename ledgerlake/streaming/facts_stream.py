"""Order facts loaded continuously as order lines arrive as a stream, late lines included.

Dimensions come from the masters (tables) for every order date, as the backfill builds them.
A line's fact depends on its own order alone, so each micro-batch turns only its own lines into facts and
rejects. They are stored per order date and batch: a late line adds to its date, earlier batches' files stay
as they are, and a repeated batch replaces its own rows. Orders that have no line so far are rejects too;
they are listed anew after each run. After all lines have arrived the result equals the backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import backfill as bf
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import Tables, new_work_dir, read_stream
from ledgerlake.streaming.common import read_partitioned, run_until_caught_up


def fact_orders_stream(
    spark: SparkSession, src: Tables, source: str, wh: w.Warehouse, checkpoint: str,
    start: dt.date = bf.DEFAULT_START, end: dt.date = bf.DEFAULT_END, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load facts from the order-line files in ``source``; returns the stored facts with names."""
    bf.load_dimensions(src, wh, bf.order_dates(src, start, end))
    landed = wh.path("landing", "order_lines")
    columns = ["order_id", "order_date", "stock_item_id", "quantity", "unit_price", "tax_rate"]
    stream = read_stream(spark, source, "order_lines", max_files_per_trigger)

    orders = src.sales_orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        dated = batch.join(orders.select("order_id", "order_date"), "order_id").select(*columns)
        dated.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        lines = spark.read.schema(dated.schema).parquet(f"{landed}/batch={batch_id}")
        dates = [r.order_date for r in lines.select("order_date").distinct().collect()]
        if dates:
            named = orders.join(lines.select("order_id"), "order_id", "left_semi")
            wh.load_orders(w.stage_orders(src, named, lines), dates, delivery=batch_id + 1)

    run_until_caught_up(stream, apply, checkpoint)
    arrived = read_partitioned(spark, landed, ["order_id"], "order_id long")
    waiting = orders.join(arrived, "order_id", "left_anti")
    wh.load_orders(w.stage_orders(src, waiting, src.order_lines.limit(0)), bf.order_dates(src, start, end), delivery=0)
    return wh.facts_with_names()


def fact_orders_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "facts_stream")
    return fact_orders_stream(spark, Tables(spark, root), root, w.Warehouse(spark, out), f"{out}/_checkpoint")
