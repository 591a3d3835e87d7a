"""Orders with their lines while both arrive as streams, in any order and however late.

The streams are joined by Spark's own stateful join. It keeps every order and line as state, since a
partner may come at any time; the state lies in RocksDB on the executors' disks and in the checkpoint,
not in memory. Each batch's matches are stored once, so a restart neither loses nor doubles rows.
Whether an order has lines can only be said of what has arrived, so orders without any are found when
the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import new_work_dir, read_stream
from ledgerlake.streaming.common import read_partitioned, run_until_caught_up, write_batch_file

ORDER_SCHEMA = "order_id long, order_date date, customer_id long, salesperson_person_id long"
LINE_SCHEMA = "order_line_id long, stock_item_id long, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)"
COLUMNS = [
    "order_id", "order_line_id", "order_date", "customer_id", "salesperson_person_id", "stock_item_id", "quantity", "unit_price", "tax_rate",
]


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def orders_joined_live(
    spark: SparkSession, orders_source: str, lines_source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all files that have arrived in both folders and return every order with its lines so far.

    Orders without lines have one row with NULLs from the line. Lines whose order has not arrived are
    kept and appear once it does. Calling it again with the same ``out`` continues where it stopped.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    orders = read_stream(session, orders_source, "sales_orders", max_files_per_trigger).select(*_names(ORDER_SCHEMA))
    lines = read_stream(session, lines_source, "order_lines", max_files_per_trigger)
    lines = lines.select(F.col("order_id").alias("line_order_id"), *_names(LINE_SCHEMA))
    joined = orders.join(lines, F.col("order_id") == F.col("line_order_id")).select(*COLUMNS)

    run_until_caught_up(joined, lambda batch, number: write_batch_file(batch, f"{out}/joined", number), f"{out}/_joined")
    run_until_caught_up(orders, lambda batch, number: write_batch_file(batch, f"{out}/orders", number), f"{out}/_orders")
    return joined_orders(spark, out)


def joined_orders(spark: SparkSession, out: str) -> DataFrame:
    """The stored result: matched lines, and the orders that have none."""
    matched = read_partitioned(spark, f"{out}/joined", COLUMNS, f"{ORDER_SCHEMA}, {LINE_SCHEMA}").select(*COLUMNS)
    orders = read_partitioned(spark, f"{out}/orders", _names(ORDER_SCHEMA), ORDER_SCHEMA)
    without = orders.join(matched.select("order_id"), "order_id", "left_anti")
    return matched.unionByName(without, allowMissingColumns=True)


ORDERS_JOINED_SQL = """
SELECT o.order_id, l.order_line_id, o.order_date, o.customer_id, o.salesperson_person_id, l.stock_item_id, l.quantity, l.unit_price, l.tax_rate
FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
"""


def orders_joined_live_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return orders_joined_live(spark, root, root, out or new_work_dir(spark, "orders_joined"))
