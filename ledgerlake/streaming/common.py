"""Shared pieces of the streaming jobs.

Every job reads new parquet files of one table as a stream and applies each micro-batch
with ``foreachBatch``. Progress lives in the query's checkpoint folder, and every batch
is applied idempotently (it replaces what it touches instead of appending), so a batch
replayed after a restart leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.relational import latest_per_key
from ledgerlake.sources import storage


def run_until_caught_up(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process every file available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def has_rows(spark: SparkSession, folder: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in storage.list_names(spark, folder))


def upsert_partitions(
    incoming: DataFrame,
    table: str,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    partition_col: str,
    batch_id: int,
) -> None:
    """Merge ``incoming`` rows into a table partitioned by ``partition_col``, keeping the first
    row per key under ``order``; only the partitions the batch touches are rewritten.

    The touched partitions are read through a semi-join on the partition column (pruned at the
    scan), merged and stored beside the table before they replace its partitions. A batch that was
    stopped while it replaced them is repeated from those stored rows, so no earlier row is lost.
    """
    spark = incoming.sparkSession
    pending = f"{table}_pending/batch={batch_id}"
    if not storage.exists(spark, f"{pending}/_SUCCESS"):
        merged = incoming
        if has_rows(spark, table):
            touched = incoming.select(partition_col).distinct()
            existing = spark.read.parquet(table).join(touched, partition_col, "left_semi").select(*incoming.columns)
            merged = latest_per_key(existing.unionByName(incoming), keys, order)
        merged.write.mode("overwrite").parquet(pending)
    (
        spark.read.schema(incoming.schema).parquet(pending).hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table)
    )


def write_batch_file(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows under ``folder/batch=<id>``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_partitioned(spark: SparkSession, table: str, columns: Sequence[str], schema: str) -> DataFrame:
    if not has_rows(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*columns)


def lower_col(c: str) -> Column:
    return F.lower(F.col(c))
