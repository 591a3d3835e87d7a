"""Stable assignment of documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead at random points that depend on the key alone; the last jump
below the number of shards is its shard. No table of ranges is needed, and with one more shard a key
either stays or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.texts import read_table, stored

#: Jumps made for every key; the few keys that need more go on from there.
USUAL_JUMPS = 48


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key of any type; null keys share one shard."""

    def jump(state: Column, _: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, state["ahead"]), 11) + 1) / F.lit(2.0**53)
        ahead = F.least(F.floor((state["ahead"] + 1) / chance), F.lit(1 << 40))
        moved = F.struct(state["ahead"].alias("shard"), ahead.cast("long").alias("ahead"))
        return F.when(state["ahead"] < shards, moved).otherwise(state)

    def jumps(state: Column, n: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(n)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("ahead"))
    state = jumps(start, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        state = F.when(state["ahead"] >= shards, state).otherwise(jumps(state, shards))
    return state["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """All columns of ``docs`` with ``shard``, ``slot`` and ``grown_shard``, written shard by shard.

    The shards are stored as Parquet in the shared work folder, one ``shard=N`` folder each. A large shard
    is written by several tasks, even if one key fills it. ``slot`` numbers the rows of a shard from 0
    without gaps, in reading order; ``grown_shard`` is the shard if one more were added. Columns of
    ``docs`` that have one of these names, ignoring case, are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    column = F.col(f"`{key}`")
    placed = docs.select(
        *kept, shard_of(column, shards + 1).alias("grown_shard"), F.monotonically_increasing_id().alias("__row"), shard_of(column, shards).alias("shard")
    )
    # Each task gets a range of rows, so the rows of a shard in one task follow one another without gaps.
    in_order = placed.repartitionByRange("shard", "__row").sortWithinPartitions("shard", "__row")
    written = stored(in_order.withColumn("__row", F.monotonically_increasing_id()), "shard")

    runs = written.groupBy("shard", F.shiftright("__row", 33).alias("__task")).agg(F.min("__row").alias("__first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("shard").alias("__shard"), "__task", (F.col("__first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("__zero"))
    same_run = (F.col("shard") == F.col("__shard")) & (F.shiftright("__row", 33) == F.col("__task"))
    return written.join(F.broadcast(runs), same_run).select(*kept, "shard", (F.col("__row") - F.col("__zero")).alias("slot"), "grown_shard")


def shard_manifest(sharded: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``shard_documents``: key, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes (none for null) plus 8 for the key.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return sharded.select(
        F.col(f"`{key}`"),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to shards 0 to 23, and the manifest of what was written."""
    return shard_manifest(shard_documents(read_table(spark, root, "documents"), 24))
