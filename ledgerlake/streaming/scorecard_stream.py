"""The quality scorecard kept current while recommendation results arrive as a stream.

Class counts per protocol are a streaming aggregation whose state (one row per protocol)
is checkpointed; every micro-batch publishes the complete, re-scored table as a new
version. After all rows have arrived the table equals the batch scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.roster import MEASURE_CLASSES, classify_recommendations, score
from ledgerlake.sources import new_work_dir, read_stream, storage
from ledgerlake.streaming.common import run_until_caught_up


def scorecard_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the scorecard stream over every file available in ``source``; returns the table (empty until rows arrive)."""
    stream = read_stream(spark, source, "recommendations", max_files_per_trigger)
    counts = classify_recommendations(stream).groupBy("protocol_code").agg(
        *[F.sum(name).alias(name) for _, name in MEASURE_CLASSES]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.publish(score(batch), table)

    run_until_caught_up(counts, publish, checkpoint, output_mode="complete")
    return storage.read_current(spark, table, score(counts).schema).orderBy("protocol_code")


def scorecard_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "scorecard_stream")
    return scorecard_stream(spark, root, f"{out}/scorecard", f"{out}/_checkpoint")
