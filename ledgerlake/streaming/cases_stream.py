"""The clean case table kept current as feed rows arrive as a stream, late and revised rows included.

Each micro-batch quarantines its bad rows, reduces its good rows to one per (location, date)
and merges them into the clean table's touched date partitions; the latest revision wins
whatever order rows arrive in, and no row is dropped for being late (there is no watermark:
the merge state is the clean table itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.timeseries import CASE_COLUMNS, _ingest_split, clean_cases_order, reduce_cases
from ledgerlake.sources import new_work_dir, read_stream
from ledgerlake.streaming.common import read_partitioned, run_until_caught_up, upsert_partitions, write_batch_file

CLEAN_CASES_SCHEMA = (
    "iso_code string, continent string, location string, date date, population double, total_cases double, "
    "new_cases double, total_deaths bigint, new_deaths bigint, loaded_at timestamp_ntz"
)


def cases_stream_upsert(
    spark: SparkSession, source: str, clean_table: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every available feed file into ``clean_table``; returns the clean rows."""
    stream = read_stream(spark, source, "daily_cases", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        good, bad = _ingest_split(batch)
        write_batch_file(bad, quarantine, batch_id)
        upsert_partitions(reduce_cases(good), clean_table, [F.lower("location"), "date"], clean_cases_order(), "date", batch_id)

    run_until_caught_up(stream, apply, checkpoint)
    return read_partitioned(spark, clean_table, CASE_COLUMNS, CLEAN_CASES_SCHEMA)


def cases_stream_upsert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "cases_stream")
    return cases_stream_upsert(spark, root, f"{out}/clean_cases", f"{out}/quarantine", f"{out}/_checkpoint")
