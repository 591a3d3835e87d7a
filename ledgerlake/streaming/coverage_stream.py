"""Running coverage per country maintained as vaccination rows stream in, late rows included.

Each micro-batch merges its rows into the clean vaccination table (latest arrival per
location and day), then recomputes coverage for the locations it touched, from the earliest
day that changed on. The new rows go to a log of changes, and the latest change of a location
and day counts: a batch without late rows stores its own days only, whatever the history.
Case rows that changed since the last run change coverage in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.relational import latest_per_key
from ledgerlake.plans.timeseries import (
    _vaccinations_split,
    clean_cases,
    coverage_from_clean,
    reduce_vaccinations,
)
from ledgerlake.sources import new_work_dir, read_stream, scan_table, storage
from ledgerlake.streaming.common import has_rows, run_until_caught_up, upsert_partitions, write_batch_file

COVERAGE_COLUMNS = [
    "continent", "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated", "rolling_percentage",
]
COVERAGE_SCHEMA = (
    "continent string, location string, date date, population double, new_vaccinations bigint, "
    "rolling_people_vaccinated bigint, rolling_percentage double"
)


def vaccination_order() -> list:
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("total_vaccinations").desc_nulls_last(),
        F.col("new_vaccinations").desc_nulls_last(),
        F.col("iso_code").asc_nulls_last(),
    ]


def coverage_stream(
    spark: SparkSession, source: str, cases: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain coverage under ``out`` from the vaccination files in ``source``; returns the coverage rows."""
    storage.work_root(spark)
    clean_v_table, log = f"{out}/clean_vaccinations", f"{out}/coverage_changes"
    stream = read_stream(spark, source, "daily_vaccinations", max_files_per_trigger)

    earlier = storage.current_version(spark, f"{out}/clean_cases")
    case_version = storage.prepare(clean_cases(cases), f"{out}/clean_cases")
    clean_c = spark.read.parquet(case_version)
    run = int(case_version.rsplit("-", 1)[1])

    def refresh(changed: DataFrame, batch_id: int) -> None:
        """Log the coverage of changed locations from their first changed day on, and changed days without any."""
        days = changed.select("location_key", "date").distinct().checkpoint()
        since = days.groupBy("location_key").agg(F.min("date").alias("since"))
        v = spark.read.parquet(clean_v_table).join(since, "location_key", "left_semi")
        c = clean_c.join(since, F.lower(clean_c["location"]) == since["location_key"], "left_semi")
        cov = coverage_from_clean(c, v).withColumn("location_key", F.lower("location"))
        cov = cov.join(since, "location_key").filter("date >= since").drop("since").withColumn("removed", F.lit(False))
        gone = days.join(cov, ["location_key", "date"], "left_anti").withColumn("removed", F.lit(True))
        write_batch_file(cov.unionByName(gone, allowMissingColumns=True), f"{log}/run={run}", batch_id)

    if earlier and has_rows(spark, clean_v_table):
        compared = ["continent", "location", "date", "population"]
        both = spark.read.parquet(earlier).select(*compared).union(clean_c.select(*compared))
        refresh(both.groupBy(*compared).count().filter("count = 1").withColumn("location_key", F.lower("location")), -1)
    # From here on the next run compares with these cases; a run stopped earlier is compared anew.
    storage.make_current(spark, case_version)

    def apply(batch: DataFrame, batch_id: int) -> None:
        good, bad = _vaccinations_split(batch)
        write_batch_file(bad, f"{out}/quarantine", batch_id)
        incoming = reduce_vaccinations(good)
        upsert_partitions(incoming, clean_v_table, ["location_key", "date"], vaccination_order(), "date", batch_id)
        if has_rows(spark, clean_v_table):
            refresh(incoming, batch_id)

    run_until_caught_up(stream, apply, checkpoint)
    if not has_rows(spark, log):
        return spark.createDataFrame([], COVERAGE_SCHEMA)
    latest = latest_per_key(spark.read.parquet(log), ["location_key", "date"], [F.col("run").desc(), F.col("batch").desc()])
    return latest.filter(~F.col("removed")).select(*COVERAGE_COLUMNS)


def coverage_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_work_dir(spark, "coverage_stream")
    return coverage_stream(spark, root, scan_table(spark, root, "daily_cases"), out, f"{out}/_checkpoint")

