"""Streaming jobs: after a stop and a restart the result equals the batch job over all rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from comparisons import rows_of
from ledgerlake.plans import backfill as bf
from ledgerlake.plans import roster as rs
from ledgerlake.plans import timeseries as ts
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import Tables, new_work_dir, scan_table
from ledgerlake.sources.tables import SCHEMAS
from ledgerlake.streaming.cases_stream import cases_stream_upsert
from ledgerlake.streaming.coverage_stream import coverage_stream
from ledgerlake.streaming.facts_stream import fact_orders_stream
from ledgerlake.streaming.scorecard_stream import scorecard_stream


def _split(df, parts: int, seed: int = 3):
    """The table's rows in ``parts`` random groups, in no particular order."""
    tagged = df.withColumn("__part", (F.rand(seed) * parts).cast("int"))
    return [tagged.filter(F.col("__part") == i).drop("__part") for i in range(parts)]


def _land(pieces, folder: str, name: str, upto: int) -> None:
    for i, piece in enumerate(pieces[:upto]):
        path = os.path.join(folder, f"{name}_{i:03d}.parquet")
        if not os.path.exists(path):
            table = pa.Table.from_pandas(piece.toPandas(), preserve_index=False)
            pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _landing() -> str:
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def test_scorecard_stream_restart(spark, odd):
    recs = scan_table(spark, odd, "recommendations")
    pieces = _split(recs, 4)
    land, out = _landing(), new_work_dir(spark, "t_score")
    _land(pieces, land, "recommendations", 2)
    scorecard_stream(spark, land, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    _land(pieces, land, "recommendations", 4)
    got = scorecard_stream(spark, land, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    assert rows_of(got) == rows_of(rs.measure_scorecard(recs))


def test_streams_read_tables_that_are_folders(spark, odd):
    """Spark stores a table as a folder whose files are not named after it."""
    recs, land, out = scan_table(spark, odd, "recommendations"), _landing(), new_work_dir(spark, "t_folder")
    assert scorecard_stream(spark, land, f"{out}/none", f"{out}/none_ck").collect() == []
    recs.repartition(3).write.parquet(f"{land}/recommendations.parquet")
    scan_table(spark, odd, "cities").write.parquet(f"{land}/cities.parquet")
    got = scorecard_stream(spark, land, f"{out}/t", f"{out}/ck", max_files_per_trigger=2)
    assert rows_of(got) == rows_of(rs.measure_scorecard(recs)) and rows_of(got)


def test_cases_stream_restart(spark, odd):
    cases = scan_table(spark, odd, "daily_cases")
    pieces = _split(cases, 3)
    land, out = _landing(), new_work_dir(spark, "t_cases")
    args = (f"{out}/clean", f"{out}/q", f"{out}/ck")
    _land(pieces, land, "daily_cases", 1)
    cases_stream_upsert(spark, land, *args, max_files_per_trigger=1)
    _land(pieces, land, "daily_cases", 3)
    got = cases_stream_upsert(spark, land, *args, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(ts.clean_cases(cases).select(*ts.CASE_COLUMNS))


def test_coverage_stream_restart(spark, odd):
    cases = scan_table(spark, odd, "daily_cases")
    vacc = scan_table(spark, odd, "daily_vaccinations")
    pieces = _split(vacc, 3)
    land, out = _landing(), new_work_dir(spark, "t_cov")
    _land(pieces, land, "daily_vaccinations", 2)
    coverage_stream(spark, land, cases, out, f"{out}/ck", max_files_per_trigger=1)
    _land(pieces, land, "daily_vaccinations", 3)
    got = coverage_stream(spark, land, cases, out, f"{out}/ck", max_files_per_trigger=1)
    assert rows_of(got) == rows_of(ts.coverage_clean(cases, vacc))


def test_coverage_stream_changes(spark):
    """In-order days add only themselves; late, withdrawn and case changes reach all days that they affect."""
    at = dt.datetime(2021, 5, 1)

    def cases(days):
        rows = [("AAA", "Asia", "Aland", dt.date(2021, 1, d), 1000.0, 1.0, 1.0, "0", "0", at) for d in days]
        return spark.createDataFrame(rows, SCHEMAS["daily_cases"])

    land, out = _landing(), new_work_dir(spark, "t_cov_changes")
    rows = []

    def run(days, *arrived):
        new = [("AAA", "Aland", dt.date(2021, 1, d), n, 0.0, at + dt.timedelta(hours=len(rows))) for d, n in arrived]
        rows.extend(new)
        if new:
            table = spark.createDataFrame(new, SCHEMAS["daily_vaccinations"]).toArrow()
            pq.write_table(table, f"{land}/daily_vaccinations_{len(rows)}.parquet", coerce_timestamps="us")
        got = coverage_stream(spark, land, cases(days), out, f"{out}/ck")
        assert rows_of(got) == rows_of(ts.coverage_clean(cases(days), spark.createDataFrame(rows, SCHEMAS["daily_vaccinations"])))
        stored = spark.read.parquet(f"{out}/coverage_changes")
        return stored.count(), {r.date.day: r.rolling_people_vaccinated for r in got.collect()}

    assert run([1, 2, 4], (1, "10"), (2, "20")) == (2, {1: 10, 2: 30})
    assert run([1, 2, 4], (4, "5")) == (3, {1: 10, 2: 30, 4: 35})
    assert run([1, 2, 4], (2, None)) == (5, {1: 10, 4: 15})
    assert run([1, 2, 3, 4], (3, "7"))[1] == {1: 10, 3: 17, 4: 22}
    assert run([2, 3, 4])[1] == {3: 7, 4: 12}


def test_fact_stream_equals_backfill(spark, sf001):
    src = Tables(spark, sf001)
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 5)
    in_range = src.sales_orders.filter(F.col("order_date").between(F.lit(start), F.lit(end))).select("order_id")
    lines = src.order_lines.join(in_range, "order_id", "left_semi")
    pieces = _split(lines, 3)
    land = _landing()
    wh = w.Warehouse(spark, new_work_dir(spark, "t_fstream"))
    _land(pieces, land, "order_lines", 2)
    fact_orders_stream(spark, src, land, wh, f"{wh.root}/ck", start, end, max_files_per_trigger=1)
    fact_files = set(spark.read.parquet(wh.path("fact", "orders")).where("delivery > 0").inputFiles())
    _land(pieces, land, "order_lines", 3)
    got = fact_orders_stream(spark, src, land, wh, f"{wh.root}/ck", start, end, max_files_per_trigger=1)
    batch = w.Warehouse(spark, new_work_dir(spark, "t_fbf"))
    want = bf.run_backfill(src, batch, start, end)
    assert rows_of(got) == rows_of(want) and rows_of(got)
    assert rows_of(wh.rejects()) == rows_of(batch.rejects())
    stored = spark.read.parquet(wh.path("fact", "orders"))
    assert stored.count() == got.count() and fact_files and fact_files <= set(stored.inputFiles())
    bf.reload_dates(src, wh, [start])
    assert rows_of(wh.facts_with_names()) == rows_of(want) and rows_of(wh.rejects()) == rows_of(batch.rejects())
