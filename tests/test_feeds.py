"""Coverage for every day, unlikely case counts, the roster refresh, and orders joined with late lines."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from comparisons import assert_matches_sql, rows_of

from ledgerlake.plans import feeds, roster
from ledgerlake.streaming import orders_stream


@pytest.mark.parametrize("job, sql", [
    (feeds.coverage_every_day_job, feeds.COVERAGE_EVERY_DAY_SQL),
    (feeds.case_count_outliers_job, feeds.CASE_COUNT_OUTLIERS_SQL),
    (roster.roster_refresh_job, roster.ROSTER_REFRESH_SQL),
    (orders_stream.orders_joined_live_job, orders_stream.ORDERS_JOINED_SQL),
])
@pytest.mark.parametrize("rows", ["sf0001", "odd"])
def test_matches_sql(spark, request, job, sql, rows):
    folder = request.getfixturevalue(rows)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_days_before_the_first_report_stay_absent(spark):
    def day(n: int) -> dt.date:
        return dt.date(2021, 3, n)

    reports = [("Chile", day(2), 5), ("chile ", day(5), 7), ("Peru", day(4), 1)]
    coverage = spark.createDataFrame(reports, "location string, date date, new_vaccinations long")
    found = sorted((r.location, r.date.day, r.new_vaccinations, r.reported) for r in feeds.every_day(coverage).collect())
    assert found == [("Chile", 2, 5, True), ("Chile", 3, 0, False), ("Chile", 4, 0, False), ("Peru", 4, 1, True), ("Peru", 5, 0, False), ("chile ", 5, 7, True)]


def test_outliers_need_recent_counts(spark):
    start = dt.date(2021, 1, 1)
    counts = {n: 10.0 + n % 3 for n in range(20)} | {8: None, 9: -400.0, 15: 500.0, 40: 9000.0}
    rows = [("Chile", start + dt.timedelta(days=n), value) for n, value in counts.items()] + [("Peru", start, 1e6)]
    found = feeds.case_count_outliers(spark.createDataFrame(rows, "location string, date date, new_cases double")).collect()
    assert sorted((r.date - start).days for r in found) == [9, 15]


def test_refreshing_again_keeps_everything(spark, sf0001, tmp_path):
    patients, phones = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("patients", "patient_phones"))
    table, since = str(tmp_path / "roster"), dt.datetime(2023, 1, 1)
    roster.roster_all_organisations(patients.where("updated_at <= '2023-01-01'"), phones.where("date_updated <= '2023-01-01'"), table)
    first = roster.refresh_roster(patients, phones, table, since)
    assert {r.change for r in first.select("change").distinct().collect()} == {"added", "updated", "kept"}
    again = roster.refresh_roster(patients, phones, table, since)
    assert rows_of(again.drop("change")) == rows_of(first.drop("change")) and again.where("change <> 'kept'").isEmpty()


def test_late_lines_and_restarts(spark, sf0001, tmp_path):
    """Lines arrive before their orders, in several runs; the result is that of all rows at once."""
    orders, lines = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("sales_orders", "order_lines"))
    landing = [str(tmp_path / n) for n in ("orders", "lines")]

    def land(folder: str, name: str, part: int) -> None:
        rows = f"SELECT * FROM '{sf0001}/{name}.parquet' WHERE order_id % 2 = {part}"
        duckdb.sql(f"COPY ({rows}) TO '{folder}/{name}-{part}.parquet'")

    for folder in landing:
        (tmp_path / folder).mkdir()
    for step in range(2):
        land(landing[1], "order_lines", step)
        land(landing[0], "sales_orders", 1 - step)
        found = orders_stream.orders_joined_live(spark, *landing, str(tmp_path / "out"), 1)
        arrived = orders.where(f"order_id % 2 = {1 - step} or {step} = 1")
        known = lines.where(f"order_id % 2 = {step} or {step} = 1").drop("last_edited_when")
        assert rows_of(found) == rows_of(arrived.join(known, "order_id", "left").select(*orders_stream.COLUMNS))
