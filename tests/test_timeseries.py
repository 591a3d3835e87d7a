"""Time-series jobs against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from comparisons import assert_matches_sql
from ledgerlake.plans import timeseries as ts

CASES = [
    (ts.series_browse_job, ts.SERIES_BROWSE_SQL),
    (ts.series_core_columns_job, ts.SERIES_CORE_COLUMNS_SQL),
    (ts.fatality_rate_job, ts.FATALITY_RATE_SQL),
    (ts.fatality_rate_for_location_job, ts.FATALITY_RATE_FOR_LOCATION_SQL),
    (ts.infection_rate_for_location_job, ts.INFECTION_RATE_FOR_LOCATION_SQL),
    (ts.peak_infection_ranking_job, ts.PEAK_INFECTION_RANKING_SQL),
    (ts.peak_mortality_ranking_job, ts.PEAK_MORTALITY_RANKING_SQL),
    (ts.global_totals_job, ts.GLOBAL_TOTALS_SQL),
    (ts.rolling_coverage_for_location_job, ts.ROLLING_COVERAGE_FOR_LOCATION_SQL),
    (ts.rolling_coverage_staged_job, ts.ROLLING_COVERAGE_STAGED_SQL),
    (ts.coverage_view_all_job, ts.COVERAGE_VIEW_ALL_SQL),
    (ts.cases_ingest_job, ts.CASES_INGEST_SQL),
    (ts.vaccinations_ingest_job, ts.VACCINATIONS_INGEST_SQL),
    (ts.coverage_clean_job, ts.COVERAGE_CLEAN_SQL),
    (ts.coverage_weekly_rollup_job, ts.COVERAGE_WEEKLY_ROLLUP_SQL),
    (ts.latest_case_status_job, ts.LATEST_CASE_STATUS_SQL),
    (ts.duplicate_feed_rows_job, ts.DUPLICATE_FEED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_running_coverage_golden(spark):
    # Population 200; doses on day 1: 10, day 2: NULL (dropped), day 3: 20 twice, day 4: 250.
    def d(n):
        return dt.date(2021, 1, n)

    cases = spark.createDataFrame(
        [Row(iso_code="AAA", continent="X", location="Aland", date=d(n), population=200.0, total_cases=1.0,
             new_cases=1.0, total_deaths="0", new_deaths="0", loaded_at=dt.datetime(2021, 2, 1)) for n in (1, 2, 3, 4)]
    )
    vacc = spark.createDataFrame(
        [Row(iso_code="AAA", location=loc, date=d(n), new_vaccinations=v, total_vaccinations=None,
             loaded_at=dt.datetime(2021, 2, 1))
         for loc, n, v in [("Aland", 1, "10"), ("ALAND", 2, None), ("Aland ", 3, "20"), ("aland", 3, "20"), ("Aland", 4, "250")]],
        "iso_code string, location string, date date, new_vaccinations string, total_vaccinations double, loaded_at timestamp_ntz",
    )
    out = ts.rolling_coverage_for_location(cases, vacc, "lan").orderBy("date").collect()
    assert [(r.rolling_people_vaccinated, r.rolling_percentage) for r in out] == [
        (10, 5.0), (50, 25.0), (50, 25.0), (300, 150.0)
    ]


def test_whole_number_rules(spark):
    from ledgerlake.functions import whole_number

    df = spark.createDataFrame([(" 12 ",), ("",), ("  ",), (None,), ("1.5",), ("abc",), ("-3",)], "t string")
    got = [r[0] for r in df.select(whole_number("t")).collect()]
    assert got == [12, 0, 0, None, None, None, -3]


def test_approx_coverage_percentiles_within_rank_tolerance(spark, sf001):
    import math

    approx = {r.continent: r for r in ts.approx_coverage_percentiles_job(spark, sf001).collect()}
    cov = ts.coverage_clean_job(spark, sf001).toPandas()
    last = cov.sort_values("date").groupby(cov["location"].str.lower()).tail(1)
    last = last[last["rolling_percentage"].notna()]
    assert set(approx) == set(last["continent"])
    for cont, grp in last.groupby("continent"):
        vals = sorted(grp["rolling_percentage"])
        n = len(vals)
        r = approx[cont]
        assert r.countries == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= tol


def test_cases_ingest_rerun_gives_same_table_and_quarantines(spark, odd):
    from ledgerlake.sources import new_work_dir, read_current, scan_table

    out = new_work_dir(spark, "t_ingest")
    cases = scan_table(spark, odd, "daily_cases")
    first = sorted(map(tuple, ts.cases_ingest(cases, f"{out}/clean", f"{out}/q").collect()), key=repr)
    again = sorted(map(tuple, ts.cases_ingest(cases, f"{out}/clean", f"{out}/q").collect()), key=repr)
    assert first == again
    bad = read_current(spark, f"{out}/q")
    assert bad.count() == cases.count() - cases.filter(
        ts.is_whole_number_text("total_deaths") & ts.is_whole_number_text("new_deaths")
    ).count()


def test_coverage_view_is_readable_from_another_session(spark, sf001):
    ts.coverage_view_all_job(spark, sf001)
    other = spark.newSession()
    assert other.table("global_temp.coverage_view_all").count() == ts.coverage_view_all_job(spark, sf001).count()


def test_staged_coverage_of_many_places_matches_reference_sql(spark, sf0001):
    staged = ts.rolling_coverage_staged_job(spark, sf0001, "a")
    assert not staged.isEmpty()
    assert_matches_sql(staged, ts.ROLLING_COVERAGE_STAGED_SQL.replace("'ven'", "'a'"), sf0001)
