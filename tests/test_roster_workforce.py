"""Roster, scorecard and workforce jobs against reference SQL, plus small hand-made cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from comparisons import assert_matches_sql
from ledgerlake.plans import roster as rs
from ledgerlake.plans import workforce as wf

CASES = [
    (wf.job_summary_job, wf.JOB_SUMMARY_SQL),
    (wf.job_summary_for_job, wf.JOB_SUMMARY_FOR_SQL),
    (rs.select_cohort_job, rs.SELECT_COHORT_SQL),
    (rs.enrich_demographics_job, rs.ENRICH_DEMOGRAPHICS_SQL),
    (rs.phone_normalize_job, rs.PHONE_NORMALIZE_SQL),
    (rs.latest_valid_phone_job, rs.LATEST_VALID_PHONE_SQL),
    (rs.format_phones_job, rs.FORMAT_PHONES_SQL),
    (rs.roster_build_job, rs.ROSTER_BUILD_SQL),
    (rs.roster_all_organisations_job, rs.ROSTER_ALL_ORGANISATIONS_SQL),
    (rs.roster_phone_changes_job, rs.ROSTER_PHONE_CHANGES_SQL),
    (rs.unmet_measure_outreach_job, rs.UNMET_MEASURE_OUTREACH_SQL),
    (rs.measure_scorecard_job, rs.MEASURE_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_cohort_is_not_empty_at_defaults(spark, sf001):
    assert rs.select_cohort_job(spark, sf001).count() > 0


def test_phone_rules(spark):
    # Made-up phone numbers in the styles a register holds.
    phones = [
        ("(555) 010-1234", "555-010-1234"),
        ("  555/010*1234 ", "555-010-1234"),
        ("555-010-1234 x9", None),
        ("5550101234 calls", None),
        ("1-555-010-1234", None),
        ("555.010.1234", None),
        ("", None),
        (None, None),
        ("555.010.12", "555-.01-0.12"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in phones], "phone string")
    from ledgerlake.functions import clean_phone, format_phone, is_valid_phone

    out = df.select(format_phone(clean_phone("phone")), is_valid_phone("phone")).collect()
    got = [r[0] if r[1] else None for r in out]
    assert got == [want for _, want in phones]


def test_format_is_idempotent(spark):
    df = spark.createDataFrame([("5550101234",), ("555-010-1234",), (None,), ("123",)], "phone string")
    once = rs.format_phones(df)
    twice = rs.format_phones(once)
    assert once.collect() == twice.collect()
    assert [r.phone for r in once.collect()] == ["555-010-1234", "555-010-1234", None, "123"]


def test_scorecard_rate_cases(spark):
    rows = [(2, 4, 1, Decimal("66.7")), (1, 16, 0, Decimal("6.3")), (1, 1, 1, None), (1, 0, 1, Decimal("-100.0"))]
    df = spark.createDataFrame([(m, d, e) for m, d, e, _ in rows], "met long, denominator long, exception long")
    got = [r[0] for r in df.select(rs.performance_rate("met", "denominator", "exception")).collect()]
    assert got == [want for *_, want in rows]


def test_scorecard_classes(spark):
    recs = spark.createDataFrame(
        [
            ("P1", "k", "Eye exam - Current", dt.datetime(2021, 1, 1)),
            ("P1", "k", "Eye exam - Not Current", dt.datetime(2021, 1, 1)),
            ("P1", "k", "Eye exam - INCL", dt.datetime(2021, 1, 1)),
            ("P1", "k", "Eye exam - Incl", dt.datetime(2021, 1, 1)),
            ("P1", "k", "Eye exam - Excl", dt.datetime(2021, 1, 1)),
            ("P1", "k", "Eye exam - exception", dt.datetime(2021, 1, 1)),
            ("P1", "k", None, dt.datetime(2021, 1, 1)),
            ("P2", "k", "Flu - Pending", dt.datetime(2021, 1, 1)),
        ],
        "protocol_code string, master_key string, recommendation string, recorded_at timestamp_ntz",
    )
    out = rs.measure_scorecard(recs).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.met, r.not_met, r.denominator, r.exclusion, r.exception) == (2, 0, 2, 1, 1)
    assert r.performance_rate == Decimal("200.0")


def test_unmet_measures_and_phone_changes(spark):
    # Made-up patients, results and phone numbers.
    old, new = dt.datetime(2022, 1, 1), dt.datetime(2023, 6, 1)
    patients = spark.createDataFrame(
        [(k, i, org, 1, 1, "Ann", "Lee", None, "North", True, old) for i, (k, org) in enumerate([("a", 1), ("a", 2), ("b", 2), ("c", 2), ("d", 2)])],
        "master_key string, person_id long, org_id int, master_org_id int, status_id int, first_name string, last_name string,"
        " birth_date date, practice_name string, in_patient_index boolean, updated_at timestamp_ntz",
    )
    phones = spark.createDataFrame(
        [("a", "5550101234", "Cell", old), ("a", "(555) 010-1234", "home ", new), ("b", "5550101111", "cell", old),
         ("b", "5550102222", "cell", new), ("c", "5550103333", "cell", new)],
        "master_key string, phone string, phone_type string, date_updated timestamp_ntz",
    )
    changes = {(r.org_id, r.mrn): (r.previous_phone, r.phone, r.change) for r in rs.roster_phone_changes(patients, phones, "2023-01-01 00:00:00").collect()}
    assert changes == {
        (1, "a"): ("555-010-1234", "555-010-1234", "same"),
        (2, "a"): ("555-010-1234", "555-010-1234", "same"),
        (2, "b"): ("555-010-1111", "555-010-2222", "changed"),
        (2, "c"): (None, "555-010-3333", "added"),
        (2, "d"): (None, None, "same"),
    }
    results = spark.createDataFrame(
        [("P", "a", "Eye - Current", old), ("P", "a", "Eye - INVALID", new), ("P", "a", "Eye - Excl", new), ("P", "a", "Eye - Incl", dt.datetime(2024, 1, 1)),
         ("P", "b", "Eye - Invalid", old), ("P", "b", "Eye - Not Current", new), ("Q", "d", "Flu - Invalid", old), ("Q", "gone", "Flu - Invalid", old)],
        "protocol_code string, master_key string, recommendation string, recorded_at timestamp_ntz",
    )
    unmet = rs.unmet_measure_outreach(results, patients, phones).orderBy("mrn").collect()
    assert [(r.mrn, r.protocol_code, r.recorded_at, r.first_name, r.phone) for r in unmet] == [
        ("a", "P", new, "Ann", "555-010-1234"), ("d", "Q", old, None, None)
    ]


def test_job_summary_golden(spark):
    people = spark.createDataFrame(
        [
            (1, "Clerk", 30, 40000, True),
            (2, "clerk ", 31, 40001, True),
            (3, "Chef", None, 50000, True),
            (4, None, 40, 10000, True),
            (5, "Chef", 99, 99, False),
        ],
        "person_id long, job_title string, age int, salary int, is_employee boolean",
    )
    got = {r.job_title: (r.employees_per_job, r.avg_age, r.avg_salary) for r in wf.job_summary(people).collect()}
    assert got == {"Clerk": (2, 30, 40000), "Chef": (1, None, 50000), None: (0, 40, 10000)}


def test_salary_quantiles_within_rank_tolerance(spark, sf001):
    from ledgerlake.sources import scan_table

    people = scan_table(spark, sf001, "people").toPandas()
    emp = people[people["is_employee"] & people["salary"].notna()].copy()
    emp["k"] = emp["job_title"].str.rstrip().str.lower()
    got = {r.job_title.rstrip().lower() if r.job_title else None: r for r in wf.approx_salary_quantiles_job(spark, sf001).collect()}
    for k, grp in emp.groupby(emp["k"], dropna=False):
        key = None if not isinstance(k, str) else k
        vals = sorted(grp["salary"])
        n = len(vals)
        r = got[key]
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(x - math.ceil(q * n)) for x in ranks) <= tol
