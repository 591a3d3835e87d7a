"""Warehouse operators: hand-made merge cases, key properties, history equivalence and loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.history import Schedule, scd2_history
from ledgerlake.operators.keys import assign_surrogate_keys
from ledgerlake.operators.scd import MergeError, scd1_merge, scd2_merge
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import new_work_dir, storage, Tables

DIM = "customer_key bigint, customer_name string, category_name string, start_date date, end_date date"


def _snap(spark, rows):
    return spark.createDataFrame(rows, "customer_name string, category_name string")


def _apply(spark, snapshots):
    dim = spark.createDataFrame([], DIM)
    for as_of, rows in snapshots:
        dim, _ = scd2_merge(dim, _snap(spark, rows), key_col="customer_key", name_col="customer_name",
                            tracked=["category_name"], as_of=as_of)
        dim = spark.createDataFrame(dim.collect(), DIM)
    return dim


SNAPSHOTS = [
    (dt.date(2024, 1, 1), [("A", "x"), ("B", "x"), ("C", "x"), ("D", None)]),
    (dt.date(2024, 2, 1), [("A", "x"), ("B", "y"), ("D", "x"), ("E", "x")]),
    (dt.date(2024, 3, 1), [("A", "X"), ("B", "y"), ("C", "x"), ("D", "x"), ("E", "x")]),
]

EXPECTED = {
    (1, "A", "x", dt.date(2024, 1, 1), None),
    (2, "B", "x", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (3, "C", "x", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (4, "D", None, dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
    (5, "B", "y", dt.date(2024, 2, 1), None),
    (6, "D", "x", dt.date(2024, 2, 1), None),
    (7, "E", "x", dt.date(2024, 2, 1), None),
    (8, "C", "x", dt.date(2024, 3, 1), None),
}


def _check_against_expected(dim):
    """Same versions as EXPECTED; keys are unique and each load takes the next block of keys."""
    rows = [tuple(r) for r in dim.collect()]
    assert {r[1:] for r in rows} == {e[1:] for e in EXPECTED}
    for start in {e[3] for e in EXPECTED}:
        want = sorted(e[0] for e in EXPECTED if e[3] == start)
        assert sorted(r[0] for r in rows if r[3] == start) == want


def test_type2_three_snapshots(spark):
    _check_against_expected(_apply(spark, SNAPSHOTS))


def test_type2_reapplying_last_snapshot_changes_nothing(spark):
    once = {tuple(r) for r in _apply(spark, SNAPSHOTS).collect()}
    twice = _apply(spark, SNAPSHOTS + [SNAPSHOTS[-1]])
    _check_against_expected(twice)
    assert {tuple(r) for r in twice.collect()} == once


def test_type2_rejects_duplicate_stage_keys_and_old_dates(spark):
    dim = _apply(spark, SNAPSHOTS[:1])
    with pytest.raises(MergeError):
        scd2_merge(dim, _snap(spark, [("A", "x"), ("a ", "y")]), key_col="customer_key", name_col="customer_name",
                   tracked=["category_name"], as_of=dt.date(2024, 5, 1))
    with pytest.raises(MergeError):
        scd2_merge(dim, _snap(spark, [("A", "x")]), key_col="customer_key", name_col="customer_name",
                   tracked=["category_name"], as_of=dt.date(2023, 5, 1))


def test_type2_same_day_correction_keeps_key(spark):
    day = dt.date(2024, 2, 1)
    dim = _apply(spark, [SNAPSHOTS[0], (day, [("A", "x"), ("B", "y")]), (day, [("A", "x"), ("B", "z")])])
    rows = {(r.customer_name, r.category_name, r.start_date, r.end_date): r.customer_key for r in dim.collect()}
    assert rows[("B", "z", day, None)] == 5  # the only new version of that day keeps its key
    assert ("B", "y", day, None) not in rows
    assert all(r.end_date is None or r.end_date >= r.start_date for r in dim.collect())


def test_type2_member_opened_and_missing_on_the_same_day_stays_current(spark):
    day = dt.date(2024, 2, 1)
    dim = _apply(spark, [SNAPSHOTS[0], (day, SNAPSHOTS[0][1] + [("E", "x")]), (day, SNAPSHOTS[0][1])])
    assert [(r.customer_name, r.start_date, r.end_date) for r in dim.filter("customer_name = 'E'").collect()] == [("E", day, None)]


def test_type2_preload_holds_changed_versions_only(spark):
    dim = _apply(spark, SNAPSHOTS[:1])
    _, preload = scd2_merge(dim, _snap(spark, SNAPSHOTS[1][1]), key_col="customer_key", name_col="customer_name",
                            tracked=["category_name"], as_of=SNAPSHOTS[1][0])
    got = sorted((r.customer_name, r.category_name or "", r.end_date is None) for r in preload.collect())
    assert got == [("B", "x", False), ("B", "y", True), ("C", "x", False), ("D", "", False), ("D", "x", True), ("E", "x", True)]


def test_audit_names_every_kind_of_broken_history(spark):
    d = dt.date
    rows = [
        (1, "Sound", d(2024, 1, 1), d(2024, 1, 31)), (2, "sound ", d(2024, 2, 1), None),
        (3, "Open", d(2024, 1, 1), None), (4, "Open", d(2024, 2, 1), None),
        (5, "Over", d(2024, 1, 1), d(2024, 2, 1)), (6, "Over", d(2024, 2, 1), d(2024, 3, 1)),
        (7, "Back", d(2024, 3, 1), d(2024, 2, 1)), (8, "Back", d(2024, 3, 1), None),
        (9, "Twice", d(2024, 1, 1), None), (9, "Again", d(2024, 1, 1), None),
        (None, "Keyless", d(2024, 1, 1), None), (10, None, d(2024, 1, 1), None),
    ]
    dim = spark.createDataFrame(rows, "customer_key bigint, customer_name string, start_date date, end_date date")
    got = {tuple(r) for r in w.audit_history(dim, "customer_key", "customer_name").collect()}
    assert got == {
        ("open_versions", "open", None, None), ("overlap", "open", 4, d(2024, 2, 1)), ("overlap", "over", 6, d(2024, 2, 1)),
        ("reversed", "back", 7, d(2024, 3, 1)), ("duplicate_key", None, 9, None),
        ("null_key", "keyless", None, d(2024, 1, 1)), ("null_key", None, 10, d(2024, 1, 1)),
    }


SALESPERSON = "salesperson_key bigint, full_name string, preferred_name string, logon_name string, phone string, fax string, email string"


def test_loads_refuse_bad_keys_and_keep_the_published_version(spark):
    wh = w.Warehouse(spark, new_work_dir(spark, "t_refuse"))
    # People made up for the test.
    good = spark.createDataFrame([(1, "Ann", "Ann", "ann", "1", "1", "a@example.org")], SALESPERSON)
    wh.load_dimension(w.SALESPEOPLE, good)
    for key, logon, message in [(2, "ANN", "logon_name"), (3, None, "logon_name"), (None, "bob", "salesperson_key")]:
        bad = spark.createDataFrame([(key, "Bob", "Bob", logon, "2", "2", "b@example.org")], SALESPERSON)
        with pytest.raises(Exception, match=f"NULL or repeated {message}"):
            wh.load_dimension(w.SALESPEOPLE, bad)
    assert [r.full_name for r in wh.dim("salespeople").collect()] == ["Ann"]


def test_an_empty_extract_leaves_every_stage_as_it_was(spark):
    wh = w.Warehouse(spark, new_work_dir(spark, "t_stages"))
    names = ["customers", "suppliers", "products", "salespeople", "orders"]
    old, new = (spark.createDataFrame([(x,)], "x string") for x in ("old", "new"))
    wh.write_stages(dict.fromkeys(names, old))
    for empty in names:
        with pytest.raises(w.quality.QualityError, match=f"empty extract.*{empty}"):
            wh.write_stages({name: new.limit(0) if name == empty else new for name in names})
        assert [storage.read_current(spark, wh.path("stage", name)).first().x for name in names] == ["old"] * 5
    wh.write_stage("orders", new)
    assert storage.read_current(spark, wh.path("stage", "orders")).first().x == "new"


def test_facts_without_dimension_rows_are_refused(spark):
    wh = w.Warehouse(spark, new_work_dir(spark, "t_orphan"))
    fact = spark.createDataFrame([(1, 1, 1, 1, 1, 20240101, 1, None, None, None, None)], w.FACT_SCHEMA)
    with pytest.raises(w.quality.QualityError, match="without dimension rows"):
        wh.store_facts(fact, wh.rejects(), [dt.date(2024, 1, 1)])
    assert wh.facts().isEmpty()


def test_history_equals_sequential_merges(spark):
    rows = [
        # name, category, valid_from, valid_to: made-up master versions
        ("A", "x", dt.datetime(2023, 12, 1), dt.datetime(9999, 12, 31)),
        ("B", "x", dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 15)),
        ("B", "y", dt.datetime(2024, 1, 15), dt.datetime(9999, 12, 31)),
        ("C", "x", dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 10)),
        ("C", "x", dt.datetime(2024, 2, 10), dt.datetime(9999, 12, 31)),
        ("D", None, dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 20)),
        ("D", "x", dt.datetime(2024, 1, 20), dt.datetime(9999, 12, 31)),
        ("E ", "x", dt.datetime(2024, 1, 20), dt.datetime(9999, 12, 31)),
        ("a", "X", dt.datetime(2020, 1, 1), dt.datetime(2023, 12, 1)),
    ]
    versions = spark.createDataFrame(rows, "customer_name string, category_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    loads = [(dt.datetime(2024, m, 1), dt.date(2024, m, 1)) for m in (1, 2, 3)]
    hist = scd2_history(versions, Schedule(spark, loads), key_col="customer_key", name_col="customer_name",
                        tracked=["category_name"])
    seq = _apply(spark, [
        (d, [(r[0], r[1]) for r in rows if r[2] <= s < r[3]]) for s, d in loads
    ])
    assert {tuple(r) for r in hist.collect()} == {tuple(r) for r in seq.collect()}


def test_type1_merge_golden(spark):
    dim = spark.createDataFrame(
        [(1, "Alton", "North", "C", "N", "Form"), (2, "Brook", "North", "C", "N", "Form")],
        "city_key bigint, city_name string, province_name string, country_name string, province_code string, country_formal_name string",
    )
    stage = spark.createDataFrame(
        [("Alton", "North", "C", "NO", "Form")] * 2 + [("Alton", "South", "C", "S", "Form")] * 2,
        "city_name string, province_name string, country_name string, province_code string, country_formal_name string",
    )
    new_dim, _ = scd1_merge(dim, stage, key_col="city_key", business_key=["city_name", "province_name", "country_name"],
                            overwrite=["province_code", "country_formal_name"])
    got = {(r.city_key, r.city_name, r.province_name, r.province_code) for r in new_dim.collect()}
    assert got == {(1, "Alton", "North", "NO"), (2, "Brook", "North", "N"), (3, "Alton", "South", "S")}


def test_surrogate_keys_do_not_depend_on_layout(spark):
    names = spark.range(500).select(F.format_string("name-%05d", (F.col("id") * 7919) % 500).alias("bk"))
    a = assign_surrogate_keys(names.repartition(3), ["bk"], "k", start_after=1000)
    b = assign_surrogate_keys(names.repartition(11).orderBy(F.rand(7)), ["bk"], "k", start_after=1000)
    ra = {r.bk: r.k for r in a.collect()}
    rb = {r.bk: r.k for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1001, 1501))


def test_calendar_rows(spark):
    cal = {r.date_value: r for r in w.build_dim_date(spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31)).collect()}
    r = cal[dt.date(2024, 2, 29)]
    assert (r.date_key, r.quarter, r.start_of_month, r.end_of_month, r.month_name, r.day_of_week_name) == (
        20240229, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 29), "February", "Thursday")
    r = cal[dt.date(2023, 12, 31)]
    assert (r.date_key, r.quarter, r.month_name, r.day_of_week_name) == (20231231, 4, "December", "Sunday")
    assert len(cal) == 731


def test_daily_load_is_repeatable_and_consistent(spark, sf001):
    src = Tables(spark, sf001)
    day = dt.date(2023, 6, 15)
    wh = w.Warehouse(spark, new_work_dir(spark, "test_daily"))
    first = sorted(map(tuple, w.run_daily_load(src, wh, day).collect()), key=repr)
    again = sorted(map(tuple, w.run_daily_load(src, wh, day).collect()), key=repr)
    assert first == again and first
    stage = w.orders_extract(src, day)
    facts, rejects = w.build_facts(stage, {n: wh.dim(n) for n in w.DIMENSIONS})
    assert facts.count() + rejects.count() == stage.count()
    health = {r.table_name: r for r in w.warehouse_health(wh).collect()}
    assert all(r.duplicate_keys == 0 for r in health.values())


def test_crash_recovery_matches_clean_run(spark, sf001):
    src = Tables(spark, sf001)
    day = dt.date(2022, 3, 9)
    clean = sorted(map(tuple, w.run_daily_load(src, w.Warehouse(spark, new_work_dir(spark, "t_clean")), day).collect()), key=repr)
    for step in w.LOAD_STEPS[:-1]:
        wh = w.Warehouse(spark, new_work_dir(spark, "t_crash"))
        with pytest.raises(w.LoadInterrupted):
            w.run_daily_load(src, wh, day, stop_after=step)
        assert sorted(map(tuple, w.run_daily_load(src, wh, day).collect()), key=repr) == clean


def test_replay_laws(spark, sf001):
    dim = w.customers_scd2_replay_job(spark, sf001)
    assert w.audit_history(dim, "customer_key", "customer_name").count() == 0
    for r in dim.collect():
        assert r.start_date.day == 1
        assert r.end_date is None or ((r.end_date + dt.timedelta(days=1)).day == 1 and r.start_date <= r.end_date)


WAREHOUSE_SQL = [
    (w.customers_extract_job, w.CUSTOMERS_EXTRACT_SQL),
    (w.suppliers_extract_job, w.SUPPLIERS_EXTRACT_SQL),
    (w.products_extract_job, w.PRODUCTS_EXTRACT_SQL),
    (w.salespeople_extract_job, w.SALESPEOPLE_EXTRACT_SQL),
    (w.orders_extract_job, w.ORDERS_EXTRACT_SQL),
    (w.check_non_empty_job, w.CHECK_NON_EMPTY_SQL),
    (w.check_primary_key_job, w.CHECK_PRIMARY_KEY_SQL),
    (w.check_foreign_keys_job, w.CHECK_FOREIGN_KEYS_SQL),
    (w.check_columns_job, w.CHECK_COLUMNS_SQL),
    (w.upsert_by_key_job, w.UPSERT_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", WAREHOUSE_SQL, ids=[c[0].__name__ for c in WAREHOUSE_SQL])
def test_matches_reference_sql(spark, sf001, job, sql):
    from comparisons import assert_matches_sql

    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", WAREHOUSE_SQL, ids=[c[0].__name__ for c in WAREHOUSE_SQL])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    from comparisons import assert_matches_sql

    assert_matches_sql(job(spark, odd), sql, odd)


def test_fact_load_replaces_a_reloaded_day(spark, sf001):
    src = Tables(spark, sf001)
    d1, d2 = w.latest_order_date(src), w.earliest_order_date(src)
    stored = w.fact_orders_load_job(spark, sf001, d1, d2)
    per_day = {r.date_key: r["count"] for r in stored.groupBy("date_key").count().collect()}
    built = {int(d.strftime("%Y%m%d")): w.fact_orders_build_job(spark, sf001, d).count() for d in (d1, d2)}
    assert per_day == {day: n for day, n in built.items() if n} and per_day


def test_dimension_as_of_matches_reference_sql(spark, sf001):
    from comparisons import assert_matches_sql

    assert_matches_sql(w.customer_dimension_as_of_job(spark, sf001), w.CUSTOMER_DIMENSION_AS_OF_SQL, sf001)


def test_dimension_as_of_matches_reference_sql_on_odd_rows(spark, odd):
    from comparisons import assert_matches_sql

    assert_matches_sql(w.customer_dimension_as_of_job(spark, odd), w.CUSTOMER_DIMENSION_AS_OF_SQL, odd)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_daily_load_matches_reference_sql(spark, scale, request):
    from comparisons import assert_matches_sql

    folder = request.getfixturevalue(scale)
    assert_matches_sql(w.daily_warehouse_load_job(spark, folder), w.DAILY_WAREHOUSE_LOAD_SQL, folder)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_rejects_match_reference_sql(spark, scale, request):
    from comparisons import assert_matches_sql

    folder = request.getfixturevalue(scale)
    assert_matches_sql(w.fact_orders_rejects_job(spark, folder), w.FACT_ORDERS_REJECTS_SQL, folder)


def test_staged_orders_are_the_same_over_many_tasks(spark, odd):
    src = Tables(spark, odd)
    few, many = (w.stage_orders(src, src.sales_orders, tasks=n) for n in (1, 12))
    assert "REPARTITION_BY_NUM" in many._jdf.queryExecution().toString()
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty() and few.count() >= src.sales_orders.count()
