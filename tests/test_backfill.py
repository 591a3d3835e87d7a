"""The set-based backfill against nightly loads run one date at a time."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.scd import MergeError
from ledgerlake.plans import backfill as bf
from ledgerlake.plans import warehouse as w
from ledgerlake.sources import Tables, new_work_dir


def test_backfill_equals_nightly_loads(spark, sf001):
    src = Tables(spark, sf001)
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 6)
    seq = w.Warehouse(spark, new_work_dir(spark, "t_seq"))
    for d in bf.order_dates(src, start, end):
        w.run_daily_load(src, seq, d)
    want = sorted(map(tuple, seq.facts_with_names().collect()), key=repr)
    want_dims = {n: sorted(map(tuple, seq.dim(n).collect()), key=repr) for n in ("customers", "products", "suppliers", "cities")}

    wh = w.Warehouse(spark, new_work_dir(spark, "t_bf"))
    got = sorted(map(tuple, bf.run_backfill(src, wh, start, end).collect()), key=repr)
    assert got == want and got
    for n, rows in want_dims.items():
        assert sorted(map(tuple, wh.dim(n).collect()), key=repr) == rows, n


def test_backfill_resumes_without_duplicates(spark, sf001):
    src = Tables(spark, sf001)
    start, end = dt.date(2022, 5, 1), dt.date(2022, 5, 4)
    wh = w.Warehouse(spark, new_work_dir(spark, "t_resume"))
    first = bf.run_backfill(src, wh, start, dt.date(2022, 5, 2))
    assert first.count() > 0
    again = sorted(map(tuple, bf.run_backfill(src, wh, start, end).collect()), key=repr)
    clean = sorted(map(tuple, bf.run_backfill(src, w.Warehouse(spark, new_work_dir(spark, "t_resume2")), start, end).collect()), key=repr)
    assert again == clean


def edited(src, **changed):
    """The source tables with some of them replaced."""
    names = ["sales_orders", "order_lines", "customers", "cities", "stock_items", "suppliers", "people"]
    return SimpleNamespace(**{n: changed.get(n, getattr(src, n)) for n in names})


def test_reload_clears_a_day_whose_lines_all_became_rejects(spark, sf001):
    src = Tables(spark, sf001)
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    wh = w.Warehouse(spark, new_work_dir(spark, "t_clear"))
    assert {r.date_key for r in bf.run_backfill(src, wh, start, end).collect()} == {20210301, 20210302}
    rows = wh.facts().filter("date_key = 20210301").count() + wh.rejects().filter("order_date = '2021-03-01'").count()
    broken = edited(src, order_lines=src.order_lines.withColumn("quantity", F.lit(None).cast("int")))
    loaded = bf.warehouse_reconciliation(src, wh, start, end).orderBy("order_date").collect()
    assert [r.order_date for r in loaded] == [start, end] and all(r.balanced and r.facts for r in loaded)
    assert bf.reload_dates(broken, wh, [start]).count() == 0
    assert wh.rejects().filter("order_date = '2021-03-01'").count() == rows
    assert {r.date_key for r in wh.facts().collect()} == {20210302}
    empty, full = bf.warehouse_reconciliation(src, wh, start, end).orderBy("order_date").collect()
    assert empty.balanced and not empty.facts and empty.unloaded_revenue == empty.source_revenue > 0
    assert full == loaded[1]


def test_reconciliation_is_dealt_by_number_of_lines(spark, sf001, monkeypatch):
    src = Tables(spark, sf001)
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    wh = w.Warehouse(spark, new_work_dir(spark, "t_dealt"))
    bf.run_backfill(src, wh, start, end)
    want = bf.warehouse_reconciliation(src, wh, start, end).orderBy("order_date").collect()
    monkeypatch.setattr(bf, "LINES_PER_TASK", 5000)
    dealt = bf.warehouse_reconciliation(src, wh, start, end)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().toString()
    assert dealt.orderBy("order_date").collect() == want and len(want) == 2


def test_stop_before_the_facts_and_a_new_salesperson(spark, sf001, monkeypatch):
    src = Tables(spark, sf001)
    start, end = dt.date(2022, 5, 1), dt.date(2022, 5, 3)
    clean = w.Warehouse(spark, new_work_dir(spark, "t_clean"))
    want = sorted(map(tuple, bf.run_backfill(src, clean, start, end).collect()), key=repr)

    wh = w.Warehouse(spark, new_work_dir(spark, "t_stop"))
    known = clean.facts_with_names().select("logon_name").first().logon_name
    before = edited(src, people=src.people.filter(F.col("logon_name") != known))

    def stop(*_):
        raise w.LoadInterrupted("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(wh, "load_orders", stop)
        with pytest.raises(w.LoadInterrupted):
            bf.run_backfill(before, wh, start, end)
    assert sorted(map(tuple, bf.run_backfill(src, wh, start, end).collect()), key=repr) == want
    with pytest.raises(MergeError):
        bf.run_backfill(src, wh, dt.date(2022, 4, 1), end)
    assert wh.facts().count() == len(want)


def test_full_backfill_matches_reference_sql(spark, sf001):
    from comparisons import assert_matches_sql

    assert_matches_sql(bf.warehouse_backfill_job(spark, sf001), w.WAREHOUSE_BACKFILL_SQL, sf001)
