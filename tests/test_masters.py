"""Validity periods, similar names, identity clusters, and the log of dimension changes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from comparisons import assert_matches_sql

from ledgerlake.operators import similarity
from ledgerlake.operators.similarity import similar_pairs
from ledgerlake.plans import change_log, masters


@pytest.mark.parametrize("rows", ["sf0001", "odd"])
def test_item_supplier_history(spark, request, rows):
    folder = request.getfixturevalue(rows)
    assert_matches_sql(masters.item_supplier_history_job(spark, folder), masters.ITEM_SUPPLIER_HISTORY_SQL, folder)


def test_item_history_with_gaps(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2020, 1, n)

    items = "stock_item_id long, stock_item_name string, color_name string, brand string, size string, supplier_id long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    suppliers = "supplier_id long, supplier_name string, supplier_category_name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    rows = masters.item_supplier_history(
        spark.createDataFrame([(1, "a", None, None, None, 7, day(2), day(20)), (2, "b", None, None, None, None, day(1), day(5))], items),
        spark.createDataFrame([(7, "x", None, day(4), day(8)), (7, "y", None, day(8), day(8)), (7, "z", None, day(10), day(30))], suppliers),
    )
    found = sorted((r.stock_item_id, r.valid_from.day, r.valid_to.day, r.supplier_name) for r in rows.collect())
    assert found == [(1, 2, 4, None), (1, 4, 8, "x"), (1, 8, 10, None), (1, 10, 20, "z"), (2, 1, 5, None)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(4)
    left = {"".join(rng.choices("ab cd", k=rng.randint(1, 30))) + rng.choice(["", " toys (shop)"]) for _ in range(120)}
    right = {"".join(c for c in name if rng.random() > 0.06) + rng.choice(["", "x"]) for name in left} | {"", "toys (shop)"}
    want = {(a, b): 1 - edits(a, b) / max(len(a), len(b)) for a in left for b in right if a or b}
    want = {pair: s for pair, s in want.items() if s >= 0.85 and min(map(len, pair)) > 1}
    frames = [spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right)]
    found = {(r.left, r.right): r.similarity for r in similar_pairs(*frames).collect()}
    assert found == pytest.approx(want) and len(want) > 50


def test_identity_clusters(spark):
    old, young = dt.date(1950, 1, 1), dt.date(1990, 1, 1)
    born = {"a": old, "b": old, "c": old, "d": old, "e": young, "f": None, "g": None, "h": old}
    patients = spark.createDataFrame([*born.items(), ("a", old), ("b", None)], "master_key string, birth_date date")
    chain = [("a", "212-555-0001"), ("b", "(212) 555 0001"), ("b", "2125550002"), ("c", "2125550002 "), ("d", "555"), ("h", "555")]
    office = [(k, "3015550000") for k in "efg"]
    phones = spark.createDataFrame([*chain, *office, ("z", "2125550001")], "master_key string, phone string")
    found = {r.master_key: (r.cluster, r.members) for r in masters.patient_identity_clusters(patients, phones).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), **{k: (k, 1) for k in "defgh"}}
    shared = spark.createDataFrame([(f"k{i:04}", old) for i in range(500)], "master_key string, birth_date date")
    phones = spark.createDataFrame([(f"k{i:04}", "2125550001") for i in range(500)], "master_key string, phone string")
    assert {tuple(r)[1:] for r in masters.patient_identity_clusters(shared, phones).collect()} == {("k0000", 500)}


def test_change_log(spark, tmp_path):
    month = [dt.date(2020, m, 1) for m in range(1, 6)]
    before = [m - dt.timedelta(days=1) for m in month]
    versions = [
        ("a", month[0], before[2]), ("A ", month[2], None),  # changed by the third load
        ("b", month[0], before[1]), ("b", month[3], None),  # ended by the second, returned with the fourth
        ("c", month[1], before[4]),
    ]
    dim = spark.createDataFrame(versions, "name string, start_date date, end_date date")
    changes = change_log.load_changes(dim, "name", "things", month)
    log = str(tmp_path / "log")
    change_log.log_changes(changes.where("load_date < '2020-04-01'"), log)
    for _ in range(2):
        found = change_log.log_changes(changes, log).orderBy("load_date").collect()
        # staged, added, returned, changed, unchanged, ended
        assert [tuple(r)[2:] for r in found] == [(2, 2, 0, 0, 0, 0), (2, 1, 0, 0, 1, 1), (2, 0, 0, 1, 1, 0), (3, 0, 1, 0, 2, 0), (2, 0, 0, 0, 2, 1)]


def test_pairs_over_many_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 7)
    names = [f"{a}{b}{c} goods (shop {a}{c})" for a in "abcd" for b in "efg" for c in "hij"]
    changed = {n[:2] + n[3:] for n in names}
    frames = [spark.createDataFrame([(n,) for n in part], "name string") for part in (names, sorted(changed))]
    found = {(r.left, r.right) for r in similar_pairs(*frames).collect()}
    assert found == {(a, b) for a in names for b in changed if 1 - edits(a, b) / max(len(a), len(b)) >= 0.85}


def test_few_names_are_compared_in_full():
    names = [f"{a}{b}{c}dunquepa traders (shop {a})" for a in ("ven", "kor") for b in ("jat", "lim") for c in ("ha", "os")]
    anagrams = [n[:16][::-1] + n[16:] for n in names]
    found = [(names[i], anagrams[j]) for a, b in similarity.possible_pairs(names, anagrams, 0.85) for i, j in zip(a, b, strict=True)]
    assert not found
    found = [(i, j) for a, b in similarity.possible_pairs(names, [n[1:] for n in names], 0.85) for i, j in zip(a, b, strict=True)]
    assert {(i, i) for i in range(len(names))} <= set(found)
