"""SimHash groups against all pairs compared directly."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from ledgerlake.operators.components import connected_components
from ledgerlake.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node per node, by searching every pair."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            n = todo.pop()
            if n not in root:
                root[n] = start
                todo += [m for m in nodes if m not in root and linked(n, m)]
    return root


def test_groups_equal_all_pairs(documents, prose):
    base = prose(400, 1).split()
    texts = [None, "", "  ", "a b", "A b", "a b c", prose(300, 2), prose(300, 2).upper(), prose(300, 2)]
    for i in range(25):
        changed = list(base)
        changed[i * 7] = f"word{i}"
        texts.append(" ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    want = components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicate_groups(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    assert len(rows) == len(texts) and len(set(want.values())) < len(texts) - 8


@pytest.mark.parametrize("long_list", [0, 3, 1000])
@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_join_exactly_the_close_fingerprints(spark, long_list, max_bits):
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(centre)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits, long_list)
    found = {r.node: r.component for r in connected_components(links).collect()}
    mask = (1 << 64) - 1
    want = components(signed, lambda a, b: ((a ^ b) & mask).bit_count() <= max_bits)
    assert {p: found.get(p, p) for p in signed} == want


def test_more_bits_than_the_index_covers(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_rows_kept_when_the_table_is_split_differently_later(spark, documents, prose, tmp_path):
    texts = [prose(60, i // 2) for i in range(40)]
    for i in range(0, 40, 5):
        documents(texts).where(f"doc_id >= {i} and doc_id < {i + 5}").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        kept = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
        spark.conf.set(setting, "1k")
        found = [r.text for r in kept.collect()]
    finally:
        spark.conf.set(setting, usual)
    assert sorted(found) == sorted(set(texts))


def test_without_rows(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (None, 3), (100, 99)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100: 99}


def test_no_table_is_held_whole_on_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, f"some words of text {i % 7} and {i % 5}") for i in range(40)], "doc_id long, text string")
    for found in (near_duplicate_groups(docs), drop_near_duplicates(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
