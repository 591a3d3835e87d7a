"""Flags and the audit of all filter orders against applying the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.filter_audit import TextTrie, audit_filters, audited_filters_of_documents, flag_documents

SCHEMA = "doc_id long, lang string, text string, n string"


def expected_flags(rows) -> Counter:
    first = {}
    for key, _, text, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    out = Counter()
    for key, lang, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            key is not None and first[text] < key,
        ]
        out[key, lang, sum(f << i for i, f in enumerate(failed))] += 1
    return out


def flags_of(df) -> Counter:
    out = Counter()
    for r in df.collect():
        out[r.doc_id, r.lang, r.failed] += r.n
    return out


def test_trie_keeps_all_texts():
    trie, texts = TextTrie(), [b"", b"abc", b"ab", b"abd", b"xyz", b"abcde", b"x", "é".encode(), b"abc"]
    for text in texts:
        trie.terminal(text)[2] = text
    assert sorted(b"".join(path) for path, _ in trie) == sorted(set(texts))
    assert all(b"".join(path) == held for path, held in trie)


@pytest.mark.parametrize("range_bytes", [2000, 1 << 20])
def test_flags(spark, prose, range_bytes):
    opening = prose(200, 1)
    rows = [(i, "en", opening + " " + prose(3, i), "x") for i in range(40)]
    rows += [(100 + i, "de" if i % 2 else None, opening, "x") for i in range(60)]
    rows += [(5, "en", None, "x"), (6, "fr", "", "x"), (None, "fr", "", "x"), (7, "fr", "A# b", "x"), (7, "fr", "A# b", "x")]
    rows += [(900, "es", "É" + prose(20_000, 2), "x"), (899, "es", "É" + prose(20_000, 2), "x"), (901, "es", "WORD " * 150, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert flags_of(flag_documents(docs, range_bytes=range_bytes)) == expected_flags(rows)


def test_every_order(spark):
    rows = [("p", m, m % 3 + 1, m % 2 == 0, m % 5 == 0) for m in range(8)] + [("", 0, 4, True, False)]
    found = audit_filters(spark.createDataFrame(rows, "part string, failed int, n long, good boolean, toxic boolean"), "ABC")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert len(found) == 2 * 6 * 3
    removed_by = Counter()
    for part in ("p", ""):
        for order in permutations("ABC"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                bit = 1 << "ABC".index(letter)
                gone = [r for r in left if r[1] & bit]
                everyone = [r for r in rows if r[0] == part and r[1] & bit]
                left = [r for r in left if not r[1] & bit]
                removed = sum(r[2] for r in gone)
                removed_by[part, letter] += removed
                assert found[part, "".join(order), step][:6] == (
                    sum(r[2] for r in left), removed, sum(r[2] for r in everyone) - removed,
                    sum(r[2] for r in everyone if r[1] == bit), sum(r[2] for r in gone if r[3]), sum(r[2] for r in gone if r[4]),
                )
    assert all(row[6] == removed_by[part, order[step - 1]] for (part, order, step), row in found.items())


def test_without_rows(spark):
    flagged = flag_documents(spark.createDataFrame([], SCHEMA))
    assert flagged.collect() == []
    empty = flagged.select(F.col("lang").alias("part"), "failed", "n", F.lit(True).alias("good"), F.lit(True).alias("toxic"))
    assert audit_filters(empty, "ABCDE").collect() == []


def test_whole_table(spark, sf0001):
    rows = audited_filters_of_documents(spark, sf0001).collect()
    sizes = spark.read.parquet(f"{sf0001}/documents.parquet").groupBy(F.coalesce("lang", F.lit(""))).count().collect()
    assert len(rows) == 600 * len(sizes)
    for part, n in sizes:
        one = [r for r in rows if r.part == part and r.filter_order == "EDCBA"]
        assert n == sum(r.removed for r in one) + next(r.kept for r in one if r.step == 5)
