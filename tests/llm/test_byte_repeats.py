"""Suffix arrays against plain sorting, and repeated-byte removal against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.byte_repeats import cut_pieces, documents_without_repeated_bytes, remove_repeated_bytes
from ledgerlake.llm.suffix_arrays import prefix_lengths, suffix_array


def test_suffix_arrays_and_prefix_lengths():
    rng = random.Random(5)
    texts = [b"", b"a", b"aaaa", b"banana", b"mississippi", b"\xff\x00\xff\x00", b"abab" * 40]
    texts += [bytes(rng.randrange(rng.choice([2, 3, 256])) for _ in range(rng.randrange(150))) for _ in range(150)]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        array = suffix_array(data)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        if text:
            previous, shared = prefix_lengths(data, array)
            for before, at in zip([-1, *array[:-1].tolist()], array.tolist(), strict=True):
                ends = [i for i in range(len(text) - max(at, before)) if text[at + i] != text[before + i]] if before >= 0 else [0]
                assert previous[at] == before and shared[at] == (ends[0] if ends else len(text) - max(at, before))


def test_pieces_hold_every_window_once(prose):
    text = (prose(900, 1) + "a" * 900 + "xyz" * 300).encode()
    starts = [s for _, _, first, last in cut_pieces(text, 400) for a, b in zip(first, last, strict=True) for s in range(a, b + 1)]
    assert starts == list(range(len(text) - 399))
    assert list(cut_pieces(text[:399], 400)) == []


def expected(texts, width):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + width] for t in data for i in range(len(t) - width + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - width + 1):
            if counts[t[i : i + width]] > 1:
                gone[i : i + width] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if t else 0
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone, strict=False) if not g)))
    return out


def check(documents, texts, width, **options):
    rows = remove_repeated_bytes(documents(texts), width, **options).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept_bytes)) for r in rows}
    assert len(rows) == len(texts) and all(r.n_words == "x" for r in rows)
    assert [found[i] for i in range(len(texts))] == expected(texts, width)
    return found


@pytest.mark.parametrize("options", [{}, {"segment_bytes": 3000}, {"segment_bytes": 3000, "crowded": 1}])
def test_equals_direct_count(documents, prose, options):
    passage = prose(120, 1)
    texts = [
        None, "", "one", prose(60, 2), prose(100, 3) + passage, passage + "\n" + prose(80, 4),
        prose(20, 5) + "\t" + passage[:400] + "q", prose(20, 6) + passage[1:400], prose(90, 7), prose(90, 7), "a" * 1300, "no " * 400,
        prose(70, 8) + prose(90, 9) + "é" + prose(90, 9), prose(20_000, 10) + passage[100:510] + prose(30, 11), "ü" + passage,
        *(prose(9, 20 + i) + passage[:450] + prose(9, 40 + i) for i in range(12)),
    ]
    found = check(documents, texts, 400, **options)
    assert found[6][1] >= 400 and found[7][1] == 0 and found[8][1] == found[8][0]


def test_short_windows(documents, prose):
    passage = prose(9, 1)
    check(documents, [prose(i, 20 + i) + passage + prose(7, 40 + i) for i in range(9)], 30, segment_bytes=200)


def test_without_rows(documents):
    assert remove_repeated_bytes(documents([])).collect() == []


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in documents_without_repeated_bytes(spark, sf0001).collect()}
    want = expected([d.text for d in docs], 400)
    assert found == {d.doc_id: w[:3] for d, w in zip(docs, want, strict=True)}
