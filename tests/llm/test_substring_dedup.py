"""Repeated-passage removal against a direct count of all word sequences."""

from __future__ import annotations

from collections import Counter

from ledgerlake.llm.substring_dedup import remove_repeated_passages


def expected(texts, width):
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if counts[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def check(documents, texts, width=35, **options):
    rows = remove_repeated_passages(documents(texts), width, **options).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in rows}
    assert len(rows) == len(texts)
    assert [found[i] for i in range(len(texts))] == expected(texts, width)
    return found


def test_equals_direct_count(documents, prose):
    passage = prose(60, 1)
    texts = [
        None,
        "",
        "one",
        prose(34, 2),
        prose(100, 3) + " " + passage,
        passage + "\n" + prose(80, 4),
        prose(20, 5) + "\t" + passage[:250] + " " + prose(20, 6),
        prose(50, 7),
        prose(50, 7),
        "again " * 90,
        prose(40, 8) + " " + prose(36, 9) + " break " + prose(36, 9),
        prose(3000, 10) + " " + " ".join(passage.split()[5:39]),
        prose(30, 11) + " " + " ".join(passage.split()[5:40]),
        "é ü " + passage,
    ]
    found = check(documents, texts)
    assert found[4][1] == 60 and found[11][1] == 0 and found[12][1] == 35
    check(documents, texts, segment_bytes=500)


def test_every_alignment_and_width(documents, prose):
    passage = prose(9, 1)
    texts = [prose(i, 20 + i) + " " + passage + " " + prose(7, 40 + i) for i in range(9)]
    check(documents, texts, width=9, segment_bytes=200)
    check(documents, texts, width=8)


def test_without_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []
