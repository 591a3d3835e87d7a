"""Rule statistics against plain counts; the forest on held-out documents."""

from __future__ import annotations

import re

import numpy as np

from ledgerlake.llm.quality_rules import IsolationForest, judge_quality, rule_statistics


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_statistics(prose):
    texts = [None, "", " \n\x0b", "a b", "a b c d e a b c d e f", "x " * 9, "é# | ü\n\n\né# | ü\né# | ü ", "\x85 \xa0 x y", prose(80, 1) + "\n" + prose(80, 1)]
    for text in texts:
        assert rule_statistics(text.encode() if text else None)[:5] == plain_statistics(text)


def test_forest_isolates_what_is_far_from_the_rest():
    rng = np.random.default_rng(1)
    ordinary = rng.normal(0, 1, (500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(ordinary, np.array([[0, 0, 5.0]]))
    scores = forest.scores(np.array([[0, 0, 0], [0, 0, 4.0], [5, 5, 0]]))
    assert scores[1] > scores[0] + 0.1 and scores[2] > scores[0] + 0.1


def test_held_out_documents(spark, prose):
    good = [prose(40 + i, i) for i in range(120)]
    bad = [prose(40 + i, 500 + i).replace(" ", "### ") for i in range(40)]
    odd = [None, "", "too short", "same words over and over " * 20]
    texts = [*good, *bad, *odd]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame(
        [(i, int(i < 120)) for i in range(160) if i % 2] + [(None, 1), (7, None), (99999, 0)], "doc_id long, quality int"
    )
    rows = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i].kept for i in range(0, 120, 2)) >= 58
    assert sum(rows[i].kept for i in range(120, 160, 2)) <= 1
    assert not any(rows[i].kept for i in range(160, 164)) and all(rows[i].base_failed for i in range(160, 164))
    unlabelled = {r.doc_id: r.kept for r in judge_quality(docs, labels.limit(0)).collect()}
    assert all(unlabelled[i] == (i < 160) for i in range(164))
    assert judge_quality(docs.limit(0), labels).collect() == []
