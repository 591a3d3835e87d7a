"""Benchmark passages found under edits, against a plain edit-distance search."""

from __future__ import annotations

import random

from ledgerlake.llm.decontamination import best_alignment, find_passages, normalized


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, rng):
    out = list(text)
    for _ in range(edits):
        i = rng.randrange(len(out))
        out[i : i + 1] = rng.choice([[], ["q"], [out[i], "z"]])
    return "".join(out)


def test_band_alignment_equals_full_alignment():
    rng = random.Random(3)
    for _ in range(60):
        passage = "".join(rng.choices("abc ", k=rng.randint(8, 40)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 30))) + edited(passage, rng.randint(0, 6), rng) + "ab" * rng.randint(0, 5)
        hit = best_alignment(passage.encode(), text.encode(), -len(passage), len(text), len(passage))
        assert hit[0] == fewest_edits(passage.encode(), text.encode())
        assert fewest_edits(passage.encode(), text.encode()[hit[1] : hit[2]]) == hit[0]


def test_finds_exactly_the_passages_within_the_budget(spark, documents, prose):
    rng = random.Random(5)
    passages = [prose(n, 100 + n) for n in (5, 8, 20, 40, 40)]
    items = [*enumerate(passages), (90, None), (91, ""), (92, "tiny"), (93, passages[2].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", "short", prose(500, 1), passages[2], prose(30, 2) + " " + passages[3].upper().replace(" ", "\n ") + " end"]
    for i, passage in enumerate(passages):
        for edits in (1, 2, 4, 9, 30):
            texts.append(prose(rng.randint(0, 60), 10 * i + edits) + " " + edited(passage, edits, rng) + " " + prose(20, edits))
    texts.append(" ".join([passages[2], prose(9, 3), passages[2]]))
    rows = find_passages(documents(texts), benchmark).collect()
    assert len(rows) == len(texts)
    checked = {i: normalized((t or "").encode()) for i, t in items if t and len(t) >= 24}
    for row in rows:
        text = normalized((texts[row.doc_id] or "").encode())
        want = set()
        for i, passage in checked.items():
            if fewest_edits(passage, text) <= min(int(len(passage) * 0.1), (len(passage) - 8) // 8):
                want.add(i)
        assert {m.item_id for m in row.matches} == want, texts[row.doc_id]
    last = [m for m in max(rows, key=lambda r: r.doc_id).matches if m.item_id == 2]
    assert [(m.first_word, m.last_word, m.edits) for m in last] == [(0, 19, 0), (29, 48, 0)]
    several = find_passages(documents(texts), benchmark, pass_bytes=300).collect()
    assert {r.doc_id: {m.item_id for m in r.matches} for r in several} == {r.doc_id: {m.item_id for m in r.matches} for r in rows}


def test_without_rows(spark, documents, prose):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents([prose(50)]), empty).first().matches == []
    assert find_passages(documents([]), empty).collect() == []


def test_short_passages_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: to be or\nNOT to be."), (2, "unto be or not to bees"), (3, None), (4, "to be or not to be.")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "to be or not to be."), (8, "or not"), (9, " "), (10, None)], "item_id long, text string")
    found = {r.doc_id: [(m.item_id, m.first_word, m.last_word) for m in r.matches] for r in find_passages(docs, items).collect()}
    assert found == {1: [(7, 1, 6), (8, 3, 4)], 2: [(8, 2, 3)], 3: [], 4: [(7, 0, 5), (8, 2, 3)]}
