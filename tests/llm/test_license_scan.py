"""License phrases against a plain search of the word list; notices under edits."""

from __future__ import annotations

import re

from ledgerlake.llm.license_scan import NOTICES, PHRASES, notice_sections, scan_licenses


def plain_scan(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_a_plain_search(documents, prose):
    texts = [
        None, "", "...", "MIT License", "the mit  LICENSE, and CC-BY 4.0; cc by", "GNU General Public License " * 3, "gnu general public",
        "general public license apache-license", "É cc\nby É", "mit licensé", prose(400, 1) + " Apache License. " + prose(90, 2), "cc", "by cc",
    ]
    rows = scan_licenses(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(texts[r.doc_id]), texts[r.doc_id]
        assert r.labels == r.base_labels and r.score == float(r.n_base > 0)


def test_notices_with_edits(documents, prose):
    notices = [n.split() for n in NOTICES]
    texts = [prose(50, i) + " " + " ".join(n) for i, n in enumerate(notices)]
    texts += [" ".join([*n[:5], "added", "words", *n[5:9], *n[10:]]) for n in notices if len(n) > 16]
    texts += [" ".join(n[: len(n) // 2]) for n in notices]
    want = [*NOTICES.values(), *(x for n, x in NOTICES.items() if len(n.split()) > 16), *[""] * len(notices)]
    found = {r.doc_id: set(r.labels.split(",")) for r in scan_licenses(documents(texts)).collect()}
    assert all((want[i] in found[i]) if want[i] else found[i] == {""} for i in range(len(texts)))


def test_notices_are_placed_and_words_in_another_order_do_not_count(documents, prose):
    notice, label = next(iter(NOTICES.items()))
    words = notice.split()
    pairs = list(zip(words, words[1:], strict=False))
    backwards = " ".join(f"{a} {b} filler" for a, b in reversed(pairs))
    texts = [
        prose(20, 1) + " " + notice + " " + prose(30, 2) + " " + notice + " mit license",
        backwards,
        " ".join(reversed(words)),
        " ".join(f"{a} {b}" for a, b in reversed(pairs)),
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(texts)).collect()}
    first = len(texts[0].split(notice)[0].split())
    second = first + len(words) + 30
    end = second + len(words)
    assert [tuple(s) for s in rows[0].spans] == [
        (first, first + len(words) - 1, label, 1.0), (second, end - 1, label, 1.0), (end, end + 1, "mit", 1.0)
    ]
    assert all(rows[i].labels == "" and rows[i].score == 0 and rows[i].spans == [] for i in (1, 2, 3))


def test_a_part_of_a_long_license_is_found(documents, prose):
    license_text = prose(2000, 7)  # made up for the test; stands for a whole license
    sections = notice_sections(license_text, "own")
    part = " ".join(license_text.split()[500:900])
    texts = ["", prose(300, 8), "x " + part, license_text]
    rows = {r.doc_id: r for r in scan_licenses(documents(texts), notices=sections).collect()}
    assert [rows[i].labels for i in range(4)] == ["", "", "own", "own"]
    assert len(rows[3].spans) == len(sections) == 50 and 9 <= len(rows[2].spans) <= 11


def test_repeated_keys_and_no_rows(spark, documents):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (None, "x")], "doc_id long, text string")
    assert sorted(r.n_base for r in scan_licenses(docs).collect()) == [0, 1, 1]
    assert scan_licenses(documents([])).collect() == []
