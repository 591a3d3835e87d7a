"""Benchmark passages found in documents, with a budget of edits.

A passage of n characters that was copied with at most k edits still shares at least n + 1 - q - k * q
of its character q-grams with the copy, all on diagonals (place in the document minus place in the
passage) that lie within k of each other. Shared q-grams are counted in overlapping diagonal bands;
only bands that reach that bound are aligned, and only within the band.

Texts are compared in lower case (A-Z) with single spaces, as UTF-8 bytes; eight of them make a q-gram
that fits a machine word, so q-grams are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, with_text_columns

Q = 8
#: Passages shorter than this many bytes have too few q-grams for edits; they are found only as they stand.
MIN_LENGTH = 24
#: Passages searched in one pass over the documents; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20
_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "array<struct<item_id: long, first_word: int, last_word: int, edits: int>>"


def normalized(text: bytes | None) -> bytes:
    return b" ".join(text.lower().split()) if text else b""


def q_grams(text: bytes) -> np.ndarray:
    """Every run of eight bytes as one number."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(min(Q, n)):
        count = (n - i + Q - 1) // Q
        out[i::Q] = np.frombuffer(text, "<u8", count, i)
    return out


def best_alignment(passage: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn the passage into a part of the text on the diagonals ``low`` to ``high``.

    Returns (edits, start, end) of that part, or None if it takes more than ``budget`` edits.
    """
    width, far = high - low + 1, len(passage) + len(text)
    source = np.frombuffer(text, np.uint8)
    at = np.arange(low, high + 1)
    cost = np.where((at >= 0) & (at <= len(text)), 0, far)
    start, slope = at.copy(), np.arange(width)
    for i, byte in enumerate(passage):
        place = at + i  # cell d ends the first i + 1 bytes of the passage at place + 1 of the text
        inside = (place >= 0) & (place < len(text))
        same = np.zeros(width, bool)
        same[inside] = source[place[inside]] == byte
        step = np.where(inside, cost + ~same, far)
        up = np.append(cost[1:] + 1, far)
        begun = np.where(up < step, np.append(start[1:], 0), start)
        step = np.where((place + 1 >= 0) & (place + 1 <= len(text)), np.minimum(step, up), far)
        # Bytes of the text that the passage lacks: carry the cheapest cell on the left along the row.
        reach = np.minimum.accumulate(step - slope)
        source_cell = np.maximum.accumulate(np.where(step - slope == reach, slope, 0))
        cost = np.where((place + 1 >= 0) & (place + 1 <= len(text)), reach + slope, far)
        start = begun[source_cell]
        if cost.min() > budget:
            return None
    best = int(cost.argmin())
    return int(cost[best]), int(start[best]), int(at[best] + len(passage))


@dataclass
class PassageIndex:
    """The q-grams of a bounded set of passages."""

    ids: list[int]
    texts: list[bytes]
    budgets: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    first: np.ndarray
    table: np.ndarray

    @classmethod
    def build(cls, passages: list[tuple[int, bytes]], edit_share: float) -> PassageIndex:
        texts = [t for _, t in passages]
        sizes = np.array([len(t) for t in texts], np.int64)
        budgets = np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q)
        grams = np.concatenate([q_grams(t) for t in texts])
        item = np.repeat(np.arange(len(texts)), sizes - Q + 1)
        place = np.concatenate([np.arange(n - Q + 1) for n in sizes])
        order = np.argsort(grams, kind="stable")
        distinct, first = np.unique(grams[order], return_index=True)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[_slot(distinct)] = True
        return cls(
            [i for i, _ in passages], texts, budgets, sizes + 1 - Q - budgets * Q, distinct, item[order], place[order], np.append(first, len(grams)), table
        )

    def search(self, text: bytes | None) -> list[dict]:
        """Every passage found in one text, once per place."""
        text = normalized(text)
        grams = q_grams(text)
        at = np.flatnonzero(self.table[_slot(grams)])
        if not len(at):
            return []
        known = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[known] == grams[at]
        at, known = at[real], known[real]
        times = self.first[known + 1] - self.first[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        enough = (np.bincount(item, minlength=len(self.texts)) >= self.bounds)[item]
        if not enough.any():
            return []
        item, place, at = item[enough], self.place[entry[enough]], np.repeat(at, times)[enough]
        diagonal = at - place
        # Bands are 2 * step wide and begin every step diagonals: any budget + 1 diagonals lie in one.
        step = self.budgets[item] + 1
        band = (item << 40) + (1 << 39) + diagonal // step
        bands, counts = np.unique(np.concatenate([band, band - 1]), return_counts=True)
        found: dict[tuple[int, int], dict] = {}
        for b in bands[counts >= self.bounds[bands >> 40]].tolist():
            i = b >> 40
            inside = (band == b) | (band == b + 1)
            if len(np.unique(place[inside])) < self.bounds[i]:
                continue
            budget = int(self.budgets[i])
            low = ((b & ((1 << 40) - 1)) - (1 << 39)) * (budget + 1)
            common = low + int(np.bincount(diagonal[inside] - low).argmax())
            if text[max(common, 0) : common + len(self.texts[i])] == self.texts[i]:
                hit = 0, common, common + len(self.texts[i])
            else:
                hit = best_alignment(self.texts[i], text, low, low + 2 * budget + 1, budget)
            if hit:
                first = text.count(b" ", 0, hit[1])
                last = text.count(b" ", 0, max(hit[2] - 1, 0))
                old = found.get((i, first))
                if not old or hit[0] < old["edits"]:
                    found[i, first] = {"item_id": self.ids[i], "first_word": first, "last_word": last, "edits": hit[0]}
        return [found[k] for k in sorted(found)]


class ShortPassages:
    """Passages too short for edits, found where all their words follow one another."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.by_first_word: dict[bytes, list[tuple[int, list[bytes]]]] = {}
        for item, text in passages:
            words = text.split()
            self.by_first_word.setdefault(words[0], []).append((item, words))

    def search(self, text: bytes | None) -> list[dict]:
        words = normalized(text).split()
        return [
            {"item_id": item, "first_word": at, "last_word": at + len(wanted) - 1, "edits": 0}
            for at, word in enumerate(words)
            for item, wanted in self.by_first_word.get(word, ())
            if words[at : at + len(wanted)] == wanted
        ]


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, text: str = "text", keep: list[str] | None = None, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """The columns ``keep`` (default: all) with ``matches``: passages of ``benchmark`` found in each text.

    ``benchmark`` has ``item_id`` and ``text``. A passage counts as found if at most ``edit_share`` of
    its bytes were inserted, deleted or replaced (fewer for passages so short that no shared q-gram
    would be left). Passages under ``MIN_LENGTH`` bytes must stand in the text as whole words, unedited.
    Each match names the words it spans, counted from 0. Passages without a word match nothing, equal
    passages match each on its own, and a null or empty text has no matches. An input column ``matches``
    is replaced. A benchmark of any size is searched in passes of about ``pass_bytes``; the driver builds
    one pass's index at a time.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "matches"]
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    passes = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / pass_bytes))
    found = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__searched"))
    names = []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).toLocalIterator()
        passages = sorted((r.item_id, t) for r in part if (t := normalized(bytes(r.text))))
        names.append(f"__matches{n}")
        long, short = [p for p in passages if len(p[1]) >= MIN_LENGTH], [p for p in passages if len(p[1]) < MIN_LENGTH]
        indexes = [kind(p) for kind, p in ((lambda p: PassageIndex.build(p, edit_share), long), (ShortPassages, short)) if p]

        def search(texts, indexes=indexes):
            return [[[match for index in indexes for match in index.search(t)] for t in texts]]

        found = with_text_columns(found, search, f"{names[-1]} {MATCHES}", "__searched")
    return found.select(*(F.col(f"`{c}`") for c in kept), F.concat(*names).alias("matches"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the benchmark items whose text it holds."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"),
        "matches",
    )
