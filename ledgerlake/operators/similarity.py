"""Finding similar texts, with a full comparison only for the few pairs that can be similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of either side in one block of pairs.
BLOCK = 4096
#: How many numbers of 64 bits hold a name's characters, and how many its pairs of neighbouring characters.
MASKS, PAIR_MASKS = 2, 4
#: Pairs that a task handles at a time.
BATCH = 1 << 16


def name_bits(names: list[str], gram: int, masks: int) -> np.ndarray:
    """Every name's runs of ``gram`` characters as ``masks`` numbers: a bit for each run and how often it came before."""
    lengths = np.array([len(n) for n in names])
    codes = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner, runs = np.repeat(np.arange(len(names)), lengths), codes
    for i in range(1, gram):
        runs = (runs[:-1] << np.uint64(21)) + codes[i:]
    whole = np.flatnonzero(owner[: len(runs)] == owner[gram - 1 :])
    runs, owner = runs[whole], owner[whole]
    order = np.lexsort((runs, owner))
    runs, owner, place = runs[order], owner[order], np.arange(len(runs))
    first = (np.diff(runs, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0)
    before = place - np.maximum.accumulate(np.where(first, place, 0))
    mixed = (runs + (before.astype(np.uint64) << np.uint64(42)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    bit = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(64 * masks)
    out = np.zeros((masks, len(names)), np.uint64)
    np.bitwise_or.at(out, ((bit >> np.uint64(6)).astype(np.int64), owner), np.uint64(1) << (bit & np.uint64(63)))
    return out


def possible_pairs(left: list[str], right: list[str], least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` of all pairs whose lengths and characters allow a similarity of ``least``."""
    right_order = np.array(sorted(range(len(right)), key=lambda j: len(right[j])), np.int64)
    right = [right[j] for j in right_order]
    lengths, widths = (np.array([len(n) for n in names]) for names in (left, right))
    (a, b), (a_pairs, b_pairs) = ([name_bits(names, *kind) for names in (left, right)] for kind in ((1, MASKS), (2, PAIR_MASKS)))
    bits, their_bits = (np.bitwise_count(m).sum(0, dtype=np.int64) for m in (a, b))

    def edits(length, width):
        return np.floor(np.maximum(length, width) * (1 - least) + 1e-9).astype(np.int64)

    def with_like_pairs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An edit takes at most two pairs of neighbours from a name and adds at most two."""
        own, other = a_pairs[:, i], b_pairs[:, j]
        lacking = np.maximum(*(np.bitwise_count(x & ~y).sum(0, dtype=np.int64) for x, y in ((own, other), (other, own))))
        like = lacking <= 2 * edits(lengths[i], widths[j])
        return i[like], right_order[j[like]]

    low = np.searchsorted(widths, least * lengths - 1e-9)
    high = np.searchsorted(widths, lengths / least + 1e-9, "right")
    kind, found, size = None, [], 0
    for i in np.lexsort((bits, lengths)).tolist():
        part = slice(low[i], high[i])
        if kind != (lengths[i], bits[i]):
            kind = lengths[i], bits[i]
            needed = np.maximum(np.maximum(bits[i], their_bits[part]) - edits(lengths[i], widths[part]), 0).astype(np.uint8)
        shared = np.bitwise_count(b[0, part] & a[0, i])
        for n in range(1, MASKS):
            shared += np.bitwise_count(b[n, part] & a[n, i])
        hits = np.flatnonzero(shared >= needed)
        found.append((np.full(len(hits), i), hits + low[i]))
        size += len(hits)
        if size >= BATCH:
            yield with_like_pairs(*map(np.concatenate, zip(*found, strict=True)))
            found, size = [], 0
    if size:
        yield with_like_pairs(*map(np.concatenate, zip(*found, strict=True)))


def similar_pairs(left: DataFrame, right: DataFrame, least: float = 0.85) -> DataFrame:
    """Pairs ``(left, right, similarity)`` of names with a similarity of at least ``least``.

    Similarity is 1 - edits / characters of the longer name, where an edit inserts, deletes or replaces
    one character. Both inputs have one column ``name`` without repeats or NULLs. Names of one character,
    which resemble only themselves, are left out.

    An edit takes at most one character from a name and adds at most one. Names of which one has more
    characters that the other lacks than ``least`` allows edits are therefore told apart by their bits,
    as are those with too many unlike pairs of neighbouring characters, and no pair is missed. The pairs are cut into blocks of bounded size, which any number of tasks share;
    a task compares a name's bits with those of all names of about its length at once.
    """
    sides = [d.where(F.char_length("name") > 1) for d in (left, right)]
    blocks = [d.count() // BLOCK + 1 for d in (left, right)]

    def of(side: int) -> DataFrame:
        own, others = F.pmod(F.xxhash64("name"), F.lit(blocks[side])), F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - side] - 1)))
        placed = sides[side].select("name", own.alias("own"), others.alias("other"))
        row, column = ("own", "other") if side == 0 else ("other", "own")
        return placed.select((F.col(row) * blocks[1] + F.col(column)).alias("block"), F.lit(side).alias("side"), "name")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        names = [block.filter(pc.equal(block["side"], side))["name"].combine_chunks() for side in (0, 1)]
        for pair in possible_pairs(*(n.to_pylist() for n in names), least) if all(map(len, names)) else ():
            yield pa.RecordBatch.from_arrays([n.take(pa.array(places)) for n, places in zip(names, pair, strict=True)], ["left", "right"])

    placed = of(0).union(of(1)).repartition(blocks[0] * blocks[1], "block")
    candidates = placed.groupBy("block").applyInArrow(compare, "left string, right string")
    longer = F.greatest(F.char_length("left"), F.char_length("right"))
    edits = F.floor(longer * (1 - least) + 1e-9).cast("int")
    counted = candidates.select("left", "right", longer.alias("longer"), F.call_function("levenshtein", "left", "right", edits).alias("edits"))
    return counted.where("edits >= 0").select("left", "right", (1 - F.col("edits") / F.col("longer")).alias("similarity"))
