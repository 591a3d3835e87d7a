"""Near-duplicate documents by SimHash fingerprints and an index of their positional bytes.

A 64-bit fingerprint is eight bytes. Two fingerprints that differ in at most three bits agree in at
least five of the eight byte positions. The inverted index therefore lists every fingerprint under
fourteen sets of four positions, chosen so that any five positions contain one of the sets: close
fingerprints always meet in a list, while unrelated ones share four bytes only once in 2^32 pairs.
Pairs that meet are tallied (how many positional bytes they share), those below the guaranteed minimum
are discarded, and the rest is verified by counting differing bits.

All tables here grow with the corpus, so joins are told to merge sorted parts: a table that is just small
enough to be sent to every task as a whole takes hundreds of megabytes of the driver's memory.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.texts import read_table, stored, with_text_columns
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.storage import work_root

#: Sets of four byte positions whose exclusive-or is zero: any five of eight positions contain one.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Lists longer than this are linked through neighbouring bit patterns instead of pair by pair.
LONG_LIST = 1000


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; zero for a text without words.

    Bit i is set if it is set in more than half of the shingles' XXH64 hashes (seed 42), where
    shingles are the runs of ``shingle_words`` words in lower case (A-Z), repeats included. A shorter
    text is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    n = len(starts)
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        rows = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(key, fingerprint)`` for every row, duplicates included."""
    return with_text_columns(
        docs, lambda texts: [[simhash(t, shingle_words) for t in texts]], "fingerprint long", text, keep=[key]
    )


def _packed(positions: tuple[int, ...]) -> Column:
    """The fingerprint's bytes at the given positions, side by side in one number."""
    out = F.lit(0).cast("long")
    for i, p in enumerate(positions):
        byte = F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
        out = out.bitwiseOR(F.shiftleft(byte, 8 * i))
    return out


def fingerprint_links(prints: DataFrame, max_bits: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all those within ``max_bits`` bits.

    In a list of usual length every close pair is a link. In a long list, which a large group of near
    copies fills, pairs would grow with the square of the group. There each fingerprint is entered
    under all patterns that differ from it in up to two bits; the fingerprints that meet in a pattern,
    at least one of them at one bit's distance, are linked to the smallest of them. That joins exactly
    the same groups with a fixed number of rows per fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte-position index guarantees a match for at most 3 differing bits")
    entries = []
    for i, positions in enumerate(POSITION_SETS):
        others = tuple(p for p in range(8) if p not in positions)
        entries.append(F.struct((_packed(positions) + F.lit(i << 32)).alias("list"), _packed(others).alias("rest")))
    index = prints.select("fingerprint", F.inline(F.array(*entries)))
    sizes = index.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    index = index.join(sizes.hint("merge"), "list").checkpoint()

    usual = index.where(F.col("size") <= long_list)
    a, b = usual.alias("a"), usual.alias("b")
    differing = F.col("a.rest").bitwiseXOR(F.col("b.rest"))
    same_bytes = sum(F.when(F.shiftright(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(4))
    pairs = a.join(
        b.hint("merge"),
        (F.col("a.list") == F.col("b.list"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (same_bytes + 4 >= 8 - max_bits)
        & (F.bit_count(differing) <= max_bits),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << bit for bit in bits) for n in range(far + 1) for bits in combinations(range(32), n)]
    patterns = (
        index.where(F.col("size") > long_list)
        .withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
        .groupBy("list", F.col("rest").bitwiseXOR(F.col("mask")).alias("pattern"))
        .agg(F.collect_list("fingerprint").alias("members"), F.min(F.bit_count("mask")).alias("closest"))
        .where((F.col("closest") <= near) & (F.size("members") > 1))
    )
    hubs = patterns.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return pairs.union(hubs).distinct()


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links between fingerprints that differ in at
    most ``max_bits`` bits. Equal texts share a fingerprint and are collapsed before any comparison.
    Null and empty texts have fingerprint zero and are linked like any other. Repeated rows stay
    repeated; a null key stays null and never names a component unless all its keys are null.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle_words).withColumnRenamed(key, "key").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """All columns of ``docs``, one row of each near-duplicate group: the first in reading order.

    Rows are told apart by their place in the table, so null and repeated keys do no harm. The numbered
    rows are stored once, because a second scan may be split differently and number them differently.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(numbered, "__row", text, shingle_words, max_bits)
    firsts = groups.where("__row = component_id").select("__row")
    return numbered.join(firsts.hint("merge"), "__row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
