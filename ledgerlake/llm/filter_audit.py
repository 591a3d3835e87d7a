"""What each corpus filter removes by itself, and what it removes depending on the filters before it.

A text's rules are bits of a mask, judged once per document. Whether a text is a copy of an earlier
one needs the whole table: texts are dealt out by ranges of equal prefixes, and each task inserts its
texts into a compressed trie whose terminals hold the smallest key of each text. A prefix is as long as
it takes for its range to stay small, so a boilerplate opening shared by a third of all documents is
spread over many tasks. Copies within a batch are merged before anything is sent.

The masks' counts then answer for every order of the filters at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import ceil, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ledgerlake.llm.texts import read_table

#: Text bytes in one task's trie, on average.
RANGE_BYTES = 32 << 20
#: Prefix lengths in bytes; a longer one is used where a range would be too large.
DEPTHS = [16 * 4**i for i in range(9)]

_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


class TextTrie:
    """A compressed trie of byte strings. A node is ``[label, children by first byte, held value]``."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]

    def terminal(self, text: bytes) -> list:
        """The node at which ``text`` ends, inserted if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
            elif not text.startswith(child[0], at):
                label = child[0]
                low, high = 1, len(label) - 1
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if text.startswith(label[low:middle], at + low) else (low, middle - 1)
                child[0] = label[low:]
                child = node[1][text[at]] = [label[:low], {label[low]: child}, None]
            node, at = child, at + len(child[0])
        return node

    def __iter__(self) -> Iterator[tuple[list[bytes], object]]:
        """Every held value with the labels that lead to it."""
        stack = [(self.root, [])]
        while stack:
            node, path = stack.pop()
            path = [*path, node[0]]
            if node[2] is not None:
                yield path, node[2]
            stack += [(child, path) for child in node[1].values()]


def failed_text_rules(text: bytes) -> int:
    """The rules a text fails, as bits: few words, repeated words, capitals, symbols."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATIONS))
    failed = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    ]
    return sum(bit << i for i, bit in enumerate(failed))


def _crowded_prefixes(texts: DataFrame, tasks: int) -> set[int]:
    """Hashes of prefixes that more than one task's share of the texts have: fewer than tasks x depths."""
    text = F.col("text")
    hashes = [F.when(F.octet_length(text) > d, F.xxhash64(F.substring(text, 1, d))) for d in DEPTHS]
    counts = texts.select(F.explode(F.array_compact(F.array(*hashes))).alias("hash")).groupBy("hash").count()
    share = texts.count() / tasks
    return {r["hash"] for r in counts.where(F.col("count") > share).collect()}


def _range_of(text: bytes, crowded: set[int]) -> int:
    """Hash of the shortest prefix whose range is small enough, or of the whole text."""
    for depth in (*DEPTHS, len(text)):
        value = xxh64_intdigest(text[:depth], 42)
        value -= (value >> 63) << 64
        if depth >= len(text) or value not in crowded:
            break
    return value


def flag_documents(
    docs: DataFrame, rules: Callable[[bytes], int] = failed_text_rules, copies: int = 4,
    key: str = "doc_id", part: str = "lang", text: str = "text", range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Rows ``(key, part, n, failed)``: the rules that a document fails, as bits, over the whole table.

    ``rules`` gives the bits of one text. Bit ``copies`` is added where a row with a smaller key has the
    same text. Null texts count as empty. Rows with a null key are no copies and have none. Rows that
    are equal in key, part and text may be merged; ``n`` counts them. Other columns are not read. Texts
    are compared whole, however long.
    """
    source = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{part}`").alias("part"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text")
    )
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(size / range_bytes))
    crowded = _crowded_prefixes(source, tasks)
    fields = StructType([*source.schema.fields[:2], *StructType.fromDDL("n long, failed int, text binary, range long")])

    def merge(rows, trie: TextTrie, out: list[tuple]) -> None:
        """Insert rows; a terminal holds (smallest key, its rows per part, failed rules)."""
        for key_, part_, n, failed, text_ in rows:
            if text_ is None or key_ is None:
                out.append((key_, part_, n, rules(text_) if failed is None else failed, None, 0))
                continue
            node = trie.terminal(text_)
            if node[2] is None:
                node[2] = (key_, {part_: n}, rules(text_) if failed is None else failed)
                continue
            first, parts, failed = node[2]
            if key_ == first:
                parts[part_] = parts.get(part_, 0) + n
            elif key_ > first:
                out.append((key_, part_, n, failed | 1 << copies, None, 0))
            else:
                out.extend((first, p, m, failed | 1 << copies, None, 0) for p, m in parts.items())
                node[2] = (key_, {part_: n}, failed)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], fields.names)

    def combine(batches):
        for batch in batches:
            trie, out = TextTrie(), []
            merge(((k, p, 1, None, t) for k, p, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)), trie, out)
            for path, (first, parts, failed) in trie:
                whole = b"".join(path)
                out += [(first, p, n, failed, whole, _range_of(whole, crowded)) for p, n in parts.items()]
            yield batch_of(out)

    def settle(batches):
        trie = TextTrie()
        for batch in batches:
            out = []
            merge(zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True), trie, out)
            yield batch_of(out)
        yield batch_of([(first, p, n, failed, None, 0) for _, (first, parts, failed) in trie for p, n in parts.items()])

    types = [to_arrow_type(f.dataType) for f in fields]
    spread = F.coalesce(F.when(F.col("text").isNotNull(), F.col("range")), F.xxhash64("key", "part"))
    dealt = source.mapInArrow(combine, fields).withColumn("range", spread).repartition(tasks, "range")
    return dealt.mapInArrow(settle, fields).select(F.col("key").alias(key), F.col("part").alias(part), "n", "failed")


def audit_filters(flagged: DataFrame, filters: str) -> DataFrame:
    """Counts per part for every order of the filters and every step of it, zeros included.

    ``flagged`` has ``part``, ``failed`` (bit i for letter i of ``filters``), ``n``, ``good`` and ``toxic``.
    """
    tallies = flagged.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    steps = [
        ("".join(order), step + 1, 1 << filters.index(letter), sum(1 << filters.index(x) for x in order[:step]))
        for order in permutations(filters)
        for step, letter in enumerate(order)
    ]
    names = ["filter_order", "step", "own", "before"]
    columns = [F.lit([s[i] for s in steps]).alias(name) for i, name in enumerate(names)]
    each = tallies.select("*", F.inline(F.arrays_zip(*columns)).alias(*names))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    before = F.col("failed").bitwiseAND(F.col("before")) > 0
    orders = F.lit(factorial(len(filters)))

    def total(condition, value=F.col("n")):
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~before).alias("kept"),
        total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~before & F.col("good")).alias("good_lost"),
        total(fails & ~before & F.col("toxic")).alias("toxic_lost"),
        # a document is removed by each filter it fails in an equal share of all orders
        total(fails, F.expr("n") * (orders / F.bit_count("failed")).cast("long")).alias("shapley"),
    )


def audited_filters_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the text rules and the copy filter interact on the documents, per language.

    A document counts as good or toxic if any of its label rows says so.
    """
    marks = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(*marks)
    flagged = flag_documents(read_table(spark, root, "documents")).join(labels, "doc_id", "left")
    known = {name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")}
    return audit_filters(flagged.withColumns({"part": F.coalesce("lang", F.lit("")), **known}), "ABCDE")
