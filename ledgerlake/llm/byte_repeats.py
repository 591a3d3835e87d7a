"""Removal of byte strings that occur more than once in a corpus, found with suffix arrays.

Equal strings must meet in one task, wherever they stand. Each window of ``width`` bytes is therefore
assigned to an anchor: the block with the smallest hash inside it, which depends on nothing but the
window. Neighbouring windows mostly share their anchor and travel as one piece of text.

1. Every text is cut into pieces; only hashes of anchors and pieces are exchanged. Pieces that occur
   twice are repeated as a whole. Pieces whose anchor occurs in other pieces too may share a part.
2. Those are sent, each once however often it occurs, to the shard of their anchor. The shard builds a
   suffix array by induced sorting; neighbours in it that share ``width`` bytes are repeats.
3. The repeated windows go back to the texts, which drop every byte that one of them covers.

An anchor with too many different pieces for one shard, such as a line that half the documents have,
is compared by the hashes of its windows instead, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ledgerlake.llm.suffix_arrays import prefix_lengths, suffix_array
from ledgerlake.llm.texts import read_table
from ledgerlake.operators.ranges import store_once

#: Text bytes that one task cuts at a time, pieces of a shard, and pieces of an anchor that a shard takes.
SEGMENT_BYTES = 8 << 20
SHARD_PIECES = 5_000
CROWDED = 20_000

_ANCHOR = 64  # bytes of an anchor, or a quarter of the window if that is less
_CHUNK = 1 << 20  # windows of one text handled at a time
_BASE = 0x9E3779B97F4A7C15
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)
_SEPARATOR = b"\xff"  # never part of UTF-8 text


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes, put together from runs of 1, 2, 4, ... bytes."""
    part, size, total, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if width & size:
            n = len(data) - done - size + 1
            total = part if total is None else total[:n] * power + part[done : done + n]
            done += size
        if 2 * size > width:
            break
        part = part[:-size] * power + part[size:]
        size *= 2
    total = total ^ (total >> np.uint64(32))
    total *= _FINISH
    return total ^ (total >> np.uint64(29))


def cut_pieces(text: bytes, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, piece hash, and first and last window start of every piece of a text.

    Each window start is in exactly one piece. Long texts are cut chunk by chunk.
    """
    anchor = max(1, min(_ANCHOR, width // 4))
    span, view = width - anchor + 1, memoryview(text)
    for begin in range(0, len(text) - width + 1, _CHUNK):
        hashes = _rolling_hashes(np.frombuffer(view[begin : begin + _CHUNK + width - 1], np.uint8), anchor)
        smallest, size = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), 1
        windows = len(hashes) - span + 1
        while 2 * size <= span:
            smallest = np.minimum(smallest[:-size], smallest[size:])
            size *= 2
        at = (np.minimum(smallest[:windows], smallest[span - size :][:windows]) & _LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        keys, last = hashes[at[first]], np.append(first[1:], windows) - 1
        first, last = first + begin, last + begin
        ids = (xxh64_intdigest(view[a : b + width]) for a, b in zip(first.tolist(), last.tolist(), strict=True))
        yield keys.view(np.int64), np.fromiter(ids, np.uint64, len(first)).view(np.int64), first, last


def repeated_windows(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """Per piece, the starts of windows that also occur at another place in the pieces."""
    text = np.frombuffer(_SEPARATOR.join(pieces), np.uint8)
    previous, shared = prefix_lengths(text, suffix_array(text))
    long = np.flatnonzero(shared >= width)
    repeated = np.unique(np.concatenate([long, previous[long]]))
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    piece = np.searchsorted(begins, repeated, "right") - 1
    start = repeated - begins[piece]
    whole = start <= sizes[piece] - width
    piece, start = piece[whole], start[whole]
    cuts = np.searchsorted(piece, np.arange(len(pieces) + 1))
    return [start[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def remove_repeated_bytes(
    docs: DataFrame, width: int = 400, text: str = "text", keep: list[str] | None = None,
    segment_bytes: int = SEGMENT_BYTES, crowded: int = CROWDED,
) -> DataFrame:
    """Remove every byte inside a string of ``width`` bytes that also starts anywhere else.

    All occurrences go, the first included, in one document or in several; strings are judged on the
    input texts, as UTF-8. Returns the columns ``keep`` (default: all) with ``n_bytes``, ``n_removed``,
    ``spans`` (first byte and end of each removed run) and ``kept_bytes``, which may hold parts of
    characters. Input columns with these names are replaced. Null texts count as empty. Every input row
    gives one row; equal texts lose everything that is at least ``width`` long. The kept columns should
    tell rows apart: rows equal in all of them and the text are handled by one task.
    """
    added = StructType.fromDDL("n_bytes long, n_removed long, spans array<struct<first: long, end: long>>, kept_bytes binary")
    new = {f.name for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(content))).first()[0] or 0
    segments = max(1, ceil(size / segment_bytes))
    segment = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in kept), content), F.lit(segments)).alias("segment")
    texts = docs.select(segment, content.alias("text"))

    def list_pieces(batches):
        for batch in batches:
            parts = [[np.empty(0, np.int64)] * 3]
            for number, value in zip(batch["segment"].to_pylist(), batch["text"].to_pylist(), strict=True):
                parts += [[np.full(len(k), number), k, ids] for k, ids, _, _ in cut_pieces(value, width)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["segment", "anchor", "piece"])

    listed = texts.mapInArrow(list_pieces, "segment long, anchor long, piece long")
    places = store_once(listed.groupBy("segment", "anchor", "piece").agg(F.count("*").alias("n")), "pieces")
    sender = F.min_by("segment", F.xxhash64("segment", "piece")).alias("segment")
    pieces = places.groupBy("anchor", "piece").agg(F.sum("n").alias("n"), sender)
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    open_pieces = store_once(
        pieces.join(shared, "anchor").select("segment", "anchor", "piece", (F.col("variants") > crowded).alias("crowded")), "open"
    )
    shards = max(1, ceil(open_pieces.count() / SHARD_PIECES))

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = {p: (a, c) for p, a, c in zip(*(right[n].to_pylist() for n in ("piece", "anchor", "crowded")), strict=True)}
        out = []
        for value in left["text"].to_pylist() if wanted else []:
            for _, ids, first, last in cut_pieces(value, width):
                for i, piece in enumerate(ids.tolist()):
                    if found := wanted.pop(piece, None):
                        whole = value[first[i] : last[i] + width]
                        hashes = _rolling_hashes(np.frombuffer(whole, np.uint8), width).view(np.int64) if found[1] else None
                        out.append((found[0] % shards, piece, None if found[1] else whole, hashes))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["shard", "piece", "content", "windows"])

    sent = store_once(
        texts.groupBy("segment").cogroup(open_pieces.groupBy("segment")).applyInArrow(send, "shard long, piece long, content binary, windows array<long>"),
        "sent",
    )

    def compare(table: pa.Table) -> pa.Table:
        starts = repeated_windows(table["content"].to_pylist(), width)
        out = pa.table([table["piece"], pa.array(starts, pa.list_(pa.int64()))], ["piece", "starts"])
        return out.filter(pa.array([len(s) > 0 for s in starts]))

    sorted_out = sent.where("content is not null").groupBy("shard").applyInArrow(compare, "piece long, starts array<long>")
    windows = sent.where("windows is not null").select("piece", F.posexplode("windows").alias("start", "window"))
    twice = windows.groupBy("window").count().where("count > 1")
    spread_out = windows.join(twice, "window", "left_semi").groupBy("piece").agg(F.collect_list(F.col("start").cast("long")).alias("starts"))
    whole = pieces.where("n > 1").select("piece", F.lit(None).cast("array<long>").alias("starts"))
    answers = places.select("segment", "piece").join(whole.union(sorted_out).union(spread_out), "piece")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[int, list[int] | None] = {}
        for piece, starts in zip(right["piece"].to_pylist(), right["starts"].to_pylist(), strict=True):
            if found.setdefault(piece, starts) is not None and starts is None:
                found[piece] = None
        rows = []
        for value in left["text"].to_pylist():
            firsts, ends = [], []
            for _, ids, first, last in cut_pieces(value, width) if found else ():
                for i, piece in enumerate(ids.tolist()):
                    if piece in found:
                        inside = found[piece]
                        firsts += [first[i]] if inside is None else (first[i] + s for s in inside)
                        ends += [last[i] + width] if inside is None else (first[i] + s + width for s in inside)
            if not firsts:
                rows.append((len(value), 0, [], value))
                continue
            depth = np.bincount(firsts, minlength=len(value) + 1) - np.bincount(ends, minlength=len(value) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans = [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            rows.append((len(value), int(gone.sum()), spans, np.frombuffer(value, np.uint8)[~gone].tobytes()))
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        types = [pa.int64(), pa.int64(), span, pa.binary()]
        return pa.table([left["row"], *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], ["row", *added.names])

    row = F.struct(*(F.col(f"`{c}`") for c in kept), F.lit(None).cast("int").alias("__none")).alias("row")
    rows = docs.select(segment, content.alias("text"), row)
    schema = StructType([rows.schema["row"], *added])
    result = rows.groupBy("segment").cogroup(answers.groupBy("segment")).applyInArrow(cut, schema)
    return result.select(*(F.col("row").getField(c).alias(c) for c in kept), *added.names)


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes lie in repeated 400-byte strings, and a digest of the others."""
    cut = remove_repeated_bytes(read_table(spark, root, "documents"), keep=["doc_id"])
    spans = F.size("spans").cast("long").alias("n_spans")
    return cut.select("doc_id", "n_bytes", "n_removed", spans, F.sha2("kept_bytes", 256).alias("kept_sha256"))
