"""Removal of word sequences that occur more than once in a corpus.

A sequence of ``width`` words holds at least one whole block of ``(width + 1) // 2`` words from any
division of its document into non-overlapping blocks. The blocks are the index; every rolling window of
a block's length probes it. Only where a probe hits can a repeat lie, so only there are sequences of
the full width compared, which extends the hits to exactly the repeated spans.

Documents are handled in segments of a few megabytes. A segment sends each distinct window hash once,
grouped by hash range, and gets back the hashes that occur elsewhere. A passage found in a third of all
documents therefore costs one entry per segment, not one per document, and no pairs are formed.
"""

from __future__ import annotations

import re
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import covered, read_table, window_hashes, word_hashes

#: Text bytes of a segment and window hashes of a hash range; they bound what one task holds.
SEGMENT_BYTES = 4 << 20
RANGE_HASHES = 2_000_000

#: A word with the white space after it.
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_ASKED = "range long, segment long, hashes binary, flags binary"
_FOUND = "range long, segment long, hashes binary"
_REPEATED, _INDEXED = 1, 2


def _ranges(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash range of each hash, in order of the hashes."""
    return ((hashes >> _HALF) * np.uint64(n)) >> _HALF


def _short(hashes: np.ndarray, n: int) -> np.ndarray:
    """Range and low half of each hash: enough to look for candidates, at half the size."""
    return (_ranges(hashes, n) << _HALF) | (hashes & _LOW)


def _question(segment: int, hashes: np.ndarray, indexed: np.ndarray, n: int, short: bool) -> list[tuple]:
    """A segment's distinct hashes by range, each flagged if repeated in it and if it is in the index."""
    keys = _short(hashes, n) if short else hashes
    order = np.argsort(keys, kind="stable")
    keys, indexed = keys[order], indexed[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    if not len(first):
        return []
    counts = np.diff(first, append=len(keys))
    flags = ((counts > 1) * _REPEATED + np.logical_or.reduceat(indexed, first) * _INDEXED).astype(np.uint8)
    keys = keys[first]
    ranges = (keys >> _HALF).astype(np.int64) if short else _ranges(keys, n).astype(np.int64)
    cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
    payload = (keys & _LOW).astype(np.uint32) if short else keys
    return [
        (int(ranges[a]), segment, payload[a:b].tobytes(), flags[a:b].tobytes())
        for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)
    ]


def _answers(asked: DataFrame, kind: type) -> DataFrame:
    """Per range and segment, the hashes that occur at two places or more, one of them in the index."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, kind) for x in table["hashes"].to_pylist()]
        flags = np.frombuffer(b"".join(table["flags"].to_pylist()), np.uint8)
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] ^ kind(1)))
        places = np.diff(first, append=len(keys))
        merged = np.bitwise_or.reduceat(flags[order], first)
        hit = ((places > 1) | (merged & _REPEATED > 0)) & (merged & _INDEXED > 0)
        back = np.empty(len(keys), bool)
        back[order] = np.repeat(hit, places)
        ends = np.cumsum([len(p) for p in parts])
        found = [p[back[e - len(p) : e]].tobytes() for p, e in zip(parts, ends, strict=True)]
        out = pa.table({"range": table["range"], "segment": table["segment"], "hashes": pa.array(found, pa.binary())})
        return out.filter(pa.array([len(f) > 0 for f in found]))

    return asked.groupBy("range").applyInArrow(run, _FOUND)


def _known(answers: pa.Table, short: bool) -> np.ndarray:
    """A segment's answers as one sorted array of keys."""
    parts = [np.empty(0, np.uint64)]
    for r, h in zip(answers["range"].to_pylist(), answers["hashes"].to_pylist(), strict=True):
        parts.append((np.uint64(r) << _HALF) | np.frombuffer(h, np.uint32).astype(np.uint64) if short else np.frombuffer(h, np.uint64))
    return np.sort(np.concatenate(parts))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the keys that are in the sorted array ``known``."""
    if not len(known) or not len(keys):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.flatnonzero(known[at] == keys)


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, text: str = "text", keep: list[str] | None = None, segment_bytes: int = SEGMENT_BYTES,
    layout: bool = False,
) -> DataFrame:
    """Remove every word inside a sequence of ``width`` words that also starts anywhere else.

    All occurrences go, the first included, whether they lie in one document or in several; sequences
    are judged on the input texts. Returns the columns ``keep`` (default: all) with ``n_words``,
    ``n_removed`` and ``kept_words``, the remaining words joined by one space, or each with the white space
    that follows it in the text if ``layout`` is set. Input columns with these names are replaced. Null and empty texts
    have no words. Every input row gives one row; equal rows repeat each other's words and so lose them.
    ``docs`` must be a stable source, such as a stored table, since it is read more than once.
    """
    block = (width + 1) // 2
    added = {"n_words", "n_removed", "kept_words"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(f"`{text}`")).alias("bytes")).first()
    total = size["bytes"] or 0
    rows_per_segment = max(1, int(size["rows"] * segment_bytes / max(total, 1)))
    n = max(1, ceil(total / 5 / RANGE_HASHES))

    number = F.monotonically_increasing_id()
    segment = F.shiftleft(F.shiftright(number, 33), 33) + F.floor(number.bitwiseAND(F.lit((1 << 33) - 1)) / rows_per_segment)
    carried = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.struct(F.lit(0).alias("none"))
    source = docs.select(segment.alias("segment"), F.col(f"`{text}`").cast("binary").alias("text"))
    whole = docs.select(segment.alias("segment"), F.col(f"`{text}`").cast("binary").alias("text"), carried.alias("row"))

    def probe(batches):
        for batch in batches:
            segments = batch.column(0).to_numpy()
            texts = batch.column(1).to_pylist()
            cuts = np.flatnonzero(np.diff(segments, prepend=-1))
            out = []
            for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True):
                windows = [window_hashes(word_hashes(t.split()), block) for t in texts[a:b] if t]
                windows = [w for w in windows if len(w) >= width - block + 1]
                if windows:
                    indexed = np.concatenate([np.arange(len(w)) % block == 0 for w in windows])
                    out += _question(int(segments[a]), np.concatenate(windows), indexed, n, True)
            yield _asked(out)

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        known, spans = _known(right, True), []
        for t in left["text"].to_pylist() if len(known) else []:
            hashes = word_hashes(t.split()) if t else ()
            if len(hashes) >= width:
                hits = _among(_short(window_hashes(hashes, block), n), known)
                near = covered(np.maximum(hits - (width - block), 0), width - block + 1, len(hashes) - width + 1)
                spans.append(window_hashes(hashes, width)[near])
        if not sum(map(len, spans)):
            return _asked([], pa.Table)
        spans = np.concatenate(spans)
        return _asked(_question(left["segment"][0].as_py(), spans, np.ones(len(spans), bool), n, False), pa.Table)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        known, counts, removed, remaining = _known(right, False), [], [], []
        for t in left["text"].to_pylist():
            words = t.split() if t else []
            gone, whole = 0, t or b"" if layout else b" ".join(words)
            if len(known) and len(words) >= width:
                starts = _among(window_hashes(word_hashes(words), width), known)
                if len(starts):
                    inside = covered(starts, width, len(words))
                    gone = int(inside.sum())
                    parts = [m.group() for m in _WORD.finditer(t)] if layout else words
                    whole = (b"" if layout else b" ").join(w for w, x in zip(parts, inside.tolist(), strict=True) if not x)
            counts.append(len(words))
            removed.append(gone)
            remaining.append(whole)
        columns = {"row": left["row"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        return pa.table(columns | {"kept_words": pa.array(remaining, pa.binary()).cast(pa.string())})

    candidates = _answers(source.mapInArrow(probe, _ASKED), np.uint32)
    spans = whole.groupBy("segment").cogroup(candidates.groupBy("segment")).applyInArrow(_whole_only(extend, _asked([], pa.Table)), _ASKED)
    repeats = _answers(spans, np.uint64)
    schema = whole.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept_words", "string")
    result = whole.groupBy("segment").cogroup(repeats.groupBy("segment")).applyInArrow(cut, schema)
    return result.select(*(F.col("row").getField(c).alias(c) for c in kept), *schema.names[1:])


def _asked(rows: list[tuple], kind=pa.RecordBatch):
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    return kind.from_arrays(columns, ["range", "segment", "hashes", "flags"])


def _whole_only(run, nothing):
    """Skip segments for which one side of a cogroup is empty."""
    return lambda left, right: run(left, right) if left.num_rows and right.num_rows else nothing


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in repeated 35-word sequences, and a digest of the others."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words"), 256).alias("kept_sha256"))
