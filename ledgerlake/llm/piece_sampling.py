"""Sampled subword segmentations with a SentencePiece vocabulary, and lossless decoding.

Every way to cut a word into pieces is a path through a lattice. Forward filtering sums the weights of
all paths that reach each place in the word; backward sampling then walks from the end to the start and
picks each piece in proportion to the paths through it. The draws are derived from the row's key, so a
row gets the same segmentation on any cluster and after any retry.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.texts import read_table

#: Pieces never cross these parts: a line break, or a word with the spaces before it.
PARTS = re.compile(r"\n| *[^ \n]+| +")
#: Parts whose lattices are built and drawn from at once; bounds a task's memory.
MAX_PARTS = 150_000

#: Steps in which a draw between 0 and 1 is made.
_DRAWS = 1 << 30
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """A SentencePiece model's pieces, with the beginnings of all pieces by length for lookup in bulk.

    A piece of rank r has the weight ``(r + 3) ** -power``: vocabularies built by merging list frequent
    pieces first but hold no probabilities. Characters without a piece are spelled by their UTF-8 bytes.
    """

    def __init__(self, model: bytes, power: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        pieces: dict[bytes, int] = {}
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes_of.append(bytes([int(piece[3:-1], 16)]))
                self.byte_ids[self.bytes_of[i][0]] = i
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace("▁", " ").encode())
                pieces[self.bytes_of[i]] = i
        self.sizes = np.fromiter(map(len, self.bytes_of), np.int64)
        self.log_weight = -power * np.log(np.arange(len(self.bytes_of)) + 3.0)
        self.beginnings = []  # per length: sorted hashes of all beginnings, and the piece each one is, or -1
        for n in range(1, max(map(len, pieces)) + 1):
            found = {p[:n]: pieces.get(p[:n], -1) for p in pieces if len(p) >= n}
            rows = np.frombuffer(b"".join(found), np.uint8).reshape(-1, n)
            hashes = np.zeros(len(rows), np.uint64)
            for i in range(n):
                hashes = _extended(hashes, rows[:, i])
            order = np.argsort(hashes)
            self.beginnings.append((hashes[order], np.fromiter(found.values(), np.int32)[order]))

    def spell(self, ids: np.ndarray, offsets: np.ndarray, missing: pa.Array) -> pa.Array:
        """The texts whose pieces lie between neighbouring ``offsets``; null where ``missing``."""
        ids = ids[offsets[0] : offsets[-1]]
        spelled = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[offsets - offsets[0]].astype(np.int32)
        texts = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
        return pc.if_else(missing, pa.scalar(None, pa.string()), texts)

    def edges(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in ``text`` as (start, end, piece); ``room`` is the number of bytes left in each part."""
        starts, ends, ids = [], [], []
        alive, hashes = np.arange(len(text)), np.zeros(len(text), np.uint64)
        spelled = np.ones(len(text), bool)
        size = np.where(text < 0x80, 1, np.where(text < 0xC0, 0, np.where(text < 0xE0, 2, np.where(text < 0xF0, 3, 4))))
        for n, (known, piece) in enumerate(self.beginnings, 1):
            fits = room[alive] >= n
            alive, hashes = alive[fits], hashes[fits]
            hashes = _extended(hashes, text[alive + n - 1])
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[at] == hashes
            alive, hashes, at = alive[same], hashes[same], piece[at[same]]
            whole = at >= 0
            starts.append(alive[whole])
            ends.append(alive[whole] + n)
            ids.append(at[whole])
            spelled[starts[-1][size[starts[-1]] == n]] = False
            if not len(alive):
                break
        # Bytes of characters that have no piece; the bytes that follow the first share its fate.
        lead = np.maximum.accumulate(np.where(size > 0, np.arange(len(text)), 0))
        bare = np.flatnonzero(spelled[lead])
        return np.concatenate([*starts, bare]), np.concatenate([*ends, bare + 1]), np.concatenate([*ids, self.byte_ids[text[bare]]])

    def sample(self, parts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation of every part; the pieces in order and their number per part."""
        numbers = dict(zip(dict.fromkeys(parts), range(len(parts)), strict=False))
        which = np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts))
        coded = [p.encode() for p in numbers]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        text, last = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(sizes)
        offset = np.arange(len(text)) - np.repeat(last - sizes, sizes)
        start, end, piece = self.edges(text, np.repeat(sizes, sizes) - offset)

        # A state is a place after a byte. States are numbered by their distance from the part's start,
        # so that all parts are filtered forward together, one distance after the other.
        by_distance = np.argsort(offset, kind="stable")
        state_of = np.empty(len(text), np.int64)
        state_of[by_distance] = np.arange(len(text))
        order = np.argsort((state_of[end - 1] << 8) + end - start)
        start, end, piece = start[order], end[order], piece[order]
        target = state_of[end - 1]
        origin = np.where(offset[start] > 0, state_of[start - 1], -1)
        begins = np.flatnonzero(np.diff(target, prepend=-1))
        sizes = np.diff(begins, append=len(target))
        group = np.repeat(np.arange(len(begins)), sizes)
        states = target[begins]
        levels = np.searchsorted(states, np.cumsum(np.bincount(offset))) if len(text) else []
        reached = np.full(len(text) + 1, -np.inf)
        reached[-1] = 0.0  # every part begins here
        chance, own = np.empty(len(target)), self.log_weight[piece]
        a = 0
        for b in levels:
            if a < b:
                e = slice(begins[a], begins[b] if b < len(begins) else len(target))
                at, here = begins[a:b] - begins[a], group[e] - a
                weight = reached[origin[e]] + own[e]
                most = np.maximum(np.maximum.reduceat(weight, at), -1e300)
                weight = np.exp(weight - most[here])
                total = np.maximum(np.add.reduceat(weight, at), 1e-300)
                reached[states[a:b]] = most + np.log(total)
                chance[e] = weight / total[here]
                a = b

        # Chances become whole numbers, so that running sums over all states are exact.
        upto = np.cumsum(np.rint(chance * _DRAWS).astype(np.int64))
        upto += target * _DRAWS - np.repeat(np.append(0, upto)[begins], sizes)
        upto[begins + sizes - 1] = (states + 1) * _DRAWS
        return self._walk(state_of[last - 1][which], seeds, upto, piece, origin)

    @staticmethod
    def _walk(state, seeds, upto, piece, origin) -> tuple[np.ndarray, np.ndarray]:
        """From each part's end to its start, choose an edge by its chance at every state."""
        lengths, steps, alive = np.zeros(len(state), np.int64), [], np.argsort(state)
        state = state[alive]
        while len(alive):
            draws = (_mixed(seeds[alive] + np.uint64(len(steps))) >> np.uint64(34)).astype(np.int64)
            edge = np.searchsorted(upto, state * _DRAWS + draws, side="right")
            steps.append((alive, piece[edge]))
            lengths[alive] += 1
            state = origin[edge]
            going = state >= 0
            alive, state = alive[going], state[going]
        end = np.cumsum(lengths) - 1
        out = np.empty(int(lengths.sum()), np.int32)
        for i, (parts, ids) in enumerate(steps):
            out[end[parts] - i] = ids
        return out, lengths


def _extended(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hashes of strings that go on by one more byte."""
    hashes = (hashes + byte + np.uint64(1)) * _MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode_sampled(
    docs: DataFrame,
    model: bytes,
    key: str = "doc_id",
    text: str = "text",
    power: float = 1.0,
    seed: int = 0,
    keep: list[str] | None = None,
    decoded: str | None = None,
) -> DataFrame:
    """The columns ``keep`` (default: all) with ``pieces``, a sampled segmentation as piece numbers.

    The draws depend on the key, ``seed`` and the place in the text alone. A null text has null pieces,
    an empty one none. Rows with equal keys and texts get equal pieces. ``model`` is the content of a
    SentencePiece model file with byte pieces. ``decoded`` names a further column for the text that the
    pieces spell, decoded in the same pass. An existing column with the name of a new one is replaced.
    """
    added = ["pieces", *([decoded] if decoded else [])]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in map(str.lower, added)]
    source = docs.select(
        *(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("__text"), F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("__seed")
    )

    def run(batches):
        vocabulary = Vocabulary(model, power)
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            seeds = _mixed(batch.column(len(kept) + 1).to_numpy().view(np.uint64))
            first, parts, sizes, draws = 0, [], [0], []
            for i, t in enumerate(texts):
                own = PARTS.findall(t) if t else []
                parts += own
                sizes.append(len(own))
                draws.append(seeds[i] + (np.arange(len(own), dtype=np.uint64) << np.uint64(24)))
                if len(parts) < MAX_PARTS and i < len(texts) - 1:
                    continue
                draws = np.concatenate(draws)
                sampled = [vocabulary.sample(parts[j : j + MAX_PARTS], draws[j : j + MAX_PARTS]) for j in range(0, len(parts), MAX_PARTS)]
                ids = np.concatenate([np.empty(0, np.int32), *(x for x, _ in sampled)])
                lengths = np.concatenate([[0], *(x for _, x in sampled)]).astype(np.int64)
                offsets = np.cumsum(lengths)[np.cumsum(sizes)].astype(np.int32)
                missing = pa.array([t is None for t in texts[first : i + 1]], pa.bool_())
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)
                rows = batch.slice(first, i + 1 - first)
                texts_again = [vocabulary.spell(ids, offsets, missing)] if decoded else []
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], pieces, *texts_again], [*kept, *added])
                first, parts, sizes, draws = i + 1, [], [0], []

    fields = [StructField("pieces", ArrayType(IntegerType())), StructField(decoded or "", StringType())]
    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *fields[: len(added)]]))


def decode_pieces(encoded: DataFrame, model: bytes, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """All columns with the text that the pieces spell, exactly as it was before encoding; null for null."""
    kept = [c for c in encoded.columns if c.lower() != into.lower()]
    at = kept.index(pieces)

    def run(batches):
        vocabulary = Vocabulary(model)
        for batch in batches:
            ids = batch.column(at)
            texts = vocabulary.spell(ids.values.to_numpy(), ids.offsets.to_numpy(), ids.is_null()) if len(ids) else pa.array([], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*kept, into])

    source = encoded.select(*(F.col(f"`{c}`") for c in kept))
    return source.mapInArrow(run, StructType([*source.schema, StructField(into, StringType())]))


def read_model(path: str) -> bytes:
    """A model file's content; a few hundred kilobytes that travel to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()


def default_model() -> bytes:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_pieces_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives back its text."""
    model = default_model()
    encoded = encode_sampled(read_table(spark, root, "documents"), model, keep=["doc_id", "text"], decoded="decoded")
    return encoded.select(
        "doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces", F.expr("text <=> decoded").alias("lossless")
    )
