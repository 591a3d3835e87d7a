"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of ones and minus ones. Three letters in a row are bound into one
vector: the first is shifted by two places, the second by one, and the three are multiplied. The vectors
of all such runs in a text are added up (bundled). A language's prototype is the sum of the unit vectors
of its texts, and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, with_text_columns

DIMENSIONS = 512
#: Letters are told apart by their code point modulo this prime.
SYMBOLS = 1021
#: Prototypes are summed in whole numbers, so that their sum does not depend on the order.
_STEPS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, its symbol from 1 on if it is a letter, else 0."""
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points % SYMBOLS + 1, 0).astype(np.int64)


@cache
def _vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's random vector, shifted by two, one and no places; symbol 0 is the gap between words."""
    plain = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS + 1, DIMENSIONS))
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def text_vector(text: bytes | None) -> np.ndarray | None:
    """The bundled vector of a text, scaled to length 1; None if it has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), "<u4")
    symbols = _letters()[points]
    symbols = symbols[(symbols > 0) | (np.append(1, symbols[:-1]) > 0)]
    if not symbols.any():
        return None
    symbols = np.concatenate([[0], symbols, [0]])
    runs, counts = np.unique((symbols[:-2] << 20) | (symbols[1:-1] << 10) | symbols[2:], return_counts=True)
    first, second, third = _vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(runs), 4096):
        r = runs[i : i + 4096]
        bound = first[r >> 20] * second[(r >> 10) & 1023] * third[r & 1023]
        total += counts[i : i + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and their prototypes as unit vectors, from every row with a language.

    Tasks add up the vectors of each batch, so one row per batch and language is shuffled. The result
    has one row per language.
    """
    source = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").cast("binary").alias("text")).where("lang is not null")

    def add_up(batches):
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                vector = text_vector(content)
                if vector is not None:
                    sums[name] = sums.get(name, 0) + np.rint(vector * _STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], ["lang", "sums"]
            )

    partial = source.mapInArrow(add_up, "lang string, sums array<long>")
    dimensions = partial.select("lang", F.posexplode("sums").alias("at", "sum")).groupBy("lang", "at").agg(F.sum("sum").alias("sum"))
    rows = dimensions.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "sum"))).alias("sums")).orderBy("lang").collect()
    prototypes = np.array([[s["sum"] for s in r["sums"]] for r in rows], float).reshape(-1, DIMENSIONS)
    return [r["lang"] for r in rows], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``lang_pred`` and ``score``, the cosine (0 if negative).

    A text that is null or has no letter, and any text if there are no prototypes, gives ``und`` and 0.
    Of equally close languages the first in alphabetical order is taken.
    """

    def predict(texts):
        names, scores = [], []
        for content in texts:
            vector = text_vector(content) if languages else None
            if vector is None:
                names.append("und")
                scores.append(0.0)
            else:
                cosines = np.round(prototypes @ vector.astype(float), 6)
                names.append(languages[int(cosines.argmax())])
                scores.append(float(min(max(cosines.max(), 0.0), 1.0)))
        return [names, scores]

    return with_text_columns(docs, predict, "lang_pred string, score double", text, keep)


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    languages, prototypes = language_prototypes(docs.where(~F.col("held_out")))
    return identify_languages(docs, languages, prototypes, keep=["doc_id", "held_out"])
