"""Helpers shared by the text operators: per-document columns, word hashes and window hashes.

Texts travel to Python tasks in Arrow batches as UTF-8 bytes. A word is a maximal run of characters
other than space and the control characters 0x09-0x0D, which is exactly what ``bytes.split()`` yields.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from ledgerlake.sources.storage import work_root

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, *folders: str) -> DataFrame:
    """The table written as Parquet to the shared work folder and read back, cut off from its plan.

    Each value of the columns ``folders`` gets a folder of its own.
    """
    path = f"{work_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(folders) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_columns(
    df: DataFrame,
    compute: Callable[[list[bytes | None]], Sequence],
    added: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append columns computed from each row's text, one Arrow batch at a time, without a shuffle.

    ``compute`` gets a batch's texts as UTF-8 bytes (None for null) and returns one list or array per
    column of the DDL schema ``added``. ``keep`` names the columns to carry over (default: all). A
    carried column whose name equals an added one, ignoring case, is replaced.
    """
    schema = StructType.fromDDL(added)
    new = {f.name.lower() for f in schema}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    types = [to_arrow_type(f.dataType) for f in schema]
    names = [*kept, *(f.name for f in schema)]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("binary").alias("__text"))

    def run(batches):
        for batch in batches:
            values = compute(batch.column(len(kept)).to_pylist())
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *schema.fields]))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive items; empty if there are fewer items."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= _MULTIPLIER
        out += hashes[i : i + n]
    out ^= out >> np.uint64(32)
    out *= _FINISH
    out ^= out >> np.uint64(29)
    return out


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` at one of the given starts."""
    edges = np.zeros(length + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, length), -1)
    return np.cumsum(edges[:length]) > 0
