"""Surrogate keys that do not depend on how the data is split or ordered.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id`` depends on the partition layout. Instead rows are placed in
groups of (batch columns, hash bucket of the business key), where the bucket is a fixed
function of the key (xxhash64 modulo a constant). Each group's row count gives it an offset
(a running sum over the small table of group counts, broadcast: its size is bounded by
batches x buckets, not by the data), and a row's key is

    start_after + offset(group) + row_number() within the group ordered by the business key.

So the n new rows get exactly ``start_after + 1 .. start_after + n``, numbered by (batch,
bucket, business key). Every step is a deterministic function of the rows, so keys are the
same whatever the partitioning, task order or retries; no sampling or checkpoint is needed,
and the per-group window spreads the work over ``buckets`` tasks per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per batch; a constant, so keys never depend on cluster settings.
KEY_BUCKETS = 256


def key_bucket(cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(KEY_BUCKETS))


def assign_surrogate_keys(
    df: DataFrame,
    order: Sequence[str],
    key_col: str,
    start_after: int | Column = 0,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Add ``key_col`` numbering the rows from ``start_after + 1``.

    ``order`` identifies rows uniquely within a batch (it is the business key); rows of an
    earlier ``batch`` value (for example an earlier start date) get smaller keys.
    """
    group = [*batch, "__bucket"]
    placed = df.withColumn("__bucket", key_bucket(order))
    counts = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(*[F.col(c).asc_nulls_first() for c in group]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"__o{c}") for c in group], F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    cond = _and([F.col(c).eqNullSafe(F.col(f"__o{c}")) for c in group])
    joined = placed.join(F.broadcast(offsets), cond, "inner")
    return joined.select(
        *df.columns, (base + F.col("__offset") + F.row_number().over(within)).cast("bigint").alias(key_col)
    )


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest surrogate key in a dimension (0 when it is empty)."""
    row = df.agg(F.max(key_col)).first()
    return int(row[0]) if row and row[0] is not None else 0
