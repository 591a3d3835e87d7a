"""Slowly changing dimension merges.

Both merges are one full outer join of the dimension's current rows with the stage on the
business key, which turns each joined row into its one or two versions; new rows get surrogate
keys from :func:`assign_surrogate_keys`. Each returns the whole new dimension and the *preload*:
the rows that are new or changed, which a load publishes by surrogate key.

Business keys and tracked values are compared ignoring case and trailing spaces, and
NULL-safely (a change to or from NULL is a change).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import text_key
from ledgerlake.operators.keys import assign_surrogate_keys, max_key
from ledgerlake.sources.storage import work_root


class MergeError(ValueError):
    """A stage or load date that a merge must refuse."""


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & text_key(a).eqNullSafe(text_key(b))
    return out


# ------------------------------------------------------------------ Type 2


def scd2_merge(
    dim: DataFrame,
    stage: DataFrame,
    *,
    key_col: str,
    name_col: str,
    tracked: Sequence[str],
    as_of: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Apply a full snapshot ``stage`` to a versioned dimension on load date ``as_of``.

    * A staged key with no current version, or whose tracked values differ from it, gets a
      version starting ``as_of``; the differing current version ends the day before.
    * A current version whose key is not staged ends the day before ``as_of``.
    * A version opened on ``as_of`` itself is corrected in place (it keeps its key), and stays
      open if its key vanishes that same day, so no version ends before it starts.
    * Closed versions never change. Names are stored without trailing spaces.

    Raises :class:`MergeError` when the stage holds a key twice or ``as_of`` is older than the
    newest start date.
    """
    out_cols = [key_col, name_col, *tracked, "start_date", "end_date"]
    s = stage.select(F.rtrim(F.col(name_col)).alias(name_col), *tracked).withColumn("__bk", F.lower(name_col))
    bad = s.groupBy("__bk").count().filter((F.col("count") > 1) | F.col("__bk").isNull())
    if not bad.isEmpty():
        raise MergeError(f"stage holds a NULL {name_col} or one more than once")
    stats = dim.agg(F.max("start_date").alias("newest"), F.max(key_col).alias("top")).first()
    if stats["newest"] is not None and stats["newest"] > as_of:
        raise MergeError(f"load date {as_of} is older than the newest start date {stats['newest']}")

    day = F.lit(as_of)
    c = dim.filter(F.col("end_date").isNull()).select(text_key(name_col).alias("__bk"), *[F.col(x).alias(f"c_{x}") for x in out_cols])
    st = s.select("__bk", *[F.col(x).alias(f"s_{x}") for x in [name_col, *tracked]])
    key, start, none = F.col(f"c_{key_col}"), F.col("c_start_date"), F.lit(None)
    in_c, in_s = key.isNotNull(), F.col(f"s_{name_col}").isNotNull()
    same = _same([F.col(f"c_{t}") for t in tracked], [F.col(f"s_{t}") for t in tracked])

    def version(side: str, key: Column, start: Column, end: Column, changed: bool = True) -> Column:
        values = [F.col(f"{side}_{x}").alias(x) for x in [name_col, *tracked]]
        return F.struct(
            key.cast("bigint").alias(key_col), *values, start.cast("date").alias("start_date"), end.cast("date").alias("end_date"),
            F.lit(changed).alias("__changed"),
        )

    kept, corrected = version("c", key, start, none, changed=False), version("s", key, start, none)
    ended, opened = version("c", key, start, F.date_sub(day, 1)), version("s", none, day, none)
    versions = (
        F.when(in_c & in_s & same, F.array(kept))
        .when(in_c & in_s & (start == day), F.array(corrected))
        .when(in_c & in_s, F.array(ended, opened))
        .when(in_c & (start == day), F.array(kept))
        .when(in_c, F.array(ended))
        .otherwise(F.array(opened))
    )
    joined = c.join(st, "__bk", "full").select("__bk", F.inline(versions))
    merged = _with_new_keys(joined, ["__bk"], key_col, start_after=int(stats["top"] or 0))
    closed = dim.filter(F.col("end_date").isNotNull()).select(*out_cols)
    return closed.unionByName(merged.select(*out_cols)), merged.filter("__changed").select(*out_cols)


def _with_new_keys(rows: DataFrame, business_key: Sequence[str], key_col: str, start_after: int) -> DataFrame:
    """Number the rows that have no surrogate key yet.

    Numbering reads its rows twice and a load reads the result again, so the joined rows are
    checkpointed first: the merge's join runs once.
    """
    work_root(rows.sparkSession)
    rows = rows.checkpoint()
    fresh = rows.filter(F.col(key_col).isNull()).drop(key_col)
    return rows.filter(F.col(key_col).isNotNull()).unionByName(
        assign_surrogate_keys(fresh, business_key, key_col, start_after=start_after)
    )


# ------------------------------------------------------------------ Type 1


def scd1_merge(
    dim: DataFrame,
    stage: DataFrame,
    *,
    key_col: str,
    business_key: Sequence[str],
    overwrite: Sequence[str],
    conflict: str = "largest",
) -> tuple[DataFrame, DataFrame]:
    """Overwrite-in-place dimension: new business keys get new surrogate keys, known ones keep
    theirs and take the stage's ``overwrite`` values; keys missing from the stage stay as they are.

    The business key is NULL-safe and compared ignoring case and trailing spaces; rows whose
    first business-key column is NULL are skipped. Names are shown as the smallest spelling.
    When stage rows of one key disagree, ``conflict="largest"`` takes the largest value and
    ``conflict="error"`` raises :class:`MergeError`.
    """
    out_cols = [key_col, *business_key, *overwrite]
    bk = [f"__bk{i}" for i in range(len(business_key))]
    s = stage.filter(F.col(business_key[0]).isNotNull()).select(
        *business_key, *overwrite, *[text_key(c).alias(b) for c, b in zip(business_key, bk)]
    )
    if conflict == "error":
        clash = s.groupBy(*bk).agg(F.count_distinct(F.struct(*overwrite)).alias("n")).filter(F.col("n") > 1)
        if not clash.isEmpty():
            raise MergeError(f"stage rows of one {business_key[0]} disagree")
    collapsed = s.groupBy(*bk).agg(
        *[F.min(c).alias(f"s_{c}") for c in business_key], *[F.max(c).alias(f"s_{c}") for c in overwrite]
    )
    top = max_key(dim, key_col)
    d = dim.select(*out_cols, *[text_key(c).alias(b) for c, b in zip(business_key, bk)])
    c = d.select(*bk, *[F.col(x).alias(f"c_{x}") for x in out_cols])
    cond = F.lit(True)
    for b in bk:
        cond = cond & c[b].eqNullSafe(collapsed[b])
    j = c.join(collapsed, cond, "full").select(
        *[F.coalesce(c[b], collapsed[b]).alias(b) for b in bk], *[F.col(f"c_{x}") for x in out_cols],
        *[F.col(f"s_{x}") for x in [*business_key, *overwrite]],
    )
    in_s = F.col(f"s_{business_key[0]}").isNotNull()
    rows = j.select(
        *bk,
        F.col(f"c_{key_col}").cast("bigint").alias(key_col),
        *[F.least(F.col(f"c_{x}"), F.col(f"s_{x}")).alias(x) for x in business_key],
        *[F.when(in_s, F.col(f"s_{x}")).otherwise(F.col(f"c_{x}")).alias(x) for x in overwrite],
        in_s.alias("__changed"),
    )
    merged = _with_new_keys(rows, bk, key_col, start_after=top)
    return merged.select(*out_cols), merged.filter("__changed").select(*out_cols)
