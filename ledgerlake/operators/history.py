"""Type 2 history for a whole schedule of loads in one set-based job.

Applying dated snapshots one at a time costs one full merge per load. When every snapshot
is "the source versions valid at moment s_i", the outcome of the whole sequence can be
computed at once:

* a source version valid on ``[valid_from, valid_to)`` is staged by exactly the loads whose
  snapshot moment falls inside it - a contiguous range of load indices ``[first, last)``;
* per business key, consecutive ranges with equal tracked values (ignoring case and trailing
  spaces, NULL-safe) form one dimension version; a gap or a change starts a new one
  (gaps-and-islands with a window over the key's few source versions);
* a version starting at load i starts on load date ``d_i`` and, unless it reaches the last
  load, ends the day before the load date that first misses it;
* surrogate keys numbered by start load, then as :func:`assign_surrogate_keys` orders a
  batch, are exactly the keys the sequential loads hand out, since each load numbers its new
  versions that way after the largest existing key.

The load index of a moment is found with an equi-join to a calendar of the schedule's span
(one row per day), so what is broadcast is bounded by the schedule, not by the data.
An optional ``state`` dimension continues an earlier run: its current versions take part as
if staged just before the first load, so loads can be applied in resumable chunks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import text_key
from ledgerlake.operators.keys import assign_surrogate_keys
from ledgerlake.operators.quality import guard
from ledgerlake.operators.scd import MergeError


class Schedule:
    """An ordered list of loads, each a snapshot moment and a load date (at most one per day)."""

    def __init__(self, spark: SparkSession, loads: Sequence[tuple[dt.datetime, dt.date]]):
        loads = sorted(loads)
        days = [s.date() for s, _ in loads]
        if len(set(days)) != len(days):
            raise ValueError("a schedule holds at most one snapshot per day")
        if any(b[1] <= a[1] for a, b in zip(loads, loads[1:])):
            raise ValueError("load dates must increase with the snapshots")
        self.spark = spark
        self.loads = loads
        self.n = len(loads)
        self._calendar: DataFrame | None = None

    @property
    def first_day(self) -> dt.date:
        return self.loads[0][0].date()

    @property
    def last_day(self) -> dt.date:
        return self.loads[-1][0].date()

    def calendar(self) -> DataFrame:
        """Per day of the span: snapshots on earlier days, and the snapshot on that day if any."""
        if self._calendar is None:
            self._calendar = self._build_calendar()
        return self._calendar

    def _build_calendar(self) -> DataFrame:
        snaps = {s.date(): s for s, _ in self.loads}
        rows, before, d = [], 0, self.first_day
        while d <= self.last_day:
            rows.append((d, before, snaps.get(d)))
            before += d in snaps
            d += dt.timedelta(days=1)
        return self.spark.createDataFrame(rows, "__day date, __before int, __snap timestamp_ntz")

    def load_dates(self) -> DataFrame:
        rows = [(i, d) for i, (_, d) in enumerate(self.loads)]
        return self.spark.createDataFrame(rows, "__idx int, __load_date date")

    def count_before(self, df: DataFrame, ts_col: str, out: str) -> DataFrame:
        """Add ``out`` = number of snapshot moments strictly before ``ts_col`` (NULL counts as after all)."""
        day = F.to_date(F.col(ts_col))
        cal = F.broadcast(self.calendar())
        joined = df.join(cal, day == cal["__day"], "left")
        inside = F.col("__before") + F.when(F.col("__snap") < F.col(ts_col), 1).otherwise(0)
        value = (
            F.when(F.col(ts_col).isNull(), F.lit(self.n))
            .when(day < F.lit(self.first_day), F.lit(0))
            .when(day > F.lit(self.last_day), F.lit(self.n))
            .otherwise(inside)
        )
        return joined.withColumn(out, value.cast("int")).drop("__day", "__before", "__snap")


def scd2_history(
    rows: DataFrame,
    schedule: Schedule,
    *,
    key_col: str,
    name_col: str,
    tracked: Sequence[str],
    state: DataFrame | None = None,
) -> DataFrame:
    """The Type 2 dimension after applying every load of ``schedule`` in order.

    ``rows`` are source versions: ``name_col``, the ``tracked`` values and ``valid_from`` /
    ``valid_to``. Names are stored without trailing spaces; a version keeps the values it was
    opened with. The job fails if one load would stage a business key twice.
    """
    cols = [key_col, name_col, *tracked, "start_date", "end_date"]
    src = rows.select(F.rtrim(F.col(name_col)).alias(name_col), *tracked, "valid_from", "valid_to")
    src = schedule.count_before(src, "valid_from", "__first")
    src = schedule.count_before(src, "valid_to", "__last")
    src = src.filter(F.col("__last") > F.col("__first")).select(
        name_col, *tracked, "__first", "__last",
        F.lit(None).cast("bigint").alias("__key"), F.lit(None).cast("date").alias("__start"),
    )
    top = 0
    closed = None
    if state is not None:
        stats = state.agg(F.max("start_date").alias("newest"), F.max(key_col).alias("top")).first()
        if stats["newest"] is not None and stats["newest"] > schedule.loads[0][1]:
            raise MergeError("first load date is older than the newest start date")
        top = int(stats["top"] or 0)
        closed = state.filter(F.col("end_date").isNotNull()).select(*cols)
        carried = state.filter(F.col("end_date").isNull()).select(
            name_col, *tracked, F.lit(-1).alias("__first"), F.lit(0).alias("__last"),
            F.col(key_col).cast("bigint").alias("__key"), F.col("start_date").alias("__start"),
        )
        src = carried.unionByName(src)

    src = src.withColumn("__bk", F.lower(F.col(name_col)))
    w = Window.partitionBy("__bk").orderBy("__first")
    prev_vals = [F.lag(text_key(t)).over(w) for t in tracked]
    same_vals = F.lit(True)
    for t, p in zip(tracked, prev_vals):
        same_vals = same_vals & text_key(t).eqNullSafe(p)
    prev_last = F.lag("__last").over(w)
    marked = src.withColumn("__prev_last", prev_last).withColumn(
        "__new_run", F.when(F.col("__prev_last").isNull(), 1)
        .when((F.col("__prev_last") == F.col("__first")) & same_vals, 0).otherwise(1)
    )
    marked = guard(marked, F.col("__prev_last") > F.col("__first"), f"a load would stage a {name_col} twice", "__first")
    runs = marked.withColumn(
        "__run", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first_vals = F.min_by(F.struct(name_col, *tracked, "__key", "__start"), F.col("__first"))
    versions = runs.groupBy("__bk", "__run").agg(
        F.min("__first").alias("__first"), F.max("__last").alias("__last"), first_vals.alias("__v")
    ).select("__bk", "__first", "__last", "__v.*")

    dates = F.broadcast(schedule.load_dates())
    starts = dates.select(F.col("__idx").alias("__first"), F.col("__load_date").alias("__start_load"))
    ends = dates.select(F.col("__idx").alias("__last"), F.date_sub("__load_date", 1).alias("__end"))
    dated = versions.join(starts, "__first", "left").join(ends, "__last", "left").select(
        "__bk", name_col, *tracked, "__key",
        F.coalesce("__start", "__start_load").alias("start_date"),
        "__end",
    ).withColumnRenamed("__end", "end_date")

    carried_on = dated.filter(F.col("__key").isNotNull()).select(F.col("__key").alias(key_col), name_col, *tracked, "start_date", "end_date")
    fresh = dated.filter(F.col("__key").isNull()).drop("__key")
    keyed = assign_surrogate_keys(fresh, ["__bk"], key_col, start_after=top, batch=["start_date"]).select(*cols)
    out = carried_on.unionByName(keyed)
    if closed is not None:
        out = closed.unionByName(out)
    return out.select(*cols)


def scd1_history(
    rows: DataFrame,
    schedule: Schedule,
    *,
    key_col: str,
    business_key: Sequence[str],
    overwrite: Sequence[str],
    state: DataFrame | None = None,
) -> DataFrame:
    """The Type 1 dimension after applying every load of ``schedule`` in order.

    A business key (NULL-safe, ignoring case and trailing spaces; rows whose first key column is
    NULL are skipped) is added at the first load that stages it, numbered by (load, key) after
    the largest existing key, as the sequential loads number it. Names show the smallest
    spelling ever staged; ``overwrite`` columns hold the largest value staged at the last load
    that staged the key. Keys never staged keep their stored row.
    """
    bk = [f"__bk{i}" for i in range(len(business_key))]
    src = rows.filter(F.col(business_key[0]).isNotNull()).select(*business_key, *overwrite, "valid_from", "valid_to")
    src = schedule.count_before(src, "valid_from", "__first")
    src = schedule.count_before(src, "valid_to", "__last")
    src = src.filter(F.col("__last") > F.col("__first")).select(
        "*", *[text_key(c).alias(b) for c, b in zip(business_key, bk)]
    )
    w = Window.partitionBy(*bk)
    src = src.withColumn("__final", F.max("__last").over(w))
    staged = src.groupBy(*bk).agg(
        F.min("__first").alias("__first"),
        *[F.min(c).alias(c) for c in business_key],
        *[F.max(F.when(F.col("__last") == F.col("__final"), F.col(c))).alias(c) for c in overwrite],
    )
    if state is None:
        return assign_surrogate_keys(staged, bk, key_col, batch=["__first"]).select(key_col, *business_key, *overwrite)

    top = int(state.agg(F.max(key_col)).first()[0] or 0)
    st = state.select(key_col, *[F.col(c).alias(f"__old_{c}") for c in [*business_key, *overwrite]],
                      *[text_key(c).alias(f"__o{b}") for c, b in zip(business_key, bk)])
    cond = F.lit(True)
    for b in bk:
        cond = cond & st[f"__o{b}"].eqNullSafe(staged[b])
    j = st.join(staged, cond, "full")
    known = j.filter(F.col(key_col).isNotNull()).select(
        key_col,
        *[F.least(F.col(f"__old_{c}"), F.col(c)).alias(c) for c in business_key],
        *[F.when(F.col("__first").isNotNull(), F.col(c)).otherwise(F.col(f"__old_{c}")).alias(c) for c in overwrite],
    )
    fresh = j.filter(F.col(key_col).isNull()).select("__first", *bk, *business_key, *overwrite)
    keyed = assign_surrogate_keys(fresh, bk, key_col, start_after=top, batch=["__first"]).select(
        key_col, *business_key, *overwrite
    )
    return known.unionByName(keyed)
