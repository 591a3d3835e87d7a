"""Data-quality checks, each a Spark job that returns its findings as a DataFrame.

Parquet tables enforce no keys or NOT NULL constraints, so loads run these checks before
publishing and refuse to publish when they find anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import trimmed_length


class QualityError(RuntimeError):
    """A check found rows that must stop a load."""


def row_counts(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named extract with its row count and whether it passed (count > 0).

    All counts come from one job: the extracts are tagged, unioned and counted together.
    """
    tagged = [df.select(F.lit(name).alias("extract_name")) for name, df in extracts.items()]
    counted = reduce(DataFrame.unionByName, tagged).groupBy("extract_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in extracts], "extract_name string")
    return names.join(counted, "extract_name", "left").select(
        "extract_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce("row_count", F.lit(0)) > 0).alias("passed"),
    )


def require_non_empty(counts: DataFrame) -> None:
    """Raise when any extract of a :func:`row_counts` report is empty."""
    failed = [r.extract_name for r in counts.filter(~F.col("passed")).select("extract_name").collect()]
    if failed:
        raise QualityError(f"empty extract(s): {', '.join(sorted(failed))}")


def primary_key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values with a NULL part or held by more than one row.

    ``key_value`` is the key as text, parts joined with '|', NULL shown as empty text.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return counted.filter((F.col("occurrences") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"), text.alias("key_value"), "occurrences"
    )


def orphans(child: DataFrame, child_name: str, child_id: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (any parent version counts)."""
    refs = parent.select(F.col(parent_key).alias("__ref")).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(refs, F.col(column) == F.col("__ref"), "left_anti")
        .select(
            F.lit(f"{child_name}.{column}").alias("relation"),
            F.col(child_id).cast("bigint").alias("child_id"),
            F.col(column).cast("bigint").alias("missing_value"),
        )
    )


def column_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per listed column: NULL count and count of values longer than its limit.

    Length is counted in characters after removing trailing spaces. One aggregation job
    computes every count; every listed column appears, also with zero counts.
    """
    aggs = []
    for c in limits:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
        aggs.append(F.count_if(trimmed_length(c) > limits[c]).alias(f"{c}__l"))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(limit).cast("int").alias("max_length"),
            F.col(f"{c}__n").cast("bigint").alias("null_count"),
            F.col(f"{c}__l").cast("bigint").alias("too_long"),
        )
        for c, limit in limits.items()
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def guard(df: DataFrame, bad: Column, message: str, carrier: str) -> DataFrame:
    """The same rows, but any job that evaluates a row where ``bad`` holds fails with ``message``.

    The check rides inside the plan that writes the rows (through the ``carrier`` column), so
    it costs no job of its own, and a failing write never commits.
    """
    dtype = df.schema[carrier].dataType
    return df.withColumn(carrier, F.when(bad, F.raise_error(F.lit(message)).cast(dtype)).otherwise(F.col(carrier)))


def guard_unique(df: DataFrame, keys: Sequence[str], message: str) -> DataFrame:
    """Fail the writing job when a key is NULL or held by more than one row."""
    counted = df.withColumn("__key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return guard(counted, (F.col("__key_rows") > 1) | any_null, message, keys[0]).drop("__key_rows")


def require_no_rows(findings: DataFrame, what: str) -> None:
    if not findings.isEmpty():
        raise QualityError(f"{what}: {findings.limit(5).collect()}")
