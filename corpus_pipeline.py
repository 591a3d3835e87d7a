"""Prepares a training corpus from raw documents: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the stage before it kept and returns them with the same columns;
the last one adds their pieces. ``run`` writes each stage's result as Parquet to the shared work folder
and reads it back, so a lost executor never repeats an earlier stage, and a run that was stopped can
continue after its last complete stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import find_passages
from ledgerlake.llm.piece_sampling import default_model, encode_sampled
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.substring_dedup import remove_repeated_passages
from ledgerlake.llm.texts import read_table
from ledgerlake.sources.storage import exists, work_root


def _with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns, and return the columns of ``docs``.

    All but key and text travel in one struct, so that a column of ``docs`` with the name of an added one
    keeps its own values.
    """
    plain = ("doc_id", "text")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in plain]
    packed = docs.select(*plain, F.struct(F.lit(0).alias("__none"), *others).alias("__document"))
    back = [F.col(c) if c in plain else F.col("__document").getField(c).alias(c) for c in docs.columns]
    return operator(packed).select(*back)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_table(spark, root, "labels")
    return _with_own_columns(docs, lambda d: judge_quality(d, labels).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the 35-word sequences that occur more than once; the rest keeps its line breaks."""

    def cut(packed: DataFrame) -> DataFrame:
        text = F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("text"))
        return remove_repeated_passages(packed, layout=True).withColumn("text", text)

    shorter = _with_own_columns(docs, cut)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = read_table(spark, root, "benchmark")
    return _with_own_columns(docs, lambda d: find_passages(d, benchmark).where(F.size("matches") == 0))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with sampled pieces; the text returned is the one decoded from them."""
    return encode_sampled(docs, default_model(), decoded="text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus.

    ``folder`` holds the stages' results (default: a new one in the shared work folder). Given the folder
    of an earlier run over the same documents, stages that it completed are not repeated.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        if not exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def report_by_source(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Documents and words of every source after each stage, and the share of each that the stage removed.

    Stage 0 is the input. A source that a stage removes entirely keeps a row of zeros. Documents without a
    source are reported under NULL. The corpus is prepared first, or continued in ``folder``.
    """
    folder = folder or f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    run(spark, sf_dir, folder)
    tables = {"input": read_table(spark, sf_dir, "documents")}
    tables |= {name: spark.read.parquet(f"{folder}/{number}-{name}") for number, (name, _) in enumerate(STAGES)}
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = [t.select(F.lit(number).alias("number"), "source", words.cast("long").alias("words")) for number, t in enumerate(tables.values())]
    counts = reduce(DataFrame.union, rows).groupBy("source", "number").agg(F.count("*").alias("documents"), F.sum("words").alias("words"))
    stages = F.array(*(F.struct(F.lit(number).alias("number"), F.lit(name).alias("stage")) for number, name in enumerate(tables)))
    every = counts.where("number = 0").select("source", F.inline(stages)).alias("every")
    met = F.col("every.source").eqNullSafe(F.col("counts.source")) & (F.col("every.number") == F.col("counts.number"))
    found = every.join(counts.alias("counts"), met, "left").select(
        "every.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "words"))
    )
    before = Window.partitionBy("source").orderBy("number")  # one row per stage
    removed = [
        (1 - F.try_divide(F.col(c), F.lag(c).over(before))).alias(f"removed_{c}") for c in ("documents", "words")
    ]
    return found.select("source", F.col("number").alias("stage_number"), "stage", "documents", "words", *removed)
