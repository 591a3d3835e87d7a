"""Document lengths in flat token files that hold nothing but token numbers.

Documents follow one another, each ended by a separator token, and no index says where. The files are
cut into blocks of a fixed size. Each block is searched on its own with one vectorised comparison; a
prefix scan over one small row per block then gives every block its place in the file, the number of
documents before it, and where the document that reaches into it began.
"""

from __future__ import annotations

from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.sources.storage import work_root

#: Bytes of token files that one task reads, block by block.
TASK_BYTES = 16 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the file's name in it."""
    scheme, colon, rest = path.partition(":")
    if scheme == "file" or not colon:
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _opens(path: str) -> bool:
    try:
        store, name = open_store(path)
        return store.get_file_info(name).is_file
    except (OSError, ValueError, NotImplementedError):
        return False


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """Blocks ``(file, block, tokens)`` of raw token files of any size.

    Spark lists the files, and the blocks of each are dealt out to tasks that read only their own bytes.
    Where only Spark can open the store, files are loaded whole, which Spark allows up to 2 GB each.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    known = files.agg(F.first("path").alias("path"), F.sum("length").alias("bytes")).first()
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))).alias("block")
    if known.path and not _opens(known.path):
        blocks = files.select(F.col("path").alias("file"), "content", number)
        return blocks.select("file", "block", F.expr(f"substring(content, int(block * {block_bytes} + 1), {block_bytes})").alias("tokens"))

    def read(batches):
        for batch in batches:
            for file, block, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = open_store(file)
                start = block * block_bytes
                with store.open_input_file(name) as source:
                    tokens = source.read_at(min(block_bytes, length - start), start)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    blocks = files.select(F.col("path").alias("file"), number, "length").repartition(ceil((known.bytes or 1) / TASK_BYTES))
    return blocks.mapInArrow(read, "file string, block long, tokens binary")


def token_counts(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: ``file``, ``document`` (from 0), ``first_token``, ``n_tokens``, ``ended``.

    ``blocks`` has ``file``, ``block`` (in order, gaps allowed) and ``tokens``, whole numbers of the numpy
    type ``token_type`` as bytes; other columns are ignored, and null or empty blocks hold no tokens. Bytes
    at a block's end that make no whole number, as in a file cut off while it was written, are left out. The
    separator is not counted. Two separators in a row enclose a document of no tokens. Tokens after a
    file's last separator form a last document with ``ended`` false. Blocks must not repeat in a file.
    """
    work_root(blocks.sparkSession)

    def search(batches):
        for batch in batches:
            ends, sizes = [], []
            for content in batch.column(2).to_pylist():
                content = content or b""
                tokens = np.frombuffer(content, token_type, len(content) // np.dtype(token_type).itemsize)
                ends.append(np.flatnonzero(tokens == separator))
                sizes.append(len(tokens))
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["file", "block", "size", "ends"])

    source = blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), "tokens")
    found = source.mapInArrow(search, "file string, block long, size long, ends array<long>").checkpoint()

    in_order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        found.select("file", "block", "size", F.size("ends").alias("documents"), F.try_element_at("ends", F.lit(-1)).alias("last"))
        .withColumn("start", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .withColumn("before", F.coalesce(F.sum("documents").over(in_order), F.lit(0)))
        .withColumn("begun", F.coalesce(F.max(F.col("start") + F.col("last")).over(in_order) + 1, F.lit(0)))
    )
    scan = scanned.select(F.col("file").alias("scan_file"), F.col("block").alias("scan_block"), "start", "before", "begun")
    previous = F.concat(F.array(F.lit(-1).cast("long")), F.slice("ends", 1, F.size("ends") - 1))
    documents = (
        found.where(F.size("ends") > 0)
        .join(scan, F.expr("file <=> scan_file and block = scan_block"))
        .select("file", "start", "before", "begun", F.posexplode(F.arrays_zip("ends", previous.alias("previous"))).alias("at", "pair"))
        .select("*", "pair.*")
        .withColumn("first_token", F.when(F.col("at") == 0, F.col("begun")).otherwise(F.col("start") + F.col("previous") + 1))
    )
    ended = documents.select(
        "file",
        (F.col("before") + F.col("at")).alias("document"),
        "first_token",
        (F.col("start") + F.col("ends") - F.col("first_token")).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    files = scanned.groupBy("file").agg(
        F.sum("documents").alias("document"),
        F.coalesce(F.max(F.col("start") + F.col("last")) + 1, F.lit(0)).alias("first_token"),
        F.sum("size").alias("size"),
    )
    rest = files.where("size > first_token").select(
        "file", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens"), F.lit(False)
    )
    return ended.union(rest)
