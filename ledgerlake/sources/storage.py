"""Stored tables on a shared file system.

Parquet directories cannot be updated in place, and overwriting a directory while reading
from it destroys it. Tables that are replaced as a whole (stages, dimensions, rosters) are
therefore kept as numbered version folders: a new version is written beside the old one,
and readers take the newest version whose ``_SUCCESS`` marker exists. The marker is the
atomic switch: a reader sees the previous version until the write has fully committed.

Paths go through Hadoop's FileSystem API, so the same code runs on local disk, HDFS or an
object store. Work folders come from ``spark.checkpoint.dir``, the shared folder that the
cluster names for reliable checkpoints.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version-"
_VERSION_RE = re.compile(r"^version-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if its folder does not exist."""
    fs, p = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (progress markers); replaced if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    This is the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on the
    SparkContext). Where the session names none, a ``_checkpoints`` folder under the
    configured ``spark.sql.warehouse.dir`` is set as the checkpoint folder and used.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- versioned tables


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    out = []
    for name in list_names(spark, table):
        m = _VERSION_RE.match(name)
        if m:
            out.append((int(m.group(1)), f"{table.rstrip('/')}/{name}"))
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version, or None when the table has none."""
    for _, folder in reversed(_versions(spark, table)):
        if exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def read_current(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the newest committed version; an empty table of ``schema`` when there is none."""
    folder = current_version(spark, table)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"table {table} has no committed version")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def next_version(spark: SparkSession, table: str) -> str:
    """Folder name of the version that the next publication of ``table`` writes."""
    versions = _versions(spark, table)
    return f"{VERSION_PREFIX}{(versions[-1][0] if versions else 0) + 1:06d}"


def prepare(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` without its marker, so that readers do not see it yet."""
    folder = f"{table.rstrip('/')}/{next_version(df.sparkSession, table)}"
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    return folder


def make_current(spark: SparkSession, folder: str) -> None:
    """Make a prepared version the current one by adding its marker."""
    write_text(spark, f"{folder}/_SUCCESS", "")


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder.

    The new version becomes visible only when Spark commits the job (``_SUCCESS``);
    the previous version is kept, so readers never see a partial table.
    """
    spark = df.sparkSession
    folder = f"{table.rstrip('/')}/{next_version(spark, table)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def replace(df: DataFrame, table: str, schema: StructType | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the table's new version and return the stored rows read back."""
    folder = publish(df, table, partition_by)
    return df.sparkSession.read.schema(schema or df.schema).parquet(folder)


def append_rows(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a plain (unversioned) parquet table, or to one version of a versioned one."""
    df.write.mode("append").parquet(table, partitionBy=partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query, without storing its rows, for every session of the application."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")
