"""Append-only versioned storage on any Hadoop file system.

No stored table is ever overwritten or deleted.  A writer puts each attempt in a new
folder and then commits it by writing a small marker folder; a folder counts
only once Spark has written its ``_SUCCESS`` file.  Readers follow the newest
commit, so a crash at any point leaves at most an unreferenced folder behind,
and replacing a table means committing a new version of it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` was fully written by a Spark job."""
    return exists(spark, f"{path}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version() -> str:
    """A version name that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def promote_single_file(spark: SparkSession, folder: str, path: str) -> None:
    """Give the only data file of a folder just written the name ``path``, and drop the folder's rest."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    source = _fs(spark, folder)[1]
    part, = (s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-"))
    if not fs.rename(part, target):
        raise OSError(f"could not name {path}")
    fs.delete(source, True)


def commit(spark: SparkSession, root: str, key: str, version: str) -> None:
    """Record that ``version`` is the committed content for ``key`` under ``root``."""
    marker = f"{root}/_commits/{key}/version={version}"
    spark.createDataFrame([(version,)], "version string").write.mode("errorifexists").parquet(marker)


def committed_version(spark: SparkSession, root: str, key: str) -> str | None:
    """The newest complete commit for ``key``, or None."""
    base = f"{root}/_commits/{key}"
    names = [n for n in list_dirs(spark, base) if n.startswith("version=") and complete(spark, f"{base}/{n}")]
    return names[-1].split("=", 1)[1] if names else None


def committed_keys(spark: SparkSession, root: str) -> list[str]:
    return [k for k in list_dirs(spark, f"{root}/_commits") if committed_version(spark, root, k)]


# --- changes to stored tables --------------------------------------------------------
#
# A folder of changes holds what loads appended to tables or put in their place.  One
# change may touch several tables and takes effect as a whole.

def write_change(spark: SparkSession, root: str, appended: dict[str, DataFrame] | None = None,
                 replaced: dict[str, DataFrame] | None = None) -> str:
    """Store the new rows (or new contents) of some tables as one change; returns its folder."""
    version = new_version()
    folder = f"{root}/version={version}"
    for kind, tables in (("append", appended or {}), ("replace", replaced or {})):
        for name, rows in tables.items():
            write_new(rows, f"{folder}/{name}.{kind}")
    commit(spark, root, "changes", version)
    return folder


def with_changes(spark: SparkSession, root: str, name: str, stored: DataFrame) -> DataFrame:
    """``stored`` as all committed changes under ``root`` leave it."""
    base, added = stored, []
    marks = f"{root}/_commits/changes"
    for mark in list_dirs(spark, marks):
        folder = f"{root}/{mark}"
        if not complete(spark, f"{marks}/{mark}"):
            continue
        if exists(spark, f"{folder}/{name}.replace"):
            base, added = spark.read.schema(stored.schema).parquet(f"{folder}/{name}.replace"), []
        if exists(spark, f"{folder}/{name}.append"):
            added.append(f"{folder}/{name}.append")
    return base.unionByName(spark.read.schema(stored.schema).parquet(*added)) if added else base
