"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any store Spark can write to (local disk, HDFS, object stores). They list table
versions, write commit markers and remove tables that this application wrote itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Folders that this application wrote. Nothing else is ever deleted.
_written: set[str] = set()
# Intermediate tables of each open ``temporary_tables`` block.
_temporary: list[list[str]] = []
# Most bytes of rows that a Python worker gets at once. The executor and the worker each hold them several times.
BATCH_BYTES = 4 << 20


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file, replacing any earlier one."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def note_written(path: str) -> None:
    """Remembers a folder as written by this application, so that it may remove it again."""
    _written.add(path)


def remove_written(spark: SparkSession, path: str) -> bool:
    """Deletes a folder if this application wrote it; False, and nothing done, if not."""
    if path not in _written:
        return False
    fs, p = _path(spark, path)
    fs.delete(p, True)
    _written.discard(path)
    return True


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that the block stored, once it ends.

    What the block is for must have been written or collected by then: a DataFrame that still
    reads an intermediate table can't be used after the block.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            remove_written(spark, path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext). On a
    local master with neither set, a fresh folder under the system temporary
    directory is used, which is only suitable for single-machine runs and tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="papertrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hands rows to Python workers in batches of ``BATCH_BYTES`` at most, in the jobs that the block starts."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a DataFrame as a Parquet table under the checkpoint root and reads it back.

    Later steps start from the files, so a lost executor repeats none of the steps before,
    and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    note_written(path)
    if _temporary:
        _temporary[-1].append(path)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stores what ``make`` returns, and removes the tables that were stored on the way to it."""
    with temporary_tables(spark):
        result = stored(make(), purpose)
        path = _temporary[-1].pop()
    if _temporary:
        _temporary[-1].append(path)
    return result
