"""Warehouse tables stored as Parquet folders under one root.

Four layouts, chosen so that a failed or repeated write never leaves a table half
replaced, without a table format:

- **Snapshot tables** (``paper``, ``paper_repo`` and the reports) are written whole.
  Each write goes to a new ``vNNNNNN`` folder; readers take the highest version whose
  job committed (Spark writes ``_SUCCESS`` last). A failed load leaves the previous
  version current. :func:`remove_old_loads` deletes outdated versions.
- **Run-partitioned tables** (``paper_repo_deps``) get one ``run=<id>`` partition per
  refresh, written with dynamic partition overwrite: the partition appears only when
  the job commits, and repeating a run replaces its own partition.
- **Shard-partitioned tables** (``paper_repo_activity``) are partitioned by
  ``event_date`` and a refresh replaces exactly the shards it loaded.
- **Appended tables** (``report_history``) grow by named batches. A batch is a folder of
  its own, which readers see once its job has committed: all of its rows or none. A batch that
  is already there is not written again.

One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from papertrail import schemas
from papertrail.sources import fs

RUN_COLUMN = "run"
SHARD_COLUMN = "event_date"

# How each warehouse table is laid out; tables not listed are snapshots.
PARTITIONED = {"paper_repo_deps": RUN_COLUMN, "paper_repo_activity": SHARD_COLUMN}

BATCH_PREFIX = "batch="
LOADED_PREFIX = "_LOADED-"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _versions(spark: SparkSession, base: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, base) if d.startswith("v") and d[1:].isdigit()]


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of a snapshot table, or None."""
    base = table_path(root, name)
    for v in sorted(_versions(spark, base), reverse=True):
        if fs.exists(spark, f"{base}/{v}/_SUCCESS"):
            return f"{base}/{v}"
    return None


def committed_batches(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Folder of each committed batch of an appended table, by batch name."""
    base = table_path(root, name)
    found = {}
    for folder in fs.list_dirs(spark, base):
        if folder.startswith(BATCH_PREFIX) and fs.exists(spark, f"{base}/{folder}/_SUCCESS"):
            found.setdefault(folder[len(BATCH_PREFIX):].rpartition(".")[0], f"{base}/{folder}")
    return found


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True once a table has a committed version or batch, or (if partitioned) its folder."""
    if name in PARTITIONED:
        return fs.exists(spark, f"{table_path(root, name)}/_SUCCESS")
    return current_version(spark, root, name) is not None or bool(committed_batches(spark, root, name))


def stored_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of all tables that can be read: warehouse tables, reports and derived tables."""
    return [name for name in fs.list_dirs(spark, root.rstrip("/")) if table_exists(spark, root, name)]


def _schema_of(name: str, schema: T.StructType | None) -> T.StructType | None:
    return schema if schema is not None else schemas.WAREHOUSE.get(name)


def scan_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Reads a warehouse table by name, with its declared schema when it has one."""
    schema = _schema_of(name, schema)
    base = table_path(root, name)
    if name in PARTITIONED:
        part = PARTITIONED[name]
        reader = spark.read.option("basePath", base)
        if schema is not None:
            fields = list(schema.fields)
            if part not in schema.names:
                fields.append(T.StructField(part, T.StringType()))
            reader = reader.schema(T.StructType(fields))
        df = reader.parquet(base)
        return df.drop(RUN_COLUMN) if part == RUN_COLUMN else df
    version = current_version(spark, root, name)
    paths = [version] if version else list(committed_batches(spark, root, name).values())
    if not paths:
        raise FileNotFoundError(f"table {name!r} has no committed rows under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Registers stored tables, all unless named, as temporary views of the same names."""
    registered = []
    for name in names or stored_tables(spark, root):
        if table_exists(spark, root, name):
            scan_table(spark, root, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def write_overwrite(df: DataFrame, root: str, name: str, run_date: dt.date | None = None) -> str:
    """Replaces a snapshot table with a DataFrame; readers switch only on commit.

    With a ``run_date`` the load can be found by its age later.
    """
    spark = df.sparkSession
    base = table_path(root, name)
    existing = _versions(spark, base)
    nxt = 1 + max((int(v[1:]) for v in existing), default=0)
    out = f"{base}/v{nxt:06d}"
    df.write.mode("errorifexists").parquet(out)
    fs.note_written(out)
    if run_date is not None:
        fs.touch(spark, f"{out}/{LOADED_PREFIX}{run_date.isoformat()}")
    return out


def dated_loads(spark: SparkSession, root: str, name: str) -> list[tuple[dt.date | None, str]]:
    """Run date and folder of each committed load of a snapshot table, oldest first."""
    base = table_path(root, name)
    loads = []
    for version in sorted(_versions(spark, base)):
        files = fs.list_files(spark, f"{base}/{version}")
        if "_SUCCESS" in files:
            dates = [f[len(LOADED_PREFIX):] for f in files if f.startswith(LOADED_PREFIX)]
            loads.append((dt.date.fromisoformat(dates[0]) if dates else None, f"{base}/{version}"))
    return loads


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every dated load still stored: ``table_name``, ``run_date``, ``row_count`` (read from storage)."""
    rows = [
        (name, loaded, spark.read.parquet(folder).count())
        for name in stored_tables(spark, root)
        for loaded, folder in dated_loads(spark, root, name)
        if loaded is not None
    ]
    return spark.createDataFrame(rows, "table_name string, run_date date, row_count long")


def remove_old_loads(spark: SparkSession, root: str, run_date: dt.date, keep_days: int = 30) -> dict[str, bool]:
    """Deletes loads more than ``keep_days`` older than the run date, but never a table's newest one.

    Returns each outdated load's folder and whether it was deleted. Only loads that this
    application wrote are; those of earlier applications are left to a retention
    rule of the storage, which can go by the list. Loads without a run date are kept.
    """
    oldest = run_date - dt.timedelta(days=keep_days)
    outdated = {}
    for name in stored_tables(spark, root):
        if name not in PARTITIONED:
            for loaded, folder in dated_loads(spark, root, name)[:-1]:
                if loaded is not None and loaded < oldest:
                    outdated[folder] = fs.remove_written(spark, folder)
    return outdated


def ensure_table(spark: SparkSession, root: str, name: str) -> bool:
    """Creates an empty table with its declared schema if absent; True if it created one."""
    if table_exists(spark, root, name):
        return False
    schema = schemas.WAREHOUSE[name]
    empty = spark.createDataFrame([], schema)
    if name in PARTITIONED:
        part = PARTITIONED[name]
        if part not in schema.names:
            empty = spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField(part, T.StringType())]))
        empty.write.mode("append").partitionBy(part).parquet(table_path(root, name))
    else:
        write_overwrite(empty, root, name)
    return True


def write_append(df: DataFrame, root: str, name: str, batch: str) -> bool:
    """Appends a batch of rows to an appended table; False, and nothing written, if it is there already.

    Each attempt writes a folder of its own. It becomes part of the table when its job
    commits, so readers see all of a batch or none, and a failed attempt leaves no trace in the table.
    """
    spark = df.sparkSession
    if name in PARTITIONED or current_version(spark, root, name):
        raise ValueError(f"{name!r} is not a table of batches")
    if batch in committed_batches(spark, root, name):
        return False
    df.write.parquet(f"{table_path(root, name)}/{BATCH_PREFIX}{batch}.{uuid.uuid4().hex[:12]}")
    return True


def replace_partitions(df: DataFrame, root: str, name: str) -> None:
    """Replaces exactly the partitions that ``df`` has rows for (dynamic overwrite).

    New partition folders are moved into place when the job commits, so a failed job
    leaves the table as it was and a repeated one leaves it unchanged. Rows are
    rebalanced by partition value before writing: adaptive execution coalesces small
    partitions into one file each and splits a hot partition over several tasks.
    """
    part = PARTITIONED[name]
    (
        df.hint("rebalance", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(table_path(root, name))
    )


def clear_partition(spark: SparkSession, root: str, name: str, value: str) -> None:
    """Replaces one partition with an empty one, for a loaded shard that has no rows."""
    schema = schemas.WAREHOUSE[name]
    part = PARTITIONED[name]
    cols = [f for f in schema.fields if f.name != part]
    empty = spark.createDataFrame([], T.StructType(cols))
    empty.write.mode("overwrite").parquet(f"{table_path(root, name)}/{part}={value}")


def committed_partitions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Values of the partitions present in a partitioned table."""
    part = PARTITIONED[name]
    prefix = f"{part}="
    return [d[len(prefix):] for d in fs.list_dirs(spark, table_path(root, name)) if d.startswith(prefix)]


def partition_files(spark: SparkSession, root: str, name: str, keep=lambda value: True) -> dict[str, frozenset]:
    """File names in each partition whose value passes ``keep``: a cheap change check."""
    part = PARTITIONED[name]
    base = table_path(root, name)
    return {
        value: frozenset(fs.list_files(spark, f"{base}/{part}={value}"))
        for value in committed_partitions(spark, root, name)
        if keep(value)
    }


def mark(spark: SparkSession, root: str, name: str, marker: str) -> None:
    """Writes a marker file next to a table's data, after a step has committed."""
    fs.touch(spark, f"{table_path(root, name)}/_{marker}")


def has_mark(spark: SparkSession, root: str, name: str, marker: str) -> bool:
    return fs.exists(spark, f"{table_path(root, name)}/_{marker}")


def materialize_sql(
    spark: SparkSession, sql: str, root: str, name: str, args: dict | None = None
) -> DataFrame:
    """Runs SQL over all stored tables (registered as views) and stores the result as a table.

    The statement may name warehouse tables, reports and tables derived earlier. It is in Spark's
    dialect; ``args`` binds named parameters (``:name``) as typed literals instead of
    splicing text. If it fails, a table of that name stays as it was. Tables that jobs add rows
    to can't be replaced this way. Returns the stored table read back.
    """
    if name in schemas.WAREHOUSE or committed_batches(spark, root, name):
        raise ValueError(f"{name!r} is kept by a job; store the result under another name")
    register_views(spark, root)
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    write_overwrite(result, root, name)
    return scan_table(spark, root, name, schema=None)
