"""Readers for the raw dumps: papers, links, landed file responses and the event archive.

Each reader takes a path and applies the declared schema, so no inference job runs and
only the columns a query uses are read. Dumps may be Parquet or the gzipped multi-line
JSON arrays that the catalogue site publishes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail import schemas


def scan_json_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of a (gzipped) JSON array file or folder of such files.

    ``FAILFAST`` makes a malformed file fail the read instead of producing an all-NULL
    row. A single gzipped file is read by one task; its rows are then spread over
    partitions of even size, so that later steps and writes run in parallel.
    """
    rows = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return rows.hint("rebalance")


def scan_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a dump as Parquet, or as JSON when the path ends in ``.json`` or ``.json.gz``."""
    if path.endswith((".json", ".json.gz")):
        return scan_json_dump(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the raw input tables, stored as ``<data_dir>/<name>.parquet``."""
    return scan_dump(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schemas.RAW[name])


def paper_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "paper_dump")


def link_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "link_dump")


def repo_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "repo_file")


def gh_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "gh_archive")


def create_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation events of repositories, branches and tags, over more years than the event archive."""
    return raw_table(spark, data_dir, "create_archive")


def manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root manifests as fetched at several times: like ``repo_file``, with a row per fetch."""
    return raw_table(spark, data_dir, "manifest_history")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The event archive from one Parquet file or a folder of ``event_date=`` shards.

    With shard folders, ``event_date`` comes from the folder names, so a filter on it
    prunes whole shards before any file is opened.
    """
    return spark.read.schema(schemas.GH_ARCHIVE).parquet(path)


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def scan_events_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """The one daily shard of the event archive; the filter prunes partitions or row groups."""
    return events.where(F.col("event_date") == _as_date(day))


def scan_events_range(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Shards from ``first`` to ``last``, both included."""
    return events.where(F.col("event_date").between(_as_date(first), _as_date(last)))


def scan_events_year(events: DataFrame, year: int) -> DataFrame:
    """Every shard of one calendar year (shard date decides, not event time)."""
    return scan_events_range(events, dt.date(year, 1, 1), dt.date(year, 12, 31))


def push_events(events: DataFrame, with_shard: bool = True) -> DataFrame:
    """Events of type exactly ``PushEvent`` flattened to ``name`` and ``created_at``.

    Only ``repo.name`` is read from the nested struct; ``event_date`` is kept when
    ``with_shard`` so that later steps can partition by shard.
    """
    cols = [F.col("repo.name").alias("name"), F.col("created_at")]
    if with_shard:
        cols.append(F.col("event_date"))
    return events.where(F.col("type") == "PushEvent").select(*cols)
