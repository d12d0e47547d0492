"""Data checks over dumps, the archive and reports.

Each check returns the offending rows (or counts) as a DataFrame, so it runs as one
distributed job and an empty result means the check passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail.functions import GITHUB_PREFIX, parse_date, repo_key, url_host, utc_date


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value of a column with its count: ``value``, ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_required(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """NULL counts of the required columns: ``table_name``, ``column_name``, ``null_count``.

    One aggregation pass over the table; empty strings are not NULL.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
        for c in columns
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_papers(paper_dump: DataFrame) -> DataFrame:
    """paper_url values with two or more dump rows, and whether those rows disagree.

    ``conflicting`` compares arxiv_id, title, abstract, url_abs, url_pdf, proceeding and
    the raw date text exactly, NULL equal to NULL: the rows agree when the least and
    the greatest of their field tuples are the same tuple. Repeated paper_url values
    are found first with a plain count, so only their rows (a small share) carry the
    long text fields into the comparison.
    """
    repeated = (
        paper_dump.groupBy("paper_url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("paper_url")
    )
    fields = F.struct("arxiv_id", "title", "abstract", "url_abs", "url_pdf", "proceeding", "date")
    return (
        paper_dump.join(repeated, "paper_url", "left_semi")
        .groupBy("paper_url")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(fields).alias("_lo"), F.max(fields).alias("_hi"))
        .select("paper_url", "row_count", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )


def duplicate_links(link_dump: DataFrame) -> DataFrame:
    """(paper_url, repo_url) pairs occurring in two or more rows, with their row count."""
    return (
        link_dump.groupBy("paper_url", "repo_url")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_links(paper_dump: DataFrame, link_dump: DataFrame) -> DataFrame:
    """Link paper_url values absent from the papers dump, with their link rows."""
    known = paper_dump.select("paper_url").distinct()
    return (
        link_dump.select("paper_url")
        .join(known, "paper_url", "left_anti")
        .groupBy("paper_url")
        .agg(F.count(F.lit(1)).alias("link_count"))
    )


def invalid_paper_dates(paper_dump: DataFrame) -> DataFrame:
    """Rows whose date text is present but unreadable: ``paper_url``, ``date_text``."""
    return paper_dump.where(F.col("date").isNotNull() & parse_date("date").isNull()).select(
        "paper_url", F.col("date").alias("date_text")
    )


def malformed_repo_urls(link_dump: DataFrame) -> DataFrame:
    """Distinct link URLs the GitHub jobs cannot use, with the reason and their rows.

    ``other_host`` when the URL does not start with the GitHub prefix (``http://`` and
    ``www.`` forms included), ``no_repo`` when it does but has no repository segment.
    """
    reason = F.when(~F.col("repo_url").startswith(GITHUB_PREFIX), F.lit("other_host")).when(
        repo_key("repo_url").isNull(), F.lit("no_repo")
    )
    return (
        link_dump.select("repo_url", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("repo_url", "reason")
        .agg(F.count(F.lit(1)).alias("link_count"))
    )


def github_link_share(link_dump: DataFrame) -> DataFrame:
    """Link rows per host as written, and their share of all link rows.

    The total is a scalar subquery: one number computed by its own job and used as a
    constant, so no join or single-partition window is needed.
    """
    total = link_dump.select(F.count(F.lit(1))).scalar()
    return (
        link_dump.groupBy(url_host("repo_url").alias("host"))
        .agg(F.count(F.lit(1)).alias("link_count"))
        .withColumn("link_share", F.col("link_count").cast("double") / total.cast("double"))
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Archive ids delivered in two or more rows: ``id``, ``copies``, ``shards``."""
    return (
        events.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("event_date").alias("shards"))
        .where(F.col("copies") > 1)
    )


def shard_lateness(events: DataFrame) -> DataFrame:
    """Per daily shard: rows, rows that happened on an earlier UTC day, and the largest lag."""
    lag = F.datediff(F.col("event_date"), utc_date("created_at"))
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag > 0).alias("late_count"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast(T.IntegerType()).alias("max_lag_days"),
    )
