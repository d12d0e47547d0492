"""Data-quality queries over the dumps, the archive and the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail import schemas
from papertrail.functions import canonical_repo_key, month_of_date
from papertrail.operators import checks as C
from papertrail.operators import links as L
from papertrail.operators import manifests as M
from papertrail.plans import dependencies as D
from papertrail.plans import papers as P
from papertrail.plans.jobs import REPORT_KEYS
from papertrail.plans.oracle_sql import CHOSEN, PAPER, PARSED_DATE, REPO_KEY, repo_key_sql
from papertrail.sources import dumps

_REPORTS = {
    "by_conference": P.by_conference,
    "dl_framework_counts": D.dl_framework_counts,
    "monthly_paper_with_repo_ratio": P.monthly_paper_with_repo_ratio,
    "top_github_paper_publishers": P.top_github_paper_publishers,
    "top_libs_in_research": D.top_libs_in_research,
}


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of both dumps, which gate their loads."""
    papers = C.check_required(dumps.paper_dump(spark, data_dir), schemas.required_columns(schemas.PAPER), "paper_dump")
    links = C.check_required(dumps.link_dump(spark, data_dir), schemas.required_columns(schemas.PAPER_REPO), "link_dump")
    return papers.unionByName(links)


def report_key_violations(reports: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL key values of the keyed reports: ``report``, ``key_value``, ``occurrences``.

    Key values are compared as stored and shown as text (dates as YYYY-MM-DD).
    """
    parts = [
        C.check_unique(df, REPORT_KEYS[name]).select(
            F.lit(name).alias("report"), F.col("value").cast("string").alias("key_value"), "occurrences"
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness check of the declared keys of the five keyed reports."""
    return report_key_violations({name: fn(spark, data_dir) for name, fn in _REPORTS.items()})


def duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """paper_url values repeated in the papers dump, and whether the rows disagree."""
    return C.duplicate_papers(dumps.paper_dump(spark, data_dir))


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links repeated in the links dump."""
    return C.duplicate_links(dumps.link_dump(spark, data_dir))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers named by links but absent from the papers dump."""
    return C.orphan_links(dumps.paper_dump(spark, data_dir), dumps.link_dump(spark, data_dir))


def invalid_paper_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper rows whose date text is present but unreadable."""
    return C.invalid_paper_dates(dumps.paper_dump(spark, data_dir))


def malformed_repo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link URLs the GitHub jobs cannot use, by reason."""
    return C.malformed_repo_urls(dumps.link_dump(spark, data_dir))


def github_link_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows per host and their share of all links."""
    return C.github_link_share(dumps.link_dump(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events delivered more than once, and in how many shards."""
    return C.duplicate_events(dumps.gh_archive(spark, data_dir))


def shard_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily shard: rows, late rows and the largest lateness in days."""
    return C.shard_lateness(dumps.gh_archive(spark, data_dir))



def link_spelling_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """GitHub link keys that match no archive repository exactly but do after spelling.

    Keys are matched exactly by the activity jobs, so a link written with other letter
    case, a ``.git`` suffix, a query string or trailing characters finds none of its
    repository's events. One row per such link key and archive spelling: ``repo_key``,
    ``archive_name``, ``link_rows`` (link_dump rows with the key), ``events`` (archive
    rows of that spelling).
    """
    keys = (
        L.key_links(dumps.link_dump(spark, data_dir))
        .groupBy("repo_key")
        .agg(F.count(F.lit(1)).alias("link_rows"))
    )
    names = (
        dumps.gh_archive(spark, data_dir)
        .groupBy(F.col("repo.name").alias("archive_name"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    unmatched = keys.join(names.select(F.col("archive_name").alias("repo_key")), "repo_key", "left_anti")
    return (
        unmatched.withColumn("canon", canonical_repo_key("repo_key"))
        .join(names.withColumn("canon", canonical_repo_key("archive_name")), "canon")
        .select("repo_key", "archive_name", "link_rows", "events")
    )


def link_resolution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month, how far GitHub links of dated papers get through the jobs.

    Counts link rows of dated papers (``links``), those with a repository key
    (``keyed``), whose key has any landed file response (``with_files``), a readable
    root manifest (``with_manifest``) and any archive event (``with_events``). Each
    stage is a left join with one distinct row per key, so no row multiplies.
    """
    pairs = L.dated_pairs(P.paper_table(spark, data_dir), P.link_table(spark, data_dir)).select(
        month_of_date("date").alias("month"), "repo_key"
    )
    files = dumps.repo_file(spark, data_dir)
    stages = {
        "with_files": files.select(F.col("name").alias("repo_key")).distinct(),
        "with_manifest": M.chosen_manifests(files).select(F.col("name").alias("repo_key")),
        "with_events": dumps.gh_archive(spark, data_dir).select(F.col("repo.name").alias("repo_key")).distinct(),
    }
    for flag, keys in stages.items():
        pairs = pairs.join(keys.withColumn(flag, F.lit(True)), "repo_key", "left")
    return pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("links"),
        F.count("repo_key").alias("keyed"),
        *[F.count(flag).alias(flag) for flag in stages],
    )

# ---------------------------------------------------------------- oracle SQL (DuckDB)


CHECK_REQUIRED_COLUMNS_SQL = """SELECT 'paper_dump' AS table_name, 'paper_url' AS column_name,
  count(*) FILTER (WHERE paper_url IS NULL) AS null_count FROM paper_dump
UNION ALL SELECT 'link_dump', 'paper_url', count(*) FILTER (WHERE paper_url IS NULL) FROM link_dump
UNION ALL SELECT 'link_dump', 'repo_url', count(*) FILTER (WHERE repo_url IS NULL) FROM link_dump"""

DUPLICATE_PAPERS_SQL = """SELECT paper_url, count(*) AS row_count,
  count(DISTINCT (arxiv_id, title, abstract, url_abs, url_pdf, proceeding, date)) > 1 AS conflicting
FROM paper_dump GROUP BY paper_url HAVING count(*) > 1"""

DUPLICATE_LINKS_SQL = """SELECT paper_url, repo_url, count(*) AS row_count FROM link_dump
GROUP BY paper_url, repo_url HAVING count(*) > 1"""

ORPHAN_LINKS_SQL = """SELECT paper_url, count(*) AS link_count FROM link_dump
WHERE paper_url NOT IN (SELECT paper_url FROM paper_dump WHERE paper_url IS NOT NULL)
GROUP BY paper_url"""

INVALID_PAPER_DATES_SQL = f"""SELECT paper_url, date AS date_text FROM paper_dump
WHERE date IS NOT NULL AND ({PARSED_DATE}) IS NULL"""

MALFORMED_REPO_URLS_SQL = f"""SELECT repo_url,
  CASE WHEN NOT starts_with(repo_url, 'https://github.com/') THEN 'other_host' ELSE 'no_repo' END AS reason,
  count(*) AS link_count
FROM link_dump
WHERE NOT starts_with(repo_url, 'https://github.com/') OR ({REPO_KEY}) IS NULL
GROUP BY 1, 2"""

GITHUB_LINK_SHARE_SQL = """SELECT string_split(repo_url, '/')[3] AS host, count(*) AS link_count,
  count(*) / (SELECT count(*) FROM link_dump) AS link_share
FROM link_dump GROUP BY 1"""

DUPLICATE_EVENTS_SQL = """SELECT id, count(*) AS copies, count(DISTINCT event_date) AS shards
FROM gh_archive GROUP BY id HAVING count(*) > 1"""

SHARD_LATENESS_SQL = """SELECT event_date, count(*) AS row_count,
  count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) < event_date) AS late_count,
  CAST(coalesce(max(CASE WHEN CAST(timezone('UTC', created_at) AS DATE) < event_date
       THEN event_date - CAST(timezone('UTC', created_at) AS DATE) END), 0) AS INTEGER) AS max_lag_days
FROM gh_archive GROUP BY event_date"""

LINK_SPELLING_MISMATCHES_SQL = f"""WITH k AS (
  SELECT {REPO_KEY} AS repo_key, count(*) AS link_rows FROM link_dump
  WHERE starts_with(repo_url, 'https://github.com/') AND {REPO_KEY} IS NOT NULL GROUP BY 1),
n AS (SELECT repo.name AS archive_name, count(*) AS events FROM gh_archive GROUP BY 1),
c AS (SELECT *, regexp_replace(lower(trim(regexp_replace(repo_key, '[?#].*$', ''))), '(\\.git)?/?$', '') AS canon
      FROM k WHERE repo_key NOT IN (SELECT archive_name FROM n))
SELECT c.repo_key, n.archive_name, c.link_rows, n.events FROM c
JOIN n ON c.canon = regexp_replace(lower(trim(regexp_replace(n.archive_name, '[?#].*$', ''))), '(\\.git)?/?$', '')"""

LINK_RESOLUTION_FUNNEL_SQL = f"""WITH p AS (
  SELECT CAST(date_trunc('month', p.date) AS DATE) AS month, {repo_key_sql('l.repo_url')} AS repo_key
  FROM {PAPER} p JOIN link_dump l ON p.paper_url = l.paper_url
  WHERE p.date IS NOT NULL AND starts_with(l.repo_url, 'https://github.com/'))
SELECT month, count(*) AS links, count(repo_key) AS keyed,
  count(*) FILTER (WHERE repo_key IN (SELECT name FROM repo_file)) AS with_files,
  count(*) FILTER (WHERE repo_key IN (SELECT name FROM {CHOSEN})) AS with_manifest,
  count(*) FILTER (WHERE repo_key IN (SELECT repo.name FROM gh_archive)) AS with_events
FROM p GROUP BY month"""
