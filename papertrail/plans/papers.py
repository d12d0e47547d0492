"""Queries over papers and links: the warehouse views, joins and paper/link reports.

Each function takes a Spark session and the folder holding the raw tables
(``paper_dump.parquet``, ``link_dump.parquet``, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import github_owner, repo_key, url_owner
from papertrail.operators import links as L
from papertrail.operators import reports as R
from papertrail.plans.oracle_sql import PAPER, REPO_KEY
from papertrail.sources import dumps

# The closed window that the window query selects.
JUNE_2023 = (dt.date(2023, 6, 1), dt.date(2023, 6, 30))


def paper_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paper table as the loading job writes it, without writing it."""
    return L.papers(dumps.paper_dump(spark, data_dir))


def link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paper_repo table as the loading job writes it, without writing it."""
    return L.paper_links(dumps.link_dump(spark, data_dir))


def papers_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers whose parsed date lies in June 2023, both ends included."""
    return L.papers_in_window(paper_table(spark, data_dir), *JUNE_2023)


def github_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows whose URL starts exactly with the GitHub prefix; repeats stay."""
    return L.github_links(link_table(spark, data_dir))


def join_paper_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links joined to their papers: orphans drop out, repeated rows multiply."""
    return L.join_paper_links(paper_table(spark, data_dir), link_table(spark, data_dir))


def left_join_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paper row with each of its links, or once with no link."""
    return L.left_join_links(paper_table(spark, data_dir), link_table(spark, data_dir))


def link_repo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner field and GitHub repository key of each distinct link URL."""
    urls = dumps.link_dump(spark, data_dir).select("repo_url").distinct()
    return urls.select(
        "repo_url", url_owner("repo_url").alias("github_user"), repo_key("repo_url").alias("repo_key")
    )


def by_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper rows per raw proceeding label, largest first."""
    return R.by_conference(paper_table(spark, data_dir))


def monthly_paper_with_repo_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month: papers, papers with a code link, and the ratio."""
    return R.monthly_paper_with_repo_ratio(paper_table(spark, data_dir), link_table(spark, data_dir))


def venue_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw proceeding label: papers, papers with a code link, and the share."""
    return R.venue_code_coverage(paper_table(spark, data_dir), link_table(spark, data_dir))


def top_github_paper_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct papers per URL owner over all hosts, largest first."""
    return R.top_github_paper_publishers(link_table(spark, data_dir))


def shared_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository keys linked by two or more distinct papers, and how many are recent."""
    key_papers = L.key_links(dumps.link_dump(spark, data_dir)).select("repo_key", "paper_url").distinct()
    recent = (
        paper_table(spark, data_dir)
        .where(F.col("date") >= F.lit(L.DEFAULT_SINCE))
        .select("paper_url")
        .distinct()
        .withColumn("recent", F.lit(True))
    )
    return (
        key_papers.join(recent, "paper_url", "left")
        .groupBy("repo_key")
        .agg(F.count(F.lit(1)).alias("paper_count"), F.count("recent").alias("recent_paper_count"))
        .where(F.col("paper_count") >= 2)
    )


def owner_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (owner, paper_url) of GitHub link rows with a non-empty owner segment."""
    return (
        dumps.link_dump(spark, data_dir)
        .select(github_owner("repo_url").alias("owner"), "paper_url")
        .where(F.col("owner").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- oracle SQL (DuckDB)


PAPERS_IN_WINDOW_SQL = f"SELECT * FROM {PAPER} WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'"

GITHUB_LINKS_SQL = """SELECT paper_url, repo_url, mentioned_in_paper, mentioned_in_github
FROM link_dump WHERE starts_with(repo_url, 'https://github.com/')"""

JOIN_PAPER_LINKS_SQL = f"""SELECT l.paper_url, l.repo_url, p.date, p.proceeding
FROM link_dump l JOIN {PAPER} p ON l.paper_url = p.paper_url"""

LEFT_JOIN_LINKS_SQL = f"""SELECT p.paper_url, p.date, l.repo_url
FROM {PAPER} p LEFT JOIN link_dump l ON l.paper_url = p.paper_url"""

LINK_REPO_KEYS_SQL = f"""SELECT repo_url, string_split(repo_url, '/')[4] AS github_user, {REPO_KEY} AS repo_key
FROM (SELECT DISTINCT repo_url FROM link_dump)"""

BY_CONFERENCE_SQL = """SELECT proceeding, count(*) AS paper_count FROM paper_dump
GROUP BY proceeding ORDER BY paper_count DESC, proceeding ASC NULLS FIRST"""

MONTHLY_PAPER_WITH_REPO_RATIO_SQL = f"""SELECT month, count(DISTINCT p.paper_url) AS paper_count,
  count(DISTINCT l.paper_url) AS paper_with_repo_count,
  count(DISTINCT l.paper_url) / count(DISTINCT p.paper_url) AS paper_with_repo_ratio
FROM (SELECT paper_url, CAST(date_trunc('month', date) AS DATE) AS month FROM {PAPER}) p
LEFT JOIN link_dump l ON p.paper_url = l.paper_url
GROUP BY month ORDER BY month ASC NULLS FIRST"""

VENUE_CODE_COVERAGE_SQL = """SELECT proceeding, count(DISTINCT p.paper_url) AS paper_count,
  count(DISTINCT l.paper_url) AS with_code_count,
  count(DISTINCT l.paper_url) / count(DISTINCT p.paper_url) AS code_share
FROM paper_dump p LEFT JOIN link_dump l ON p.paper_url = l.paper_url
GROUP BY proceeding"""

TOP_GITHUB_PAPER_PUBLISHERS_SQL = """SELECT string_split(repo_url, '/')[4] AS github_user,
  count(DISTINCT paper_url) AS paper_count
FROM link_dump GROUP BY 1 ORDER BY paper_count DESC, github_user ASC NULLS FIRST"""

SHARED_REPOSITORIES_SQL = f"""SELECT k.repo_key, count(DISTINCT k.paper_url) AS paper_count,
  count(DISTINCT CASE WHEN r.paper_url IS NOT NULL THEN k.paper_url END) AS recent_paper_count
FROM (SELECT paper_url, {REPO_KEY} AS repo_key FROM link_dump
      WHERE starts_with(repo_url, 'https://github.com/')) k
LEFT JOIN (SELECT DISTINCT paper_url FROM {PAPER} WHERE date >= DATE '2023-01-01') r
  ON k.paper_url = r.paper_url
WHERE k.repo_key IS NOT NULL
GROUP BY k.repo_key HAVING count(DISTINCT k.paper_url) >= 2"""
