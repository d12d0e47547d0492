"""Queries that follow repositories, their contributors and their packages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import utc_date
from papertrail.operators import activity as A
from papertrail.operators import history as H
from papertrail.operators import links as L
from papertrail.operators import timelines as T
from papertrail.plans import oracle_sql as Q
from papertrail.plans.activity import recent_pairs
from papertrail.plans.papers import link_table, paper_table
from papertrail.sources import dumps


def activity_around_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes to recent papers' repositories in the weeks before and after publication."""
    pairs = recent_pairs(spark, data_dir).where(F.col("repo_key").isNotNull())
    dates = pairs.groupBy("paper_url").agg(F.min("date").alias("paper_date"))
    pairs = pairs.select("paper_url", "repo_key").distinct().join(dates, "paper_url")
    events = dumps.gh_archive(spark, data_dir)
    pushes = A.pushes_to_keys(A.push_rows(events), pairs)
    day = utc_date("created_at")
    return T.activity_by_week(pushes, pairs, events.select(F.min(day)).scalar(), events.select(F.max(day)).scalar())


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accounts keep pushing to research repositories, by month of their first push."""
    keys = L.linked_keys(dumps.link_dump(spark, data_dir))
    return T.retention(A.pushes_to_keys(A.push_rows(dumps.gh_archive(spark, data_dir)), keys))


def paper_code_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from papers to the creation of their repositories, per publication month."""
    pairs = L.key_links(link_table(spark, data_dir)).join(T.paper_dates(paper_table(spark, data_dir)), "paper_url")
    return T.creation_delay(pairs, A.creations(dumps.create_archive(spark, data_dir)))


def dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages added and removed between successive fetches of each repository's manifest."""
    return H.package_changes(H.fetched_packages(dumps.manifest_history(spark, data_dir)))


def package_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories using each package at the end of every month."""
    return H.package_adoption(dumps.manifest_history(spark, data_dir))


# ---------------------------------------------------------------- the same in DuckDB SQL

_DATED_KEYS = f"""(SELECT DISTINCT r.paper_url, r.repo_key, d.paper_date FROM {Q.RECENT_PAIRS} r
  JOIN (SELECT paper_url, min(date) AS paper_date FROM {Q.RECENT_PAIRS} GROUP BY 1) d ON d.paper_url = r.paper_url
  WHERE r.repo_key IS NOT NULL)"""

ACTIVITY_AROUND_PUBLICATION_SQL = f"""WITH pairs AS {_DATED_KEYS},
ends AS (SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS low, max(CAST(timezone('UTC', created_at) AS DATE)) AS high
  FROM gh_archive),
p AS (SELECT paper_url, repo_key, id,
    CAST(floor((CAST(timezone('UTC', created_at) AS DATE) - paper_date) / 7) AS INTEGER) AS week
  FROM pairs JOIN {Q.PUSHES} e ON e.name = repo_key),
w AS (SELECT week, count(DISTINCT (paper_url, repo_key, id)) AS pushes, count(DISTINCT (paper_url, repo_key)) AS active
  FROM p GROUP BY week)
SELECT week, pushes, active, (SELECT count(*) FROM pairs, ends
  WHERE paper_date + 7 * week >= low AND paper_date + 7 * week + 6 <= high) AS observed FROM w"""

CONTRIBUTOR_RETENTION_SQL = f"""WITH p AS (
  SELECT DISTINCT actor_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM {Q.PUSHES} WHERE actor_id IS NOT NULL AND name IN (SELECT repo_key FROM {Q.LINKED_KEYS})),
c AS (SELECT actor_id, min(month) AS cohort FROM p GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER), count(*),
  count(*) / (SELECT count(*) FROM c d WHERE d.cohort = c.cohort)
FROM p JOIN c ON c.actor_id = p.actor_id GROUP BY cohort, month"""

PAPER_CODE_LATENCY_SQL = f"""WITH d AS (
  SELECT paper_url, min(date) AS paper_date FROM {Q.PAPER} WHERE date IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT l.paper_url, {Q.repo_key_sql('l.repo_url')} AS repo_key, paper_date
  FROM link_dump l JOIN d ON d.paper_url = l.paper_url WHERE {Q.repo_key_sql('l.repo_url')} IS NOT NULL),
c AS (SELECT repo.name AS name, CAST(timezone('UTC', min(created_at)) AS DATE) AS created FROM create_archive
  WHERE type = 'CreateEvent' AND json_extract_string(payload, '$.ref_type') = 'repository' GROUP BY 1)
SELECT CAST(date_trunc('month', paper_date) AS DATE), count(*), count(created), median(created - paper_date)
FROM p LEFT JOIN c ON c.name = p.repo_key GROUP BY 1"""


def _fetched_sql(path: str) -> str:
    return f"(SELECT {{'name': name, 'at': fetched_at}} AS name, text FROM chosen WHERE path = '{path}')"


# Fetches with their manifest, and the packages of each.
_FETCHES = f"""chosen AS (
  SELECT name, fetched_at, path, any_value(text) AS text
  FROM {Q.decoded_sql("manifest_history", "name, fetched_at, path")}
  WHERE path IN ('requirements.txt', 'pyproject.toml') AND text IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY name, fetched_at ORDER BY path = 'requirements.txt' DESC) = 1),
packages AS (
  SELECT * FROM {Q.requirement_names_sql(_fetched_sql("requirements.txt"))}
  UNION SELECT * FROM {Q.pyproject_names_sql(_fetched_sql("pyproject.toml"), lower=True)})"""

DEPENDENCY_CHANGES_SQL = f"""WITH {_FETCHES},
steps AS (SELECT name, fetched_at, lag(fetched_at) OVER (PARTITION BY name ORDER BY fetched_at) AS before FROM chosen),
now AS (SELECT s.*, repo_dep FROM steps s JOIN packages p ON p.name = {{'name': s.name, 'at': s.fetched_at}}),
was AS (SELECT s.*, repo_dep FROM steps s JOIN packages p ON p.name = {{'name': s.name, 'at': s.before}})
SELECT *, 'added' FROM (SELECT * FROM now WHERE before IS NOT NULL EXCEPT SELECT * FROM was)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM was EXCEPT SELECT * FROM now)"""

PACKAGE_ADOPTION_SQL = f"""WITH {_FETCHES},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(timezone('UTC', fetched_at))),
    date_trunc('month', max(timezone('UTC', fetched_at))), INTERVAL 1 MONTH)) AS DATE) AS month FROM manifest_history),
latest AS (SELECT month, name, max(fetched_at) AS fetched_at FROM months
  JOIN chosen ON timezone('UTC', fetched_at) < month + INTERVAL 1 MONTH GROUP BY 1, 2),
known AS (SELECT month, count(*) AS known FROM latest GROUP BY 1)
SELECT l.month, repo_dep, count(*), known, count(*) / known FROM latest l
JOIN packages p ON p.name = {{'name': l.name, 'at': l.fetched_at}} JOIN known k ON k.month = l.month
GROUP BY l.month, repo_dep, known"""
