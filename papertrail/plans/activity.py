"""Queries over the event archive and the pushes to repositories linked by papers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.functions import (
    key_owner,
    month_of_timestamp,
    utc_date,
    utc_midnight,
    utc_month_date,
    utc_year,
)
from papertrail.operators import activity as A
from papertrail.operators import links as L
from papertrail.operators import reports as R
from papertrail.operators.skew import salted_join
from papertrail.plans.dependencies import key_frameworks
from papertrail.plans.papers import link_table, paper_table
from papertrail.plans import oracle_sql as Q
from papertrail.sources import dumps

PUSH_DAY = dt.date(2024, 2, 29)
PUSH_YEAR = 2023
# Repositories with no push since this UTC day count as stale.
STALE_SINCE = dt.date(2024, 7, 1)
# Repositories above this share of all pushes count as heavy.
HEAVY_SHARE = 0.01
TOP_PER_YEAR = 10
# Relative standard deviations of the distinct-count sketches.
PUSHERS_SKETCH_BITS = 14
MONTHLY_REPOS_RSD = 0.005
# Rank accuracy of the percentile sketch (relative rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def recent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper rows dated 2023-01-01 or later joined to their GitHub link rows."""
    return L.recent_pairs(paper_table(spark, data_dir), link_table(spark, data_dir))


def recent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL repository keys of the recent pairs."""
    return recent_pairs(spark, data_dir).where(F.col("repo_key").isNotNull()).select("repo_key").distinct()


def _pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.push_rows(dumps.gh_archive(spark, data_dir))


def push_events_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes of the 2024-02-29 shard: ``name``, ``created_at``."""
    events = dumps.scan_events_day(dumps.gh_archive(spark, data_dir), PUSH_DAY)
    return dumps.push_events(events, with_shard=False)


def push_events_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes of every 2023 shard: ``name``, ``created_at``, ``event_date``."""
    return dumps.push_events(dumps.scan_events_year(dumps.gh_archive(spark, data_dir), PUSH_YEAR))


def match_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes to repositories of recent papers, once per matching pair."""
    pushes = dumps.push_events(dumps.gh_archive(spark, data_dir))
    return A.match_activity(pushes, recent_pairs(spark, data_dir))


def match_activity_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes to repositories of recent papers, each push row once."""
    pushes = dumps.push_events(dumps.gh_archive(spark, data_dir))
    return A.match_activity(pushes, recent_pairs(spark, data_dir), distinct_repos=True)


def repo_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows per UTC month and repository, largest first."""
    return R.repo_actions(match_activity(spark, data_dir))


def repo_actions_distinct_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push rows per UTC month and linked repository, each counted once."""
    return R.repo_actions(match_activity_distinct(spark, data_dir))


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recent repository with pushes: pushes, first/last push, active days, pushers."""
    pushes = A.pushes_to_keys(_pushes(spark, data_dir), recent_keys(spark, data_dir))
    return A.repo_activity_summary(pushes)


def monthly_active_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: recent repositories pushed to and their distinct pushes."""
    pushes = A.pushes_to_keys(_pushes(spark, data_dir), recent_keys(spark, data_dir))
    return pushes.groupBy(month_of_timestamp("created_at").alias("push_month")).agg(
        F.count_distinct("name").alias("active_repos"), F.count_distinct("id").alias("push_count")
    )


def first_push_after_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recent paper and linked repository, the first push on or after publication.

    Pushes are first reduced to the earliest push per repository and UTC day, and
    each publication date joins its repository's days as one more row. A running minimum
    from the last day back then gives the first push on or after every date, so papers are
    never paired with days.
    """
    pairs = recent_pairs(spark, data_dir).where(F.col("repo_key").isNotNull())
    paper_dates = pairs.groupBy("paper_url").agg(F.min("date").alias("paper_date"))
    targets = pairs.select("paper_url", "repo_key").distinct().join(paper_dates, "paper_url")
    keys = targets.select("repo_key").distinct()
    daily_first = (
        A.pushes_to_keys(_pushes(spark, data_dir), keys)
        .groupBy(F.col("name").alias("repo_key"), utc_date("created_at").alias("day"))
        .agg(F.min("created_at").alias("first_at"))
    )
    dates = targets.select("repo_key", F.col("paper_date").alias("day")).distinct()
    days = daily_first.unionByName(dates.withColumn("first_at", F.lit(None).cast("timestamp")))
    from_here = Window.partitionBy("repo_key").orderBy(F.desc("day"))
    firsts = (
        days.withColumn("first_push", F.min("first_at").over(from_here))
        .groupBy("repo_key", F.col("day").alias("paper_date"))
        .agg(F.min("first_push").alias("first_push"))
    )
    return targets.join(firsts, ["repo_key", "paper_date"], "left").select(
        "paper_url",
        "repo_key",
        "first_push",
        F.datediff(utc_date("first_push"), F.col("paper_date")).alias("days_to_push"),
    )


def stale_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent repositories whose last push is before 2024-07-01 UTC, or that have none."""
    keys = recent_keys(spark, data_dir)
    last = (
        A.pushes_to_keys(_pushes(spark, data_dir), keys)
        .groupBy(F.col("name").alias("repo_key"))
        .agg(F.max("created_at").alias("last_push"))
    )
    cutoff = utc_midnight(F.lit(STALE_SINCE))
    return (
        keys.join(last, "repo_key", "left")
        .where(F.col("last_push").isNull() | (F.col("last_push") < cutoff))
        .select("repo_key", "last_push")
    )


def top_active_repos_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC year, the ten linked repositories with most distinct pushes.

    ``row_number`` filtered to ten lets Spark apply a partial per-year limit before
    the shuffle, so each year's partition holds few rows whatever the repository count.
    """
    keys = L.linked_keys(dumps.link_dump(spark, data_dir))
    yearly = (
        A.pushes_to_keys(_pushes(spark, data_dir), keys)
        .groupBy(utc_year("created_at").alias("year"), F.col("name").alias("repo_key"))
        .agg(F.count_distinct("id").alias("pushes"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("pushes"), F.asc("repo_key"))
    return (
        yearly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_PER_YEAR)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), "repo_key", "pushes")
    )


def owner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GitHub owner from links: distinct papers, repositories and pushes."""
    kl = L.key_links(dumps.link_dump(spark, data_dir)).withColumn("owner", key_owner("repo_key"))
    owners = kl.groupBy("owner").agg(
        F.count_distinct("paper_url").alias("papers"), F.count_distinct("repo_key").alias("repos")
    )
    keys = kl.select("repo_key", "owner").distinct()
    pushes = A.pushes_to_keys(_pushes(spark, data_dir), keys)
    owner_pushes = pushes.groupBy(key_owner("name").alias("owner")).agg(F.count_distinct("id").alias("pushes"))
    return owners.join(owner_pushes, "owner", "left").select(
        "owner", "papers", "repos", F.coalesce(F.col("pushes"), F.lit(0)).cast("long").alias("pushes")
    )


def framework_push_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct pushes to linked repositories whose manifest names each framework."""
    keys = L.linked_keys(dumps.link_dump(spark, data_dir))
    frameworks = (
        keys.join(key_frameworks(spark, data_dir), "repo_key")
        .groupBy(F.col("repo_key").alias("name"))
        .agg(F.collect_set("dl_framework").alias("frameworks"))
    )
    return (
        salted_join(_pushes(spark, data_dir), frameworks, "name")
        .select("id", month_of_timestamp("created_at").alias("push_month"), F.explode("frameworks").alias("dl_framework"))
        .groupBy("push_month", "dl_framework")
        .agg(F.count_distinct("id").alias("push_count"))
    )


def approx_pushers_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pushing accounts per repository of a recent paper.

    The sketches start small and grow with the accounts seen, and are exact for small groups
    but for very rare collisions.
    """
    pushes = A.pushes_to_keys(_pushes(spark, data_dir), recent_keys(spark, data_dir))
    return pushes.groupBy(F.col("name").alias("repo_key")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", PUSHERS_SKETCH_BITS)).alias("pushers")
    )


def approx_monthly_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct repositories with any event per UTC month, whole archive."""
    events = dumps.gh_archive(spark, data_dir)
    return events.groupBy(utc_month_date("created_at").alias("month")).agg(
        F.approx_count_distinct("repo.name", MONTHLY_REPOS_RSD).alias("repos")
    )


def push_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: repositories pushed to and percentiles of their distinct pushes."""
    per_repo = (
        _pushes(spark, data_dir)
        .groupBy(utc_month_date("created_at").alias("month"), "name")
        .agg(F.count_distinct("id").alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        per_repo.groupBy("month")
        .agg(F.count(F.lit(1)).alias("repos"), q.alias("q"))
        .select(
            "month",
            "repos",
            F.get("q", 0).cast("long").alias("p50"),
            F.get("q", 1).cast("long").alias("p90"),
            F.get("q", 2).cast("long").alias("p99"),
        )
    )


def heavy_pushed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories receiving more than one percent of all PushEvent rows, with their share.

    Counted exactly: per-repository counts combine map-side, and the total is a scalar
    subquery.
    """
    pushes = dumps.push_events(dumps.gh_archive(spark, data_dir), with_shard=False)
    total = pushes.select(F.count(F.lit(1))).scalar()
    return (
        pushes.groupBy(F.col("name").alias("repo_name"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(HEAVY_SHARE) * total)
        .select("repo_name", (F.col("n").cast("double") / total.cast("double")).alias("push_share"))
    )




def repo_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each recent paper's repository is used, from all archive event types.

    One row per repository key of a recent pair with any event: ``stars`` (WatchEvent),
    ``forks`` (ForkEvent), ``releases`` (ReleaseEvent), ``issues_opened`` and
    ``pull_requests_opened`` (action ``opened``), ``contributors`` (distinct accounts
    that pushed or opened a pull request) and ``last_event``. Re-delivered events
    count once: per id, the copy from the earliest shard (then the least fields) is
    kept. Rows are restricted to linked repositories before that de-duplication,
    whose shuffle by event id is even whatever the repository.
    """
    events = dumps.gh_archive(spark, data_dir).select(
        "id",
        "type",
        F.col("repo.name").alias("name"),
        F.col("actor.id").alias("actor_id"),
        "created_at",
        "event_date",
        F.when(F.col("type").isin("IssuesEvent", "PullRequestEvent"), F.get_json_object("payload", "$.action")).alias(
            "action"
        ),
    )
    fields = ["event_date", "created_at", "type", "name", "actor_id", "action"]
    linked = (
        A.pushes_to_keys(events, recent_keys(spark, data_dir))
        .groupBy("id")
        .agg(F.min(F.struct(*fields)).alias("e"))
        .select("id", *[F.col(f"e.{f}").alias(f) for f in fields])
    )
    kind = F.col("type")
    opened = F.col("action") == "opened"
    contributor = F.when((kind == "PushEvent") | ((kind == "PullRequestEvent") & opened), F.col("actor_id"))
    return linked.groupBy(F.col("name").alias("repo_key")).agg(
        F.count_if(kind == "WatchEvent").alias("stars"),
        F.count_if(kind == "ForkEvent").alias("forks"),
        F.count_if(kind == "ReleaseEvent").alias("releases"),
        F.count_if((kind == "IssuesEvent") & opened).alias("issues_opened"),
        F.count_if((kind == "PullRequestEvent") & opened).alias("pull_requests_opened"),
        F.count_distinct(contributor).alias("contributors"),
        F.max("created_at").alias("last_event"),
    )

# ---------------------------------------------------------------- oracle SQL (DuckDB)

PUSH_EVENTS_DAY_SQL = """SELECT repo.name AS name, created_at FROM gh_archive
WHERE event_date = DATE '2024-02-29' AND type = 'PushEvent'"""

PUSH_EVENTS_YEAR_SQL = """SELECT repo.name AS name, created_at, event_date FROM gh_archive
WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND type = 'PushEvent'"""

_MATCHED = f"""(SELECT e.name, e.created_at, e.event_date FROM {Q.PUSHES} e
  JOIN {Q.RECENT_PAIRS} p ON p.repo_key = e.name)"""

_MATCHED_DISTINCT = f"""(SELECT e.name, e.created_at, e.event_date FROM {Q.PUSHES} e
  WHERE e.name IN (SELECT repo_key FROM {Q.RECENT_KEYS}))"""

MATCH_ACTIVITY_SQL = f"SELECT * FROM {_MATCHED}"

MATCH_ACTIVITY_DISTINCT_SQL = f"SELECT * FROM {_MATCHED_DISTINCT}"

REPO_ACTIONS_SQL = f"""SELECT {Q.PUSH_MONTH} AS push_month, name AS repo, count(*) AS push_count
FROM {_MATCHED} GROUP BY 1, 2 ORDER BY push_count DESC, push_month, repo"""

REPO_ACTIONS_DISTINCT_PUSHES_SQL = f"""SELECT {Q.PUSH_MONTH} AS push_month, name AS repo, count(*) AS push_count
FROM {_MATCHED_DISTINCT} GROUP BY 1, 2 ORDER BY push_count DESC, push_month, repo"""

_RECENT_PUSHES = f"(SELECT * FROM {Q.PUSHES} WHERE name IN (SELECT repo_key FROM {Q.RECENT_KEYS}))"

REPO_ACTIVITY_SUMMARY_SQL = f"""SELECT name AS repo_key, count(DISTINCT id) AS push_count,
  min(created_at) AS first_push, max(created_at) AS last_push,
  count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS active_days,
  count(DISTINCT actor_id) AS pushers
FROM {_RECENT_PUSHES} GROUP BY name"""

MONTHLY_ACTIVE_REPOSITORIES_SQL = f"""SELECT {Q.PUSH_MONTH} AS push_month,
  count(DISTINCT name) AS active_repos, count(DISTINCT id) AS push_count
FROM {_RECENT_PUSHES} GROUP BY 1"""

FIRST_PUSH_AFTER_PUBLICATION_SQL = f"""WITH t AS (
  SELECT paper_url, repo_key, min(date) AS paper_date FROM {Q.RECENT_PAIRS}
  WHERE repo_key IS NOT NULL GROUP BY paper_url, repo_key)
SELECT t.paper_url, t.repo_key, min(e.created_at) AS first_push,
  CAST(CAST(timezone('UTC', min(e.created_at)) AS DATE) - t.paper_date AS INTEGER) AS days_to_push
FROM t LEFT JOIN {Q.PUSHES} e
  ON e.name = t.repo_key AND CAST(timezone('UTC', e.created_at) AS DATE) >= t.paper_date
GROUP BY t.paper_url, t.repo_key, t.paper_date"""

STALE_REPOSITORIES_SQL = f"""SELECT k.repo_key, max(e.created_at) AS last_push
FROM {Q.RECENT_KEYS} k LEFT JOIN {Q.PUSHES} e ON e.name = k.repo_key
GROUP BY k.repo_key
HAVING max(e.created_at) IS NULL OR max(e.created_at) < TIMESTAMPTZ '2024-07-01 00:00:00+00'"""

TOP_ACTIVE_REPOS_BY_YEAR_SQL = f"""SELECT year, rank, repo_key, pushes FROM (
  SELECT year, repo_key, pushes,
    CAST(row_number() OVER (PARTITION BY year ORDER BY pushes DESC, repo_key) AS INTEGER) AS rank
  FROM (SELECT CAST(year(timezone('UTC', created_at)) AS INTEGER) AS year, name AS repo_key,
               count(DISTINCT id) AS pushes
        FROM {Q.PUSHES} WHERE name IN (SELECT repo_key FROM {Q.LINKED_KEYS}) GROUP BY 1, 2))
WHERE rank <= 10"""

OWNER_ACTIVITY_SQL = f"""WITH k AS (
  SELECT paper_url, {Q.REPO_KEY} AS repo_key FROM link_dump
  WHERE starts_with(repo_url, 'https://github.com/') AND {Q.REPO_KEY} IS NOT NULL),
o AS (SELECT split_part(repo_key, '/', 1) AS owner, count(DISTINCT paper_url) AS papers,
             count(DISTINCT repo_key) AS repos FROM k GROUP BY 1),
p AS (SELECT split_part(name, '/', 1) AS owner, count(DISTINCT id) AS pushes FROM {Q.PUSHES}
      WHERE name IN (SELECT repo_key FROM k) GROUP BY 1)
SELECT o.owner, o.papers, o.repos, coalesce(p.pushes, 0) AS pushes
FROM o LEFT JOIN p ON o.owner = p.owner"""

FRAMEWORK_PUSH_MONTHS_SQL = f"""SELECT {Q.PUSH_MONTH} AS push_month, t.repo_dep AS dl_framework,
  count(DISTINCT e.id) AS push_count
FROM {Q.PUSHES} e
JOIN (SELECT DISTINCT t.name, t.repo_dep FROM {Q.manifest_tokens_sql()} t
      WHERE t.repo_dep IN {Q.FRAMEWORK_LIST}
        AND t.name IN (SELECT repo_key FROM {Q.LINKED_KEYS})) t ON t.name = e.name
GROUP BY 1, 2"""

APPROX_PUSHERS_PER_REPO_SQL = f"""SELECT name AS repo_key, count(DISTINCT actor_id) AS pushers
FROM {_RECENT_PUSHES} GROUP BY name"""

APPROX_MONTHLY_ACTIVE_REPOS_SQL = """SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
  count(DISTINCT repo.name) AS repos FROM gh_archive GROUP BY 1"""

HEAVY_PUSHED_REPOS_SQL = f"""SELECT name AS repo_name, count(*) / (SELECT count(*) FROM {Q.PUSHES}) AS push_share
FROM {Q.PUSHES} GROUP BY name HAVING count(*) > 0.01 * (SELECT count(*) FROM {Q.PUSHES})"""

REPO_ENGAGEMENT_SQL = f"""WITH c AS (
  SELECT id, min((event_date, created_at, type, repo.name,  actor.id,
                  CASE WHEN type IN ('IssuesEvent', 'PullRequestEvent')
                       THEN json_extract_string(payload, '$.action') END)) AS m
  FROM gh_archive WHERE repo.name IN (SELECT repo_key FROM {Q.RECENT_KEYS}) GROUP BY id),
e AS (SELECT id, m[3] AS type, m[4] AS name, m[5] AS actor_id, m[2] AS created_at, m[6] AS action FROM c)
SELECT name AS repo_key,
  count(*) FILTER (WHERE type = 'WatchEvent') AS stars,
  count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
  count(*) FILTER (WHERE type = 'ReleaseEvent') AS releases,
  count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
  count(*) FILTER (WHERE type = 'PullRequestEvent' AND action = 'opened') AS pull_requests_opened,
  count(DISTINCT CASE WHEN type = 'PushEvent' OR (type = 'PullRequestEvent' AND action = 'opened') THEN actor_id END) AS contributors,
  max(created_at) AS last_event
FROM e GROUP BY name"""
