"""Matching archive pushes to repositories linked by papers, and activity measures.

Pushes are the large side. Link pairs are first reduced to one row per repository key
(with the number of pairs), so the join has one small row per key, which adaptive
execution broadcasts when its measured size allows. Otherwise the join is salted:
repositories holding more than a small share of the pushes are spread over many
tasks (see ``operators.skew``). The fan-out to one row per pair happens after the
join, inside the same task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions import utc_date
from papertrail.operators.links import pairs_per_key
from papertrail.operators.skew import salted_join


def match_activity(pushes: DataFrame, pairs: DataFrame, distinct_repos: bool = False) -> DataFrame:
    """Pushes to repositories of the given pairs: ``name``, ``created_at``, ``event_date``.

    By default a push gives one row per matching pair, so a repository linked by three
    recent papers counts each push three times. With ``distinct_repos`` each push gives
    one row. Re-delivered events keep their own rows either way.
    """
    counts = pairs_per_key(pairs)
    if distinct_repos:
        keys = counts.select(F.col("repo_key").alias("name"))
        return salted_join(pushes, keys, "name", "left_semi").select("name", "created_at", "event_date")
    joined = salted_join(pushes, counts.withColumnRenamed("repo_key", "name"), "name")
    return joined.select(
        "name", "created_at", "event_date", F.explode(F.array_repeat(F.lit(0), F.col("pairs").cast("int"))).alias("_copy")
    ).drop("_copy")


def push_rows(events: DataFrame) -> DataFrame:
    """PushEvent rows with the fields activity measures need.

    Columns: ``id``, ``name`` (repo.name), ``created_at``, ``actor_id``, ``event_date``.
    Nested-field pruning reads only ``repo.name`` and ``actor.id`` from the structs.
    """
    return events.where(F.col("type") == "PushEvent").select(
        "id",
        F.col("repo.name").alias("name"),
        "created_at",
        F.col("actor.id").alias("actor_id"),
        "event_date",
    )


def pushes_to_keys(pushes: DataFrame, keys: DataFrame, key: str = "repo_key") -> DataFrame:
    """Push rows whose ``name`` is one of the distinct keys (a salted semi-join)."""
    return salted_join(pushes, keys.select(F.col(key).alias("name")).distinct(), "name", "left_semi")


def repo_activity_summary(pushes: DataFrame) -> DataFrame:
    """Per repository: distinct pushes, first and last push, active UTC days and pushers.

    Distinct counts aggregate on (repository, value) first, so a hot repository's rows
    spread over many tasks before the per-repository totals are combined.
    """
    return pushes.groupBy(F.col("name").alias("repo_key")).agg(
        F.count_distinct("id").alias("push_count"),
        F.min("created_at").alias("first_push"),
        F.max("created_at").alias("last_push"),
        F.count_distinct(utc_date("created_at")).alias("active_days"),
        F.count_distinct("actor_id").alias("pushers"),
    )


def creations(events: DataFrame) -> DataFrame:
    """Creations of repositories, not of branches or tags: ``name``, ``repo_id``, ``created_at``, ``event_date``."""
    kind = F.get_json_object("payload", "$.ref_type")
    return events.where((F.col("type") == "CreateEvent") & (kind == "repository")).select(
        F.col("repo.name").alias("name"), F.col("repo.id").alias("repo_id"), "created_at", "event_date"
    )
