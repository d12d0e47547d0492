"""One row per paper with everything known about its code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions import FRAMEWORKS
from papertrail.sources.fs import stored


def pushes_per_paper(keys: DataFrame, pushes: DataFrame) -> DataFrame:
    """Distinct pushes to all repositories of a paper together: ``paper_url``, ``push_count``, ``last_push``.

    ``keys`` has distinct ``paper_url`` and ``repo_key``. Pushes are counted once per repository and the counts
    added up, so a busy repository linked by many papers is never multiplied with them. A push id seen under
    several repositories would count too often for papers that link more than one of these; what is too
    much is counted from such ids alone and taken off.
    """
    ids = stored(pushes.groupBy(F.col("name").alias("repo_key"), "id").agg(F.max("created_at").alias("at")), "pushes")
    counts = stored(ids.groupBy("repo_key").agg(F.count(F.lit(1)).alias("pushes"), F.max("at").alias("last")), "counts")
    totals = keys.join(counts, "repo_key").groupBy("paper_url").agg(F.sum("pushes").alias("pushes"), F.max("last").alias("last_push"))
    several = stored(ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"), "shared")
    shared = ids.join(several, "id").select("id", "repo_key")
    surplus = (
        keys.join(shared, "repo_key")
        .groupBy("paper_url", "id")
        .agg((F.count(F.lit(1)) - 1).alias("again"))
        .groupBy("paper_url")
        .agg(F.sum("again").alias("again"))
    )
    count = F.col("pushes") - F.coalesce("again", F.lit(0))
    return totals.join(surplus, "paper_url", "left").select("paper_url", count.alias("push_count"), "last_push")


def paper_code_catalog(paper: DataFrame, links: DataFrame, packages: DataFrame, pushes: DataFrame) -> DataFrame:
    """Every paper with its repositories, packages, frameworks and pushes.

    ``links`` has ``paper_url`` and ``repo_key``, ``packages`` has ``repo_key`` and an array of names, and
    ``pushes`` has ``name``, ``id`` and ``created_at`` of linked repositories. Returns ``paper_url``, ``title`` (the least
    of the paper's rows), ``date`` (the earliest), ``repos``, ``packages``, ``frameworks``, ``push_count`` and ``last_push``.
    Counts are of distinct values over all repositories of a paper, and 0 for papers without code.
    """
    keys = stored(links.select("paper_url", "repo_key").where(F.col("repo_key").isNotNull()).distinct(), "keys")
    names = stored(packages.select("repo_key", F.explode(F.array_distinct("packages")).alias("package")), "packages")
    framework = F.when(F.col("package").isin(*FRAMEWORKS), F.col("package"))
    used = (
        keys.join(names, "repo_key")
        .groupBy("paper_url", "package")
        .agg(F.first(framework).alias("framework"))
        .groupBy("paper_url")
        .agg(F.count(F.lit(1)).alias("packages"), F.array_sort(F.collect_set("framework")).alias("frameworks"))
    )
    papers = paper.groupBy("paper_url").agg(F.min("title").alias("title"), F.min("date").alias("date"))
    repos = keys.groupBy("paper_url").agg(F.count(F.lit(1)).alias("repos"))
    return (
        papers.join(repos, "paper_url", "left")
        .join(used, "paper_url", "left")
        .join(pushes_per_paper(keys, pushes), "paper_url", "left")
        .select(
            "paper_url",
            "title",
            "date",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("repos", "packages")),
            F.coalesce("frameworks", F.array().cast("array<string>")).alias("frameworks"),
            F.coalesce("push_count", F.lit(0)).cast("long").alias("push_count"),
            "last_push",
        )
    )
