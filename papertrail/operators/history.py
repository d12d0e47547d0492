"""How repositories' packages change over time, from manifests fetched again and again.

A fetch is all files of a repository that landed at one time. Its packages are those of the root
``requirements.txt`` if that is readable, else of ``pyproject.toml``. A fetch with neither is a failed one
and says nothing about the repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions import MANIFEST_PATHS, decode_file_payload, manifest_names, utc_date, utc_month_date
from papertrail.functions.patterns import PYPROJECT_PATH, REQUIREMENTS_PATH


def fetched_packages(history: DataFrame) -> DataFrame:
    """Distinct packages of each readable fetch: ``name``, ``fetched_at``, ``packages`` (sorted, may be empty)."""
    files = history.where(F.col("path").isin(*MANIFEST_PATHS)).select(
        "name", "fetched_at", "path", F.array_sort(F.array_distinct(manifest_names("path", decode_file_payload("body")))).alias("packages")
    )
    of = {path: F.max(F.when(F.col("path") == path, F.col("packages"))) for path in MANIFEST_PATHS}
    fetches = files.groupBy("name", "fetched_at").agg(F.coalesce(of[REQUIREMENTS_PATH], of[PYPROJECT_PATH]).alias("packages"))
    return fetches.where(F.col("packages").isNotNull())


def with_previous(fetches: DataFrame) -> DataFrame:
    """Adds ``previous``: time and packages of the latest earlier fetch of the same repository, or null.

    Each UTC day of a repository is looked through by itself, and its first fetch gets the last one of the
    day before. So a repository that is fetched all the time spreads over many tasks.
    """
    fetch = F.struct("fetched_at", "packages")
    dated = fetches.withColumn("day", utc_date("fetched_at"))
    lasts = dated.groupBy("name", "day").agg(F.max_by(fetch, "fetched_at").alias("last"))
    days = lasts.select("name", "day", F.lag("last").over(Window.partitionBy("name").orderBy("day")).alias("before"))
    inside = Window.partitionBy("name", "day").orderBy("fetched_at")
    return (
        dated.withColumn("earlier", F.lag(fetch).over(inside))
        .join(days, ["name", "day"])
        .select("name", "fetched_at", "packages", F.coalesce("earlier", "before").alias("previous"))
    )


def _marked(packages: str | Column, others: str | Column, mark: str | int) -> Column:
    """Packages that are not among the others, each with a mark."""
    return F.transform(F.array_except(packages, others), lambda p: F.struct(p.alias("package"), F.lit(mark).alias("mark")))


def package_changes(fetches: DataFrame) -> DataFrame:
    """Packages that a fetch has and the one before it has not (``added``), or the other way round (``removed``)."""
    changes = F.concat(_marked("packages", "previous.packages", "added"), _marked("previous.packages", "packages", "removed"))
    return (
        with_previous(fetches)
        .where(F.col("previous").isNotNull())
        .select(
            "name",
            "fetched_at",
            F.col("previous.fetched_at").alias("previous_fetched_at"),
            F.inline(changes).alias("repo_dep", "change"),
        )
    )


def package_adoption(history: DataFrame) -> DataFrame:
    """Repositories using each package at the end of every month, by their latest readable fetch until then.

    Columns: ``month``, ``repo_dep``, ``repo_count``, ``known_repos`` (with any readable fetch by then) and ``share``.
    Only what changes from month to month is counted and then summed up, so a repository that stays as it is
    costs nothing in later months.
    """
    month = utc_month_date("fetched_at")
    fetches = fetched_packages(history)
    states = fetches.groupBy("name", month.alias("month")).agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("packages", "fetched_at").alias("packages")
    )
    states = with_previous(states.drop("month")).withColumn("month", month)
    old = F.coalesce("previous.packages", F.array().cast("array<string>"))
    steps = F.concat(_marked("packages", old, 1), _marked(old, "packages", -1))
    changes = states.select("month", F.inline(steps).alias("repo_dep", "step")).groupBy("month", "repo_dep").agg(F.sum("step").alias("step"))
    by_month = Window.partitionBy("repo_dep").orderBy("month")
    spans = changes.select(
        "repo_dep", "month", F.sum("step").over(by_month).alias("repo_count"), F.lead("month").over(by_month).alias("next")
    )
    # A package's count holds until the month before its next change.
    until = F.coalesce(F.add_months("next", -1), history.select(F.max(month)).scalar())
    used = spans.where("repo_count > 0").select(
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), "repo_dep", "repo_count"
    )
    first = fetches.groupBy("name").agg(F.min(month).alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias("new"))
    months = history.agg(F.min(month).alias("low"), F.max(month).alias("high")).select(
        F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # One row a month, so one task can sum them up.
    known = months.join(first, "month", "left").select(
        "month", F.sum(F.coalesce("new", F.lit(0))).over(Window.orderBy("month")).alias("known_repos")
    )
    return used.join(known, "month").select("month", "repo_dep", "repo_count", "known_repos", (F.col("repo_count") / F.col("known_repos")).alias("share"))
