"""The reports over the warehouse tables, and their variants.

Counts are exact. Grouped counts rely on partial (map-side) aggregation, which also
absorbs hot groups such as the NULL venue. Distinct counts are planned by Spark as an
aggregation on (group, value) first, which spreads a hot group over many tasks.
Sorted reports break ties by their key, so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions import (
    FRAMEWORKS,
    month_of_date,
    month_of_timestamp,
    safe_ratio,
    url_owner,
)


def order_by_count(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Global sort: measure descending, then the keys ascending with NULL first."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_first(k) for k in keys])


def order_by_month(df: DataFrame, column: str = "month") -> DataFrame:
    """Global sort by month ascending, NULL month first."""
    return df.orderBy(F.asc_nulls_first(column))


def by_conference(paper: DataFrame) -> DataFrame:
    """Paper rows per raw ``proceeding`` label, largest first: ``proceeding``, ``paper_count``."""
    counts = paper.groupBy("proceeding").agg(F.count(F.lit(1)).alias("paper_count"))
    return order_by_count(counts, "paper_count", "proceeding")


def framework_deps(deps: DataFrame, names: tuple[str, ...] = FRAMEWORKS) -> DataFrame:
    """Dependency rows whose token is exactly one of the framework names."""
    return deps.where(F.col("repo_dep").isin(*names))


def dl_framework_counts(deps: DataFrame, distinct_repos: bool = False) -> DataFrame:
    """Rows per framework (``dl_framework``, ``repo_count``); an unused framework has no row.

    ``repo_count`` counts dependency rows, or distinct ``repo_url`` with ``distinct_repos``.
    """
    measure = F.count_distinct("repo_url") if distinct_repos else F.count(F.lit(1))
    return (
        framework_deps(deps)
        .groupBy(F.col("repo_dep").alias("dl_framework"))
        .agg(measure.alias("repo_count"))
    )


def monthly_paper_with_repo_ratio(paper: DataFrame, links: DataFrame) -> DataFrame:
    """Per publication month: distinct papers, distinct papers with a link, and the ratio.

    The NULL month is a row. Both sides are made distinct before the join, so the
    two distinct counts become plain counts and no row-multiplying expansion is needed.
    """
    paper_months = paper.select("paper_url", month_of_date("date").alias("month")).distinct()
    linked = links.select("paper_url").distinct().withColumn("has_link", F.lit(True))
    counts = (
        paper_months.join(linked, "paper_url", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("paper_count"),
            F.count("has_link").alias("paper_with_repo_count"),
        )
        .withColumn("paper_with_repo_ratio", safe_ratio(F.col("paper_with_repo_count"), F.col("paper_count")))
    )
    return order_by_month(counts)


def venue_code_coverage(paper: DataFrame, links: DataFrame) -> DataFrame:
    """Per raw proceeding label: distinct papers, those with a code link, and the share."""
    venue_papers = paper.select("proceeding", "paper_url").distinct()
    linked = links.select("paper_url").distinct().withColumn("has_link", F.lit(True))
    return (
        venue_papers.join(linked, "paper_url", "left")
        .groupBy("proceeding")
        .agg(F.count(F.lit(1)).alias("paper_count"), F.count("has_link").alias("with_code_count"))
        .withColumn("code_share", safe_ratio(F.col("with_code_count"), F.col("paper_count")))
    )


def repo_actions(activity: DataFrame) -> DataFrame:
    """Activity rows per UTC month and repository, largest first."""
    counts = activity.groupBy(
        month_of_timestamp("created_at").alias("push_month"), F.col("name").alias("repo")
    ).agg(F.count(F.lit(1)).alias("push_count"))
    return order_by_count(counts, "push_count", "push_month", "repo")


def top_github_paper_publishers(links: DataFrame) -> DataFrame:
    """Distinct papers per URL owner (fourth ``/`` field, any host), largest first."""
    counts = links.groupBy(url_owner("repo_url").alias("github_user")).agg(
        F.count_distinct("paper_url").alias("paper_count")
    )
    return order_by_count(counts, "paper_count", "github_user")


def top_libs_in_research(deps: DataFrame, distinct_repos: bool = False) -> DataFrame:
    """Rows per dependency token, largest first: ``repo_dep`` and ``dep_count``.

    With ``distinct_repos`` the measure is distinct ``repo_url`` and is named ``repo_count``.
    """
    if distinct_repos:
        counts = deps.groupBy("repo_dep").agg(F.count_distinct("repo_url").alias("repo_count"))
        return order_by_count(counts, "repo_count", "repo_dep")
    counts = deps.groupBy("repo_dep").agg(F.count(F.lit(1)).alias("dep_count"))
    return order_by_count(counts, "dep_count", "repo_dep")
