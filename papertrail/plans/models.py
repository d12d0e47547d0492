"""Model queries: which papers are likely to publish code, and next month's pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import utc_month_date
from papertrail.operators import activity as A
from papertrail.operators import links as L
from papertrail.operators import models as Mo
from papertrail.operators import venues as V
from papertrail.plans.activity import recent_keys
from papertrail.plans.papers import link_table, paper_table
from papertrail.sources import dumps


def paper_has_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores papers without a code link by their predicted chance of getting one.

    The classifier learns from title, abstract and venue of all papers (label: has
    a link); papers that have no link are scored by a model that did not learn from
    them. Columns: ``paper_url``, ``code_probability``, ``predicted_code``.
    """
    examples = Mo.paper_examples(paper_table(spark, data_dir), link_table(spark, data_dir))
    return Mo.score_unseen(examples, F.col("label") == 0.0)


def push_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's pushes for every repository of a recent paper.

    Monthly histories run to the archive's last month, with zero months filled in; a
    repository without any push is forecast zero for the same month.
    """
    keys = recent_keys(spark, data_dir)
    pushes = A.pushes_to_keys(A.push_rows(dumps.gh_archive(spark, data_dir)), keys)
    last_month = dumps.gh_archive(spark, data_dir).select(F.max(utc_month_date("created_at"))).scalar()
    series = Mo.monthly_series(pushes, utc_month_date("created_at"), last_month)
    forecast = Mo.trend_forecast(series)
    return keys.join(forecast, "repo_key", "left").select(
        "repo_key",
        F.coalesce(F.col("forecast_month"), F.add_months(last_month, 1)).alias("forecast_month"),
        F.coalesce(F.col("last_pushes"), F.lit(0).cast("long")).alias("last_pushes"),
        F.coalesce(F.col("recent_mean"), F.lit(0.0)).alias("recent_mean"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
    )


def push_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the push forecast on the archive's last month, with baselines.

    Histories of recent papers' repositories run to the archive's last month; that
    month is held out and forecast from the earlier months.
    """
    keys = recent_keys(spark, data_dir)
    pushes = A.pushes_to_keys(A.push_rows(dumps.gh_archive(spark, data_dir)), keys)
    last_month = dumps.gh_archive(spark, data_dir).select(F.max(utc_month_date("created_at"))).scalar()
    return Mo.forecast_backtest(Mo.monthly_series(pushes, utc_month_date("created_at"), last_month))


def guess_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Can the conference of a paper be guessed from its repository's push activity?

    One row per repository that is pushed to and linked by a paper with a venue.
    """
    venues = dumps.paper_dump(spark, data_dir).select("paper_url", V.venue("proceeding").alias("venue"))
    links = L.key_links(dumps.link_dump(spark, data_dir)).select("paper_url", "repo_key").distinct()
    repos = links.join(venues.where(F.col("venue").isNotNull()).distinct(), "paper_url").select("repo_key", "venue").distinct()
    pushes = A.pushes_to_keys(A.push_rows(dumps.gh_archive(spark, data_dir)), repos)
    return V.guess_venues(repos, V.push_pattern(pushes))


def guess_conference_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repositories whose conference is guessed, beside always naming the commonest one."""
    return V.share_of_hits(guess_conference(spark, data_dir))
