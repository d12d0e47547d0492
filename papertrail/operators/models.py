"""Models over papers and activity, trained and applied as distributed Spark jobs.

- Code-availability classifier: a Spark ML pipeline (tokenizer, hashed term
  frequencies with IDF weights, hashed venue, logistic regression). Training
  aggregates gradients across partitions; scoring is a per-row transform, by a model
  that has not seen the paper.
- Push forecast: per repository, a least-squares line over its whole monthly history
  where that explains the counts, else their median, in which recent months weigh more.
  Each repository's fit is one grouped aggregation.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IDF,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that papers are dealt into by a hash of their paper_url; a model learns from all but one.
FOLDS = 2
TEXT_FEATURES = 1 << 14
VENUE_FEATURES = 1 << 12
# Most steps of the optimizer, which stops earlier once it has converged.
MAX_STEPS = 100
# Months after which a month weighs half as much in a forecast.
HALF_LIFE = 6
# Least part of a history's variance that a line must explain, over at least so many months.
TREND_FIT = 0.5
TREND_MONTHS = 3
# Venue value of papers without a proceeding label.
NO_VENUE = "NONE"


def paper_examples(paper: DataFrame, links: DataFrame) -> DataFrame:
    """One row per paper_url: ``text`` (title and abstract), ``venue``, ``label`` (has a link).

    Repeated paper rows collapse to the record with the least (title, abstract,
    proceeding), so the choice does not depend on row order. The venue is the first
    word of the proceeding label, upper-cased (editions of a venue share it), or
    ``NONE`` without a label.
    """
    record = F.min(F.struct("title", "abstract", "proceeding")).alias("r")
    papers = paper.groupBy("paper_url").agg(record)
    linked = links.select("paper_url").distinct().withColumn("linked", F.lit(1.0))
    return papers.join(linked, "paper_url", "left").select(
        "paper_url",
        F.concat_ws(" ", F.col("r.title"), F.col("r.abstract")).alias("text"),
        F.upper(F.coalesce(F.nullif(F.regexp_extract(F.col("r.proceeding"), r"^\s*(\S+)", 1), F.lit("")), F.lit(NO_VENUE))).alias(
            "venue"
        ),
        F.coalesce(F.col("linked"), F.lit(0.0)).alias("label"),
    )


def holdout(paper_url: Column, fold: int = 0) -> Column:
    """True for the papers of one fold, chosen by a hash of the paper_url."""
    return F.pmod(F.xxhash64(paper_url), F.lit(FOLDS)) == fold


def code_pipeline(reg_param: float = 0.01, max_steps: int = MAX_STEPS) -> Pipeline:
    """Text and venue features feeding a logistic regression on ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
            FeatureHasher(inputCols=["venue"], outputCol="venue_vec", numFeatures=VENUE_FEATURES),
            VectorAssembler(inputCols=["tfidf", "venue_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_steps),
        ]
    )


def fit_code_model(examples: DataFrame, fold: int = 0, max_steps: int = MAX_STEPS) -> PipelineModel:
    """Trains the pipeline on the papers outside one fold; warns if it stops before it has converged.

    The training rows are persisted for the passes of the fit (IDF and the optimizer's
    steps) and released afterwards.
    """
    train = examples.where(~holdout(F.col("paper_url"), fold)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = code_pipeline(max_steps=max_steps).fit(train)
    finally:
        train.unpersist()
    if model.stages[-1].summary.totalIterations >= max_steps:
        warnings.warn(f"the code model had not converged after {max_steps} steps", stacklevel=2)
    return model


def holdout_auc(model: PipelineModel, examples: DataFrame, fold: int = 0) -> float:
    """Area under the ROC curve on the held-out papers."""
    scored = model.transform(examples.where(holdout(F.col("paper_url"), fold)))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


def score_unseen(examples: DataFrame, wanted: Column) -> DataFrame:
    """Scores the ``wanted`` examples, each by the model that did not learn from its fold."""
    parts = [
        score_papers(fit_code_model(examples, fold), examples.where(wanted & holdout(F.col("paper_url"), fold)))
        for fold in range(FOLDS)
    ]
    return reduce(DataFrame.unionByName, parts)


def score_papers(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Probability of a code link: ``paper_url``, ``code_probability``, ``predicted_code``."""
    scored = model.transform(examples)
    return scored.select(
        "paper_url",
        F.get(vector_to_array("probability"), 1).alias("code_probability"),
        (F.col("prediction") == 1.0).alias("predicted_code"),
    )


def monthly_series(pushes: DataFrame, month: Column, last_month: Column) -> DataFrame:
    """Dense monthly push counts per repository: ``repo_key``, ``month``, ``t``, ``pushes``.

    Months run from a repository's first active month to ``last_month``; months with no
    push count zero. ``t`` numbers months from 1970-01. Pushes count distinct ids.
    """
    counts = pushes.groupBy(F.col("name").alias("repo_key"), month.alias("month")).agg(
        F.count_distinct("id").alias("pushes")
    )
    spans = counts.groupBy("repo_key").agg(F.min("month").alias("first"))
    grid = spans.select(
        "repo_key", F.explode(F.sequence(F.col("first"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    index = (F.year("month") - 1970) * 12 + F.month("month") - 1
    return (
        grid.join(counts, ["repo_key", "month"], "left")
        .select("repo_key", "month", index.alias("t"), F.coalesce(F.col("pushes"), F.lit(0)).alias("pushes"))
    )


def trend_forecast(series: DataFrame) -> DataFrame:
    """Next month's pushes per repository from its whole monthly history.

    Where a least-squares line explains at least ``TREND_FIT`` of the counts' variance it is
    continued by a month, never below zero. Other histories have no trend to follow: their
    forecast is the median month, in which a month's weight halves every ``HALF_LIFE``
    months. Columns: ``repo_key``, ``forecast_month``, ``last_pushes``, ``recent_mean`` (with
    the same weights), ``slope``, ``forecast``.
    """
    last_t = series.groupBy("repo_key").agg(F.max("t").alias("last_t"))
    weight = F.pow(F.lit(0.5), (F.col("last_t") - F.col("t")) / HALF_LIFE)
    fit = series.join(last_t, "repo_key").withColumn("weight", weight).groupBy("repo_key").agg(
        F.max("month").alias("last_month"),
        F.max("last_t").alias("last_t"),
        F.count(F.lit(1)).alias("months"),
        F.max_by("pushes", "t").alias("last_pushes"),
        (F.sum(F.col("pushes") * F.col("weight")) / F.sum("weight")).alias("recent_mean"),
        F.percentile("pushes", 0.5, F.ceil(F.col("weight") * 1000).cast("long")).alias("median"),
        F.coalesce(F.regr_slope("pushes", "t"), F.lit(0.0)).alias("slope"),
        F.regr_intercept("pushes", "t").alias("intercept"),
        F.regr_r2("pushes", "t").alias("explained"),
    )
    line = F.col("intercept") + F.col("slope") * (F.col("last_t") + 1)
    trend = (F.col("months") >= TREND_MONTHS) & (F.col("explained") >= TREND_FIT)
    return fit.select(
        "repo_key",
        F.add_months("last_month", 1).alias("forecast_month"),
        F.col("last_pushes").cast("long").alias("last_pushes"),
        "recent_mean",
        "slope",
        F.greatest(F.when(trend, line).otherwise(F.col("median")), F.lit(0.0)).alias("forecast"),
    )


def forecast_backtest(series: DataFrame) -> DataFrame:
    """Held-out accuracy of the trend forecast on each series' last month.

    Each repository's last month is held out and forecast from the months before it
    (repositories with a single month are skipped). Returns one row: ``repos``, and
    the mean absolute error of the trend forecast, of repeating the last value, and
    of the recent mean.
    """
    last_t = series.groupBy("repo_key").agg(F.max("t").alias("last_t"))
    marked = series.join(last_t, "repo_key")
    history = marked.where(F.col("t") < F.col("last_t")).drop("last_t")
    actual = marked.where(F.col("t") == F.col("last_t")).select("repo_key", F.col("pushes").alias("actual"))
    scored = trend_forecast(history).join(actual, "repo_key")
    return scored.agg(
        F.count(F.lit(1)).alias("repos"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_trend"),
        F.avg(F.abs(F.col("last_pushes") - F.col("actual"))).alias("mae_last_value"),
        F.avg(F.abs(F.col("recent_mean") - F.col("actual"))).alias("mae_recent_mean"),
    )
