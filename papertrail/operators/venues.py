"""Guesses a paper's conference from when its repository is pushed to.

A repository's pushes are spread over the hours of the day, the days of the week and the months of the
year. A softmax regression over these shares learns which venues go with which pattern.
Repositories are dealt into folds, and each is scored by the model that did not learn from its fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions import utc_date
from papertrail.sources.fs import stored

FOLDS = 3
MAX_STEPS = 50
# Weight of the penalty on large coefficients, which matters for venues with few repositories.
PENALTY = 0.1


def venue(proceeding: str) -> Column:
    """First word of a proceeding label in capitals, so that a venue's editions are one; null without a word."""
    return F.upper(F.nullif(F.regexp_extract(proceeding, "[^ ]+", 0), F.lit("")))


def push_pattern(pushes: DataFrame) -> DataFrame:
    """When each repository is pushed to: ``repo_key`` and ``pattern``, shares by hour, weekday and month (UTC).

    ``pushes`` has ``name``, ``id`` and ``created_at``; re-delivered pushes count once.
    """
    once = pushes.groupBy("name", "id").agg(F.min("created_at").alias("at"))
    day = utc_date("at")
    hour = F.pmod(F.floor(F.unix_micros("at") / 3_600_000_000), F.lit(24))
    groups = [(hour, range(24)), (F.dayofweek(day), range(1, 8)), (F.month(day), range(1, 13))]
    counts = [F.count_if(part == value) for part, values in groups for value in values]
    totals = once.groupBy(F.col("name").alias("repo_key")).agg(F.array(*counts).alias("counts"), F.count(F.lit(1)).alias("n"))
    return totals.select("repo_key", F.transform("counts", lambda count: count / F.col("n")).alias("pattern"))


def guess_venues(repos: DataFrame, patterns: DataFrame) -> DataFrame:
    """Guesses a venue for every repository that has venues and a pattern.

    ``repos`` has distinct ``repo_key`` and ``venue``, one row for each venue of its papers. Returns ``repo_key``,
    ``venues`` (sorted), ``predicted_venue`` and ``hit``. Repositories of several venues are examples of each, with a
    share of the weight. If no other fold has any, the guess is the first venue by name.
    """
    fold = F.pmod(F.xxhash64("repo_key"), F.lit(FOLDS)).alias("fold")
    listed = repos.groupBy("repo_key").agg(F.array_sort(F.collect_set("venue")).alias("venues"))
    listed = stored(listed.join(patterns, "repo_key").select("repo_key", "venues", "pattern", fold), "repositories")
    examples = listed.select(
        "fold", array_to_vector("pattern").alias("features"), F.explode("venues").alias("venue"), (1 / F.size("venues")).alias("weight")
    )
    if examples.isEmpty():
        return listed.select("repo_key", "venues", F.lit("").alias("predicted_venue"), F.lit(False).alias("hit"))
    index = StringIndexer(inputCol="venue", outputCol="label").fit(examples)
    examples = stored(index.transform(examples), "examples")
    scored = []
    for part in range(FOLDS):
        unseen = listed.where(F.col("fold") == part).withColumn("features", array_to_vector("pattern"))
        others = examples.where(F.col("fold") != part)
        if others.isEmpty():
            scored.append(unseen.select("repo_key", "venues", F.lit(min(index.labels)).alias("predicted_venue")))
            continue
        learner = LogisticRegression(family="multinomial", weightCol="weight", regParam=PENALTY, maxIter=MAX_STEPS)
        names = IndexToString(inputCol="prediction", outputCol="predicted_venue", labels=index.labels)
        guessed = names.transform(learner.fit(others).transform(unseen))
        scored.append(guessed.select("repo_key", "venues", "predicted_venue"))
    found = reduce(DataFrame.union, scored)
    return found.withColumn("hit", F.array_contains("venues", F.col("predicted_venue")))


def share_of_hits(guesses: DataFrame) -> DataFrame:
    """How good the guesses are: ``repos``, ``hit_share``, and the commonest venue with the share it would hit.

    If no more repositories are hit than by always naming the commonest venue, push times say nothing.
    """
    total = guesses.agg(F.count(F.lit(1)).alias("repos"), F.avg(F.col("hit").cast("int")).alias("hit_share"))
    venues = guesses.select(F.explode("venues").alias("commonest_venue")).groupBy("commonest_venue").agg(F.count(F.lit(1)).alias("n"))
    # Two tables of one row each.
    commonest = venues.orderBy(F.desc("n"), "commonest_venue").limit(1)
    return total.join(commonest).select("repos", "hit_share", "commonest_venue", (F.col("n") / F.col("repos")).alias("commonest_share"))
