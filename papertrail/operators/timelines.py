"""Pushes and repositories along a time line: around a publication, by cohort, by delay.

Rows are counted by day or month before they meet anything else. Later steps then work on at most
one row per repository and pair of days, however many pushes or papers a repository has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions import utc_date, utc_month_date


def paper_dates(paper: DataFrame) -> DataFrame:
    """Earliest date of each paper that has one: ``paper_url``, ``paper_date``."""
    return paper.where(F.col("date").isNotNull()).groupBy("paper_url").agg(F.min("date").alias("paper_date"))


def pairs_by_date(pairs: DataFrame) -> DataFrame:
    """Papers per repository and date: ``repo_key``, ``paper_date``, ``pairs``; every paper and key counts once."""
    distinct = pairs.groupBy("repo_key", "paper_url").agg(F.min("paper_date").alias("paper_date"))
    return distinct.groupBy("repo_key", "paper_date").agg(F.count(F.lit(1)).alias("pairs"))


def push_days(pushes: DataFrame) -> DataFrame:
    """Pushes by repository and UTC day: ``repo_key``, ``day``, ``earlier``, ``pushes``.

    Every push id counts once a day. ``earlier`` is the day before on which the same id was seen, nearly
    always null; it lets longer periods count an id once too.
    """
    day = F.array_sort(F.collect_set(utc_date("created_at")))
    ids = pushes.groupBy(F.col("name").alias("repo_key"), "id").agg(day.alias("days"))
    seen = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i - 1).alias("earlier")))
    days = ids.select("repo_key", F.inline(seen))
    return days.groupBy("repo_key", "day", "earlier").agg(F.count(F.lit(1)).alias("pushes"))


def weeks_between(day: Column, start: Column) -> Column:
    """Whole weeks from ``start`` to ``day``, rounded down: -1 for the seven days before ``start``."""
    return F.floor(F.datediff(day, start) / 7).cast("int")


def activity_by_week(pushes: DataFrame, pairs: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Pushes in the weeks before and after papers came out.

    ``pairs`` has ``paper_url``, ``repo_key`` and ``paper_date``. Returns, per ``week`` with pushes (0 starts on
    the paper's date): ``push_count`` (once for each paper of the repository), ``active_pairs`` and
    ``observed_pairs``, the pairs whose week lies within ``first_day`` and ``last_day`` as a whole. Those
    are counted by the first and last such week of each pair, not pair by week.
    """
    dated = pairs_by_date(pairs)
    day = F.col("paper_date")
    week = weeks_between(F.col("day"), day)
    again = F.col("earlier").isNotNull() & (weeks_between(F.col("earlier"), day) == week)
    weekly = (
        push_days(pushes)
        .join(dated, "repo_key")
        .groupBy("repo_key", "paper_date", "pairs", week.alias("week"))
        .agg(F.sum(F.when(again, 0).otherwise(F.col("pushes"))).alias("pushes"))
        .groupBy("week")
        .agg(F.sum(F.col("pushes") * F.col("pairs")).alias("push_count"), F.sum("pairs").alias("active_pairs"))
    )
    first = F.ceil(F.datediff(first_day, day) / 7).cast("int")
    after = F.floor((F.datediff(last_day, day) + 1) / 7).cast("int")
    steps = (
        dated.groupBy("paper_date")
        .agg(F.sum("pairs").alias("pairs"))
        .where(first < after)
        .select(F.explode(F.create_map(first, F.col("pairs"), after, -F.col("pairs"))).alias("week", "step"))
        .groupBy("week")
        .agg(F.sum("step").alias("step"))
    )
    # At most one row a week from here on, so one task can sum them up.
    observed = F.coalesce(F.sum("step").over(Window.orderBy("week")), F.lit(0))
    weeks = weekly.join(steps, "week", "full").withColumn("observed_pairs", observed)
    return weeks.where(F.col("push_count").isNotNull()).select("week", "push_count", "active_pairs", "observed_pairs")


def retention(pushes: DataFrame) -> DataFrame:
    """Accounts that push again, by the UTC month of their first push.

    Returns ``cohort_month``, ``months_since``, ``accounts`` and ``retention`` (their share of the cohort).
    """
    months = pushes.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(F.collect_set(utc_month_date("created_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("accounts"))
    size = F.first("accounts").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select("cohort_month", "months_since", "accounts", (F.col("accounts") / size).alias("retention"))


def counted_median(counts: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Exact median per group of values given with their counts: ``group``, ``total``, ``median``.

    Null values are left out. A task sees each different value once, not every row that has it.
    """
    known = counts.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(count).alias("n"))
    in_group = Window.partitionBy(group)
    upto = F.sum("n").over(in_group.orderBy(value)).alias("upto")
    placed = known.select(group, value, "n", upto, F.sum("n").over(in_group).alias("total"))
    # The middle place, or the two around the middle, counted from 1.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(value)))

    return placed.groupBy(group).agg(F.max("total").alias("total"), ((at(low) + at(high)) / 2).alias("median"))


def creation_delay(pairs: DataFrame, creations: DataFrame) -> DataFrame:
    """Days from papers to the creation of their repositories, by month of the paper.

    ``pairs`` has ``paper_url``, ``repo_key`` and ``paper_date``; ``creations`` has ``name`` and ``created_at``, of
    which a repository's earliest counts. Returns ``month``, ``pair_count``, ``created_count`` (creation
    known) and ``median_days``, negative if repositories came first.
    """
    created = creations.groupBy(F.col("name").alias("repo_key")).agg(utc_date(F.min("created_at")).alias("created"))
    days = pairs_by_date(pairs).join(created, "repo_key", "left").select(
        F.trunc("paper_date", "month").alias("month"), "pairs", F.datediff("created", "paper_date").alias("days")
    )
    days = days.groupBy("month", "days").agg(F.sum("pairs").alias("pairs"))
    medians = counted_median(days, "month", "days", "pairs")
    totals = days.groupBy("month").agg(F.sum("pairs").alias("pair_count"))
    return totals.join(medians, "month", "left").select(
        "month", "pair_count", F.coalesce("total", F.lit(0)).alias("created_count"), F.col("median").alias("median_days")
    )
