"""Timelines, package history, the catalogue and venue guesses on rows written by hand. All rows are made up."""

import datetime as dt
import json
import random

import pytest

from papertrail.operators import catalog, history, timelines, venues
from pyspark.sql import functions as F


def day(text):
    return dt.date.fromisoformat(text)


def at(text, hour=12):
    return dt.datetime.fromisoformat(text).replace(hour=hour, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weeks_count_from_each_papers_own_date(spark):
    pairs = spark.createDataFrame(
        [("p1", "a/b", day("2024-01-10")), ("p2", "a/b", day("2024-01-17")), ("p3", "c/d", day("2024-01-10"))],
        "paper_url string, repo_key string, paper_date date",
    )
    pushes = [("a/b", 1, at("2024-01-09")), ("a/b", 1, at("2024-01-09")), ("a/b", 2, at("2024-01-10"))]
    # One push seen on two days of a week, and one seen in two weeks of p1.
    pushes += [("a/b", 3, at("2024-01-11")), ("a/b", 3, at("2024-01-12")), ("a/b", 4, at("2024-01-16")), ("a/b", 4, at("2024-01-17"))]
    pushes = spark.createDataFrame(pushes, "name string, id long, created_at timestamp")
    found = timelines.activity_by_week(pushes, pairs, F.lit(day("2024-01-03")), F.lit(day("2024-01-23")))
    # p1: week -1 has 1; week 0 has 2, 3, 4; week 1 has 4. p2: week -2 has 1; week -1 has 2, 3, 4; week 0 has 4.
    assert rows(found) == [(-2, 1, 1, 1), (-1, 4, 2, 3), (0, 4, 2, 3), (1, 1, 1, 2)]


def test_retention_follows_accounts_from_their_first_month(spark):
    pushes = [(1, at("2023-01-31")), (1, at("2023-03-01")), (1, at("2023-03-02")), (2, at("2023-01-01")), (3, at("2023-03-05")), (None, at("2023-01-01"))]
    found = timelines.retention(spark.createDataFrame(pushes, "actor_id long, created_at timestamp"))
    january, march = day("2023-01-01"), day("2023-03-01")
    assert rows(found) == [(january, 0, 2, 1.0), (january, 2, 1, 0.5), (march, 0, 1, 1.0)]


@pytest.mark.parametrize(("values", "median"), [([5], 5.0), ([1, 4], 2.5), ([3, 3, 9], 3.0), ([-2, 0, 1, 8], 0.5), ([7, 7, 7, 1], 7.0)])
def test_median_of_counted_values(spark, values, median):
    counts = spark.createDataFrame([("g", v, 1) for v in values] + [("g", None, 9)], "g string, v int, n long")
    assert rows(timelines.counted_median(counts, "g", "v", "n")) == [("g", len(values), median)]


def test_delay_goes_by_a_repositorys_first_creation(spark):
    pairs = [("p1", "a/b", day("2024-01-10")), ("p1", "a/b", day("2024-01-10")), ("p2", "a/b", day("2024-01-20")), ("p3", "x/y", day("2024-02-01"))]
    created = [("a/b", at("2024-01-12")), ("a/b", at("2024-03-01")), ("A/B", at("2020-01-01"))]
    found = timelines.creation_delay(
        spark.createDataFrame(pairs, "paper_url string, repo_key string, paper_date date"),
        spark.createDataFrame(created, "name string, created_at timestamp"),
    )
    assert rows(found) == [(day("2024-01-01"), 2, 2, -3.0), (day("2024-02-01"), 1, 0, None)]


def landed(name, path, text, when):
    body = None if text is None else json.dumps({"content": text, "encoding": "none"})
    return (name, path, body, when)


FILES = "name string, path string, body string, fetched_at timestamp"


def test_changes_skip_failed_fetches_and_follow_the_manifest(spark):
    first, same_day, failed, empty, moved = at("2024-01-01", 1), at("2024-01-01", 9), at("2024-01-05"), at("2024-02-01"), at("2024-03-01")
    requirements, pyproject = "requirements.txt", "pyproject.toml"
    files = [
        landed("a/b", requirements, "torch==1\nnumpy\nnumpy>2", first),
        landed("a/b", requirements, "torch==1\nnumpy\nnumpy>2", first),
        landed("a/b", pyproject, 'dependencies = ["jax"]', first),
        landed("a/b", requirements, "Torch==2 # pinned\nscipy", same_day),
        landed("a/b", requirements, None, failed),
        landed("a/b", "docs/requirements.txt", "sphinx", failed),
        landed("a/b", requirements, "", empty),
        landed("a/b", requirements, None, moved),
        landed("a/b", pyproject, 'dependencies = ["JAX>=1"]', moved),
        landed("A/b", requirements, "keras", same_day),
    ]
    fetches = history.fetched_packages(spark.createDataFrame(files, FILES))
    found = [(r.name, r.fetched_at.timestamp(), r.previous_fetched_at.timestamp(), r.repo_dep, r.change) for r in history.package_changes(fetches).collect()]
    steps = [(same_day, first, "numpy", "removed"), (same_day, first, "scipy", "added"), (empty, same_day, "scipy", "removed")]
    steps += [(empty, same_day, "torch", "removed"), (moved, empty, "jax", "added")]
    assert sorted(found) == sorted(("a/b", now.timestamp(), before.timestamp(), *rest) for now, before, *rest in steps)


def test_adoption_carries_the_last_manifest_forward(spark):
    path = "requirements.txt"
    files = [
        landed("a/b", path, "torch", at("2024-01-05")),
        landed("a/b", path, "jax", at("2024-01-20")),
        landed("a/b", path, None, at("2024-02-10")),
        landed("c/d", path, "jax\ntorch", at("2024-03-01")),
        landed("a/b", path, "", at("2024-04-01")),
        landed("e/f", path, None, at("2024-05-31")),
    ]
    found = history.package_adoption(spark.createDataFrame(files, FILES))
    month = [day(f"2024-0{m}-01") for m in range(6)[1:]]
    assert rows(found) == sorted(
        [(month[0], "jax", 1, 1, 1.0), (month[1], "jax", 1, 1, 1.0), (month[2], "jax", 2, 2, 1.0), (month[2], "torch", 1, 2, 0.5)]
        + [(m, package, 1, 2, 0.5) for m in month[3:] for package in ("jax", "torch")]
    )


def test_catalogue_counts_a_push_once_for_papers_with_several_repositories(spark):
    paper = [("p1", "B", day("2024-02-01")), ("p1", "A", day("2024-01-01")), ("p2", None, None), ("p3", "C", None)]
    links = [("p1", "a/b"), ("p1", "a/b"), ("p1", "c/d"), ("p2", "a/b"), ("p1", None), ("orphan", "a/b")]
    packages = [("a/b", ["torch", "numpy", "torch"]), ("c/d", ["numpy", "keras"])]
    pushes = [("a/b", 1, at("2024-01-01")), ("a/b", 1, at("2024-01-01")), ("a/b", 2, at("2024-01-03")), ("c/d", 2, at("2024-01-02")), ("c/d", 3, at("2024-01-02"))]
    found = catalog.paper_code_catalog(
        spark.createDataFrame(paper, "paper_url string, title string, date date"),
        spark.createDataFrame(links, "paper_url string, repo_key string"),
        spark.createDataFrame(packages, "repo_key string, packages array<string>"),
        spark.createDataFrame(pushes, "name string, id long, created_at timestamp"),
    )
    got = {r.paper_url: (r.title, r.date, r.repos, r.packages, r.frameworks, r.push_count) for r in found.collect()}
    assert got == {
        "p1": ("A", day("2024-01-01"), 2, 3, ["keras", "torch"], 3),
        "p2": (None, None, 1, 2, ["torch"], 2),
        "p3": ("C", None, 0, 0, [], 0),
    }


def test_venue_is_the_first_word(spark):
    labels = [("  conf 2024 5",), ("Conf",), ("   ",), ("",), (None,), ("a\tb c",)]
    found = spark.createDataFrame(labels, "label string").select(venues.venue("label")).collect()
    assert [r[0] for r in found] == ["CONF", "CONF", None, None, None, "A\tB"]


def test_venues_are_guessed_from_push_times_that_tell_them_apart(spark):
    draw = random.Random(3)
    repos, pushes = [], []
    for number in range(90):
        name, home = f"o/{number}", number % 3
        repos.append((name, "ABC"[home]))
        for push in range(12):
            pushes.append((name, number * 100 + push, at(f"2024-0{1 + home * 3}-{draw.randint(10, 28)}", draw.randint(home * 8, home * 8 + 7))))
    repos += [("o/0", "C"), ("never/pushed", "A")]
    repos = spark.createDataFrame(repos, "repo_key string, venue string")
    patterns = venues.push_pattern(spark.createDataFrame(pushes, "name string, id long, created_at timestamp"))
    guesses = venues.guess_venues(repos, patterns)
    found = {r.repo_key: r for r in guesses.collect()}
    assert len(found) == 90 and found["o/0"].venues == ["A", "C"]
    assert sum(r.hit for r in found.values()) >= 85
    quality = venues.share_of_hits(guesses).first()
    assert (quality.repos, quality.commonest_venue) == (90, "C") and quality.hit_share > 0.9 > quality.commonest_share
    only = venues.guess_venues(repos.where("repo_key = 'o/1'"), patterns).collect()
    assert [(r.repo_key, r.predicted_venue, r.hit) for r in only] == [("o/1", "B", True)]
    assert venues.guess_venues(repos.where("false"), patterns).collect() == []
