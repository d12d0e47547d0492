"""Checks must find what they are for: repeated keys, and estimates close to exact counts. Rows are made up."""

import datetime as dt

import pytest

from papertrail.operators import checks, manifests, skew
from papertrail.plans import activity, jobs, quality
from papertrail.sources import dumps
from papertrail.sources.fs import scratch_folder
from pyspark.sql import functions as F


def test_check_unique_returns_repeated_values_only(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "k string")
    assert [tuple(r) for r in checks.check_unique(rows, "k").collect()] == [("a", 2)]


def test_report_keys_that_repeat_are_shown(spark):
    month = dt.date(2024, 1, 1)
    reports = {
        "monthly_paper_with_repo_ratio": spark.createDataFrame([(month,), (month,), (None,), (None,)], "month date"),
        "by_conference": spark.createDataFrame([("x",), ("X",)], "proceeding string"),
    }
    found = [tuple(r) for r in quality.report_key_violations(reports).collect()]
    assert found == [("monthly_paper_with_repo_ratio", "2024-01-01", 2)]


def test_given_reports_have_no_repeated_keys(spark, sf0001):
    assert quality.check_report_keys(spark, sf0001).isEmpty()


def test_building_a_report_with_a_repeated_key_fails(spark, monkeypatch):
    root = scratch_folder(spark, "test-report-keys")
    rows = {"by_conference": [("x", 1), (None, 2), (None, 3)], "top_libs_in_research": [("torch", 1), ("torch", 2)]}
    monkeypatch.setattr(
        jobs, "report_plan", lambda spark, root, name: spark.createDataFrame(rows[name], f"{jobs.REPORT_KEYS[name]} string, n int")
    )
    assert [tuple(r) for r in jobs.build_reports(spark, root, ["by_conference"]).collect()] == [("by_conference", 3)]
    with pytest.raises(jobs.ReportKeyError, match="repo_dep"):
        jobs.build_reports(spark, root, ["top_libs_in_research"])


def test_estimates_are_close_to_exact_counts(spark, sf001):
    exact = {r.repo_key: r.pushers for r in activity.repo_activity_summary(spark, sf001).collect()}
    found = {r.repo_key: r.pushers for r in activity.approx_pushers_per_repo(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(0.05 * n, 0.5) for k, n in exact.items())
    archive = dumps.gh_archive(spark, sf001)
    repos = archive.groupBy(activity.utc_month_date("created_at").alias("month")).agg(F.count_distinct("repo.name").alias("n"))
    exact = {r.month: r.n for r in repos.collect()}
    found = {r.month: r.repos for r in activity.approx_monthly_active_repos(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[m] - n) <= 0.02 * n + 1 for m, n in exact.items())


def test_only_wanted_manifests_are_decoded(spark, sf0001):
    keys = spark.createDataFrame([("a/b",), (None,), ("x/y",)], "repo_key string")
    found = manifests.chosen_manifests(dumps.repo_file(spark, sf0001), keys)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join LeftSemi")
    assert above.count("from_json") > 0 and "from_json" not in below


def test_hot_keys_are_looked_for_once_per_set_of_files(spark, monkeypatch):
    path = scratch_folder(spark, "test-hot")
    spark.createDataFrame([("hot",)] * 9 + [("cold",)], "name string").write.parquet(path)
    pushes = spark.read.parquet(path)
    assert skew.hot_values(pushes, "name", 0.5) == ["hot"]
    monkeypatch.setattr(skew, "_counted_hot_values", lambda *_: pytest.fail("looked again"))
    assert skew.hot_values(pushes.where("name <> 'x'"), "name", 0.5) == ["hot"]
