"""The warehouse jobs, replayed into fresh folders and compared with oracle SQL."""

import pytest

from papertrail.plans import warehouse_runs as WR
from tests.oracle import assert_same_rows

CASES = {
    "load_papers": (WR.load_papers, WR.LOAD_PAPERS_SQL),
    "load_links": (WR.load_links, WR.LOAD_LINKS_SQL),
    "refresh_dependencies": (WR.refresh_dependencies, WR.REFRESH_DEPENDENCIES_SQL),
    "refresh_dependencies_catch_up": (WR.refresh_dependencies_catch_up, WR.REFRESH_DEPENDENCIES_CATCH_UP_SQL),
    "refresh_activity": (WR.refresh_activity, WR.REFRESH_ACTIVITY_SQL),
    "report_history": (WR.report_history, WR.REPORT_HISTORY_SQL),
    "report_sql": (WR.report_sql, WR.REPORT_SQL_SQL),
    "refresh_warehouse": (WR.refresh_warehouse, WR.REFRESH_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["refresh_dependencies", "refresh_activity", "report_history", "report_sql"])
def test_job_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)


def test_reloaded_shard_without_rows_is_cleared(spark):
    import datetime as dt

    from papertrail.plans import jobs as J
    from papertrail.sources import warehouse as W
    from papertrail.sources.fs import scratch_folder

    def ts(day, hour):
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    events = spark.createDataFrame(
        [
            (1, "PushEvent", (1, "a/b"), ts(10, 9), dt.date(2024, 3, 10)),
            (2, "PushEvent", (1, "a/b"), ts(11, 9), dt.date(2024, 3, 11)),
            (3, "WatchEvent", (1, "a/b"), ts(11, 10), dt.date(2024, 3, 11)),
        ],
        "id long, type string, repo struct<id:long,name:string>, created_at timestamp, event_date date",
    )
    paper = spark.createDataFrame([("p1", dt.date(2024, 1, 5))], "paper_url string, date date")
    linked = spark.createDataFrame([("p1", "https://github.com/a/b")], "paper_url string, repo_url string")
    unlinked = spark.createDataFrame([("p1", "https://gitlab.com/a/b")], "paper_url string, repo_url string")
    root = scratch_folder(spark, "test-clear-shard")

    first = J.refresh_activity(spark, root, events, paper, linked, "2025-01-01")
    assert first.backfill
    assert W.scan_table(spark, root, J.ACTIVITY).count() == 2

    daily = J.refresh_activity(spark, root, events, paper, unlinked, "2024-03-11")
    assert not daily.backfill and daily.first_shard == dt.date(2024, 3, 10)
    rows = [(r.name, r.event_date) for r in W.scan_table(spark, root, J.ACTIVITY).collect()]
    assert rows == [("a/b", dt.date(2024, 3, 11))]


def test_repeated_window_keeps_committed_dependencies(spark):
    import base64
    import datetime as dt
    import json

    from papertrail.plans import jobs as J
    from papertrail.sources import warehouse as W
    from papertrail.sources.fs import scratch_folder

    day = dt.date(2024, 3, 9)
    paper = spark.createDataFrame([("p1", day), ("p2", day)], "paper_url string, date date")
    links = spark.createDataFrame(
        [("p1", "https://github.com/a/one"), ("p2", "https://github.com/b/two")], "paper_url string, repo_url string"
    )

    def landed(name, package):
        body = {"content": base64.b64encode(package.encode()).decode(), "encoding": "base64"}
        rows = [(name, "requirements.txt", json.dumps(body), dt.datetime(2024, 3, 9))]
        return spark.createDataFrame(rows, "name string, path string, body string, fetched_at timestamp")

    root = scratch_folder(spark, "test-repeated-window")
    J.refresh_dependencies(spark, root, paper, links, landed("a/one", "torch"), "2024-03-10")
    for _ in range(2):
        J.refresh_dependencies(spark, root, paper, links, landed("b/two", "jax"), "2024-03-10")
    rows = sorted((r.repo_url, r.repo_dep) for r in W.scan_table(spark, root, J.DEPS).collect())
    assert rows == [("https://github.com/a/one", "torch"), ("https://github.com/b/two", "jax")]


def test_push_id_under_two_repositories_counts_once_for_their_owner(spark):
    import datetime as dt

    from papertrail.plans import activity
    from papertrail.sources.fs import scratch_folder

    root = scratch_folder(spark, "test-owner")
    spark.createDataFrame(
        [("p", "https://github.com/o/x"), ("p", "https://github.com/o/y")], "paper_url string, repo_url string"
    ).write.parquet(f"{root}/link_dump.parquet")
    at = dt.datetime(2024, 3, 9)
    spark.createDataFrame(
        [(1, "PushEvent", (1, "u"), (n, f"o/{r}"), "{}", True, at, at.date()) for n, r in enumerate("xy")],
        "id long, type string, actor struct<id:long,login:string>, repo struct<id:long,name:string>, "
        "payload string, public boolean, created_at timestamp, event_date date",
    ).write.parquet(f"{root}/gh_archive.parquet")
    assert [tuple(r) for r in activity.owner_activity(spark, root).collect()] == [("o", 1, 2, 1)]
