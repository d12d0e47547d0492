"""Physical plans: partition pruning, pushdown, pruned reads, anti-joins, no Python."""

import io
from contextlib import redirect_stdout

import pytest

from papertrail.plans import activity, dependencies, papers, quality
from papertrail.sources import dumps
from papertrail.sources.fs import scratch_folder


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sharded(spark, sf0001):
    path = scratch_folder(spark, "test-shards")
    dumps.gh_archive(spark, sf0001).write.partitionBy("event_date").parquet(path)
    return path


def test_day_scan_prunes_shards(spark, sharded):
    day = dumps.scan_events_day(dumps.read_archive(spark, sharded), "2024-02-29")
    plan = plan_of(dumps.push_events(day))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-02-29" in plan
    assert "EqualTo(type,PushEvent)" in plan


def test_year_scan_prunes_shards(spark, sharded):
    year = dumps.scan_events_year(dumps.read_archive(spark, sharded), 2023)
    plan = plan_of(year)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2023-12-31" in plan


def test_sharded_and_single_file_archives_agree(spark, sharded, sf0001):
    a = dumps.scan_events_year(dumps.read_archive(spark, sharded), 2023).select("id", "event_date")
    b = dumps.scan_events_year(dumps.gh_archive(spark, sf0001), 2023).select("id", "event_date")
    assert sorted(a.collect()) == sorted(b.collect())


def test_github_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(papers.github_links(spark, sf0001))
    assert "StringStartsWith(repo_url,https://github.com/)" in plan


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = plan_of(papers.by_conference(spark, sf0001))
    assert "ReadSchema: struct<proceeding:string>" in plan
    plan = plan_of(activity.push_events_day(spark, sf0001))
    assert "ReadSchema: struct<type:string,repo:struct<name:string>,created_at:timestamp,event_date:date>" in plan


def test_manifest_paths_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(dependencies.resolve_manifest(spark, sf0001))
    assert "In(path, [pyproject.toml,requirements.txt])" in plan


def test_work_list_is_an_anti_join(spark, sf0001):
    plan = plan_of(dependencies.pending_links(spark, sf0001))
    assert "LeftAnti" in plan


@pytest.mark.parametrize(
    "query",
    [
        papers.monthly_paper_with_repo_ratio,
        papers.top_github_paper_publishers,
        dependencies.extract_dependencies,
        dependencies.deps_per_repo,
        activity.repo_actions,
        activity.first_push_after_publication,
        activity.top_active_repos_by_year,
        quality.duplicate_papers,
        quality.link_spelling_mismatches,
    ],
)
def test_no_python_evaluation(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan


def test_top_ten_per_year_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(activity.top_active_repos_by_year(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2
