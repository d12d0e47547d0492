"""Stored tables: appends by batch, SQL over derived tables, history of reports, clean-up."""

import datetime as dt

import pyarrow as pa
import pytest

from papertrail.plans import jobs as J
from papertrail.sources import fs
from papertrail.sources import warehouse as W
from pyspark.sql import functions as F


@pytest.fixture
def root(spark):
    return fs.scratch_folder(spark, "test-warehouse")


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def rows(spark, root, name):
    return sorted(tuple(r) for r in W.scan_table(spark, root, name).collect())


def test_append_adds_a_batch_once(spark, root):
    assert W.write_append(numbers(spark, 1, 1), root, "log", "a")
    assert W.write_append(numbers(spark, 2), root, "log", "b")
    assert not W.write_append(numbers(spark, 9), root, "log", "a")
    assert rows(spark, root, "log") == [(1,), (1,), (2,)]


def test_failed_append_leaves_the_table_and_can_run_again(spark, root):
    W.write_append(numbers(spark, 1), root, "log", "a")
    failing = spark.range(0, 100, 1, 4).selectExpr("CAST(if(id < 90, id, raise_error('stopped')) AS INT) AS n")
    with pytest.raises(Exception, match="stopped"):
        W.write_append(failing, root, "log", "b")
    assert rows(spark, root, "log") == [(1,)]
    assert W.write_append(numbers(spark, 2), root, "log", "b")
    assert rows(spark, root, "log") == [(1,), (2,)]


def test_snapshots_and_partitioned_tables_take_no_batches(spark, root):
    W.write_overwrite(numbers(spark, 1), root, "report")
    for name in ("report", J.DEPS):
        with pytest.raises(ValueError, match="batches"):
            W.write_append(numbers(spark, 1), root, name, "a")


def test_sql_reads_reports_batches_and_derived_tables(spark, root):
    W.write_overwrite(numbers(spark, 1, 2), root, "report")
    W.write_append(numbers(spark, 10), root, "log", "a")
    W.materialize_sql(spark, "SELECT sum(n) AS n FROM report", root, "total")
    W.materialize_sql(spark, "SELECT t.n + l.n + :more AS n FROM total t JOIN log l", root, "both", args={"more": 100})
    assert rows(spark, root, "both") == [(113,)]
    W.materialize_sql(spark, "SELECT n + 1 AS n FROM both", root, "both")
    assert rows(spark, root, "both") == [(114,)]


@pytest.mark.parametrize("sql", ["SELECT nothing FROM report", "SELECT raise_error('stopped') AS n FROM report"])
def test_failing_statement_keeps_the_old_table(spark, root, sql):
    W.write_overwrite(numbers(spark, 1), root, "report")
    W.materialize_sql(spark, "SELECT n FROM report", root, "derived")
    with pytest.raises(Exception):
        W.materialize_sql(spark, sql, root, "derived")
    assert rows(spark, root, "derived") == [(1,)]


def test_sql_never_replaces_tables_that_jobs_keep(spark, root):
    W.write_append(numbers(spark, 1), root, "log", "a")
    for name in ("paper", J.DEPS, J.ACTIVITY, "log"):
        with pytest.raises(ValueError, match="kept by a job"):
            W.materialize_sql(spark, "SELECT 1 AS n", root, name)


def test_history_keeps_earlier_dates_as_they_were(spark, root):
    def store(run, *packages):
        deps = spark.createDataFrame([("p", "u", d, run) for d in packages], "paper_url string, repo_url string, repo_dep string, run string")
        W.replace_partitions(deps, root, J.DEPS)

    store("1", "torch", "torch", "numpy ")
    assert J.record_reports(spark, root, "2024-06-01")
    store("2", "keras")
    assert J.record_reports(spark, root, "2024-06-02")
    store("3", "jax")
    assert not J.record_reports(spark, root, "2024-06-02")
    first, second = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    libs, frameworks = "top_libs_in_research", "dl_framework_counts"
    assert rows(spark, root, J.HISTORY) == sorted(
        [(first, libs, "torch", 2), (first, libs, "numpy ", 1), (first, frameworks, "torch", 2)]
        + [(second, libs, "torch", 2), (second, libs, "numpy ", 1), (second, libs, "keras", 1)]
        + [(second, frameworks, "torch", 2), (second, frameworks, "keras", 1)]
    )


def test_creations_leave_out_branches_and_tags(spark, root):
    at = dt.datetime(2020, 5, 1)
    kinds = ['{"ref_type": "repository"}', '{"ref_type":"branch","ref":"repository"}', "no json", None]
    events = [("CreateEvent", (i, f"o/{i}"), kind, at, dt.date(2020, 5, 1)) for i, kind in enumerate(kinds)]
    events += [("PushEvent", (9, "o/9"), kinds[0], at, dt.date(2020, 5, 1)), ("CreateEvent", (8, "o/8"), kinds[0], at, dt.date(2021, 1, 1))]
    archive = spark.createDataFrame(events, "type string, repo struct<id:long,name:string>, payload string, created_at timestamp, event_date date")
    assert J.append_creations(archive, root, 2020) and not J.append_creations(archive, root, 2020)
    assert [r[0] for r in rows(spark, root, J.CREATIONS)] == ["o/0"]


def test_clean_up_keeps_recent_loads_and_the_newest_of_each_table(spark, root):
    days = [dt.date(2024, 5, 1), dt.date(2024, 5, 13), dt.date(2024, 6, 12)]
    for number, day in enumerate(days):
        W.write_overwrite(numbers(spark, *range(number + 1)), root, "report", day)
    W.write_overwrite(numbers(spark, 7), root, "old", days[0])
    W.write_overwrite(numbers(spark, 7), root, "undated")
    assert list(W.remove_old_loads(spark, root, days[-1]).values()) == [True]
    assert W.remove_old_loads(spark, root, days[-1]) == {}
    left = sorted(tuple(r) for r in W.load_counts(spark, root).collect())
    assert left == [("old", days[0], 1), ("report", days[1], 2), ("report", days[2], 3)]


def test_loads_of_other_applications_are_listed_but_not_deleted(spark, root, monkeypatch):
    for day in (dt.date(2024, 1, 1), dt.date(2024, 6, 1)):
        W.write_overwrite(numbers(spark, 1), root, "report", day)
    monkeypatch.setattr(fs, "_written", set())
    assert list(W.remove_old_loads(spark, root, dt.date(2024, 6, 1)).values()) == [False]
    assert W.load_counts(spark, root).count() == 2


def test_temporary_tables_go_when_their_block_ends(spark):
    before = fs.stored(numbers(spark, 1), "kept")
    with fs.temporary_tables(spark):
        inside = fs.stored(numbers(spark, 2), "temporary")
        folder = inside.inputFiles()[0].rpartition("/")[0]
        assert fs.exists(spark, folder)
    assert not fs.exists(spark, folder) and before.count() == 1


def test_stored_result_outlives_the_tables_before_it(spark):
    steps = []

    def make():
        steps.append(fs.stored(spark.range(5), "step"))
        return steps[0].where("id > 2")

    with fs.temporary_tables(spark):
        result = fs.stored_result(spark, make, "result")
        assert not fs.exists(spark, steps[0].inputFiles()[0])
        assert sorted(r.id for r in result.collect()) == [3, 4]
    assert not fs.exists(spark, result.inputFiles()[0])


def test_long_texts_reach_python_workers_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 5000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r.size for r in fs.stored(sizes, "sizes").collect()) < 2 * fs.BATCH_BYTES
