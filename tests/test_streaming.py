"""Monthly activity counts stay whole when a job dies while it writes a batch."""

import datetime as dt
import shutil

from papertrail.streaming import archive as S


def _shard(spark, folder, number, names):
    # Made-up pushes of one shard.
    rows = [
        (number * 100 + i, "PushEvent", (1, name), (1,), dt.datetime(2024, 1, 1 + number, 12)) for i, name in enumerate(names)
    ]
    events = spark.createDataFrame(
        rows, "id long, type string, repo struct<id: long, name: string>, actor struct<id: long>, created_at timestamp"
    )
    events.coalesce(1).write.mode("append").parquet(f"{folder}/event_date=2024-01-0{1 + number}")


def test_a_half_written_batch_is_replayed_in_full(spark, tmp_path):
    source, root, progress = (str(tmp_path / name) for name in ("events", "tables", "progress"))
    paper = spark.createDataFrame([("p", dt.date(2023, 5, 1))], "paper_url string, date date")
    links = spark.createDataFrame(
        [("p", "https://github.com/a/x"), ("p", "https://github.com/a/y")], "paper_url string, repo_url string"
    )

    def run():
        S.start_repo_actions(S.archive_stream(spark, source), paper, links, root, progress, hot=[]).awaitTermination()
        return sorted((r.repo, r.push_count) for r in S.read_repo_actions(spark, root).collect())

    _shard(spark, source, 0, ["a/x", "a/x", "a/y"])
    assert run() == [("a/x", 2), ("a/y", 1)]
    _shard(spark, source, 1, ["a/x", "b/z"])
    assert run() == [("a/x", 3), ("a/y", 1)]
    # The job died in its second batch: its output is gone and its commit was never noted.
    shutil.rmtree(tmp_path / "tables" / "repo_actions" / "batch_id=1")
    for entry in (tmp_path / "progress" / "commits").glob("*1*"):
        entry.unlink()
    assert run() == [("a/x", 3), ("a/y", 1)]
