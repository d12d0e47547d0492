"""Loads from JSON dumps built by the tests: declared columns, parsing, refusal of bad input."""

import datetime
import gzip
import json

import pytest

from papertrail.plans import jobs as J
from papertrail.sources import warehouse as W
from papertrail.sources.fs import scratch_folder


def _paper(url, date="2023-05-01", title="T"):
    # Made-up catalogue records shaped like the papers dump.
    return {
        "paper_url": url,
        "arxiv_id": None,
        "title": title,
        "abstract": "A",
        "url_abs": None,
        "url_pdf": None,
        "proceeding": "CONF 2023 5",
        "authors": ["x"],
        "tasks": [],
        "methods": [],
        "date": date,
    }


def _write_gz(path, text):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_json_dump_loads_with_declared_columns(spark, tmp_path):
    dump = tmp_path / "papers.json.gz"
    _write_gz(dump, json.dumps([_paper("p1"), _paper("p1", date=" 2019-05 "), _paper("p2", date="31/12/2020")]))
    root = scratch_folder(spark, "test-load")
    J.load_papers(spark, str(dump), root)
    rows = sorted((r.paper_url, str(r.date)) for r in W.scan_table(spark, root, "paper").collect())
    assert rows == [("p1", "2019-05-01"), ("p1", "2023-05-01"), ("p2", "None")]
    assert W.scan_table(spark, root, "paper").columns == [
        "paper_url", "arxiv_id", "title", "abstract", "url_abs", "url_pdf", "proceeding", "date"
    ]


@pytest.mark.parametrize(
    "bad_text",
    [
        json.dumps([_paper("p9"), _paper(None)]),
        '[{"paper_url": "p9", "title": "x"},]',
    ],
    ids=["null-key", "trailing-comma"],
)
def test_bad_dump_keeps_previous_version(spark, tmp_path, bad_text):
    good, bad = tmp_path / "good.json.gz", tmp_path / "bad.json.gz"
    _write_gz(good, json.dumps([_paper("p1"), _paper("p2")]))
    _write_gz(bad, bad_text)
    root = scratch_folder(spark, "test-bad-load")
    first = J.load_papers(spark, str(good), root)
    with pytest.raises(Exception):
        J.load_papers(spark, str(bad), root)
    assert W.current_version(spark, root, "paper") == first
    assert sorted(r.paper_url for r in W.scan_table(spark, root, "paper").collect()) == ["p1", "p2"]


def test_links_load_refuses_null_repo_url(spark, tmp_path):
    dump = tmp_path / "links.json.gz"
    _write_gz(dump, json.dumps([{"paper_url": "p1", "repo_url": None, "is_official": True}]))
    root = scratch_folder(spark, "test-bad-links")
    with pytest.raises(Exception):
        J.load_links(spark, str(dump), root)
    assert not W.table_exists(spark, root, "paper_repo")


def test_reload_gives_same_table(spark, tmp_path):
    dump = tmp_path / "links.json.gz"
    links = [{"paper_url": "p1", "repo_url": "https://github.com/a/b ", "mentioned_in_paper": None, "is_official": False}] * 2
    _write_gz(dump, json.dumps(links))
    root = scratch_folder(spark, "test-reload")
    J.load_links(spark, str(dump), root)
    first = sorted(map(tuple, W.scan_table(spark, root, "paper_repo").collect()))
    J.load_links(spark, str(dump), root)
    assert sorted(map(tuple, W.scan_table(spark, root, "paper_repo").collect())) == first
    assert first == [("p1", "https://github.com/a/b ", None, None)] * 2


def test_tag_lists_of_any_shape_do_not_block_a_load(spark, tmp_path):
    dump = tmp_path / "papers.json.gz"
    record = _paper("p1")
    record["tasks"] = [{"task": "Segmentation", "categories": ["Vision"]}]
    record["methods"] = [{"name": "Adam", "full_name": "Adam"}]
    _write_gz(dump, json.dumps([record]))
    root = scratch_folder(spark, "test-tag-lists")
    J.load_papers(spark, str(dump), root)
    assert [r.paper_url for r in W.scan_table(spark, root, "paper").collect()] == ["p1"]


def test_materialize_sql_binds_typed_parameters(spark, tmp_path):
    dump = tmp_path / "papers.json.gz"
    _write_gz(dump, json.dumps([_paper("p1", date="2019-01-02"), _paper("p2", date="2023-03-04")]))
    root = scratch_folder(spark, "test-sql")
    J.load_papers(spark, str(dump), root)
    stored = W.materialize_sql(
        spark, "SELECT paper_url FROM paper WHERE date >= :since", root, "recent", args={"since": datetime.date(2020, 1, 1)}
    )
    assert [r.paper_url for r in stored.collect()] == ["p2"]
    assert W.table_exists(spark, root, "recent")
