"""Column functions on small rows built by the tests, including odd ones."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from papertrail.functions import (
    decode_file_payload,
    parse_date,
    pyproject_names,
    repo_key,
    requirement_names,
    requirement_tokens,
    url_host,
    url_owner,
)

REQUIREMENT_LINES = [
    ("torch==2.0", "torch", "torch"),
    ("torch >= 1.0", "torch ", "torch"),
    ("torch\r", "torch\r", "torch"),
    ("\ufefftorch", "\ufefftorch", "torch"),
    ("Keras<3", "Keras", "keras"),
    ("numpy~=1.2", "numpy~", "numpy"),
    ("scipy!=1.5", "scipy!", "scipy"),
    ("ray[tune]>=2", "ray[tune]", "ray"),
    ("tqdm # bars", "tqdm ", "tqdm"),
    ("six; python_version<'3'", "six; python_version", "six"),
    ("-r base.txt", "-r base.txt", None),
    ("git+https://x.example/a.git#egg=a", "git+https://x.example/a.git", None),
    ("  # note", "  ", None),
    ("# note", None, None),
    ("", None, None),
]


@pytest.mark.parametrize("line,raw,normalized", REQUIREMENT_LINES)
def test_requirement_line(spark, line, raw, normalized):
    row = spark.createDataFrame([(line,)], "text string").select(
        requirement_tokens("text").alias("raw"), requirement_names("text").alias("norm")
    ).first()
    assert row.raw == ([raw] if raw is not None else [])
    assert row.norm == ([normalized] if normalized is not None else [])


def test_requirement_file_keeps_repeats_and_order(spark):
    text = "# deps\ntorch>=1\n\nnumpy\ntorch>=1\n"
    row = spark.createDataFrame([(text,)], "text string").select(requirement_tokens("text").alias("t")).first()
    assert row.t == ["torch", "numpy", "torch"]


PYPROJECTS = [
    (
        "[tool.poetry.dependencies]\npython = '^3.9'\nkeras = {version = '2', extras = ['a']}\n"
        "scipy = '*'\n[build-system]\nrequires = ['x']\n",
        ["keras", "scipy"],
    ),
    ("[project]\ndependencies = [\n  \"torch>=2\",  # 'no' ]\n  'ray[tune]~=2.0',\n]\n", ["torch", "ray"]),
    ("[project]\ndependencies = ['a']\n[tool.poetry.dependencies]\nb = '1'\n", ["b", "a"]),
    ("[tool.black]\nline-length = 88\n", []),
    ("[tool.poetry.dependencies]\r\npython = \"^3.9\"\r\nTorch = \"*\"\r\n", ["Torch"]),
]


@pytest.mark.parametrize("text,expected", PYPROJECTS)
def test_pyproject_names(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(
        pyproject_names("text").alias("n"), pyproject_names("text", lower=True).alias("l")
    ).first()
    assert row.n == expected
    assert row.l == [e.lower() for e in expected]


URLS = [
    ("https://github.com/a/b", "github.com", "a", "a/b"),
    ("https://github.com/a/b/tree/main/src", "github.com", "a", "a/b"),
    ("https://github.com/A/b.git", "github.com", "A", "A/b.git"),
    ("https://github.com/a/", "github.com", "a", "a/"),
    ("https://github.com/a", "github.com", "a", None),
    ("http://github.com/a/b", "github.com", "a", None),
    ("https://gitlab.com/a/b", "gitlab.com", "a", None),
    ("https://example.org", "example.org", None, None),
    ("https://github.com/a/b?tab=1 ", "github.com", "a", "a/b?tab=1 "),
    ("nohost", None, None, None),
]


@pytest.mark.parametrize("url,host,owner,key", URLS)
def test_url_parts(spark, url, host, owner, key):
    row = spark.createDataFrame([(url,)], "u string").select(
        url_host("u").alias("h"), url_owner("u").alias("o"), repo_key("u").alias("k")
    ).first()
    assert (row.h, row.o, row.k) == (host, owner, key)


def _body(content, encoding):
    return json.dumps({"name": "x", "path": "requirements.txt", "content": content, "encoding": encoding})


PAYLOADS = [
    (_body("dG9y\nY2g=\n", "base64"), "torch"),
    (_body("", "base64"), ""),
    (_body("//50AA==", "base64"), None),
    (_body("torch", None), "torch"),
    (_body("", "none"), ""),
    (_body(base64.b64encode("\ufeffa\r\nb".encode()).decode(), "base64"), "\ufeffa\r\nb"),
    ("{not json", None),
    (json.dumps({"encoding": "base64"}), None),
    (None, None),
]


@pytest.mark.parametrize("body,text", PAYLOADS)
def test_decode_file_payload(spark, body, text):
    row = spark.createDataFrame([(body,)], "body string").select(decode_file_payload("body").alias("t")).first()
    assert row.t == text


DATES = [
    ("2019-05-17", dt.date(2019, 5, 17)),
    (" 2020-01-15 ", dt.date(2020, 1, 15)),
    ("2019-05", dt.date(2019, 5, 1)),
    ("2019", dt.date(2019, 1, 1)),
    ("2015-07-08T00:00:00", dt.date(2015, 7, 8)),
    ("2015-7-8 10:00", dt.date(2015, 7, 8)),
    ("2019-02-30", None),
    ("2019-13-01", None),
    ("17/08/2020", None),
    ("", None),
    ("   ", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "d string").select(parse_date("d").alias("p")).first()
    assert row.p == expected


def test_utc_boundaries_ignore_session_time_zone(spark):
    from papertrail.functions import month_of_timestamp, utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = (
            spark.range(1)
            .select(F.to_timestamp(F.lit("2024-03-01T02:00:00Z")).alias("ts"))
            .select(utc_date("ts").alias("d"), F.date_format(month_of_timestamp("ts"), "yyyy-MM-dd'T'HH:mmXXX").alias("m"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 3, 1)
    assert row.m.startswith("2024-02-29T16:00") or row.m.startswith("2024-03-01T00:00Z")


CANONICAL = [
    ("Owner/Repo", "owner/repo"),
    ("owner/repo.git", "owner/repo"),
    ("owner/repo/", "owner/repo"),
    ("owner/repo ", "owner/repo"),
    ("owner/repo?tab=readme", "owner/repo"),
    ("owner/Repo.GIT", "owner/repo"),
]


@pytest.mark.parametrize("key,canon", CANONICAL)
def test_canonical_repo_key(spark, key, canon):
    from papertrail.functions import canonical_repo_key

    row = spark.createDataFrame([(key,)], "k string").select(canonical_repo_key("k").alias("c")).first()
    assert row.c == canon
