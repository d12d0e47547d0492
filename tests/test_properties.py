"""Column functions against plain-Python versions on generated strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from papertrail.functions import parse_date, repo_key, requirement_tokens

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def py_parse_date(text):
    if text is None:
        return None
    m = re.match(r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T\s].*)?$", text, re.S | re.A)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def py_repo_key(url):
    if not url.startswith("https://github.com/"):
        return None
    parts = url.split("/")
    return parts[3] + "/" + parts[4] if len(parts) >= 5 else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
date_like = st.builds(
    lambda pad, y, m, d, tail, end: f"{pad}{y}{m}{d}{tail}{end}",
    st.sampled_from(["", " ", "  ", "\t"]),
    st.text(alphabet="0123456789", min_size=3, max_size=5),
    st.one_of(st.just(""), digits.map(lambda x: "-" + x)),
    st.one_of(st.just(""), digits.map(lambda x: "-" + x)),
    st.sampled_from(["", "T00:00:00", " 12:00", "T", "x", "/2020", " junk"]),
    st.sampled_from(["", " ", "  "]),
)
dates = st.lists(st.one_of(date_like, st.text(max_size=12), st.none()), min_size=1, max_size=40)

segment = st.text(alphabet="abcAB09-_.", max_size=6)
url_like = st.builds(
    lambda scheme, host, parts: scheme + host + "/".join(parts),
    st.sampled_from(["https://", "http://", "https://www.", ""]),
    st.sampled_from(["github.com/", "gitlab.com/", "GitHub.com/", "github.com", ""]),
    st.lists(segment, max_size=5),
)
urls = st.lists(url_like, min_size=1, max_size=40)

line = st.text(alphabet=st.sampled_from(list("ab =<>#~!;[]\r\t-") + ["\ufeff"]), max_size=12)
files = st.lists(st.lists(line, max_size=6).map("\n".join), min_size=1, max_size=10)


@FAST
@given(dates)
def test_parse_date_matches_python(spark, values):
    got = [r.p for r in spark.createDataFrame([(v,) for v in values], "d string").select(parse_date("d").alias("p")).collect()]
    assert got == [py_parse_date(v) for v in values]


@FAST
@given(urls)
def test_repo_key_matches_python(spark, values):
    got = [r.k for r in spark.createDataFrame([(v,) for v in values], "u string").select(repo_key("u").alias("k")).collect()]
    assert got == [py_repo_key(v) for v in values]


@FAST
@given(files)
def test_requirement_tokens_match_python(spark, texts):
    got = [r.t for r in spark.createDataFrame([(t,) for t in texts], "t string").select(requirement_tokens("t").alias("t")).collect()]
    want = [[tok for tok in (re.match(r"[^#<=>]*", ln).group(0) for ln in t.split("\n")) if tok] for t in texts]
    assert got == want


def _body(raw: bytes) -> str:
    import base64
    import json

    encoded = base64.b64encode(raw).decode()
    wrapped = "\n".join(encoded[i : i + 60] for i in range(0, len(encoded), 60)) + "\n"
    return json.dumps({"name": "x", "path": "requirements.txt", "content": wrapped, "encoding": "base64"})


@FAST
@given(st.lists(st.one_of(st.text(max_size=300).map(str.encode), st.binary(max_size=80)), min_size=1, max_size=20))
def test_decode_file_payload_round_trips(spark, payloads):
    from papertrail.functions import decode_file_payload

    rows = spark.createDataFrame([(_body(p),) for p in payloads], "b string").select(decode_file_payload("b").alias("t"))
    want = []
    for p in payloads:
        try:
            want.append(p.decode("utf-8"))
        except UnicodeDecodeError:
            want.append(None)
    assert [r.t for r in rows.collect()] == want


def py_pyproject_names(text: str) -> list:
    """Line- and character-scanning version of the pyproject rules, for comparison."""
    names, inside = [], False
    for line in text.split("\n"):
        if inside and line.startswith("["):
            inside = False
        if inside:
            m = re.match(r"""^[ \t]*["']?([A-Za-z0-9][A-Za-z0-9_.-]*)["']?[ \t]*=""", line)
            if m and m.group(1) != "python":
                names.append(m.group(1))
        if line.startswith("[tool.poetry.dependencies]"):
            inside = True
    start = re.search(r"(?m)^dependencies\s*=\s*\[", text)
    if start:
        i, items, closed = start.end(), [], False
        while i < len(text):
            c = text[i]
            if c in "\"'":
                j = text.find(c, i + 1)
                if j < 0:
                    break
                items.append(text[i : j + 1])
                i = j + 1
            elif c == "#":
                j = text.find("\n", i)
                i = len(text) if j < 0 else j
            elif c == "]":
                closed = True
                break
            else:
                i += 1
        if closed:
            for item in items:
                m = re.match(r"""^["']\s*([A-Za-z0-9][A-Za-z0-9_.-]*)""", item)
                if m:
                    names.append(m.group(1))
    return names


pkg = st.text(alphabet="abcXY01_.-", min_size=1, max_size=6)
poetry_line = st.builds(
    lambda q, n, v: f"{q}{n}{q} = {v}",
    st.sampled_from(["", '"', "'"]),
    st.one_of(pkg, st.just("python")),
    st.sampled_from(['"^1.0"', "{version = '2', extras = ['a']}", "'*'"]),
)
pep_item = st.one_of(
    st.builds(lambda q, n, s: f"{q}{n}{s}{q}", st.sampled_from(['"', "'"]), pkg, st.sampled_from(["", ">=2", "[x]~=1", " ; python_version<'3'".replace("'", "")])),
    st.just("# a comment ] with a bracket"),
    st.just('"weird]name>=1"'),
)
sections = st.lists(
    st.one_of(
        st.lists(poetry_line, max_size=4).map(lambda ls: "\n".join(["[tool.poetry.dependencies]"] + ls)),
        st.lists(pep_item, max_size=4).map(lambda its: "[project]\ndependencies = [\n  " + ",\n  ".join(its) + ",\n]"),
        st.just("[build-system]\nrequires = ['setuptools']"),
        st.just("[tool.black]\nline-length = 88"),
    ),
    max_size=4,
).map(lambda parts: "\n".join(parts) + "\n")


@FAST
@given(st.lists(sections, min_size=1, max_size=10))
def test_pyproject_names_match_scanner(spark, texts):
    from papertrail.functions import pyproject_names

    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(pyproject_names("t").alias("n")).collect()]
    assert got == [py_pyproject_names(t) for t in texts]
