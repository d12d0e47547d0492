"""Manifest queries against plain-Python versions written line by line from their rules."""

import base64
import binascii
import datetime
import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from papertrail.plans import dependencies as D


def decode(body):
    if body is None: return None
    try: j = json.loads(body)
    except Exception: return None
    if not isinstance(j, dict): return None
    c = j.get("content"); e = j.get("encoding")
    if c is None: return None
    if e == "base64":
        cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", c)
        try: b = base64.b64decode(cleaned)
        except binascii.Error: return None
        try: return b.decode("utf-8")
        except UnicodeDecodeError: return None
    return c

def req_tokens(text):
    out = []
    for line in text.split("\n"):
        tok = re.match(r"[^#<=>]*", line).group(0)
        if tok: out.append(tok)
    return out

def req_names(text):
    out = []
    for line in text.split("\n"):
        m = re.match(r"^[\s\ufeff]*([A-Za-z0-9][A-Za-z0-9_.-]*)\s*(?:$|[\[(;@#<=>!~])", line)
        if m: out.append(m.group(1).lower())
    return out

def py_names(text):
    out = []
    lines = text.split("\n")
    # Poetry: from a line '[tool.poetry.dependencies]' up to the next line starting with '['
    inside = False
    for line in lines:
        if inside and line.startswith("["): inside = False
        if inside:
            m = re.match(r"""^[ \t]*["']?([A-Za-z0-9][A-Za-z0-9_.-]*)["']?[ \t]*=""", line)
            if m and m.group(1) != "python": out.append(m.group(1))
        if line.startswith("[tool.poetry.dependencies]"): inside = True
    m = re.search(r"""(?m)^dependencies\s*=\s*\[((?:"[^"]*"|'[^']*'|#[^\n]*|[^\]"'#])*)\]""", text)
    if m:
        for item in re.findall(r"""#[^\n]*|"[^"]*"|'[^']*'""", m.group(1)):
            if item.startswith("#"): continue
            n = re.match(r"""^["']\s*([A-Za-z0-9][A-Za-z0-9_.-]*)""", item)
            if n: out.append(n.group(1))
    return out

def key(url):
    if not url.startswith("https://github.com/"): return None
    parts = url.split("/")
    return parts[3] + "/" + parts[4] if len(parts) >= 5 else None

def pdate(t):
    if t is None: return None
    m = re.match(r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$", t.strip(), re.S)
    if not m: return None
    try: return datetime.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError: return None


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder beside the scale folders")
    return path


@pytest.fixture
def texts(data):
    rf = pd.read_parquet(f"{data}/repo_file.parquet")
    return {(n, p): decode(b) for n, p, b in zip(rf.name, rf.path, rf.body)}


def test_decode_file_payload(spark, data, texts):
    got = {(r.name, r.path): r.text for r in D.decode_file_payload(spark, data).collect()}
    assert got == texts


def test_requirement_and_pyproject_tokens(spark, data, texts):
    def expected(path, fn):
        return Counter((n, t) for (n, p), x in texts.items() if p == path and x is not None for t in fn(x))

    assert Counter(map(tuple, D.requirements_deps(spark, data).collect())) == expected("requirements.txt", req_tokens)
    assert Counter(map(tuple, D.requirements_deps_normalized(spark, data).collect())) == expected(
        "requirements.txt", req_names
    )
    assert Counter(map(tuple, D.pyproject_deps(spark, data).collect())) == expected("pyproject.toml", py_names)


def test_manifests_and_dependency_rows(spark, data, texts):
    man = {}
    for (n, p), x in texts.items():
        if x is None:
            continue
        if p == "requirements.txt":
            man[n] = (p, x)
        elif p == "pyproject.toml" and man.get(n, (None,))[0] != "requirements.txt":
            man[n] = (p, x)
    papers = pd.read_parquet(f"{data}/paper_dump.parquet")
    links = pd.read_parquet(f"{data}/link_dump.parquet")
    recent = Counter(u for u, t in zip(papers.paper_url, papers.date) if (pdate(t) or datetime.date(1, 1, 1)) >= datetime.date(2023, 1, 1))
    rows = Counter()
    for u, r in zip(links.paper_url, links.repo_url):
        k = key(r)
        if recent.get(u) and k and k in man:
            p, x = man[k]
            for t in req_tokens(x) if p == "requirements.txt" else py_names(x):
                rows[(u, r, t)] += recent[u]
    assert Counter(map(tuple, D.extract_dependencies(spark, data).collect())) == rows
    keys = {key(r) for r in links.repo_url if key(r)}
    assert set(map(tuple, D.resolve_manifest(spark, data).collect())) == {(k, *man[k]) for k in keys if k in man}
