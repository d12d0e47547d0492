"""Connected components against a union-find over the same edges."""

import pandas as pd

from papertrail.operators import components
from papertrail.operators.components import owner_groups, paper_components
from papertrail.plans import graphs


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def _expected_paper_components(pairs):
    find = _union_find([(("p", p), ("r", r)) for p, r in pairs])
    comp = {}
    for p, r in pairs:
        comp.setdefault(find(("p", p)), (set(), set()))
        comp[find(("p", p))][0].add(p)
        comp[find(("p", p))][1].add(r)
    out = {}
    for papers, repos in comp.values():
        for p in papers:
            out[p] = (min(papers, key=lambda s: s.encode()), len(papers), len(repos))
    return out


def test_paper_components_small_graph(spark):
    # A chain p1-rA-p2-rB-p3, a star around rC, a lone pair and a repeated edge.
    pairs = [("p3", "rB"), ("p2", "rB"), ("p2", "rA"), ("p1", "rA"), ("p9", "rC"), ("p8", "rC"),
             ("p7", "rC"), ("p5", "rD"), ("p5", "rD")]
    df = spark.createDataFrame(pairs, "paper_url string, repo_key string")
    got = {r.paper_url: (r.component, r.papers, r.repos) for r in paper_components(df).collect()}
    assert got == _expected_paper_components(pairs)


def test_long_chain_converges(spark):
    pairs = [(f"p{i:03d}", f"r{i:03d}") for i in range(40)] + [(f"p{i + 1:03d}", f"r{i:03d}") for i in range(39)]
    df = spark.createDataFrame(pairs, "paper_url string, repo_key string")
    got = {r.paper_url: (r.component, r.papers, r.repos) for r in paper_components(df).collect()}
    assert set(got.values()) == {("p000", 40, 40)}


def test_paper_repo_components_matches_union_find(spark, sf001):
    links = pd.read_parquet(f"{sf001}/link_dump.parquet")
    pairs = []
    for p, u in zip(links.paper_url, links.repo_url):
        if u.startswith("https://github.com/"):
            parts = u.split("/")
            if len(parts) >= 5:
                pairs.append((p, parts[3] + "/" + parts[4]))
    got = {r.paper_url: (r.component, r.papers, r.repos) for r in graphs.paper_repo_components(spark, sf001).collect()}
    assert got == _expected_paper_components(pairs)


def test_owner_reach_matches_union_find(spark, sf001):
    links = pd.read_parquet(f"{sf001}/link_dump.parquet")
    edges = set()
    for p, u in zip(links.paper_url, links.repo_url):
        if u.startswith("https://github.com/"):
            parts = u.split("/")
            if len(parts) >= 4 and parts[3] != "":
                edges.add((parts[3], p))
    find = _union_find([(("o", o), ("p", p)) for o, p in edges])
    groups = {}
    for o, _ in edges:
        groups.setdefault(find(("o", o)), set()).add(o)
    expected = {}
    for owners in groups.values():
        for o in owners:
            expected[o] = (min(owners, key=lambda s: s.encode()), len(owners))
    got = {r.owner: (r.group_root, r.group_size) for r in graphs.owner_reach(spark, sf001).collect()}
    assert got == expected


def test_owner_groups_small(spark):
    edges = spark.createDataFrame([("b", "p1"), ("a", "p1"), ("c", "p2"), ("b", "p2"), ("z", "p3")], "owner string, paper_url string")
    got = {r.owner: (r.group_root, r.group_size) for r in owner_groups(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "z": ("z", 1)}


def test_rounds_only_move_numbers_of_nodes_that_share_something(spark, monkeypatch):
    seen = []
    whole = components.least_reachable
    monkeypatch.setattr(components, "least_reachable", lambda edges, *ends: seen.append(edges.select(*ends)) or whole(edges, *ends))
    edges = [("a", "p1"), ("b", "p1"), ("b", "p1"), ("c", "p2"), ("c", "p3"), ("d", None)]
    found = owner_groups(spark.createDataFrame(edges, "owner string, paper_url string")).collect()
    assert {tuple(r) for r in found} == {("a", "a", 2), ("b", "a", 2), ("c", "c", 1)}
    assert [kind for _, kind in seen[0].dtypes] == ["bigint", "bigint"]
    assert seen[0].distinct().count() == 1


def test_groups_are_joined_without_spark_s_driver(spark):
    edges = spark.createDataFrame([("a", "p1"), ("b", "p1")], "owner string, paper_url string")
    assert "Broadcast" not in owner_groups(edges)._jdf.queryExecution().executedPlan().toString()
