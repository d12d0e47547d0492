"""Connected components, as an iterative DataFrame job.

Every node starts with the least of itself and its neighbours as its label. A round hands
each node the least label among its neighbours, then replaces each label by its label's own
label, which halves chains. Rounds repeat until no node learns a smaller label from a
neighbour. A round's labels are written under the session's checkpoint folder, so lineage
stays short and a lost executor repeats one round only.

Labels shared by a giant component and nodes with very many neighbours are hot join keys.
Both inputs of those joins are read straight from stored tables, so adaptive execution
splits such a key over several tasks, and the minimum of a node's labels is combined
before the shuffle. These joins are merged, never broadcast: a table for each round would add up
in Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.sources.fs import stored


def least_reachable(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Least node reachable from each node of an undirected graph: ``node``, ``label``.

    ``edges`` holds one row per edge, in either direction; repeats and edges from a node
    to itself are fine, and rows with a null end are left out. Both ends have one type.
    """
    one_way = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    both_ways = stored(one_way.union(one_way.select("b", "a")).distinct(), "edges")
    labels = stored(
        both_ways.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels"
    )
    while True:
        heard = both_ways.join(labels.hint("merge"), F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        own = labels.select("node", "label", F.col("label").alias("own"))
        hooked = stored(
            own.unionByName(heard, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("own").alias("own")),
            "labels",
        )
        if hooked.where(F.col("label") < F.col("own")).isEmpty():
            return labels
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        labels = stored(hooked.join(parents.hint("merge"), "label").select("node", F.col("parent").alias("label")), "labels")


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a bipartite graph: ``node``, ``label``, ``lefts``, ``rights``.

    ``edges`` holds one row per edge between ``left`` and ``right`` nodes (repeats are fine).
    Each left node with an edge gets one row, with its component's least left node as
    ``label`` and how many different nodes of each side the component has.

    Left nodes are numbered, so the rounds only move numbers. All left nodes of a right node are
    tied to the least number among them, which connects the same left nodes without the right ones.
    """
    pairs = edges.select(F.col(left).alias("node"), F.col(right).alias("right")).dropna()
    nodes = stored(pairs.select("node").distinct().withColumn("number", F.monotonically_increasing_id()), "nodes")
    numbered = stored(pairs.join(nodes.hint("merge"), "node").select("right", "number"), "edges")
    hubs = stored(numbered.groupBy("right").agg(F.min("number").alias("hub")), "hubs")
    ties = numbered.join(hubs.hint("merge"), "right").where("number <> hub")
    labels = least_reachable(ties, "number", "hub").toDF("number", "component")
    placed = nodes.join(labels.hint("merge"), "number", "left").withColumn("component", F.coalesce("component", "number"))
    placed = stored(placed, "components")
    lefts = placed.groupBy("component").agg(F.min("node").alias("label"), F.count(F.lit(1)).alias("lefts"))
    rights = hubs.join(placed.hint("merge"), F.col("hub") == F.col("number")).groupBy("component").agg(F.count(F.lit(1)).alias("rights"))
    sizes = stored(lefts.join(rights.hint("merge"), "component"), "sizes")
    return placed.join(sizes.hint("merge"), "component").select("node", "label", "lefts", "rights")


def paper_components(edges: DataFrame) -> DataFrame:
    """Per paper with an edge: ``paper_url``, ``component``, ``papers``, ``repos``.

    ``edges`` has ``paper_url`` and ``repo_key``; the component is named by its least
    paper_url, and counts are distinct papers and keys in it.
    """
    return component_labels(edges, "paper_url", "repo_key").toDF("paper_url", "component", "papers", "repos")


def owner_groups(edges: DataFrame) -> DataFrame:
    """Per owner: ``owner``, ``group_root`` (least owner of its group), ``group_size``.

    ``edges`` has ``owner`` and ``paper_url``: owners connect through shared papers.
    """
    return component_labels(edges, "owner", "paper_url").drop("rights").toDF("owner", "group_root", "group_size")
