"""A Merkle manifest of a corpus: one hash for all documents, and a proof for each.

Documents are the leaves of one tree per language, in the order of their ids, and the roots
of these trees are the leaves of a last one. Eight neighbouring nodes make a run, whose hashes
together give their parent. In each level, window functions with fixed offsets fetch a node's
neighbours: ``lag`` those before it and ``lead`` those after it, masked where the run begins or
ends. A run's first node sees the whole run that way and hashes the parent.

Runs don't touch each other, so a level is cut into blocks of whole runs and a language of
any size spreads over all tasks. Places come from a range partitioning, not from a window over
a whole language. A proof is the hashes beside a document's path to the root: whoever holds it can check
the document without the rest of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from papertrail.sources.fs import stored

FANOUT = 8
# Nodes of a level that one window partition holds: whole runs.
BLOCK = FANOUT * 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def leaf_hash(fields: dict[str, Column]) -> Column:
    """Hash of a row: every value with its length in bytes, so that no two rows read the same."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*(part(fields[name]) for name in FIELDS)))


def with_places(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``place`` (from 0) in its ``tree``, by the order given, and the tree's ``size``.

    Rows are sorted in ranges. A small count per range and tree then tells where each range
    starts, so no task gets a whole tree.
    """
    keys = ["tree", *order]
    ranges = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The id holds the range in its upper bits and the place there in its lower 33.
    ranges = stored(ranges.withColumn("id", F.monotonically_increasing_id()), "ordered")
    ranges = ranges.withColumn("range", F.shiftright("id", 33))
    starts = ranges.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = W.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(W.unboundedPreceding, -1))
    starts = stored(starts.select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")), "ranges")
    placed = ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("id") - F.col("first") + F.col("before"))
    return placed.drop("id", "range", "first", "before")


def _siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``before`` and ``after``: the hashes of a node's run on either side of it."""
    run = W.partitionBy("tree", F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    lags = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(FANOUT - 1, 0, -1)]
    leads = [F.when(slot + k < length, F.lead("hash", k).over(run)) for k in range(1, FANOUT)]
    return nodes.select("*", F.concat_ws("", *lags).alias("before"), F.concat_ws("", *leads).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees from the leaves up; a tree's last node has ``size`` 1."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = []
    nodes = leaves
    while largest:
        level = stored(_siblings(nodes), "level")
        levels.append(level)
        nodes = level.where((F.col("size") > 1) & (F.col("place") % FANOUT == 0)).select(
            "tree",
            F.expr(f"place div {FANOUT}").alias("place"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            digest(F.concat("hash", "after")).alias("hash"),
        )
        largest = -(-largest // FANOUT) if largest > 1 else 0
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    tops = [level.where("size = 1").select("tree", "hash") for level in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _proofs(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves with the ``path`` from each to the root, given the paths of the trees' tops.

    A path lists the hashes before and after the node, level by level. ``ends`` has ``tree``,
    ``path`` and further columns, which all leaves of the tree get.
    """
    # A top has no parent in its tree, so it looks for the tree's end, kept under place -1.
    ends = stored(ends.withColumn("up", F.lit(-1).cast("long")), "ends")
    extra = [c for c in ends.columns if c not in ("tree", "up", "path")]
    parents = ends
    up = F.when(F.col("size") > 1, F.expr(f"place div {FANOUT}")).otherwise(-1).alias("up")
    here = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    for number, level in reversed(list(enumerate(levels))):
        joined = level.select("*", up).join(parents, ["tree", "up"])
        found = joined.withColumn("path", F.concat(here, "path"))
        if number:
            nodes = found.select("tree", F.col("place").alias("up"), "path", *extra)
            parents = stored(ends.select(nodes.columns).union(nodes), "paths")
    return found


def manifest(documents: DataFrame, changed: Column | None = None) -> DataFrame:
    """Hashes every document into one root and proves each against it.

    ``documents`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. ``changed`` gives
    the texts of a copy to be checked, and defaults to the texts themselves. Returns a row per
    row of ``documents``: ``doc_id``, ``leaf`` (its hash), ``subroot`` (of its language), ``root``,
    ``path`` (hashes ``before`` and ``after`` the node in each level), ``folded_root`` (the root that
    follows from the changed text and that path) and ``verified`` (whether it is the root).

    A null differs from an empty value in any column. Rows without a language have a tree of their own,
    the first. Rows that share a ``doc_id`` are ordered by their hash; equal rows are leaves of
    their own. Other columns are ignored. An empty table gives an empty result.
    """
    fields = {name: F.col(name) for name in FIELDS}
    # "-" sorts before "=", so the tree without a language comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("-")).alias("tree")
    copy = leaf_hash(fields | {"text": changed}) if changed is not None else leaf_hash(fields)
    leaves = stored(documents.select(tree, "doc_id", leaf_hash(fields).alias("hash"), copy.alias("copy")), "leaves")
    levels = _levels(with_places(leaves, ["doc_id", "hash"]))
    if not levels:
        schema = "doc_id long, leaf string, subroot string, root string, path array<struct<before:string,after:string>>, folded_root string, verified boolean"
        return documents.sparkSession.createDataFrame([], schema)

    languages = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("language"), "hash")
    upper = _levels(with_places(languages, ["language"]))
    empty = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    roots = _proofs(upper, _tops(upper).select("tree", empty, F.col("hash").alias("root")))
    found = _proofs(levels, roots.select(F.col("language").alias("tree"), "path", F.col("hash").alias("subroot"), "root"))
    folded = F.aggregate("path", F.col("copy"), lambda node, step: digest(F.concat(step["before"], node, step["after"])))
    found = found.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_hash(path: str = "path") -> Column:
    """One hash for all hashes of a proof, in order."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def lowered(text: str = "text") -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, ALPHABET, ALPHABET.lower())
