"""Near-duplicate embeddings by iterative quantization and multi-index Hamming tables.

A rotation is learned that spreads the vectors' variance evenly over all axes and puts them
close to the corners of a cube; the signs after rotation are a balanced binary code. Two
rotations from different starts give two codes. Codes are cut into parts, and each part is the
key of a table. A vector looks up its own part and all parts that differ from it in one bit, so
close vectors meet in at least one table almost surely. Pairs whose codes are close enough are
then compared by the cosine of the original vectors, which alone decides.

Equal vectors are one class from the start, so a crowd of copies is indexed once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.llm.folds import sampled
from papertrail.operators.components import least_reachable
from papertrail.sources.fs import stored

MIN_COSINE = 0.9
# Vectors that the rotations are fitted on, about. All vectors are indexed.
SAMPLE_VECTORS = 20_000
CODES = 2
PART_BITS = 16
ROUNDS = 40
# Greatest part of a code's bits in which compared vectors may differ: at a cosine of 0.9 the
# expected part is 0.14.
MOST_DIFFERENT = 0.3


def fit_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A projection whose signs are a balanced code: principal axes, then a learned rotation."""
    size = vectors.shape[1]
    axes = np.linalg.eigh(vectors.T @ vectors)[1]
    reduced = vectors @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(ROUNDS):
        corners = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(corners.T @ reduced)
        rotation = (left @ right).T
    return axes @ rotation


def _unit(column: str) -> Column:
    """The vector in double precision at length one; null if it has no direction."""
    values = F.transform(column, lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite & (length > 0), F.transform(values, lambda x: x / length))


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, most: int = SAMPLE_VECTORS) -> DataFrame:
    """Links vectors whose cosine is at least ``min_cosine`` and groups them over links.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers, one length for all). Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (least ``vec_id``
    reachable, itself included) and ``kept`` (whether these are equal), a row per row given.

    A vector that is null, empty, zero or holds null or non-finite numbers links with nothing, nor do
    vectors of different lengths. Nothing below the threshold is linked; of the pairs above
    it a few may be missed (see the module's tests for the share found).
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), _unit("embedding").alias("unit")), "units")
    usable = rows.where(F.col("unit").isNotNull() & F.col("vec_id").isNotNull())
    classes = usable.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "classes")
    sample = sampled(classes.select("first", "unit"), most, "first").select("unit").toArrow().column("unit")
    sizes = [len(x) for x in sample]
    size = max(set(sizes), key=sizes.count) if sizes else 1
    units = np.array([x.as_py() for x in sample if len(x) == size]).reshape(-1, size)
    rotations = [fit_rotation(units, seed) if len(units) else np.eye(size) for seed in range(CODES)]
    weights = 1 << np.arange(PART_BITS)
    parts = -(-size // PART_BITS)

    @F.arrow_udf("array<int>")
    def keys(column: pa.Array) -> pa.Array:
        found = np.zeros((len(column), CODES * parts * PART_BITS), bool)
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
        for number, rotation in enumerate(rotations):
            start = number * parts * PART_BITS
            found[:, start : start + size] = values @ rotation >= 0
        return pa.array(list((found.reshape(len(column), -1, PART_BITS) @ weights).astype(np.int32)), pa.list_(pa.int32()))

    coded = stored(
        classes.where(F.size("unit") == size).select(F.col("first").alias("vec_id"), keys("unit").alias("code")), "codes"
    )
    table = coded.select("vec_id", "code", F.posexplode("code").alias("part", "key"))
    flips = F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(PART_BITS)))
    lookups = table.withColumn("key", F.explode(F.transform(flips, lambda bit: F.col("key").bitwiseXOR(bit))))
    a, b = lookups.alias("a"), table.alias("b")
    differ = sum(F.bit_count(F.expr(f"a.code[{i}] ^ b.code[{i}]")) for i in range(CODES * parts))
    close = (
        (F.col("a.part") == F.col("b.part"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.vec_id") < F.col("b.vec_id"))
        & (differ <= int(MOST_DIFFERENT * CODES * size))
    )
    pairs = a.join(b, close).select(F.col("a.vec_id").alias("a"), F.col("b.vec_id").alias("b")).distinct()

    ends = [classes.select(F.col("first").alias(x), F.col("unit").alias(f"unit_{x}"), F.col("copies").alias(f"copies_{x}")) for x in "ab"]
    dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    links = stored(
        pairs.join(ends[0], "a").join(ends[1], "b").where(dot >= min_cosine).select("a", "b", "copies_a", "copies_b"), "links"
    )
    both = links.select(F.col("a").alias("first"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a"))
    near = both.groupBy("first").agg(F.sum("n").alias("near"))
    labels = least_reachable(links, "a", "b").toDF("first", "label")
    found = stored(
        classes.join(near, "first", "left")
        .join(labels, "first", "left")
        .select(
            "unit",
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
            F.coalesce("label", "first").alias("component_id"),
        ),
        "groups",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "unit", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
