"""Whitening of embeddings by a covariance over distinct vectors, weighted by their copies.

Entries are first put on a grid of 1/64, as whole numbers. Vectors that are equal there form
one group, so a crowd of copies costs as much as one vector:

1. Groups are counted, and exact sums give the mean.
2. Every task subtracts the mean from its groups and multiplies them with themselves, each
   weighted by its number of copies. The small matrices are added up: the covariance.
3. Its eigenvectors whiten each distinct vector once, and rows get the result by a join.

What the driver holds depends on the vectors' length only, never on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.sources.fs import stored

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Greatest entry that still lies on the grid exactly in double precision.
GREATEST = float((1 << 53) // GRID)

SCHEMA = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def on_grid(column: str) -> Column:
    """The vector in whole 64ths, shifted by a million; null if an entry is null, not finite or beyond 2^47."""
    values = F.transform(column, lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < GREATEST))
    return F.when(usable & (F.size(values) > 0), F.transform(values, lambda c: F.floor(c * GRID).cast("long") + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scaled_deviations(grid: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` of each row, exactly: Python integers where 64 bits could overflow."""
    greatest = max(int(np.abs(grid).max(initial=0)), *(abs(s) // n + 1 for s in sums))
    kind = np.int64 if 2 * n * greatest < 1 << 62 else object
    return grid.astype(kind) * n - np.array(sums, kind)


def squared_lengths(deviations: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null beyond 38 digits."""
    greatest = int(np.abs(deviations).max(initial=0))
    if greatest**2 * deviations.shape[1] >= 1 << 63:
        totals = (deviations.astype(object) ** 2).sum(axis=1)
        return pa.array([int(t) if t < 10**38 else None for t in totals], pa.decimal128(38, 0))
    return pa.array((deviations.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))


def _covariance(groups: DataFrame, column: str, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``n``) of a vector column whose rows stand for ``copies`` vectors each."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = centred(_matrix(batch.column(column)))
                part = (values * batch.column("copies").to_numpy()[:, None]).T @ values
                total = part if total is None else total + part
        if total is not None:
            rows, columns = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.astype(np.int32)), pa.array(columns.astype(np.int32)), pa.array(total[rows, columns])],
                ["a", "b", "value"],
            )

    parts = groups.select(column, "copies").mapInArrow(products, "a int, b int, value double")
    sums = parts.groupBy("a", "b").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros((sums["a"].max() + 1,) * 2)
    found[sums["a"], sums["b"]] = found[sums["b"], sums["a"]] = sums["value"] / n
    return found


def _sums(groups: DataFrame, column: str, kind: str) -> list:
    """Sum of each entry over all vectors."""
    entries = groups.select(F.posexplode(column).alias("place", "entry"), "copies")
    total = F.sum(F.col("entry").cast(kind) * F.col("copies"))
    return [row["total"] for row in entries.groupBy("place").agg(total.alias("total")).orderBy("place").collect()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects vectors on their strongest components, each scaled to a variance of one.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns, for each usable row and component
    (from 1, by falling variance): ``n`` (usable vectors), ``deviation`` (sum over the entries
    of ``(n * x - sum)^2`` on the grid, exact), ``whitened``, ``explained`` (the component's
    share of the whole variance) and ``identity_error`` (how far the covariance of all whitened
    vectors is from the identity, at most).

    Left out are vectors that are null, empty, or hold an entry that is null, not finite or
    beyond 2^47, and those of another length than the commonest. Copies and rows
    that share an id all count and all get their rows. A component without variance has a null
    ``whitened``; if no vector varies, ``explained`` and ``identity_error`` are null too. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid("embedding").alias("x")).where("x IS NOT NULL")
    groups = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    key = F.md5(F.col("x").cast("string")).alias("key")
    groups = stored(groups.select(key, "x", "copies"), "vectors")
    lengths = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    size, n = lengths
    groups = groups.where(F.size("x") == size)
    sums = [int(total) for total in _sums(groups, "x", "decimal(38,0)")]

    covariance = _covariance(groups, "x", n, lambda x: scaled_deviations(x, n, sums).astype(np.float64) / n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = np.maximum(variances[::-1], 0.0), axes[:, ::-1]
    count = min(components, size)
    varied = int((variances[:count] > variances[0] * size * np.finfo(float).eps).sum())
    scaled = axes[:, :varied] / np.sqrt(variances[:varied])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = scaled_deviations(_matrix(batch.column("x")).reshape(-1, size), n, sums)
            values = deviations.astype(np.float64) / n @ scaled
            columns = [batch.column("key"), batch.column("copies"), squared_lengths(deviations), pa.array(list(values), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "copies", "deviation", "white"])

    schema = "key string, copies long, deviation decimal(38,0), white array<double>"
    found = stored(groups.select("key", "copies", "x").mapInArrow(whitened, schema), "whitened")
    error = None
    if varied:
        means = np.array(_sums(found, "white", "double")) / n
        error = float(np.abs(_covariance(found, "white", n, lambda white: white - means) - np.eye(varied)).max())

    whole = float(variances.sum())
    shares = [float(v) / whole if whole else None for v in variances[:count]]
    place = F.col("component") - 1
    return (
        rows.select("vec_id", key)
        .join(found, "key")
        .select("vec_id", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("component"), "deviation", "white")
        .select(
            "vec_id",
            "component",
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.get("white", place).alias("whitened"),
            F.get(F.array(*(F.lit(s).cast("double") for s in shares)), place).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
