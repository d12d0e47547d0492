"""Whitening of vectors against numpy over the whole matrix."""

import numpy as np
import pytest

from papertrail.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, key string"


def expected(vectors):
    """Grid vectors, exact deviations, variances and whitened values of a whole matrix."""
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    n = len(x)
    deviations = n * x.astype(object) - x.astype(object).sum(axis=0)
    centred = deviations.astype(float) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    return (deviations**2).sum(axis=1), variances[::-1], centred @ axes[:, ::-1] / np.sqrt(np.maximum(variances[::-1], 1e-300))


def test_equals_numpy_over_all_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(400, 40)) @ draw.normal(size=(40, 40)) * 0.3).astype(np.float32)
    vectors[100:250] = vectors[3]  # a crowd of copies
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 40, [float("inf")] + [0.0] * 39, [None] + [0.0] * 39, [1e300] * 40, [1.0, 2.0]]
    odd_rows = [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows + odd_rows, SCHEMA.replace("float", "double")).repartition(3)).toPandas()
    assert len(found) == 400 * 32 and set(found.n) == {400}
    deviations, variances, white = expected(vectors)
    found = found.sort_values(["vec_id", "component"])
    assert [int(d) for d in found.deviation[::32]] == deviations.tolist()
    got = found.whitened.to_numpy().reshape(400, 32)
    signs = np.sign((got * white[:, :32]).sum(axis=0))
    assert np.allclose(got * signs, white[:, :32], atol=1e-8)
    assert np.allclose(found.explained[:32], variances[:32] / variances.sum(), rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-9


def test_components_without_variance_are_null(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], 1, "x") for i in (1, 2, 2, 3)] + [(None, [1.0, 2.0, 5.0], 1, "x")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 15
    assert all((r.whitened is None) == (r.component > 1) for r in found)
    single = whitening.whiten(spark.createDataFrame(rows[:1] * 2, SCHEMA)).collect()
    assert len(single) == 6 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in single} == {(0, None, None, None)}


@pytest.mark.parametrize("scale", [1, 1 << 40])
def test_deviations_stay_exact_beyond_64_bits(scale):
    grid = np.array([[3 * scale, -scale], [scale, scale]])
    deviations = whitening.scaled_deviations(grid, 2, [4 * scale, 0])
    assert [[int(d) for d in row] for row in deviations] == [[2 * scale, -2 * scale], [-2 * scale, 2 * scale]]
    assert [int(v) for v in whitening.squared_lengths(deviations).to_pylist()] == [8 * scale**2] * 2


def test_empty_table(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
