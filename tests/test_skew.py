"""Salted joins return exactly what plain joins return, hot keys and odd rows included."""

from collections import Counter

import pytest

from papertrail.operators.skew import hot_values, salted_join


@pytest.fixture(scope="module")
def frames(spark):
    # One key holds half of the big side; repeated rows and NULL keys are included.
    big_rows = [("hot", i) for i in range(400)] + [("hot", 7)] * 3
    big_rows += [(f"k{i % 40}", i) for i in range(400)] + [(None, 1), (None, 2)]
    big = spark.createDataFrame(big_rows, "name string, v long")
    small = spark.createDataFrame([("hot", 3), ("k1", 1), ("k2", 2), ("absent", 9), (None, 0)], "name string, pairs long")
    return big, small


def test_hot_values_are_bounded_by_share(spark, frames):
    big, _ = frames
    assert hot_values(big, "name", share=0.25) == ["hot"]
    assert len(hot_values(big, "name", share=0.01)) <= 100
    assert hot_values(big, "name", share=0.75) == []


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, frames, how):
    big, small = frames
    plain = Counter(map(tuple, big.join(small, "name", how).collect()))
    salted = Counter(map(tuple, salted_join(big, small, "name", how, hot=["hot", "k1"], buckets=16).collect()))
    assert salted == plain
    assert sum(salted.values()) > (2 if how == "left_anti" else 400)


def test_salted_join_rejects_outer_joins(spark, frames):
    big, small = frames
    with pytest.raises(ValueError):
        salted_join(big, small, "name", "left")


def test_hot_repository_is_salted_in_push_matching(spark):
    import io
    from contextlib import redirect_stdout

    from pyspark.sql import functions as F

    from papertrail.operators.activity import pushes_to_keys

    # Made-up pushes: one repository holds half of 300,000 rows.
    pushes = spark.range(300_000).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot/repo")).otherwise(F.concat(F.lit("r/"), (F.col("id") % 997).cast("string"))).alias("name"),
    )
    keys = spark.createDataFrame([("hot/repo",), ("r/1",), ("r/3",)], "repo_key string")
    matched = pushes_to_keys(pushes, keys)
    buf = io.StringIO()
    with redirect_stdout(buf):
        matched.explain()
    assert "_salt" in buf.getvalue()
    plain = pushes.join(keys.withColumnRenamed("repo_key", "name"), "name", "left_semi")
    assert matched.count() == plain.count() == 150_000 + 2 * (150_000 // 997 + 1)
