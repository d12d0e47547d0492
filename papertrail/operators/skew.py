"""Joins that stay balanced when one key holds a large share of the big side.

A sort-merge join sends every row of a key to one task, so a repository holding a
third of the archive would make one task do a third of the work. Adaptive execution
splits such partitions only when both join inputs are plain shuffles, which is not
the case after a ``distinct`` or an aggregation. These helpers isolate hot keys
explicitly:

1. Count rows per key on the big side (map-side combined) and keep the keys above
   ``share`` of all rows. At most ``1 / share`` keys can pass, so the list collected to
   the driver has a proven bound (1,000 keys at the default share). The rule is the
   same for every input size. The keys are looked for once per set of input files, and all
   later queries over these files share them.
2. Give each row of a hot key a salt from a hash of the row, spreading it over
   ``buckets`` tasks; other rows get salt 0.
3. Replicate only the hot keys' rows of the small side once per salt, and join on
   (key, salt). Each big row meets exactly one copy, so inner and semi-join results
   are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above this share of the big side's rows are salted.
HOT_SHARE = 0.001
SALT = "_salt"

# Hot keys found so far, by input files, column and share. They decide how rows are spread and never
# which rows a join returns, so queries may share them even if they filter the files differently.
_found: dict[tuple, list] = {}


def hot_values(df: DataFrame, column: str, share: float = HOT_SHARE) -> list:
    """Values of ``column`` with more than ``share`` of the rows; NULL, which joins with nothing, is left out.

    At most ``1 / share`` values qualify, which bounds what is collected. The first call for a set of
    input files runs a job; further ones return what it found.
    """
    files = frozenset(df.inputFiles())
    snapshot = (files, column, share)
    if not files or snapshot not in _found:
        _found[snapshot] = _counted_hot_values(df, column, share)
    return _found[snapshot]


def _counted_hot_values(df: DataFrame, column: str, share: float) -> list:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    hot = F.col(column).isNotNull() & (F.col("_n") > F.lit(share) * total)
    return [r[0] for r in counts.where(hot).select(column).collect()]


def default_buckets(df: DataFrame) -> int:
    """Salt buckets per hot key: four per shuffle partition, at least 32.

    Several buckets per reduce partition even out the hash placement, so a hot key's
    rows spread over all partitions instead of crowding a few.
    """
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(32, 4 * (int(configured) if configured.isdigit() else 200))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    column: str,
    how: str = "inner",
    hot: list | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``big.join(small, column, how)`` with hot keys of ``big`` spread over salts.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``: each big row looks only at the
    copy of the small side with its own salt, so all three keep their meaning.
    ``hot`` defaults to :func:`hot_values` of ``big``; with no hot key this is a plain
    join.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"salted_join supports inner, left_semi and left_anti joins, not {how}")
    hot = hot_values(big, column) if hot is None else hot
    if not hot:
        return big.join(small, column, how)
    n = buckets or default_buckets(big)
    is_hot = F.col(column).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(n))).otherwise(F.lit(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    salted_big = big.withColumn(SALT, salt)
    salted_small = small.withColumn(SALT, F.explode(copies))
    return salted_big.join(salted_small, [column, SALT], how).drop(SALT)
