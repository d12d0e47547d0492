"""Joins that keep texts in place when the other side is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a narrow table (a few numbers a row) that are sent to every executor: some 25 MB.
# Spark's driver holds several such tables at a time, each in up to three forms.
BROADCAST_ROWS = 500_000


def join_counted(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Joins a large table with a narrow one, broadcasting the latter only if few rows are counted.

    ``small`` should be a stored table, since it is counted first. Beyond
    ``BROADCAST_ROWS`` rows this is an ordinary join, which Spark shuffles and splits.
    """
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if few else small, on, how)
