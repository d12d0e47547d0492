"""Which documents a model may learn from, chosen by their ids alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def in_fold(doc_id: str, fold: int) -> Column:
    """True for the fifth of documents whose id's text has this CRC-32 remainder."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == fold, F.lit(False))


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of their key."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))
