"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point quotient of two counts, unrounded; NULL when dividing by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
