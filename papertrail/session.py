"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes (broadcasting a side only when
its shuffle output is small, splitting skewed partitions otherwise) and coalesces
small shuffle partitions. Skewed joins are split even when that costs an extra
shuffle downstream, since a hot repository can hold a large share of the archive. Event-time logic is computed in UTC explicitly, so the
session time zone does not change results; UTC is still set for readable output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "papertrail", **conf: str) -> SparkSession:
    """A session with the recommended settings; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
