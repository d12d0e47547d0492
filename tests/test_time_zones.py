"""Event-time results do not depend on the session time zone."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from papertrail.plans import activity, quality


def _instants(df, ts_columns):
    cols = [F.unix_micros(c).alias(c) if c in ts_columns else F.col(c) for c in df.columns]
    return Counter(map(tuple, df.select(*cols).collect()))


@pytest.mark.parametrize(
    "query,ts_columns",
    [
        (activity.repo_actions, {"push_month"}),
        (activity.monthly_active_repositories, {"push_month"}),
        (activity.first_push_after_publication, {"first_push"}),
        (quality.shard_lateness, set()),
        (activity.push_volume_quantiles, set()),
    ],
)
def test_same_instants_in_any_session_time_zone(spark, sf001, query, ts_columns):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(query(spark, sf001), ts_columns)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _instants(query(spark, sf001), ts_columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == shifted
