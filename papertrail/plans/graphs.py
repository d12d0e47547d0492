"""Graph queries over the links: papers sharing code, and owners reached through papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators import components as G
from papertrail.operators import links as L
from papertrail.plans.papers import owner_edges
from papertrail.sources import dumps


def paper_repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers grouped transitively through the GitHub repositories they link."""
    edges = L.key_links(dumps.link_dump(spark, data_dir)).select("paper_url", "repo_key")
    return G.paper_components(edges)


def owner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """GitHub owners grouped transitively through papers linking several owners."""
    return G.owner_groups(owner_edges(spark, data_dir))
