"""The warehouse as one table for dashboards: a row per paper with all that is known of its code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import activity as A
from papertrail.operators import catalog as C
from papertrail.operators import links as L
from papertrail.operators import manifests as M
from papertrail.plans import oracle_sql as Q
from papertrail.plans.papers import link_table, paper_table
from papertrail.sources import dumps, fs
from papertrail.sources import warehouse as W

CATALOG = "paper_code_catalog"


def paper_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the catalogue, stores it as a table of a new warehouse folder and reads it back."""
    root = fs.scratch_folder(spark, "paper-code-catalog")
    links = L.key_links(link_table(spark, data_dir))
    packages = M.manifest_token_arrays(dumps.repo_file(spark, data_dir), normalize=True, keys=links)
    pushes = A.pushes_to_keys(A.push_rows(dumps.gh_archive(spark, data_dir)), links)
    with fs.temporary_tables(spark):
        found = C.paper_code_catalog(
            paper_table(spark, data_dir), links, packages.select("repo_key", F.col("tokens").alias("packages")), pushes
        )
        W.write_overwrite(found, root, CATALOG)
    return W.scan_table(spark, root, CATALOG)


# ---------------------------------------------------------------- the same in DuckDB SQL

PAPER_CODE_CATALOG_SQL = f"""WITH k AS (SELECT DISTINCT paper_url, {Q.REPO_KEY} AS repo_key FROM link_dump WHERE {Q.REPO_KEY} IS NOT NULL),
r AS (SELECT paper_url, count(*) AS repos FROM k GROUP BY 1),
n AS (SELECT paper_url, count(DISTINCT repo_dep) AS packages,
    list_sort(list_distinct(list(repo_dep) FILTER (repo_dep IN {Q.FRAMEWORK_LIST}))) AS frameworks
  FROM k JOIN {Q.manifest_tokens_sql(normalize=True)} t ON t.name = k.repo_key GROUP BY 1),
e AS (SELECT paper_url, count(DISTINCT id) AS pushes, max(created_at) AS last_push
  FROM k JOIN {Q.PUSHES} p ON p.name = k.repo_key GROUP BY 1)
SELECT p.paper_url, min(p.title), min(p.date), coalesce(any_value(repos), 0), coalesce(any_value(packages), 0),
  coalesce(any_value(frameworks), []), coalesce(any_value(pushes), 0), any_value(last_push)
FROM {Q.PAPER} p LEFT JOIN r ON r.paper_url = p.paper_url LEFT JOIN n ON n.paper_url = p.paper_url
LEFT JOIN e ON e.paper_url = p.paper_url GROUP BY p.paper_url"""
