"""Queries over landed manifests and the dependency rows of recent papers' repositories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.functions import framework_array, frameworks_used, month_of_date
from papertrail.functions.patterns import MANIFEST_PATHS
from papertrail.operators import links as L
from papertrail.operators import manifests as M
from papertrail.operators import reports as R
from papertrail.operators.skew import salted_join
from papertrail.plans.papers import link_table, paper_table
from papertrail.plans import oracle_sql as Q
from papertrail.sources import dumps
from papertrail.sources.fs import stored

# Repositories that must share a pair of packages for the pair to be reported.
MIN_PAIR_REPOS = 10

# Window of the stored dependency rows and of the work list in the pending-links query.
STORED_WINDOW = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
WORK_WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def decode_file_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of each landed file response: ``name``, ``path``, ``text``."""
    return M.decoded_files(dumps.repo_file(spark, data_dir))


def resolve_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked GitHub repository's chosen manifest: ``repo_key``, ``path``, ``text``."""
    keys = L.linked_keys(dumps.link_dump(spark, data_dir))
    return M.resolve_manifest(keys, dumps.repo_file(spark, data_dir))


def requirements_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens of every readable root requirements file."""
    return M.requirements_deps(dumps.repo_file(spark, data_dir))


def requirements_deps_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased package names of every readable root requirements file."""
    return M.requirements_deps(dumps.repo_file(spark, data_dir), normalize=True)


def pyproject_deps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency names of every readable root pyproject file, case kept."""
    return M.pyproject_deps(dumps.repo_file(spark, data_dir))


def dependency_rows(spark: SparkSession, data_dir: str, normalize: bool = False) -> DataFrame:
    """Dependency rows of recent GitHub pairs: ``paper_url``, ``repo_url``, ``repo_dep``."""
    pairs = L.recent_pairs(paper_table(spark, data_dir), link_table(spark, data_dir))
    return M.extract_dependencies(pairs, dumps.repo_file(spark, data_dir), normalize=normalize)


def extract_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency rows for GitHub links of papers dated from 2023-01-01."""
    return dependency_rows(spark, data_dir)


def dl_framework_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency rows per deep-learning framework name."""
    return R.dl_framework_counts(dependency_rows(spark, data_dir))


def dl_framework_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repository URLs per deep-learning framework name."""
    return R.dl_framework_counts(dependency_rows(spark, data_dir), distinct_repos=True)


def top_libs_in_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency rows per raw token, largest first."""
    return R.top_libs_in_research(dependency_rows(spark, data_dir))


def top_libs_distinct_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct repository URLs per raw token, largest first."""
    return R.top_libs_in_research(dependency_rows(spark, data_dir), distinct_repos=True)


def top_libs_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency rows per normalized package name, largest first."""
    return R.top_libs_in_research(dependency_rows(spark, data_dir, normalize=True))


def repo_package_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked GitHub repository with a manifest: ``repo_key``, ``path``, ``packages``.

    ``packages`` is the distinct normalized names of its manifest.
    """
    keys = L.linked_keys(dumps.link_dump(spark, data_dir))
    names = M.manifest_token_arrays(dumps.repo_file(spark, data_dir), normalize=True, keys=keys)
    return names.select("repo_key", "path", F.array_distinct("tokens").alias("packages"))


def deps_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked repository with a manifest: distinct packages and framework use."""
    return repo_package_sets(spark, data_dir).select(
        "repo_key",
        "path",
        F.size("packages").cast("long").alias("dep_count"),
        F.arrays_overlap("packages", framework_array()).alias("uses_framework"),
    )


def dependency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered package pairs used together by at least ten linked repositories.

    Packages of fewer repositories can't be in such a pair and are dropped first.
    Repositories with the same remaining packages are merged into one weighted set, so a
    manifest copied into many repositories gives its pairs once; partial sums then add up
    the weights before the shuffle. The packages are stored, so manifests are decoded once.
    """
    packages = stored(
        repo_package_sets(spark, data_dir).select("repo_key", F.explode("packages").alias("package")), "packages"
    )
    common = packages.groupBy("package").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_PAIR_REPOS)
    sets = (
        salted_join(packages, common.select("package"), "package", "left_semi")
        .groupBy("repo_key")
        .agg(F.array_sort(F.collect_list("package")).alias("packages"))
        .groupBy("packages")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    firsts = sets.select("packages", "repos", F.posexplode("packages").alias("at", "dep_a"))
    rest = F.slice("packages", F.col("at") + 2, F.size("packages"))
    return (
        firsts.select("dep_a", F.explode(rest).alias("dep_b"), "repos")
        .groupBy("dep_a", "dep_b")
        .agg(F.sum("repos").alias("repo_count"))
        .where(F.col("repo_count") >= MIN_PAIR_REPOS)
    )


def unresolved_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent repository keys without a readable manifest, with their pairs and the reason.

    ``undecodable`` when a root manifest response landed with a body, else ``missing``.
    """
    files = dumps.repo_file(spark, data_dir)
    counts = L.pairs_per_key(L.recent_pairs(paper_table(spark, data_dir), link_table(spark, data_dir)))
    resolved = M.chosen_manifests(files).select(F.col("name").alias("repo_key"))
    landed = (
        files.where(F.col("path").isin(*MANIFEST_PATHS) & F.col("body").isNotNull())
        .select(F.col("name").alias("repo_key"))
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return (
        counts.join(resolved, "repo_key", "left_anti")
        .join(landed, "repo_key", "left")
        .select(
            "repo_key",
            F.col("pairs").alias("pair_count"),
            F.when(F.col("landed"), F.lit("undecodable")).otherwise(F.lit("missing")).alias("reason"),
        )
    )


def key_frameworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository keys whose manifest has a framework token exactly: ``repo_key``, ``dl_framework``."""
    tokens = M.manifest_token_arrays(dumps.repo_file(spark, data_dir))
    return tokens.select("repo_key", F.explode(frameworks_used("tokens")).alias("dl_framework"))


def framework_papers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month and framework, distinct papers whose linked manifest names it."""
    pairs = L.dated_pairs(paper_table(spark, data_dir), link_table(spark, data_dir)).select(
        "paper_url", month_of_date("date").alias("month"), "repo_key"
    )
    return (
        pairs.join(key_frameworks(spark, data_dir), "repo_key")
        .groupBy("month", "dl_framework")
        .agg(F.count_distinct("paper_url").alias("paper_count"))
    )


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 GitHub links whose repo_url has no dependency rows stored from 2023's papers."""
    paper, links = paper_table(spark, data_dir), link_table(spark, data_dir)
    stored = M.extract_dependencies(L.dated_pairs(paper, links, *STORED_WINDOW), dumps.repo_file(spark, data_dir))
    return L.pending_links(paper, links, stored, *WORK_WINDOW).select("paper_url", "repo_url")



def framework_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication year and framework, the share of linked repositories using it.

    Repositories count once per year in which a dated paper links them (GitHub links
    with a key and a manifest). A repository uses a framework when its normalized
    package names include it exactly. Every framework gets a row for every year with
    manifests, zero included. Columns: ``year``, ``dl_framework``, ``framework_repos``,
    ``manifest_repos``, ``share``.
    """
    pairs = L.dated_pairs(paper_table(spark, data_dir), link_table(spark, data_dir))
    year_keys = pairs.where(F.col("repo_key").isNotNull()).select(
        F.year("date").alias("year"), "repo_key"
    ).distinct()
    names = M.manifest_token_arrays(dumps.repo_file(spark, data_dir), normalize=True, keys=year_keys)
    uses = year_keys.join(names, "repo_key").select(
        "year", F.explode(framework_array()).alias("dl_framework"), "tokens"
    )
    return (
        uses.groupBy("year", "dl_framework")
        .agg(
            F.count_if(F.array_contains("tokens", F.col("dl_framework"))).alias("framework_repos"),
            F.count(F.lit(1)).alias("manifest_repos"),
        )
        .withColumn("share", F.col("framework_repos").cast("double") / F.col("manifest_repos").cast("double"))
        .select(F.col("year").cast("int"), "dl_framework", "framework_repos", "manifest_repos", "share")
    )

# ---------------------------------------------------------------- oracle SQL (DuckDB)

DECODE_FILE_PAYLOAD_SQL = f"SELECT * FROM {Q.DECODED}"

RESOLVE_MANIFEST_SQL = f"""SELECT k.repo_key, c.path, c.text FROM {Q.LINKED_KEYS} k
JOIN {Q.CHOSEN} c ON c.name = k.repo_key"""

_READABLE_REQ = f"(SELECT name, text FROM {Q.DECODED} WHERE path = 'requirements.txt' AND text IS NOT NULL)"
_READABLE_PY = f"(SELECT name, text FROM {Q.DECODED} WHERE path = 'pyproject.toml' AND text IS NOT NULL)"

REQUIREMENTS_DEPS_SQL = f"SELECT * FROM {Q.requirement_tokens_sql(_READABLE_REQ)}"

REQUIREMENTS_DEPS_NORMALIZED_SQL = f"SELECT * FROM {Q.requirement_names_sql(_READABLE_REQ)}"

PYPROJECT_DEPS_SQL = f"SELECT * FROM {Q.pyproject_names_sql(_READABLE_PY)}"

EXTRACT_DEPENDENCIES_SQL = f"SELECT * FROM {Q.DEPENDENCY_ROWS}"

DL_FRAMEWORK_COUNTS_SQL = f"""SELECT repo_dep AS dl_framework, count(*) AS repo_count
FROM {Q.DEPENDENCY_ROWS} WHERE repo_dep IN {Q.FRAMEWORK_LIST} GROUP BY 1"""

DL_FRAMEWORK_REPO_COUNTS_SQL = f"""SELECT repo_dep AS dl_framework, count(DISTINCT repo_url) AS repo_count
FROM {Q.DEPENDENCY_ROWS} WHERE repo_dep IN {Q.FRAMEWORK_LIST} GROUP BY 1"""

TOP_LIBS_IN_RESEARCH_SQL = f"""SELECT repo_dep, count(*) AS dep_count FROM {Q.DEPENDENCY_ROWS}
GROUP BY 1 ORDER BY dep_count DESC, repo_dep"""

TOP_LIBS_DISTINCT_REPOS_SQL = f"""SELECT repo_dep, count(DISTINCT repo_url) AS repo_count
FROM {Q.DEPENDENCY_ROWS} GROUP BY 1 ORDER BY repo_count DESC, repo_dep"""

TOP_LIBS_NORMALIZED_SQL = f"""SELECT repo_dep, count(*) AS dep_count
FROM {Q.dependency_rows_sql(normalize=True)} GROUP BY 1 ORDER BY dep_count DESC, repo_dep"""

_KEY_PACKAGES = f"""(SELECT k.repo_key, c.path, t.repo_dep FROM {Q.LINKED_KEYS} k
  JOIN {Q.CHOSEN} c ON c.name = k.repo_key
  LEFT JOIN {Q.manifest_tokens_sql(normalize=True)} t ON t.name = k.repo_key)"""

DEPS_PER_REPO_SQL = f"""SELECT repo_key, path, count(DISTINCT repo_dep) AS dep_count,
  coalesce(bool_or(repo_dep IN {Q.FRAMEWORK_LIST}), false) AS uses_framework
FROM {_KEY_PACKAGES} GROUP BY repo_key, path"""

DEPENDENCY_PAIRS_SQL = f"""WITH s AS (SELECT DISTINCT repo_key, repo_dep FROM {_KEY_PACKAGES} WHERE repo_dep IS NOT NULL)
SELECT a.repo_dep AS dep_a, b.repo_dep AS dep_b, count(*) AS repo_count
FROM s a JOIN s b ON a.repo_key = b.repo_key AND a.repo_dep < b.repo_dep
GROUP BY 1, 2 HAVING count(*) >= 10"""

UNRESOLVED_MANIFESTS_SQL = f"""SELECT p.repo_key, count(*) AS pair_count,
  CASE WHEN max(CASE WHEN f.name IS NOT NULL THEN 1 ELSE 0 END) = 1 THEN 'undecodable' ELSE 'missing' END AS reason
FROM {Q.RECENT_PAIRS} p
LEFT JOIN (SELECT DISTINCT name FROM repo_file
           WHERE path IN ('requirements.txt', 'pyproject.toml') AND body IS NOT NULL) f ON f.name = p.repo_key
WHERE p.repo_key IS NOT NULL AND p.repo_key NOT IN (SELECT name FROM {Q.CHOSEN})
GROUP BY p.repo_key"""

_DATED_PAIRS = f"""(SELECT p.paper_url, p.date, l.repo_url, {Q.repo_key_sql('l.repo_url')} AS repo_key
  FROM {Q.PAPER} p JOIN link_dump l ON p.paper_url = l.paper_url
  WHERE p.date IS NOT NULL AND starts_with(l.repo_url, 'https://github.com/'))"""

FRAMEWORK_PAPERS_BY_MONTH_SQL = f"""SELECT CAST(date_trunc('month', p.date) AS DATE) AS month,
  t.repo_dep AS dl_framework, count(DISTINCT p.paper_url) AS paper_count
FROM {_DATED_PAIRS} p JOIN {Q.manifest_tokens_sql()} t ON t.name = p.repo_key
WHERE t.repo_dep IN {Q.FRAMEWORK_LIST} GROUP BY 1, 2"""

_STORED_PAIRS = f"(SELECT * FROM {_DATED_PAIRS} WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')"

PENDING_LINKS_SQL = f"""SELECT paper_url, repo_url FROM {_DATED_PAIRS}
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND repo_url NOT IN (SELECT repo_url FROM {Q.dependency_rows_sql(_STORED_PAIRS)})"""

FRAMEWORK_SHARE_BY_YEAR_SQL = f"""WITH yk AS (
  SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, repo_key FROM {_DATED_PAIRS} WHERE repo_key IS NOT NULL),
m AS (SELECT yk.year, yk.repo_key FROM yk JOIN {Q.CHOSEN} c ON c.name = yk.repo_key),
t AS (SELECT DISTINCT name, repo_dep FROM {Q.manifest_tokens_sql(normalize=True)}),
mf AS (SELECT year, repo_key, unnest(['tensorflow', 'torch', 'theano', 'keras']) AS dl_framework FROM m)
SELECT mf.year, mf.dl_framework,
  count(t.name) AS framework_repos,
  count(*) AS manifest_repos,
  count(t.name) / count(*) AS share
FROM mf LEFT JOIN t ON t.name = mf.repo_key AND t.repo_dep = mf.dl_framework
GROUP BY mf.year, mf.dl_framework"""
