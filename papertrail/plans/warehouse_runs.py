"""Queries that run the warehouse jobs into a fresh warehouse and return what they stored.

Each builds its warehouse in a new folder under the session's checkpoint directory
(``spark.checkpoint.dir``), so runs never share or overwrite each other's tables, and
returns the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import activity as A
from papertrail.operators import links as L
from papertrail.operators import manifests as M
from papertrail.plans import jobs as J
from papertrail.plans import oracle_sql as Q
from papertrail.sources import dumps
from papertrail.sources import fs
from papertrail.sources import warehouse as W

# Run dates of the replayed daily schedules.
DEPENDENCY_RUNS = (dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3), dt.date(2024, 6, 3))
ACTIVITY_RUNS = (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 3))
CATCH_UP_RUNS = (dt.date(2024, 1, 1), dt.date(2024, 1, 2))
CATCH_UP_WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
WAREHOUSE_RUN_DATE = dt.date(2024, 1, 1)

# A derived table stored through the ad hoc SQL job: per publication year, papers and
# the share with a GitHub link, from a start year given as a typed parameter.
YEARLY_GITHUB_SHARE_SQL = """
SELECT year(p.date) AS year,
       count(DISTINCT p.paper_url) AS papers,
       count(DISTINCT CASE WHEN l.repo_url LIKE 'https://github.com/%' THEN p.paper_url END) AS github_papers,
       try_divide(count(DISTINCT CASE WHEN l.repo_url LIKE 'https://github.com/%' THEN p.paper_url END),
                  count(DISTINCT p.paper_url)) AS github_share
FROM paper p LEFT JOIN paper_repo l ON p.paper_url = l.paper_url
WHERE year(p.date) >= :first_year
GROUP BY year(p.date)
"""

# Two derived tables in a row: papers and code by year, from a stored report, then the same
# beside the pushes of that year. Push months are instants, so their year is taken in UTC.
CODE_BY_YEAR_SQL = """
SELECT year(month) AS year,
       sum(paper_count) AS paper_count,
       sum(paper_with_repo_count) AS paper_with_repo_count
FROM monthly_paper_with_repo_ratio
WHERE month IS NOT NULL
GROUP BY year(month)
"""

CODE_AND_PUSHES_SQL = """
SELECT c.year, c.paper_count, c.paper_with_repo_count,
       c.paper_with_repo_count / c.paper_count AS code_share,
       coalesce(p.push_count, 0) AS push_count
FROM code_by_year c
LEFT JOIN (
  SELECT year(date_from_unix_date(CAST(unix_micros(push_month) DIV 86400000000 AS INT))) AS year,
         sum(push_count) AS push_count
  FROM repo_actions GROUP BY 1
) p ON p.year = c.year
"""


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def loaded_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A fresh warehouse folder with the paper and paper_repo tables loaded."""
    root = fs.scratch_folder(spark, purpose)
    J.load_papers(spark, _path(data_dir, "paper_dump"), root)
    J.load_links(spark, _path(data_dir, "link_dump"), root)
    return root


def load_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paper table after a full load of the papers dump."""
    root = fs.scratch_folder(spark, "load-papers")
    J.load_papers(spark, _path(data_dir, "paper_dump"), root)
    return W.scan_table(spark, root, "paper")


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paper_repo table after a full load of the links dump."""
    root = fs.scratch_folder(spark, "load-links")
    J.load_links(spark, _path(data_dir, "link_dump"), root)
    return W.scan_table(spark, root, "paper_repo")


def replay_dependency_runs(
    spark: SparkSession, data_dir: str, root: str, run_dates, catch_up=None, repo_file: DataFrame | None = None
) -> DataFrame:
    """Runs the dependency refresh for each run date (then an optional catch-up window)."""
    paper = W.scan_table(spark, root, "paper")
    links = W.scan_table(spark, root, "paper_repo")
    files = repo_file if repo_file is not None else dumps.repo_file(spark, data_dir)
    for run_date in run_dates:
        J.refresh_dependencies(spark, root, paper, links, files, run_date)
    if catch_up is not None:
        J.refresh_dependencies(spark, root, paper, links, files, catch_up[1], date_from=catch_up[0], date_to=catch_up[1])
    return W.scan_table(spark, root, J.DEPS)


def refresh_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency table after a first run on 2024-06-01, daily runs, and a repeated day."""
    root = loaded_warehouse(spark, data_dir, "refresh-dependencies")
    return replay_dependency_runs(spark, data_dir, root, DEPENDENCY_RUNS)


def refresh_dependencies_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency table after a first run, a daily run and a catch-up over 2024."""
    root = loaded_warehouse(spark, data_dir, "refresh-dependencies-catch-up")
    return replay_dependency_runs(spark, data_dir, root, CATCH_UP_RUNS, catch_up=CATCH_UP_WINDOW)


def replay_activity_runs(
    spark: SparkSession, data_dir: str, root: str, run_dates, events: DataFrame | None = None
) -> DataFrame:
    """Runs the activity refresh for each run date and returns the stored table."""
    paper = W.scan_table(spark, root, "paper")
    links = W.scan_table(spark, root, "paper_repo")
    archive = events if events is not None else dumps.gh_archive(spark, data_dir)
    for run_date in run_dates:
        J.refresh_activity(spark, root, archive, paper, links, run_date)
    return W.scan_table(spark, root, J.ACTIVITY)


def refresh_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity table after a backfill on 2024-01-01, daily runs, and a repeated day."""
    root = loaded_warehouse(spark, data_dir, "refresh-activity")
    return replay_activity_runs(spark, data_dir, root, ACTIVITY_RUNS)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often packages and frameworks were used at each run date, after four dependency runs.

    The last date runs twice, which changes nothing.
    """
    root = loaded_warehouse(spark, data_dir, "report-history")
    for run_date in DEPENDENCY_RUNS:
        replay_dependency_runs(spark, data_dir, root, [run_date])
        J.record_reports(spark, root, run_date)
    return W.scan_table(spark, root, J.HISTORY)


def report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers with code and pushes by year, by SQL over stored reports and a table derived from them."""
    root = loaded_warehouse(spark, data_dir, "report-sql")
    pairs = L.recent_pairs(W.scan_table(spark, root, "paper"), W.scan_table(spark, root, "paper_repo"))
    pushes = dumps.push_events(dumps.gh_archive(spark, data_dir))
    W.replace_partitions(A.match_activity(pushes, pairs), root, J.ACTIVITY)
    J.build_reports(spark, root, ["monthly_paper_with_repo_ratio", "repo_actions"])
    W.materialize_sql(spark, CODE_BY_YEAR_SQL, root, "code_by_year")
    return W.materialize_sql(spark, CODE_AND_PUSHES_SQL, root, "code_and_pushes_by_year")


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per report after loading the warehouse and rebuilding the reports."""
    root = loaded_warehouse(spark, data_dir, "build-reports")
    paper = W.scan_table(spark, root, "paper")
    links = W.scan_table(spark, root, "paper_repo")
    pairs = L.recent_pairs(paper, links)
    deps = M.extract_dependencies(pairs, dumps.repo_file(spark, data_dir))
    W.replace_partitions(deps.withColumn(W.RUN_COLUMN, F.lit("extract")), root, J.DEPS)
    pushes = dumps.push_events(dumps.gh_archive(spark, data_dir))
    W.replace_partitions(A.match_activity(pushes, pairs), root, J.ACTIVITY)
    return J.build_reports(spark, root)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four warehouse tables after one daily run on 2024-01-01."""
    root = fs.scratch_folder(spark, "refresh-warehouse")
    inputs = J.Inputs(
        paper_dump=_path(data_dir, "paper_dump"),
        link_dump=_path(data_dir, "link_dump"),
        repo_file=_path(data_dir, "repo_file"),
        events=_path(data_dir, "gh_archive"),
    )
    return J.refresh_warehouse(spark, inputs, root, WAREHOUSE_RUN_DATE)


def materialize_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A derived table stored through the ad hoc SQL job over the loaded warehouse."""
    root = loaded_warehouse(spark, data_dir, "materialize-sql")
    return W.materialize_sql(spark, YEARLY_GITHUB_SHARE_SQL, root, "yearly_github_share", args={"first_year": 2012})


# ---------------------------------------------------------------- oracle SQL (DuckDB)

LOAD_PAPERS_SQL = f"SELECT * FROM {Q.PAPER}"

LOAD_LINKS_SQL = "SELECT paper_url, repo_url, mentioned_in_paper, mentioned_in_github FROM link_dump"

REFRESH_DEPENDENCIES_SQL = Q.refresh_runs_sql(
    [("2023-01-01", "2024-05-31"), ("2024-06-01", "2024-06-01"), ("2024-06-02", "2024-06-02")]
)

REFRESH_DEPENDENCIES_CATCH_UP_SQL = Q.refresh_runs_sql(
    [("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-01-01"), ("2024-01-01", "2024-12-31")]
)

REFRESH_ACTIVITY_SQL = f"""SELECT * FROM {Q.MATCHED_ACTIVITY}
WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2024-01-02'"""

REFRESH_WAREHOUSE_SQL = f"""SELECT 'paper' AS table_name, count(*) AS row_count FROM paper_dump
UNION ALL SELECT 'paper_repo', count(*) FROM link_dump
UNION ALL SELECT 'paper_repo_deps', count(*) FROM ({Q.refresh_runs_sql([("2023-01-01", "2023-12-31")])})
UNION ALL SELECT 'paper_repo_activity', count(*) FROM {Q.MATCHED_ACTIVITY}
  WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""


REPORT_SQL_SQL = f"""WITH m AS (
  SELECT p.paper_url, CAST(date_trunc('month', p.date) AS DATE) AS month,
    bool_or(p.paper_url IN (SELECT paper_url FROM link_dump)) AS linked
  FROM {Q.PAPER} p WHERE p.date IS NOT NULL GROUP BY 1, 2),
y AS (SELECT CAST(year(month) AS INTEGER) AS year, count(*) AS papers, count_if(linked) AS with_code FROM m GROUP BY 1),
a AS (SELECT year(timezone('UTC', created_at)) AS year, count(*) AS pushes FROM {Q.MATCHED_ACTIVITY} GROUP BY 1)
SELECT y.year, papers, with_code, with_code / papers, coalesce(a.pushes, 0) FROM y LEFT JOIN a ON a.year = y.year"""


def _recorded_sql(run_date: str, windows: list[tuple[str, str]]) -> str:
    """Rows that a run date adds to the report history, after runs over the given windows."""
    rows = f"({Q.refresh_runs_sql(windows)})"
    return f"""SELECT DATE '{run_date}' AS run_date, 'top_libs_in_research' AS report, repo_dep, count(*) AS row_count
FROM {rows} GROUP BY repo_dep
UNION ALL SELECT DATE '{run_date}', 'dl_framework_counts', repo_dep, count(*)
FROM {rows} WHERE repo_dep IN {Q.FRAMEWORK_LIST} GROUP BY repo_dep"""


_WINDOWS = [("2023-01-01", "2024-05-31"), ("2024-06-01", "2024-06-01"), ("2024-06-02", "2024-06-02")]

REPORT_HISTORY_SQL = " UNION ALL ".join(
    _recorded_sql(run_date, _WINDOWS[: runs + 1]) for runs, run_date in enumerate(("2024-06-01", "2024-06-02", "2024-06-03"))
)
