"""Table-building jobs: full loads, incremental refreshes, reports and the daily run.

Jobs take input DataFrames (or dump paths), a warehouse root and explicit dates; none
reads the clock. "Yesterday" is the run date minus one day.

Commit rules, so that a stopped or repeated run is safe:

- Loads write a new table version; a NULL in a required column raises inside the
  write job, so the version never commits and the previous one stays current.
- A dependency refresh writes one partition per run, which counts as done only when
  its commit marker exists. A repeated run of a window adds a partition for what is
  new and never touches committed rows; a run that stopped before its marker is
  written anew.
- An activity refresh replaces exactly the shards it loaded. The first run's
  backfill counts as done only after its marker is written, which happens after
  the data commits; a stopped backfill is simply run again.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail import schemas
from papertrail.operators import activity as A
from papertrail.operators import links as L
from papertrail.operators import manifests as M
from papertrail.operators import reports as R
from papertrail.sources import dumps
from papertrail.sources import fs
from papertrail.sources import warehouse as W

DEPS = "paper_repo_deps"
ACTIVITY = "paper_repo_activity"
BACKFILL_MARK = "BACKFILLED"
RUN_MARK_PREFIX = "COMMITTED-"


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _guard_required(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fails the job that evaluates a row with a NULL in a required column."""
    for c in columns:
        df = df.withColumn(
            c,
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}: NULL in required column {c}"))).otherwise(
                F.col(c)
            ),
        )
    return df


def load_papers(spark: SparkSession, dump_path: str, root: str, run_date: dt.date | None = None) -> str:
    """Full refresh of ``paper`` from the papers dump; returns the committed version folder.

    Declared columns only, the date parsed, every row kept; author and tag lists are
    not read. Any NULL ``paper_url`` fails the write, leaving the previous version
    readable and current.
    """
    return store_papers(dumps.scan_dump(spark, dump_path, schemas.PAPER_DUMP_LOAD), root, run_date)


def store_papers(dump: DataFrame, root: str, run_date: dt.date | None = None) -> str:
    """The same for a dump that is already a DataFrame."""
    table = _guard_required(L.papers(dump), schemas.required_columns(schemas.PAPER), "paper")
    return W.write_overwrite(table, root, "paper", run_date)


def load_links(spark: SparkSession, dump_path: str, root: str, run_date: dt.date | None = None) -> str:
    """Full refresh of ``paper_repo`` from the links dump; NULL keys fail the write."""
    raw = dumps.scan_dump(spark, dump_path, schemas.LINK_DUMP)
    table = _guard_required(L.paper_links(raw), schemas.required_columns(schemas.PAPER_REPO), "paper_repo")
    return W.write_overwrite(table, root, "paper_repo", run_date)


# ---------------------------------------------------------------- dependencies


def _committed_windows(spark: SparkSession, root: str) -> set[str]:
    names = fs.list_files(spark, W.table_path(root, DEPS))
    prefix = "_" + RUN_MARK_PREFIX
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def _stored_deps(spark: SparkSession, root: str) -> DataFrame:
    base = W.table_path(root, DEPS)
    schema = T.StructType(list(schemas.PAPER_REPO_DEPS.fields) + [T.StructField(W.RUN_COLUMN, T.StringType())])
    return spark.read.schema(schema).option("basePath", base).parquet(base)


@dataclass(frozen=True)
class DependencyRun:
    """What a dependency refresh did: its paper window and whether it was a first run."""

    date_from: dt.date
    date_to: dt.date
    first_run: bool

    @property
    def window_id(self) -> str:
        return f"{self.date_from.isoformat()}_{self.date_to.isoformat()}"


def _run_names(window_id: str) -> Iterator[str]:
    """Partition names for the runs of one window: its id, then the id with a run number."""
    yield window_id
    for number in itertools.count(2):
        yield f"{window_id}_run{number}"


def _window_of(run_name: str) -> str:
    return run_name.partition("_run")[0]


def refresh_dependencies(
    spark: SparkSession,
    root: str,
    paper: DataFrame,
    links: DataFrame,
    repo_file: DataFrame,
    run_date: dt.date | str,
    since: dt.date | str = L.DEFAULT_SINCE,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    normalize: bool = False,
) -> DependencyRun:
    """Appends dependency rows for GitHub links of papers in the run's window.

    Window: ``[date_from, date_to or yesterday]`` when given (a catch-up); otherwise
    ``[since, yesterday]`` on a first run and ``[yesterday, yesterday]`` later. Links whose
    ``repo_url`` already has rows are skipped; links sharing a ``repo_url`` within the run
    all get rows. A repository without a manifest stays pending.

    Rows of a committed run are never replaced: when its window is run again, new rows
    get a partition of their own. Only what a run left that stopped before its commit
    mark is written anew.
    """
    run_date = _date(run_date)
    yesterday = run_date - dt.timedelta(days=1)
    W.ensure_table(spark, root, DEPS)
    done = _committed_windows(spark, root)
    if date_from is not None:
        window = (_date(date_from), _date(date_to) if date_to is not None else yesterday)
        first = False
    else:
        first_window = (_date(since), yesterday)
        first = {_window_of(name) for name in done} <= {DependencyRun(*first_window, True).window_id}
        window = first_window if first else (yesterday, yesterday)
    run = DependencyRun(window[0], window[1], first)
    attempt = next(name for name in _run_names(run.window_id) if name not in done)
    stored = _stored_deps(spark, root).where(F.col(W.RUN_COLUMN) != attempt)
    items = L.pending_links(paper, links, stored, run.date_from, run.date_to)
    rows = M.extract_dependencies(items, repo_file, normalize=normalize)
    W.replace_partitions(rows.withColumn(W.RUN_COLUMN, F.lit(attempt)), root, DEPS)
    W.mark(spark, root, DEPS, RUN_MARK_PREFIX + attempt)
    return run


# ---------------------------------------------------------------- activity


@dataclass(frozen=True)
class ActivityRun:
    """What an activity refresh did: the shards it loaded and whether it backfilled."""

    first_shard: dt.date
    last_shard: dt.date
    backfill: bool


def refresh_activity(
    spark: SparkSession,
    root: str,
    events: DataFrame,
    paper: DataFrame,
    links: DataFrame,
    run_date: dt.date | str,
    since: dt.date | str = L.DEFAULT_SINCE,
    distinct_repos: bool = False,
) -> ActivityRun:
    """Stores pushes to repositories of papers dated ``since`` or later.

    A first run loads every shard of yesterday's calendar year; later runs load
    yesterday's shard. The shards loaded are replaced, including shards that now
    have no rows; other shards keep their history. A loaded shard that the write left
    untouched (its file names are unchanged) got no rows and is cleared; this needs
    only folder listings, not a second pass over the data.
    """
    run_date = _date(run_date)
    yesterday = run_date - dt.timedelta(days=1)
    backfill = not W.has_mark(spark, root, ACTIVITY, BACKFILL_MARK)
    first, last = (dt.date(yesterday.year, 1, 1), dt.date(yesterday.year, 12, 31)) if backfill else (yesterday, yesterday)
    W.ensure_table(spark, root, ACTIVITY)
    pushes = dumps.push_events(dumps.scan_events_range(events, first, last))
    matched = A.match_activity(pushes, L.recent_pairs(paper, links, since), distinct_repos)
    before = W.partition_files(spark, root, ACTIVITY, lambda v: first <= dt.date.fromisoformat(v) <= last)
    W.replace_partitions(matched, root, ACTIVITY)
    after = W.partition_files(spark, root, ACTIVITY, lambda v: v in before)
    for value, names in before.items():
        if after.get(value) == names:
            W.clear_partition(spark, root, ACTIVITY, value)
    if backfill:
        W.mark(spark, root, ACTIVITY, BACKFILL_MARK)
    return ActivityRun(first, last, backfill)


# ---------------------------------------------------------------- reports

REPORT_KEYS = {
    "by_conference": "proceeding",
    "dl_framework_counts": "dl_framework",
    "monthly_paper_with_repo_ratio": "month",
    "top_github_paper_publishers": "github_user",
    "top_libs_in_research": "repo_dep",
}


REPORTS = (
    "by_conference",
    "dl_framework_counts",
    "monthly_paper_with_repo_ratio",
    "repo_actions",
    "top_github_paper_publishers",
    "top_libs_in_research",
)


def report_plan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the six reports over the warehouse tables, as a lazy DataFrame."""

    def table(source: str) -> DataFrame:
        return W.scan_table(spark, root, source)

    plans = {
        "by_conference": lambda: R.by_conference(table("paper")),
        "dl_framework_counts": lambda: R.dl_framework_counts(table(DEPS)),
        "monthly_paper_with_repo_ratio": lambda: R.monthly_paper_with_repo_ratio(table("paper"), table("paper_repo")),
        "repo_actions": lambda: R.repo_actions(table(ACTIVITY)),
        "top_github_paper_publishers": lambda: R.top_github_paper_publishers(table("paper_repo")),
        "top_libs_in_research": lambda: R.top_libs_in_research(table(DEPS)),
    }
    return plans[name]()


class ReportKeyError(ValueError):
    """A stored report repeats a value of its declared unique key."""


def build_reports(spark: SparkSession, root: str, names: Iterable[str] = REPORTS) -> DataFrame:
    """Rebuilds the report tables, all six unless named, and checks their declared unique keys.

    Returns one row per report with the rows written. Raises :class:`ReportKeyError`
    if a stored report repeats a non-NULL key value.
    """
    counts = []
    for name in names:
        W.write_overwrite(report_plan(spark, root, name), root, name)
        stored = W.scan_table(spark, root, name)
        if name in REPORT_KEYS:
            key = REPORT_KEYS[name]
            per_key = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            summary = per_key.agg(
                F.sum("n").alias("rows"), F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias("most")
            ).first()
            if summary["most"] is not None and summary["most"] > 1:
                raise ReportKeyError(f"report {name} repeats values of {key}")
            counts.append((name, summary["rows"] or 0))
        else:
            counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report string, row_count long")


HISTORY = "report_history"


def record_reports(spark: SparkSession, root: str, run_date: dt.date | str) -> bool:
    """Adds the dependency reports, as they now stand, to ``report_history`` under a run date.

    Rows: ``run_date``, ``report``, ``repo_dep`` (framework or token) and ``row_count``. A date that is
    recorded stays as it is; False then.
    """
    run_date = _date(run_date)
    deps = W.scan_table(spark, root, DEPS)
    counts = {"dl_framework_counts": R.framework_deps(deps), "top_libs_in_research": deps}
    rows = [
        rows.groupBy("repo_dep")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(run_date).alias("run_date"), F.lit(report).alias("report"), "repo_dep", "row_count")
        for report, rows in counts.items()
    ]
    return W.write_append(rows[0].union(rows[1]), root, HISTORY, run_date.isoformat())


# ---------------------------------------------------------------- repository creations

CREATIONS = "repo_creation"


def append_creations(archive: DataFrame, root: str, year: int) -> bool:
    """Appends one year's repository creations to ``repo_creation``; False if the year is there already."""
    return W.write_append(A.creations(dumps.scan_events_year(archive, year)), root, CREATIONS, str(year))


# ---------------------------------------------------------------- the daily run


@dataclass(frozen=True)
class Inputs:
    """Where one daily run finds its inputs."""

    paper_dump: str
    link_dump: str
    repo_file: str
    events: str


def refresh_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    root: str,
    run_date: dt.date | str,
    since: dt.date | str = L.DEFAULT_SINCE,
) -> DataFrame:
    """The data steps of one daily run, in one application.

    Loads both dumps, then refreshes dependencies and activity from the loaded tables.
    A failed load raises before the later steps run. Returns the row count of each
    warehouse table after the run.
    """
    load_papers(spark, inputs.paper_dump, root, _date(run_date))
    load_links(spark, inputs.link_dump, root, _date(run_date))
    paper = W.scan_table(spark, root, "paper")
    links = W.scan_table(spark, root, "paper_repo")
    repo_file = dumps.scan_dump(spark, inputs.repo_file, schemas.REPO_FILE)
    events = dumps.scan_dump(spark, inputs.events, schemas.GH_ARCHIVE)
    refresh_dependencies(spark, root, paper, links, repo_file, run_date, since)
    refresh_activity(spark, root, events, paper, links, run_date, since)
    counts = [(name, W.scan_table(spark, root, name).count()) for name in schemas.WAREHOUSE]
    return spark.createDataFrame(counts, "table_name string, row_count long")
