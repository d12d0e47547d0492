"""Papers, links and the joins between them.

A *recent pair* is a paper row dated on or after a cut-off joined to one of its GitHub
link rows; repeated rows on either side multiply pairs, as the loading jobs keep every
row. Most activity and dependency queries start from these pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail import schemas
from papertrail.functions import is_github_link, parse_date, repo_key

# Papers dated on or after this day count as recent.
DEFAULT_SINCE = dt.date(2023, 1, 1)


def _lit_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keeps the declared columns in declared order; a missing column fails analysis."""
    return df.select(*schema.names)


def papers(paper_dump: DataFrame) -> DataFrame:
    """The paper table from the papers dump: declared columns and the parsed date.

    Every row is kept, repeats included; text columns are copied unchanged.
    """
    return paper_dump.withColumn("date", parse_date("date")).select(*schemas.PAPER.names)


def paper_links(link_dump: DataFrame) -> DataFrame:
    """The paper_repo table from the links dump: declared columns, every row kept."""
    return conform_schema(link_dump, schemas.PAPER_REPO)


def papers_in_window(
    paper: DataFrame, date_from: dt.date | str, date_to: dt.date | str | None = None
) -> DataFrame:
    """Papers whose date lies in ``[date_from, date_to]``, or on/after ``date_from`` alone."""
    d = F.col("date")
    cond = d >= _lit_date(date_from) if date_to is None else d.between(_lit_date(date_from), _lit_date(date_to))
    return paper.where(cond)


def github_links(links: DataFrame) -> DataFrame:
    """Links whose URL starts exactly with the GitHub prefix; the filter reaches the scan."""
    return links.where(is_github_link("repo_url"))


def join_paper_links(paper: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join on ``paper_url``: orphan links drop out, repeated rows multiply."""
    return links.select("paper_url", "repo_url").join(
        paper.select("paper_url", "date", "proceeding"), "paper_url"
    ).select("paper_url", "repo_url", "date", "proceeding")


def left_join_links(paper: DataFrame, links: DataFrame) -> DataFrame:
    """Every paper row with each of its links, or once with a NULL ``repo_url``."""
    return paper.select("paper_url", "date").join(
        links.select("paper_url", "repo_url"), "paper_url", "left"
    ).select("paper_url", "date", "repo_url")


def dated_pairs(
    paper: DataFrame,
    links: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Paper rows in a date window joined to their GitHub link rows, with the repo key.

    Columns: ``paper_url``, ``date``, ``repo_url``, ``repo_key`` (NULL for links without
    a repository segment). Without ``date_from`` every paper with a parsed date counts.
    """
    p = paper.select("paper_url", "date").where(F.col("date").isNotNull())
    if date_from is not None:
        p = papers_in_window(p, date_from, date_to)
    gl = github_links(links).select("paper_url", "repo_url")
    return p.join(gl, "paper_url").withColumn("repo_key", repo_key("repo_url"))


def recent_pairs(paper: DataFrame, links: DataFrame, since: dt.date | str = DEFAULT_SINCE) -> DataFrame:
    """Pairs of a paper row dated ``since`` or later and a GitHub link row of that paper."""
    return dated_pairs(paper, links, since)


def pairs_per_key(pairs: DataFrame) -> DataFrame:
    """Number of pairs per non-NULL repo key: ``repo_key``, ``pairs``. One row per key."""
    return pairs.where(F.col("repo_key").isNotNull()).groupBy("repo_key").agg(
        F.count(F.lit(1)).alias("pairs")
    )


def linked_keys(links: DataFrame) -> DataFrame:
    """Distinct non-NULL repo keys of GitHub link rows (orphan links included)."""
    return (
        github_links(links)
        .select(repo_key("repo_url").alias("repo_key"))
        .where(F.col("repo_key").isNotNull())
        .distinct()
    )


def key_links(links: DataFrame) -> DataFrame:
    """GitHub link rows with a non-NULL key: ``paper_url``, ``repo_url``, ``repo_key``."""
    return (
        github_links(links)
        .select("paper_url", "repo_url", repo_key("repo_url").alias("repo_key"))
        .where(F.col("repo_key").isNotNull())
    )


def pending_links(
    paper: DataFrame,
    links: DataFrame,
    deps: DataFrame,
    date_from: dt.date | str,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Work list: GitHub links of papers in the window whose URL has no stored rows.

    The check is on the ``repo_url`` string, so a repository stored under another
    spelling stays pending. Written as an anti-join so the plan never keeps the
    matched rows.
    """
    items = dated_pairs(paper, links, date_from, date_to).select("paper_url", "repo_url", "repo_key")
    stored = deps.select("repo_url").distinct()
    return items.join(stored, "repo_url", "left_anti").select("paper_url", "repo_url", "repo_key")
