"""Declared schemas of the raw inputs, the warehouse tables and the reports.

Readers always pass a schema, so no inference pass runs and column pruning reaches
the scan. Required columns are declared non-nullable here and enforced by
``operators.checks.check_required`` before a table is written, because Parquet
itself does not enforce ``NOT NULL``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()

# ---------------------------------------------------------------- raw inputs

PAPER_DUMP = T.StructType(
    [
        T.StructField("paper_url", S, False),
        T.StructField("arxiv_id", S),
        T.StructField("title", S),
        T.StructField("abstract", S),
        T.StructField("url_abs", S),
        T.StructField("url_pdf", S),
        T.StructField("proceeding", S),
        T.StructField("authors", T.ArrayType(S)),
        T.StructField("tasks", T.ArrayType(S)),
        T.StructField("date", S),
        T.StructField("methods", T.ArrayType(S)),
    ]
)

LINK_DUMP = T.StructType(
    [
        T.StructField("paper_url", S, False),
        T.StructField("repo_url", S, False),
        T.StructField("mentioned_in_paper", B),
        T.StructField("mentioned_in_github", B),
        T.StructField("is_official", B),
    ]
)

REPO_FILE = T.StructType(
    [
        T.StructField("name", S, False),
        T.StructField("path", S, False),
        T.StructField("body", S),
        T.StructField("fetched_at", T.TimestampType(), False),
    ]
)

GH_ARCHIVE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("type", S, False),
        T.StructField(
            "actor",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("login", S)]),
            False,
        ),
        T.StructField(
            "repo",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", S)]),
            False,
        ),
        T.StructField("payload", S),
        T.StructField("public", B),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("event_date", T.DateType(), False),
    ]
)

# The fields of the papers dump that the paper table keeps. Loads read only these, so
# list-valued fields whose element types vary between dumps never fail a load.
PAPER_DUMP_LOAD = T.StructType([f for f in PAPER_DUMP.fields if f.name not in ("authors", "tasks", "methods")])

RAW = {
    "paper_dump": PAPER_DUMP,
    "link_dump": LINK_DUMP,
    "repo_file": REPO_FILE,
    "gh_archive": GH_ARCHIVE,
    "create_archive": GH_ARCHIVE,
    "manifest_history": REPO_FILE,
}

# ---------------------------------------------------------------- warehouse tables

PAPER = T.StructType(
    [
        T.StructField("paper_url", S, False),
        T.StructField("arxiv_id", S),
        T.StructField("title", S),
        T.StructField("abstract", S),
        T.StructField("url_abs", S),
        T.StructField("url_pdf", S),
        T.StructField("proceeding", S),
        T.StructField("date", T.DateType()),
    ]
)

PAPER_REPO = T.StructType(
    [
        T.StructField("paper_url", S, False),
        T.StructField("repo_url", S, False),
        T.StructField("mentioned_in_paper", B),
        T.StructField("mentioned_in_github", B),
    ]
)

PAPER_REPO_DEPS = T.StructType(
    [
        T.StructField("paper_url", S, False),
        T.StructField("repo_url", S, False),
        T.StructField("repo_dep", S, False),
    ]
)

PAPER_REPO_ACTIVITY = T.StructType(
    [
        T.StructField("name", S, False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("event_date", T.DateType(), False),
    ]
)

WAREHOUSE = {
    "paper": PAPER,
    "paper_repo": PAPER_REPO,
    "paper_repo_deps": PAPER_REPO_DEPS,
    "paper_repo_activity": PAPER_REPO_ACTIVITY,
}


def required_columns(schema: T.StructType) -> list[str]:
    """Names of the columns that a schema declares non-nullable."""
    return [f.name for f in schema.fields if not f.nullable]
