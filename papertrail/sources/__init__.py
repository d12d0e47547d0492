"""Readers and writers: raw dumps, the event archive and warehouse tables."""

from papertrail.sources.dumps import (
    gh_archive,
    link_dump,
    paper_dump,
    push_events,
    raw_table,
    repo_file,
    scan_dump,
    scan_events_day,
    scan_events_range,
    scan_events_year,
    scan_json_dump,
)
from papertrail.sources.warehouse import (
    ensure_table,
    materialize_sql,
    register_views,
    replace_partitions,
    scan_table,
    table_exists,
    write_append,
    write_overwrite,
)

__all__ = [
    "ensure_table",
    "gh_archive",
    "link_dump",
    "materialize_sql",
    "paper_dump",
    "push_events",
    "raw_table",
    "register_views",
    "replace_partitions",
    "repo_file",
    "scan_dump",
    "scan_events_day",
    "scan_events_range",
    "scan_events_year",
    "scan_json_dump",
    "scan_table",
    "table_exists",
    "write_append",
    "write_overwrite",
]
