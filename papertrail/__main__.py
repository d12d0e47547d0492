"""Command line for scheduled runs, e.g. ``spark-submit -m papertrail refresh ...``.

Subcommands:

- ``refresh``: the daily run for one run date (loads both dumps, refreshes dependencies
  and activity) and prints the row count of each warehouse table.
- ``catch-up``: adds dependencies of papers in a date window that daily runs missed.
- ``reports``: rebuilds the six reports and checks their unique keys; with a run date, the
  dependency reports are also added to their history.
- ``sql``: stores the result of a SQL file over any stored tables as a new table.

The run date is always an argument; nothing reads the clock.
"""

from __future__ import annotations

import argparse
import datetime as dt
from pathlib import Path

from papertrail import schemas
from papertrail.operators.links import DEFAULT_SINCE
from papertrail.plans import jobs
from papertrail.session import build_session
from papertrail.sources import dumps, warehouse


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="papertrail", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", help="Spark master; leave out under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="daily run for one run date")
    r.add_argument("--warehouse", required=True, help="warehouse root folder")
    r.add_argument("--papers", required=True, help="papers dump (Parquet, JSON or gzipped JSON)")
    r.add_argument("--links", required=True, help="links dump")
    r.add_argument("--files", required=True, help="landed file responses (repo_file)")
    r.add_argument("--events", required=True, help="event archive (file or event_date= shard folders)")
    r.add_argument("--run-date", required=True, type=_date, help="run date, YYYY-MM-DD")
    r.add_argument("--since", type=_date, default=DEFAULT_SINCE, help="first paper date that counts as recent")

    c = sub.add_parser("catch-up", help="dependencies of papers in a date window")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--files", required=True, help="landed file responses (repo_file)")
    c.add_argument("--from", required=True, type=_date, dest="date_from", help="first paper date, YYYY-MM-DD")
    c.add_argument("--to", required=True, type=_date, dest="date_to", help="last paper date")

    b = sub.add_parser("reports", help="rebuild the reports")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--run-date", type=_date, help="date to keep the dependency reports under")

    q = sub.add_parser("sql", help="store a SQL result over the warehouse tables")
    q.add_argument("--warehouse", required=True)
    q.add_argument("--name", required=True, help="name of the table to store")
    q.add_argument("--file", required=True, type=Path, help="file holding one Spark SQL query")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        inputs = jobs.Inputs(args.papers, args.links, args.files, args.events)
        jobs.refresh_warehouse(spark, inputs, args.warehouse, args.run_date, args.since).show(truncate=False)
    elif args.command == "catch-up":
        paper, links = (warehouse.scan_table(spark, args.warehouse, name) for name in ("paper", "paper_repo"))
        files = dumps.scan_dump(spark, args.files, schemas.REPO_FILE)
        window = {"date_from": args.date_from, "date_to": args.date_to}
        run = jobs.refresh_dependencies(spark, args.warehouse, paper, links, files, args.date_to, **window)
        print(f"dependencies of papers from {run.date_from} to {run.date_to} are up to date")
    elif args.command == "reports":
        jobs.build_reports(spark, args.warehouse).show(truncate=False)
        if args.run_date:
            jobs.record_reports(spark, args.warehouse, args.run_date)
    else:
        stored = warehouse.materialize_sql(spark, args.file.read_text(), args.warehouse, args.name)
        print(f"{args.name}: {stored.count()} rows")


if __name__ == "__main__":
    main()
