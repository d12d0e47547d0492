"""The command line runs the daily refresh, the reports and ad hoc SQL."""

from papertrail.__main__ import main
from papertrail.sources import warehouse as W
from papertrail.sources.fs import scratch_folder


def test_refresh_reports_and_sql(spark, sf0001, tmp_path, capsys):
    root = scratch_folder(spark, "test-cli")
    main([
        "refresh", "--warehouse", root,
        "--papers", f"{sf0001}/paper_dump.parquet", "--links", f"{sf0001}/link_dump.parquet",
        "--files", f"{sf0001}/repo_file.parquet", "--events", f"{sf0001}/gh_archive.parquet",
        "--run-date", "2024-01-01",
    ])
    assert "paper_repo_activity" in capsys.readouterr().out
    before = W.scan_table(spark, root, "paper_repo_deps").count()
    main(["catch-up", "--warehouse", root, "--files", f"{sf0001}/repo_file.parquet", "--from", "2024-01-01", "--to", "2024-12-31"])
    assert W.scan_table(spark, root, "paper_repo_deps").count() > before
    main(["reports", "--warehouse", root, "--run-date", "2024-01-01"])
    assert W.scan_table(spark, root, "report_history").count() > 0
    assert "top_libs_in_research" in capsys.readouterr().out
    query = tmp_path / "venues.sql"
    query.write_text("SELECT proceeding, count(*) AS n FROM paper GROUP BY proceeding")
    main(["sql", "--warehouse", root, "--name", "venues", "--file", str(query)])
    assert W.scan_table(spark, root, "venues").count() > 0
