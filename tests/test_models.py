"""Models on rows the tests build: a planted signal must be learned, trends extrapolated."""

import datetime as dt

from pyspark.sql import functions as F

from papertrail.operators import models as Mo
from papertrail.plans import models as PM


def test_classifier_learns_planted_signal(spark):
    # Made-up papers: titles mentioning "implementation" always have a code link.
    rows, links = [], []
    for i in range(400):
        coded = i % 2 == 0
        title = f"study {i % 7} of implementation details" if coded else f"study {i % 7} of theory bounds"
        rows.append((f"https://papers.example/p{i}", title, "abstract text", "VENUE 2020 1" if i % 3 else None))
        if coded:
            links.append((f"https://papers.example/p{i}", f"https://github.com/u/r{i}"))
    paper = spark.createDataFrame(rows, "paper_url string, title string, abstract string, proceeding string")
    link = spark.createDataFrame(links, "paper_url string, repo_url string")
    examples = Mo.paper_examples(paper, link)
    model = Mo.fit_code_model(examples)
    assert Mo.holdout_auc(model, examples) > 0.95


def test_examples_collapse_repeated_papers(spark):
    paper = spark.createDataFrame(
        [("p1", "B title", "x", None), ("p1", "A title", "x", "conf 2020 1"), ("p2", None, None, None)],
        "paper_url string, title string, abstract string, proceeding string",
    )
    link = spark.createDataFrame([("p1", "https://github.com/a/b"), ("p1", "https://github.com/a/c")], "paper_url string, repo_url string")
    got = {r.paper_url: (r.text, r.venue, r.label) for r in Mo.paper_examples(paper, link).collect()}
    assert got == {"p1": ("A title x", "CONF", 1.0), "p2": ("", "NONE", 0.0)}


def _series(spark, rows):
    df = spark.createDataFrame(rows, "repo_key string, month date, pushes long")
    t = (F.year("month") - 1970) * 12 + F.month("month") - 1
    return df.withColumn("t", t)


def test_trend_forecast_extrapolates_a_line_and_a_constant(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rows = [("up", m, 10 + 2 * i) for i, m in enumerate(months)]
    rows += [("flat", m, 5) for m in months]
    rows += [("down", m, max(0, 6 - 3 * i)) for i, m in enumerate(months[:3])]
    rows += [("single", dt.date(2024, 8, 1), 4)]
    got = {r.repo_key: r for r in Mo.trend_forecast(_series(spark, rows)).collect()}
    assert abs(got["up"].forecast - 26.0) < 1e-9 and got["up"].forecast_month == dt.date(2024, 9, 1)
    assert abs(got["flat"].forecast - 5.0) < 1e-9
    assert got["down"].forecast == 0.0
    assert got["single"].forecast == 4.0 and got["single"].last_pushes == 4


def test_monthly_series_fills_zero_months(spark):
    pushes = spark.createDataFrame(
        [(1, "a/b", dt.date(2024, 1, 1)), (1, "a/b", dt.date(2024, 1, 1)), (2, "a/b", dt.date(2024, 3, 1))],
        "id long, name string, month date",
    )
    series = Mo.monthly_series(pushes, F.col("month"), F.lit(dt.date(2024, 4, 1)))
    got = sorted((r.month, r.pushes) for r in series.collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 0), (dt.date(2024, 3, 1), 1), (dt.date(2024, 4, 1), 0)]


def test_push_forecast_covers_every_recent_repository(spark, sf001):
    from papertrail.plans.activity import recent_keys

    rows = PM.push_forecast(spark, sf001).collect()
    assert rows and all(r.forecast >= 0 for r in rows)
    assert {r.forecast_month for r in rows} == {dt.date(2025, 1, 1)}
    assert sorted(r.repo_key for r in rows) == sorted(r.repo_key for r in recent_keys(spark, sf001).collect())


def test_paper_has_code_model_scores_papers_without_links(spark, sf001):
    scored = PM.paper_has_code_model(spark, sf001)
    linked = spark.read.parquet(f"{sf001}/link_dump.parquet").select("paper_url").distinct()
    assert scored.join(linked, "paper_url").count() == 0
    probs = [r.code_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_backtest_scores_a_held_out_month(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rows = [("up", m, 10 + 2 * i) for i, m in enumerate(months)] + [("flat", m, 5) for m in months]
    got = Mo.forecast_backtest(_series(spark, rows)).first()
    assert got.repos == 2
    assert abs(got.mae_trend) < 1e-9
    assert abs(got.mae_last_value - 1.0) < 1e-9


def test_push_forecast_backtest_on_the_archive(spark, sf001):
    got = PM.push_forecast_backtest(spark, sf001).first()
    assert got.repos > 0
    assert got.mae_trend >= 0 and got.mae_last_value >= 0
