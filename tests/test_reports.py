"""Warehouse reports: quarantine summary, run history, popular-term series."""

import datetime as dt

from termtrends.operators import topics
from termtrends.plans import queries as q
from termtrends.schemas import MODEL_OUTPUTS, MODEL_RUNS
from termtrends.sources import archives

from .conftest import compare_with_sql


def test_quarantine_summary_matches_sql(spark, odd_root):
    compare_with_sql(q.quarantine_summary(spark, odd_root), odd_root, archives.QUARANTINE_SUMMARY_SQL)


def test_run_history_counts_outputs(spark):
    runs = spark.createDataFrame(
        [(1, "u", dt.datetime(2025, 1, 1), "P", dt.date(2024, 7, 1), dt.date(2025, 1, 1)),
         (2, "u", dt.datetime(2025, 1, 1), "P", dt.date(2024, 10, 1), dt.date(2025, 1, 1))], MODEL_RUNS)
    outputs = spark.createDataFrame(
        [(1, "a", 0.0, 0.1, 0.1, 0.1, 1), (2, "march", 0.0, 0.1, 0.1, 0.1, 1), (3, "b", 0.0, 0.1, 0.3, 0.1, 1),
         (4, "c", 0.0, 0.1, float("nan"), 0.1, 1), (5, "d", 0.0, 0.1, 0.1, 0.1, 9)], MODEL_OUTPUTS)
    got = {r["model_run_id"]: (r["outputs"], r["reliable_outputs"]) for r in topics.run_history(runs, outputs).collect()}
    assert got == {1: (4, 1), 2: (0, 0)}


def test_popular_series_matches_sql(spark, odd_root):
    from termtrends.operators import counts

    got = q.popular_topics_series(spark, odd_root, "2024-01-01", "2024-12-31", 3)
    compare_with_sql(got, odd_root, topics.popular_series_sql(counts.popular_topics_sql("2024-01-01", "2024-12-31", 3)))


def test_term_lifecycle_peaks_and_bounds(spark):
    rows = [
        ("P", "a", dt.date(2024, 7, 1), 1, 9, 10, 0.1, 60),
        ("P", "a", dt.date(2024, 7, 3), 5, 5, 10, 0.5, 60),
        ("P", "a", dt.date(2024, 7, 2), 5, 5, 10, 0.5, 60),
        ("P", "rare", dt.date(2024, 7, 2), 1, 9, 10, 0.1, 3),
        ("P", "", dt.date(2024, 7, 2), 1, 9, 10, 0.1, 99),
    ]
    trials = spark.createDataFrame(rows, "publication string, headline_term string, publication_date date, successes long, failures long, trials long, p_estimate double, headline_term_frequency long")
    got = topics.term_lifecycle(trials, 50).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["first_day"], r["last_day"], r["active_days"], r["peak_share"], r["peak_day"]) == (
        dt.date(2024, 7, 1), dt.date(2024, 7, 3), 3, 0.5, dt.date(2024, 7, 2))


def test_term_lifecycle_matches_sql(spark, small_root):
    compare_with_sql(q.term_lifecycle(spark, small_root, 10), small_root, topics.term_lifecycle_sql(10))
