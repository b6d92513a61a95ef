"""Ranking stored fits and picking report terms."""

import datetime as dt

import pytest

from termtrends.operators import runs, topics
from termtrends.schemas import MODEL_OUTPUTS, MODEL_RUNS

from .conftest import compare_with_sql

AS_AT = dt.date(2025, 1, 1)
RUNS = [
    (1, "u", dt.datetime(2025, 1, 1, 1), "P", dt.date(2024, 7, 1), AS_AT),
    (2, "u", dt.datetime(2025, 1, 1, 1), "P", dt.date(2024, 10, 1), AS_AT),
    (3, "u", dt.datetime(2024, 12, 1, 1), "P", dt.date(2024, 6, 1), dt.date(2024, 12, 1)),
]
# (id, term, intercept, slope, rse, p, run)
OUTPUTS = [
    (1, "rise", -4.5, 0.63, 0.09, 1e-29, 1),
    (2, "fall", -2.0, -0.63, 0.09, 1e-29, 1),
    (3, "noisy", -3.7, 0.03, 1.99, 0.6, 1),
    (4, "gappy", -5.0, 0.23, 0.14, 1e-12, 1),
    (5, "pair", -2.2, 0.08, 0.16, 1e-9, 1),
    (6, "flat", -3.9, 0.0, float("inf"), 1.0, 1),
    (7, "march", -4.5, 0.63, 0.09, 1e-29, 1),
    (8, "edge", -1.0, 0.9, 0.30, 0.01, 1),
    (9, "nanny", -1.0, 0.9, float("nan"), 0.01, 1),
    (10, "May", -1.0, 0.5, 0.1, 0.01, 1),
    (11, "rise", -4.5, 0.2, 0.1, 0.01, 2),
    (12, "other", -4.5, 0.1, 0.1, 0.01, 3),
    (13, "orphan", -4.5, 0.9, 0.1, 0.01, 99),
]


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(OUTPUTS, MODEL_OUTPUTS), spark.createDataFrame(RUNS, MODEL_RUNS)


def test_reliable_fits_boundaries(tables):
    outputs, _ = tables
    kept = {r["headline_term"] for r in topics.reliable_fits(outputs).collect()}
    assert "edge" not in kept and "flat" not in kept and "nanny" not in kept and "march" not in kept
    assert "May" in kept and "pair" in kept


def test_rank_per_run_both_ways(tables):
    outputs, runs_ = tables
    ranked = topics.rank_trends(outputs, runs_, AS_AT).collect()
    run1 = {r["headline_term"]: (r["top_growing"], r["top_shrinking"]) for r in ranked if r["model_run_id"] == 1}
    assert run1 == {"rise": (1, 5), "May": (2, 4), "gappy": (3, 3), "pair": (4, 2), "fall": (5, 1)}
    assert all(g + s == len(run1) + 1 for g, s in run1.values())
    run2 = [r for r in ranked if r["model_run_id"] == 2]
    assert [(r["headline_term"], r["top_growing"], r["top_shrinking"]) for r in run2] == [("rise", 1, 1)]
    assert {r["model_run_id"] for r in ranked} == {1, 2}


def test_rank_with_horizon_and_ties(spark, tables):
    outputs, runs_ = tables
    only6 = topics.rank_trends(outputs, runs_, AS_AT, horizon_months=6)
    assert {r["model_run_id"] for r in only6.collect()} == {1}
    tied = spark.createDataFrame([(i, t, 0.0, 0.5, 0.1, 0.1, 1) for i, t in [(3, "b"), (2, "a"), (1, "a")]], MODEL_OUTPUTS)
    got = [(r["model_output_id"], r["top_growing"], r["top_shrinking"]) for r in
           topics.rank_trends(tied, runs_, AS_AT).orderBy("top_growing").collect()]
    assert got == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]


def test_top_two_each_way_has_no_sign_test(spark, tables):
    outputs, runs_ = tables
    rows = [("P", t, dt.date(2024, 7, d), 1, 9, 10, 0.1, 100) for t in ("rise", "gappy", "fall", "pair", "May") for d in (1, 2)]
    trials = spark.createDataFrame(rows, "publication string, headline_term string, publication_date date, successes long, failures long, trials long, p_estimate double, headline_term_frequency long")
    grow = topics.trending_topics(outputs, runs_, trials, AS_AT, n=2, horizon_months=6)
    assert {r["headline_term"] for r in grow.collect()} == {"rise", "May"}
    shrink = topics.shrinking_topics(outputs, runs_, trials, AS_AT, n=2, horizon_months=6)
    assert {r["headline_term"] for r in shrink.collect()} == {"fall", "pair"}
    assert shrink.count() == 4


def test_fits_as_at_drops_orphans(tables):
    outputs, runs_ = tables
    got = runs.fits_as_at(outputs, runs_, AS_AT)
    assert 13 not in {r["model_output_id"] for r in got.collect()}
    assert got.count() == 11


def test_stored_tables_match_reference_sql(spark, small_root):
    from termtrends.plans import queries as q

    as_at = q.busiest_run_end(q.Sources(spark, small_root))
    src = q.Sources(spark, small_root)
    compare_with_sql(topics.rank_trends(src.outputs, src.runs, as_at), small_root,
                     topics.rank_trends_sql(f"DATE '{as_at}'"))
    compare_with_sql(topics.reliable_fits(src.outputs), small_root, topics.reliable_fits_sql())
    compare_with_sql(topics.trending_topics(src.outputs, src.runs, src.trials(), as_at), small_root,
                     topics.topics_sql(f"DATE '{as_at}'", "growing"))


def test_term_series_once_per_listed_term(spark):
    rows = [("P", "a", dt.date(2024, 7, 1), 1, 1, 2, 0.5, 1), ("Q", "a", dt.date(2024, 7, 1), 1, 1, 2, 0.5, 1)]
    trials = spark.createDataFrame(rows, "publication string, headline_term string, publication_date date, successes long, failures long, trials long, p_estimate double, headline_term_frequency long")
    assert topics.term_series(trials, "P", ["a", "a", "A"]).count() == 1
