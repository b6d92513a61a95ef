"""Shares of chosen terms against the trials of all terms. All counts are made up for the test."""

import datetime as dt
import random

from termtrends.operators import counts, topics
from termtrends.plans import queries
from tests.conftest import assert_same_rows, compare_with_sql


def made_up_counts(spark):
    rng = random.Random(3)
    days = [None, *(dt.date(2024, 7, d) for d in range(1, 9))]
    rows = [(p, d, t, int(t == "the"), rng.randrange(1, 9)) for p in "AB" for d in days for t in ("the", "", "rain", "storm", "fog") if rng.random() < 0.8]
    return spark.createDataFrame(rows, "publication string, publication_date date, headline_term string, stop_word int, frequency long")


def test_shares_equal_trials(spark):
    daily = made_up_counts(spark)
    chosen = spark.createDataFrame([("A", "rain"), ("A", "rain"), ("B", ""), ("B", "fog"), ("B", "absent"), (None, "rain")], "publication string, headline_term string")
    trials = counts.term_trials(daily).join(chosen.distinct(), ["publication", "headline_term"])
    expected = trials.select("publication", "headline_term", "publication_date", "p_estimate").toPandas()
    assert len(expected) > 10
    assert_same_rows(counts.chosen_shares(daily, chosen).toPandas(), expected)
    assert_same_rows(counts.chosen_shares(daily, chosen, counts.daily_totals(daily)).toPandas(), expected)
    assert counts.chosen_shares(daily, chosen.limit(0)).count() == 0


def test_reports_of_stored_runs_equal_reference_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        as_at = queries.busiest_run_end(queries.Sources(spark, root))
        for direction, report in ("growing", queries.trending_topics), ("shrinking", queries.shrinking_topics):
            compare_with_sql(report(spark, root, max_rse=5.0), root, topics.topics_sql(f"DATE '{as_at}'", direction, max_rse=5.0))


def test_series_of_listed_terms_leave_out_stop_words(spark, small_root):
    src = queries.Sources(spark, small_root)
    terms = [*queries.most_popular_terms(src, queries.DEFAULT_PUBLICATION, 2), "the", "", "absent"]
    expected = topics.term_series(src.trials(), queries.DEFAULT_PUBLICATION, terms).toPandas()
    assert len(expected)
    assert_same_rows(queries.term_series(spark, small_root, terms_=terms).toPandas(), expected)
