"""Terms that grow in several outlets, over planted daily counts."""

import datetime as dt

from termtrends.plans.reports import outlet_term_overlap


def test_only_terms_growing_in_two_outlets_are_listed(spark):
    rows = []
    for day in range(60):
        date = dt.date(2024, 9, 1) + dt.timedelta(days=day)
        for outlet, term, count in (("A", "storm", 10 + day), ("B", "storm", 10 + 2 * day), ("A", "flood", 10 + day), ("B", "flood", 100 - day)):
            rows.append((outlet, term, date, count, 1000 - count, 5000))
    trials = spark.createDataFrame(
        rows, "publication string, headline_term string, publication_date date, successes long, failures long, headline_term_frequency long"
    )
    found = outlet_term_overlap(trials, "2024-12-01").collect()
    assert [(r["headline_term"], r["outlets"]) for r in found] == [("storm", 2)] and 0 < found[0]["mean_coef_time"] < 0.1
