"""Fits over all days, control of false finds, and change points, each against a plain version."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from termtrends.operators import model
from termtrends.operators.changes import best_split, change_points
from termtrends.operators.significance import adjusted_p_values

START, END = dt.date(2024, 6, 1), dt.date(2024, 6, 20)
INPUTS = "publication string, headline_term string, cum_time_elapsed int, successes long, failures long"


def made_up_window(spark):
    """Three terms that miss some days, two outlets, and the occurrences of each day."""
    rng = random.Random(8)
    totals = {(p, t): rng.randrange(50, 90) for p in "AB" for t in range(20) if (p, t) != ("A", 7)}
    hits = {(p, term, t): rng.randrange(1, 9) for p, t in totals for term in ("storm", "rain", "fog") if rng.random() < 0.3 + t / 40}
    inputs = spark.createDataFrame([(p, term, t, y, totals[p, t] - y) for (p, term, t), y in hits.items()], INPUTS)
    by_day = [(p, START + dt.timedelta(t), n) for (p, t), n in totals.items()] + [("A", None, 5), ("A", dt.date(2025, 1, 1), 5)]
    days = spark.createDataFrame(by_day, "publication string, publication_date date, total_frequency long")
    return totals, hits, inputs, days


def test_fits_over_all_days_equal_fits_with_a_row_for_each(spark):
    totals, hits, inputs, days = made_up_window(spark)
    rows = [(p, term, t, hits.get((p, term, t), 0), n - hits.get((p, term, t), 0)) for (p, t), n in totals.items() for term in ("storm", "rain", "fog")]
    expected = model.fit_trends(spark.createDataFrame(rows, INPUTS)).orderBy("publication", "headline_term").collect()
    got = model.fit_day_series(model.all_day_series(inputs, days, START, END)).orderBy("publication", "headline_term").collect()
    assert got == expected and {r["fit_status"] for r in got} == {"ok"}


def test_days_that_separate_have_no_fit(spark):
    rows = [("A", term, t, y, f) for term, days in {"late": [(0, 9), (0, 9), (2, 0)], "touching": [(0, 9), (1, 8), (2, 0)], "mixed": [(1, 8), (0, 9), (1, 8)]}.items() for t, (y, f) in enumerate(days)]
    got = {r["headline_term"]: r["fit_status"] for r in model.fit_trends(spark.createDataFrame(rows, INPUTS)).collect()}
    assert got == {"late": "not_converged", "touching": "not_converged", "mixed": "ok"}


@pytest.mark.parametrize("count", [0, 1, 200])
def test_adjusted_p_values_equal_the_step_up_rule(spark, count):
    rng = random.Random(count)
    values = [rng.choice([0.0, 1.0, rng.random() ** 4, 0.01, 0.02]) for _ in range(count)]
    fits = spark.createDataFrame([(i, p) for i, p in enumerate(values)], "id int, p_value_time double").repartition(3)
    got = {r["id"]: r["adjusted_p_value"] for r in adjusted_p_values(fits).collect()}
    expected = {i: min(count * q / sum(x <= q for x in values) for q in values if q >= p) for i, p in enumerate(values)}
    assert got == pytest.approx(expected, rel=1e-12)


def cost_of(bounds, hits, trials):
    total = 2 * math.log(len(hits)) * (len(bounds) - 2)
    for low, high in zip(bounds, bounds[1:]):
        s, n = sum(hits[low:high]), sum(trials[low:high])
        total -= 2 * sum(x * math.log(x / n) for x in (s, n - s) if x)
    return total


def test_change_points_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    trials = rng.integers(30, 60, 9)
    shares = [[0.1] * 9, [0.02] * 4 + [0.4] * 5, [0.0] * 3 + [0.5] * 3 + [0.0] * 3, [1.0] * 9, [0.05] * 8 + [0.9]]
    hits = np.array([rng.binomial(trials, s) for s in shares])
    begins = best_split(hits.astype(float), trials.astype(float))
    rows = [("A", f"term{i}", list(range(9)), h.tolist(), (trials - h).tolist()) for i, h in enumerate(hits)]
    series = spark.createDataFrame(rows, "publication string, headline_term string, t array<int>, y array<long>, f array<long>")
    found = change_points(series, START).orderBy("headline_term", "first_date").collect()
    for i, h in enumerate(hits.tolist()):
        best = min(cost_of([0, *cuts, 9], h, trials.tolist()) for n in range(9) for cuts in itertools.combinations(range(1, 9), n))
        runs = [r for r in found if r["headline_term"] == f"term{i}"]
        bounds = [(r["first_date"] - START).days for r in runs] + [9]
        assert cost_of(bounds, h, trials.tolist()) == pytest.approx(best) and begins[i, 8] == bounds[-2]
        assert [(r["last_date"] - START).days + 1 for r in runs] == bounds[1:]
        assert [r["relative_frequency"] for r in runs] == pytest.approx([sum(h[a:b]) / trials[a:b].sum() for a, b in zip(bounds, bounds[1:])])
    assert len(found) > len(hits)


def test_series_of_many_windows_equal_single_ones(spark):
    # Made-up trials of two outlets; windows overlap, repeat, hold one day or lie outside the history.
    rng = random.Random(5)
    days = [START + dt.timedelta(t) for t in range(20)]
    rows = [(p, term, d, rng.randrange(1, 9), 90, 40 if term == "rare" else 60) for p in "AB" for term in ("storm", "rain", "rare", "") for d in days if rng.random() < 0.6]
    trials = spark.createDataFrame(rows, "publication string, headline_term string, publication_date date, successes long, failures long, headline_term_frequency long")
    bounds = [("A", days[0], days[9]), ("A", days[5], days[19]), ("A", days[5], days[19]), ("B", days[7], days[7]), ("B", dt.date(2020, 1, 1), dt.date(2020, 2, 1)), ("C", START, END), (None, START, END)]
    windows = spark.createDataFrame(bounds, "publication string, min_publication_date date, max_publication_date date")
    got = {(r[0], r[1], r[2], r["headline_term"]): list(zip(r["t"], r["y"], r["f"])) for r in model.windows_series(trials, windows, 50).collect()}
    expected = {}
    for outlet, first, last in bounds:
        for r in model.model_window(trials, first, last, 50, outlet).collect() if outlet else []:
            expected.setdefault((outlet, first, last, r["headline_term"]), set()).add(tuple(r[2:]))
    assert got == {key: sorted(points) for key, points in expected.items()} and len(got) > 3
