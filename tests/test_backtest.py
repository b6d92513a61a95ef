"""Trends tested against the month after their window, over planted headlines."""

import datetime as dt
import math

import numpy as np
import pytest

from termtrends.plans.reports import trend_backtest
from termtrends.schemas import RAW_ARTICLES

AS_AT = dt.date(2024, 9, 1)
START = dt.date(2024, 6, 1)
WORDS = 40


def storms(day: int) -> int:
    return 5 + day // 10


def fitted(days: list[int]) -> np.ndarray:
    """Intercept and slope of the share of ``storm``, by Newton's method."""
    x = np.array([(1, d) for d in days], float)
    y = np.array([storms(d) for d in days], float)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (WORDS * p * (1 - p))[:, None]).T @ x, x.T @ (y - WORDS * p))
    return beta


def test_predictions_use_what_was_known_and_outcomes_all_versions(spark):
    def article(outlet, day, storm, loaded):
        headline = " ".join(["storm"] * storm + ["calm"] * (WORDS - storm))
        time = dt.datetime.combine(START, dt.time(9)) + dt.timedelta(days=day)
        return (outlet, headline, time, "A", "D", f"https://{outlet}.example/{day}", loaded)

    known, later = dt.datetime(2024, 9, 1, 12), dt.datetime(2024, 10, 5)
    window, after = range(92), range(93, 123)
    rows = [article(outlet, d, storms(d), known) for outlet in "ab" for d in window]
    rows += [article("a", d, storms(d), later) for d in after if d != 100]
    rows.append(article("a", 30, WORDS, later))  # a revision that the fit must not see
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_ARTICLES.fields)
    articles = spark.createDataFrame(rows, schema)
    stop = spark.createDataFrame([("the",)], "stop_word string")

    found = {(r["publication"], r["headline_term"]): r for r in trend_backtest(articles, stop, [AS_AT]).collect()}
    assert set(found) == {(outlet, term) for outlet in "ab" for term in ("storm", "calm")}
    intercept, slope = fitted(list(window))
    tested = [d for d in after if d != 100]
    storm = found["a", "storm"]
    assert storm["coef_time"] == pytest.approx(slope, rel=1e-6)
    assert storm["predicted_frequency"] == pytest.approx(sum(WORDS / (1 + math.exp(-(intercept + slope * d))) for d in tested), rel=1e-6)
    assert storm["actual_frequency"] == sum(map(storms, tested))
    assert found["b", "storm"]["predicted_frequency"] == found["b", "storm"]["actual_frequency"] == 0
