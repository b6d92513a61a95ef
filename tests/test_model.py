"""Trend fits: fixture values, degenerate series, an MLlib cross-check and invariances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtrends.operators import model

# (term, days, successes) with 1000 trials a day; expected values from the IRLS recurrence.
SERIES = {
    "rise": ([0, 1, 2, 3, 4], [10, 20, 40, 70, 120]),
    "fall": ([0, 1, 2, 3, 4], [120, 70, 40, 20, 10]),
    "noisy": ([0, 1, 2, 3, 4], [30, 10, 45, 12, 33]),
    "gappy": ([0, 3, 10], [5, 15, 60]),
    "pair": ([0, 10], [100, 200]),
    "flat": ([0, 1, 2, 3, 4], [20] * 5),
    "one_day": ([3], [40]),
    "no_failures": ([0, 1, 2], [1000, 1000, 1000]),
    "null": ([0, 1, 2, 3, 4], [10, 20, 40, 70, 120]),
    "nan": ([0, 1, 2, 3, 4], [120, 70, 40, 20, 10]),
}
EXPECTED = {
    "rise": (-4.49738017, 0.630636498, 0.0557492906, 0.088401624, 1.14438283e-29),
    "fall": (-1.97483418, -0.630636498, 0.0557492906, 0.088401624, 1.14438283e-29),
    "noisy": (-3.68746899, 0.0316037773, 0.0628790283, 1.98960484, 0.615236832),
    "gappy": (-5.02822176, 0.22880867, 0.0322972739, 0.141154066, 1.39589886e-12),
    "pair": (math.log(1 / 9), math.log(9 / 4) / 10, 0.0131761569, 0.162482007, 7.53016024e-10),
}

from termtrends.functions.trend import fit_series


def inputs(spark, series=SERIES, publication="P", shift=0, flip=False):
    rows = []
    for term, (days, ys) in series.items():
        top = max(days)
        for t, y in zip(days, ys):
            t2 = (top - t if flip else t) + shift
            rows.append((publication, term, t2, y, 1000 - y))
    return spark.createDataFrame(rows, "publication string, headline_term string, cum_time_elapsed int, successes long, failures long")


@pytest.fixture(scope="module")
def fits(spark):
    return {r["headline_term"]: r for r in model.fit_trends(inputs(spark)).collect()}


@pytest.mark.parametrize("term", sorted(EXPECTED))
def test_fixture_values(fits, term):
    row = fits[term]
    assert row["fit_status"] == "ok"
    got = (row["coef_intercept"], row["coef_time"], row["se_time"], row["rse_time"], row["p_value_time"])
    for g, e in zip(got, EXPECTED[term]):
        assert math.isclose(g, e, rel_tol=1e-6), (term, got)


def test_flat_series(fits):
    row = fits["flat"]
    assert row["fit_status"] == "ok"
    assert math.isclose(row["coef_intercept"], -3.8918203, rel_tol=1e-6)
    assert abs(row["coef_time"]) < 1e-12
    assert math.isclose(row["se_time"], 0.0714285714, rel_tol=1e-6)
    assert row["rse_time"] > 1e6 and math.isclose(row["p_value_time"], 1.0, rel_tol=1e-9)


def test_degenerate_statuses(fits):
    assert fits["one_day"]["fit_status"] == "too_few_days"
    assert fits["no_failures"]["fit_status"] == "not_converged"
    for term in ("one_day", "no_failures"):
        assert all(fits[term][c] is None for c in model.FIT_STATS)


def test_terms_null_and_nan_are_ordinary(fits):
    assert fits["null"]["fit_status"] == "ok" and fits["nan"]["fit_status"] == "ok"
    assert math.isclose(fits["null"]["coef_time"], EXPECTED["rise"][1], rel_tol=1e-9)


def test_empty_input_gives_full_schema(spark):
    empty = inputs(spark).limit(0)
    out = model.fit_trends(empty)
    assert out.count() == 0
    assert out.columns == ["publication", "headline_term", *model.FIT_STATS, "fit_status"]


def test_reversing_time_negates_slope_and_shifting_keeps_it(spark):
    base = {r["headline_term"]: r for r in model.fit_trends(inputs(spark)).collect()}
    flipped = {r["headline_term"]: r for r in model.fit_trends(inputs(spark, flip=True)).collect()}
    shifted = {r["headline_term"]: r for r in model.fit_trends(inputs(spark, shift=30)).collect()}
    for term in EXPECTED:
        assert math.isclose(flipped[term]["coef_time"], -base[term]["coef_time"], rel_tol=1e-8)
        assert math.isclose(shifted[term]["coef_time"], base[term]["coef_time"], rel_tol=1e-8)
        assert math.isclose(shifted[term]["se_time"], base[term]["se_time"], rel_tol=1e-8)
        expected_intercept = base[term]["coef_intercept"] - 30 * base[term]["coef_time"]
        assert math.isclose(shifted[term]["coef_intercept"], expected_intercept, rel_tol=1e-8)


def test_agrees_with_mllib_glm(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    df = inputs(spark, {k: SERIES[k] for k in ("rise", "gappy")})
    ours = {r["headline_term"]: r for r in model.fit_trends(df).collect()}
    for term in ("rise", "gappy"):
        one = df.where(F.col("headline_term") == term).select(
            F.col("cum_time_elapsed").cast("double").alias("t"),
            (F.col("successes") / (F.col("successes") + F.col("failures"))).alias("label"),
            (F.col("successes") + F.col("failures")).cast("double").alias("w"),
        )
        glm = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="w", tol=1e-12, maxIter=100)
        fitted = glm.fit(VectorAssembler(inputCols=["t"], outputCol="features").transform(one))
        assert math.isclose(fitted.coefficients[0], ours[term]["coef_time"], rel_tol=1e-6)
        assert math.isclose(fitted.intercept, ours[term]["coef_intercept"], rel_tol=1e-6)
        assert math.isclose(fitted.summary.coefficientStandardErrors[0], ours[term]["se_time"], rel_tol=1e-6)


def test_fit_term_and_status_summary(spark):
    df = inputs(spark)
    one = model.fit_term(df, "P", "gappy").collect()
    assert len(one) == 1 and math.isclose(one[0]["coef_time"], EXPECTED["gappy"][1], rel_tol=1e-6)
    assert model.fit_term(df, "P", "Gappy").count() == 0
    summary = {r["fit_status"]: r["terms"] for r in model.fit_status_summary(model.fit_trends(df)).collect()}
    assert summary == {"ok": 8, "too_few_days": 1, "not_converged": 1}
    assert sum(summary.values()) == model.model_terms(df).count()


def test_fits_split_by_window_key(spark):
    df = inputs(spark, {"rise": SERIES["rise"]})
    two = df.withColumn("w", F.lit(1)).unionByName(inputs(spark, {"rise": SERIES["fall"]}).withColumn("w", F.lit(2)))
    rows = {r["w"]: r for r in model.fit_trends(two, ["w", "publication", "headline_term"]).collect()}
    assert rows[1]["coef_time"] > 0 > rows[2]["coef_time"]


def test_fits_match_reference_sql_on_many_terms(spark, small_root):
    from termtrends.plans.pipeline import Sources

    from .conftest import compare_with_sql

    inputs = model.model_window(Sources(spark, small_root).trials(), "2024-01-01", "2024-10-31", 10)
    fits = model.fit_trends(inputs)
    assert fits.count() > 50
    compare_with_sql(fits, small_root, model.fit_trends_sql(model.model_window_sql("2024-01-01", "2024-10-31", 10)), rel=1e-6)


def test_fit_reaches_a_maximum_that_plain_steps_miss():
    """Full Newton steps diverge on this series; its maximum is finite."""
    days, successes, failures = (np.array(x) for x in ([8, 24, 138], [185, 596, 1], [17015, 8467, 1065]))
    fit = fit_series(days, successes, failures, np.array([3]))
    assert fit["fit_status"][0] == "ok"
    assert abs(fit["coef_time"][0] - 0.0027938) < 1e-7 and abs(fit["coef_intercept"][0] + 3.5787) < 1e-4


def test_every_series_with_a_finite_maximum_is_fitted():
    rng = np.random.default_rng(0)
    lengths = rng.integers(3, 9, 2000)
    days = np.concatenate([np.sort(rng.choice(180, n, replace=False)) for n in lengths])
    successes, failures = (rng.integers(1, 10 ** rng.integers(1, 6, len(days))) for _ in range(2))
    fit = fit_series(days, successes, failures, lengths)
    assert set(fit["fit_status"]) == {"ok"}
    series = np.repeat(np.arange(len(lengths)), lengths)
    share = 1 / (1 + np.exp(-(fit["coef_intercept"][series] + fit["coef_time"][series] * days)))
    gradient = successes - (successes + failures) * share
    total = np.bincount(series, successes)
    assert np.all(np.abs(np.bincount(series, gradient)) < 1e-6 * total)
