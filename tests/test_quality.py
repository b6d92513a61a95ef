"""Each data test finds a planted violation and reports zero otherwise."""

import datetime as dt

import pytest

from termtrends.operators import quality
from termtrends.schemas import MODEL_OUTPUTS, MODEL_RUNS

from .conftest import compare_with_sql


def as_dict(df):
    return {(r["check"], r["relation"], r["column"]): r["violations"] for r in df.collect()}


def test_model_inputs(spark):
    df = spark.createDataFrame(
        [("P", "a", 0, 1, 2), ("P", None, 1, -1, 2), ("P", "b", None, 3, 4)],
        "publication string, headline_term string, cum_time_elapsed int, successes long, failures long",
    )
    got = as_dict(quality.check_model_inputs(df))
    assert len(got) == 8
    assert got[("not_null", "model_inputs", "headline_term")] == 1
    assert got[("not_null", "model_inputs", "cum_time_elapsed")] == 1
    assert got[("non_negative", "model_inputs", "successes")] == 1
    assert got[("non_negative", "model_inputs", "failures")] == 0
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.check_model_inputs(df))


def test_model_outputs(spark):
    df = spark.createDataFrame(
        [(1, "a", 0.0, float("nan"), float("inf"), 0.1, 7), (2, "a", 0.0, 0.1, 0.3, 0.1, 7), (3, "a", 0.0, 0.1, 0.3, 0.1, 8)],
        MODEL_OUTPUTS,
    )
    got = as_dict(quality.check_model_outputs(df))
    assert len(got) == 10
    assert got[("not_nan", "model_outputs", "coef_time")] == 1
    assert got[("not_nan", "model_outputs", "rse_time")] == 0
    assert got[("unique_per_run", "model_outputs", "headline_term")] == 2


def test_lengths_count_characters(spark):
    df = spark.createDataFrame([("é" * 50,), ("é" * 51,), (None,)], "headline_term string")
    got = as_dict(quality.check_lengths([(df, "model_outputs", "headline_term", 50)]))
    assert got == {("max_length_50", "model_outputs", "headline_term"): 1}


def test_unique_and_references(spark):
    runs = spark.createDataFrame(
        [(1, "u", dt.datetime(2025, 1, 1), "P", dt.date(2024, 7, 1), dt.date(2025, 1, 1))] * 2, MODEL_RUNS
    )
    dup = as_dict(quality.duplicate_keys(runs, "model_runs", ["model_run_id"]))
    assert dup == {("unique", "model_runs", "model_run_id"): 1}
    outputs = spark.createDataFrame([(1, "a", 0.0, 0.1, 0.1, 0.1, 1), (2, "b", 0.0, 0.1, 0.1, 0.1, 5)], MODEL_OUTPUTS)
    assert as_dict(quality.check_run_references(outputs, runs)) == {("run_reference", "model_outputs", "model_run_id"): 1}
    nulls = spark.createDataFrame([(None, "x"), (None, "x")], "publication string, url string")
    assert as_dict(quality.duplicate_keys(nulls, "stage_articles", ["publication", "url"]))[
        ("unique", "stage_articles", "publication,url")] == 0


def test_checks_match_reference_sql(spark, odd_root):
    from termtrends.plans import queries as q

    compare_with_sql(q.check_model_outputs(spark, odd_root), odd_root, quality.CHECK_MODEL_OUTPUTS_SQL)
    compare_with_sql(q.check_run_references(spark, odd_root), odd_root, quality.CHECK_RUN_REFERENCES_SQL)
    compare_with_sql(q.check_lengths(spark, odd_root), odd_root, quality.CHECK_LENGTHS_SQL)


def test_suite_reports_everything_then_fails_in_strict_mode(spark, odd_root):
    from termtrends.plans import queries as q

    report = q.warehouse_test_suite(spark, odd_root)
    assert report.count() == 16 + 7 + 7 + 1 + 10
    if report.where("violations > 0").count():
        with pytest.raises(quality.DataQualityError):
            q.warehouse_test_suite(spark, odd_root, strict=True)
