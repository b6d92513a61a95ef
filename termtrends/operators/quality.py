"""Data-quality checks. Each returns rows of (check, relation, column, violations).

A family of checks over one relation is a single aggregate pass; the one-row result
is unpivoted into one row per check. ``enforce`` raises after the report is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrends.schemas import CHECK_RESULTS

MODEL_INPUT_COLUMNS = ("publication", "headline_term", "cum_time_elapsed", "successes", "failures")
COUNT_COLUMNS = ("cum_time_elapsed", "successes", "failures")
STAT_COLUMNS = ("coef_intercept", "coef_time", "rse_time", "p_value_time")


class DataQualityError(ValueError):
    """Raised by strict checks when any test has violations."""


def _rows(df: DataFrame, checks: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Evaluate (check, relation, column, violation-count expression) in one pass."""
    one = df.agg(*[expr.cast("long").alias(f"_v{i}") for i, (_, _, _, expr) in enumerate(checks)])
    entries = [
        F.struct(F.lit(c).alias("check"), F.lit(r).alias("relation"), F.lit(col).alias("column"), F.col(f"_v{i}").alias("violations"))
        for i, (c, r, col, _) in enumerate(checks)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_checks(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    return _rows(df, [("not_null", relation, c, _count_if(F.col(c).isNull())) for c in columns])


def duplicate_keys(df: DataFrame, relation: str, keys: Sequence[str], check: str = "unique") -> DataFrame:
    """Distinct key values with no null part that occur on more than one row."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dup = df.where(complete).groupBy(*keys).count().where(F.col("count") > 1)
    return _rows(dup, [(check, relation, ",".join(keys), F.count(F.lit(1)))])


def check_model_inputs(model_inputs: DataFrame) -> DataFrame:
    """No nulls; counts and elapsed days never negative."""
    checks = [("not_null", "model_inputs", c, _count_if(F.col(c).isNull())) for c in MODEL_INPUT_COLUMNS]
    checks += [("non_negative", "model_inputs", c, _count_if(F.col(c) < 0)) for c in COUNT_COLUMNS]
    return _rows(model_inputs, checks)


def check_model_outputs(outputs: DataFrame, relation: str = "model_outputs") -> DataFrame:
    """Statistics present and not NaN; each term once per run."""
    checks = [("not_null", relation, c, _count_if(F.col(c).isNull())) for c in ("headline_term",) + STAT_COLUMNS]
    checks += [("not_nan", relation, c, _count_if(F.isnan(c))) for c in STAT_COLUMNS]
    per_run = outputs.groupBy("model_run_id", "headline_term").count().where(F.col("count") > 1)
    repeated = _rows(per_run, [("unique_per_run", relation, "headline_term", F.coalesce(F.sum("count"), F.lit(0)))])
    return union_all([_rows(outputs, checks), repeated])


def check_lengths(limits: Sequence[tuple[DataFrame, str, str, int]]) -> DataFrame:
    """Values longer (in characters) than the storage limit of their column; one scan for each relation."""
    checks: dict[str, tuple[DataFrame, list]] = {}
    for df, relation, column, n in limits:
        found = checks.setdefault(relation, (df, []))[1]
        found.append((f"max_length_{n}", relation, column, _count_if(F.char_length(column) > n)))
    return union_all([_rows(df, found) for df, found in checks.values()])


def check_run_references(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Outputs whose run id belongs to no registered run."""
    orphans = outputs.join(runs.select("model_run_id").distinct(), "model_run_id", "left_anti")
    return _rows(orphans, [("run_reference", "model_outputs", "model_run_id", F.count(F.lit(1)))])


def enforce(results: DataFrame) -> DataFrame:
    """Return the report, or raise listing every failing test. The report is tiny."""
    rows = results.collect()
    failing = [r for r in rows if r["violations"] and r["violations"] > 0]
    if failing:
        lines = ", ".join(f"{r['check']} {r['relation']}.{r['column']}={r['violations']}" for r in failing)
        raise DataQualityError(f"{len(failing)} data tests failed: {lines}")
    return results.sparkSession.createDataFrame(rows, CHECK_RESULTS)


CHECK_RUN_REFERENCES_SQL = """
SELECT 'run_reference' AS "check", 'model_outputs' AS relation, 'model_run_id' AS "column",
       CAST(count(*) AS BIGINT) AS violations
FROM model_outputs o WHERE NOT EXISTS (SELECT 1 FROM model_runs r WHERE r.model_run_id = o.model_run_id)
"""

CHECK_MODEL_OUTPUTS_SQL = """
SELECT "check", relation, "column", CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'not_null' AS "check", 'model_outputs' AS relation, 'headline_term' AS "column", count(*) FILTER (WHERE headline_term IS NULL) AS violations FROM model_outputs
  UNION ALL SELECT 'not_null', 'model_outputs', 'coef_intercept', count(*) FILTER (WHERE coef_intercept IS NULL) FROM model_outputs
  UNION ALL SELECT 'not_null', 'model_outputs', 'coef_time', count(*) FILTER (WHERE coef_time IS NULL) FROM model_outputs
  UNION ALL SELECT 'not_null', 'model_outputs', 'rse_time', count(*) FILTER (WHERE rse_time IS NULL) FROM model_outputs
  UNION ALL SELECT 'not_null', 'model_outputs', 'p_value_time', count(*) FILTER (WHERE p_value_time IS NULL) FROM model_outputs
  UNION ALL SELECT 'not_nan', 'model_outputs', 'coef_intercept', count(*) FILTER (WHERE isnan(coef_intercept)) FROM model_outputs
  UNION ALL SELECT 'not_nan', 'model_outputs', 'coef_time', count(*) FILTER (WHERE isnan(coef_time)) FROM model_outputs
  UNION ALL SELECT 'not_nan', 'model_outputs', 'rse_time', count(*) FILTER (WHERE isnan(rse_time)) FROM model_outputs
  UNION ALL SELECT 'not_nan', 'model_outputs', 'p_value_time', count(*) FILTER (WHERE isnan(p_value_time)) FROM model_outputs
  UNION ALL SELECT 'unique_per_run', 'model_outputs', 'headline_term', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM model_outputs GROUP BY model_run_id, headline_term HAVING count(*) > 1))
"""

CHECK_LENGTHS_SQL = """
SELECT "check", relation, "column", CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'max_length_1000' AS "check", 'loaded_articles' AS relation, 'author' AS "column", count(*) FILTER (WHERE length(author) > 1000) AS violations FROM loaded_articles
  UNION ALL SELECT 'max_length_100', 'loaded_articles', 'news_desk', count(*) FILTER (WHERE length(news_desk) > 100) FROM loaded_articles
  UNION ALL SELECT 'max_length_2083', 'loaded_articles', 'url', count(*) FILTER (WHERE length(url) > 2083) FROM loaded_articles
  UNION ALL SELECT 'max_length_50', 'loaded_articles', 'publication', count(*) FILTER (WHERE length(publication) > 50) FROM loaded_articles
  UNION ALL SELECT 'max_length_50', 'model_outputs', 'headline_term', count(*) FILTER (WHERE length(headline_term) > 50) FROM model_outputs
  UNION ALL SELECT 'max_length_50', 'model_runs', 'publication', count(*) FILTER (WHERE length(publication) > 50) FROM model_runs
  UNION ALL SELECT 'max_length_50', 'model_runs', 'created_by', count(*) FILTER (WHERE length(created_by) > 50) FROM model_runs)
"""
