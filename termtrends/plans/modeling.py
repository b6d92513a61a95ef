"""Model jobs: fit one window and store it, backfill requested windows, rolling fits.

Fits of many windows run in one job: each term's days are gathered once, every window takes
its part of them, and each (window, term) is fitted independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends.functions.dates import DEFAULT_HORIZON_MONTHS, as_date, shift_months
from termtrends.operators import model, quality
from termtrends.operators.counts import TERM_TRIALS_SQL
from termtrends.operators.runs import WINDOW_COLUMNS, new_runs, pending_windows, window_bounds
from termtrends.plans.warehouse import Warehouse
from termtrends.session import cut_lineage

RESULT_COLUMNS = (
    "model_run_id",
    "publication",
    "min_publication_date",
    "max_publication_date",
    "headline_term",
    "coef_intercept",
    "coef_time",
    "se_time",
    "rse_time",
    "p_value_time",
)
_POSITIVE = 0x7FFFFFFFFFFFFFFF


def output_id() -> F.Column:
    """A stable id per (run, term), so a rerun writes the same ids."""
    return F.xxhash64(F.lit("termtrends-model-output"), F.col("model_run_id"), F.col("headline_term")).bitwiseAND(
        F.lit(_POSITIVE)
    )


def _fit_and_store(warehouse: Warehouse, trials: DataFrame, windows: DataFrame, min_frequency: int) -> DataFrame:
    """Fit every term of the new runs ``windows``, store ok fits, then register the runs."""
    series = model.windows_series(trials, windows, min_frequency)
    series = cut_lineage(series.join(windows.select("model_run_id", *WINDOW_COLUMNS), list(WINDOW_COLUMNS)))
    quality.enforce(quality.check_model_inputs(model.series_rows(series)))
    keys = ["model_run_id", *WINDOW_COLUMNS, "headline_term"]
    fits = model.ok_fits(model.fit_day_series(series, keys)).withColumn("model_output_id", output_id())
    fits = cut_lineage(fits)
    quality.enforce(quality.check_model_outputs(fits, "outputs"))
    with warehouse.change():
        warehouse.write_outputs(fits)
        warehouse.register(windows)
    return fits.select(*RESULT_COLUMNS)


def run_trend_model(
    warehouse: Warehouse,
    trials: DataFrame,
    publication: str,
    as_at,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
) -> DataFrame:
    """Fit and store one outlet's window ending on ``as_at`` unless it already has a run."""
    end = as_date(as_at)
    start = shift_months(end, -int(horizon_months))
    spark = warehouse.spark
    request = spark.createDataFrame(
        [(publication, start, end)], "publication string, min_publication_date date, max_publication_date date"
    )
    runs = warehouse.runs()
    pending = pending_windows(request, runs)
    windows = cut_lineage(new_runs(pending, runs))
    if windows.isEmpty():
        return spark.createDataFrame([], model_result_schema())
    in_window = (F.col("publication") == publication) & F.col("publication_date").between(F.lit(start), F.lit(end))
    return _fit_and_store(warehouse, trials.where(in_window), windows, min_frequency)


def backfill_trend_models(
    warehouse: Warehouse,
    trials: DataFrame,
    requests: DataFrame,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
) -> DataFrame:
    """Fit every requested window that has no run yet, in one job, and register each."""
    runs = warehouse.runs()
    windows = cut_lineage(new_runs(pending_windows(window_bounds(requests), runs), runs))
    return _fit_and_store(warehouse, trials, windows, min_frequency)


def month_starts(first, last) -> list[dt.date]:
    """First days of months within [first, last]."""
    first, last = as_date(first), as_date(last)
    day = first if first.day == 1 else shift_months(first.replace(day=1), 1)
    out = []
    while day <= last:
        out.append(day)
        day = shift_months(day, 1)
    return out


def rolling_trend_fits(
    trials: DataFrame,
    publications: DataFrame,
    first=dt.date(2024, 7, 1),
    last=dt.date(2025, 7, 1),
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
) -> DataFrame:
    """Fits of every outlet over windows ending on each month start in [first, last]."""
    ends = month_starts(first, last)
    if not ends:
        return trials.sparkSession.createDataFrame([], rolling_schema())
    end_col = F.explode(F.array(*[F.lit(d) for d in ends])).alias("max_publication_date")
    windows = publications.select("publication").distinct().select("publication", end_col)
    windows = windows.withColumn(
        "min_publication_date", F.add_months("max_publication_date", -int(horizon_months))
    )
    series = model.windows_series(trials, windows, min_frequency)
    fits = model.ok_fits(model.fit_day_series(series, [*WINDOW_COLUMNS, "headline_term"]))
    return fits.select(
        "publication", "min_publication_date", "max_publication_date", "headline_term", *model.FIT_STATS
    )


def model_result_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("model_run_id", T.LongType()),
            T.StructField("publication", T.StringType()),
            T.StructField("min_publication_date", T.DateType()),
            T.StructField("max_publication_date", T.DateType()),
            T.StructField("headline_term", T.StringType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in model.FIT_STATS]
    )


def rolling_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("publication", T.StringType()),
            T.StructField("min_publication_date", T.DateType()),
            T.StructField("max_publication_date", T.DateType()),
            T.StructField("headline_term", T.StringType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in model.FIT_STATS]
    )


def stored_fits(warehouse: Warehouse) -> DataFrame:
    """Outputs this warehouse stored, with their run's window (committed runs only)."""
    outputs, own_runs = warehouse.own_outputs(), warehouse.own_runs()
    if outputs is None or own_runs is None:
        return warehouse.spark.createDataFrame([], model_result_schema())
    joined = outputs.join(own_runs.select("model_run_id", *WINDOW_COLUMNS), "model_run_id")
    return joined.select(*RESULT_COLUMNS)


def rolling_trend_fits_sql(first=dt.date(2024, 7, 1), last=dt.date(2025, 7, 1),
                           horizon_months: int = DEFAULT_HORIZON_MONTHS,
                           min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> str:
    """Reference SQL for ``rolling_trend_fits`` (DuckDB, over the tables as views)."""
    ends = ", ".join(f"(DATE '{d}')" for d in month_starts(first, last)) or "(NULL::DATE)"
    inputs = f"""
SELECT t.publication, CAST(w.e - to_months({int(horizon_months)}) AS DATE) AS min_publication_date,
       w.e AS max_publication_date, t.headline_term,
       CAST(date_diff('day', CAST(w.e - to_months({int(horizon_months)}) AS DATE), t.publication_date) AS INTEGER) AS cum_time_elapsed,
       t.successes, t.failures
FROM ({TERM_TRIALS_SQL}) t JOIN (VALUES {ends}) AS w(e)
  ON t.publication_date BETWEEN CAST(w.e - to_months({int(horizon_months)}) AS DATE) AND w.e
WHERE t.headline_term_frequency >= {int(min_frequency)} AND t.headline_term <> ''
"""
    keys = ("publication", "min_publication_date", "max_publication_date", "headline_term")
    return f"""
SELECT publication, min_publication_date, max_publication_date, headline_term,
       coef_intercept, coef_time, se_time, rse_time, p_value_time
FROM ({model.fit_trends_sql(inputs, keys)}) WHERE fit_status = 'ok'
"""
