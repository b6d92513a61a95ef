"""Model inputs and distributed per-term logistic trend fits.

Every fit key (publication and term, plus the window when many windows are fitted in
one job) becomes one row holding its day series as arrays, sorted by day. A group
has at most one row per day of its window, so no group grows with the data. The rows
are then fitted in Arrow batches by ``mapInPandas``, thousands of terms per
vectorised pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends.functions.dates import as_date, elapsed_days
from termtrends.functions.trend import fit_series
from termtrends.operators.counts import TERM_TRIALS_SQL
from termtrends.session import ship_package

DEFAULT_MIN_FREQUENCY = 50
FIT_STATS = ("coef_intercept", "coef_time", "se_time", "rse_time", "p_value_time")
TERM_KEYS = ("publication", "headline_term")
WINDOW_KEYS = ("publication", "min_publication_date", "max_publication_date")


def model_window(
    trials: DataFrame,
    start,
    end,
    min_frequency: int = DEFAULT_MIN_FREQUENCY,
    publication: str | None = None,
) -> DataFrame:
    """Rows of frequent, non-empty terms on days in [start, end], with elapsed days.

    The frequency threshold applies to all-time frequency, not the window's.
    """
    start, end = as_date(start), as_date(end)
    rows = trials.where(
        F.col("publication_date").between(F.lit(start), F.lit(end))
        & (F.col("headline_term_frequency") >= min_frequency)
        & (F.col("headline_term") != "")
    )
    if publication is not None:
        rows = rows.where(F.col("publication") == publication)
    return rows.select(
        "publication",
        "headline_term",
        elapsed_days(F.col("publication_date"), F.lit(start)).alias("cum_time_elapsed"),
        F.col("successes").cast("long"),
        F.col("failures").cast("long"),
    )


def model_terms(model_inputs: DataFrame, keys: Sequence[str] = TERM_KEYS) -> DataFrame:
    """Distinct terms to fit, with the number of days each has data."""
    return model_inputs.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_days"))


def day_series(model_inputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per fit key with its days, successes and failures as arrays sorted by day."""
    points = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("cum_time_elapsed").alias("t"),
                F.col("successes").alias("y"),
                F.col("failures").alias("f"),
            )
        )
    )
    grouped = model_inputs.groupBy(*keys).agg(points.alias("_pts"))
    return grouped.select(
        *keys, F.col("_pts.t").alias("t"), F.col("_pts.y").alias("y"), F.col("_pts.f").alias("f")
    )


def windows_series(trials: DataFrame, windows: DataFrame, min_frequency: int = DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """Day series of every frequent term in each window of its outlet, as arrays t, y and f.

    ``windows`` has publication, min_publication_date and max_publication_date; t counts days
    from the window's start. A term's days are gathered once, and each window takes its part of
    them, so no trials row is copied or moved for every window it falls in.
    """
    rows = trials.where((F.col("headline_term_frequency") >= min_frequency) & (F.col("headline_term") != ""))
    day = F.unix_date("publication_date").alias("cum_time_elapsed")
    series = day_series(rows.select(*TERM_KEYS, day, F.col("successes").cast("long"), F.col("failures").cast("long")), TERM_KEYS)
    wanted = windows.select(
        *WINDOW_KEYS, F.unix_date("min_publication_date").alias("_first"), F.unix_date("max_publication_date").alias("_last")
    ).distinct()
    inside = F.filter(F.arrays_zip("t", "y", "f"), lambda p: p["t"].between(F.col("_first"), F.col("_last")))
    cut = series.join(wanted, "publication").select(*WINDOW_KEYS, "headline_term", "_first", inside.alias("_pts")).where("size(_pts) > 0")
    elapsed = F.transform("_pts.t", lambda t: t - F.col("_first"))
    return cut.select(*WINDOW_KEYS, "headline_term", elapsed.alias("t"), F.col("_pts.y").alias("y"), F.col("_pts.f").alias("f"))


def series_rows(series: DataFrame) -> DataFrame:
    """One row for each day of a day series, as ``model_window`` gives them."""
    points = series.select(*TERM_KEYS, F.explode(F.arrays_zip("t", "y", "f")).alias("p"))
    return points.select(*TERM_KEYS, F.col("p.t").alias("cum_time_elapsed"), F.col("p.y").alias("successes"), F.col("p.f").alias("failures"))


def fit_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    fields = list(key_fields) + [T.StructField(c, T.DoubleType(), True) for c in FIT_STATS]
    fields.append(T.StructField("fit_status", T.StringType(), True))
    return T.StructType(fields)


def _fit_batches(keys: Sequence[str]):
    keys = list(keys)

    def run(batches):
        for pdf in batches:
            lengths = pdf["t"].map(len).to_numpy(dtype=np.int64)
            if len(pdf):
                t = np.concatenate(pdf["t"].to_list()).astype(np.int64)
                y = np.concatenate(pdf["y"].to_list()).astype(np.int64)
                f = np.concatenate(pdf["f"].to_list()).astype(np.int64)
            else:
                t = y = f = np.zeros(0, dtype=np.int64)
            res = fit_series(t, y, f, lengths)
            out = pdf[keys].copy()
            for c in FIT_STATS:
                out[c] = pd.Series(res[c], index=out.index, dtype="float64")
                out.loc[res["fit_status"] != "ok", c] = None
            out["fit_status"] = res["fit_status"]
            yield out

    return run


def fit_trends(model_inputs: DataFrame, keys: Sequence[str] = TERM_KEYS) -> DataFrame:
    """Fit logit(p) = coef_intercept + coef_time * t per key, with se, rse, p-value and status."""
    return fit_day_series(day_series(model_inputs, keys), keys)


def fit_day_series(series: DataFrame, keys: Sequence[str] = TERM_KEYS) -> DataFrame:
    """The fits of ``fit_trends`` from rows that hold their day series as arrays t, y and f."""
    keys = list(keys)
    ship_package(series.sparkSession)
    return series.select(*keys, "t", "y", "f").mapInPandas(_fit_batches(keys), fit_schema([series.schema[k] for k in keys]))


def all_day_series(model_inputs: DataFrame, totals_by_day: DataFrame, start, end) -> DataFrame:
    """Day series of every term over all days of its outlet in [start, end].

    On a day without the term it has no successes and all occurrences of the day are failures.
    Such days are added to the arrays from one list per outlet, so they never become rows.
    """
    start, end = as_date(start), as_date(end)
    days = totals_by_day.where(F.col("publication_date").between(F.lit(start), F.lit(end)))
    point = F.struct(elapsed_days(F.col("publication_date"), F.lit(start)).alias("t"), F.col("total_frequency").alias("n"))
    days = days.groupBy("publication").agg(F.array_sort(F.collect_list(point)).alias("days"))
    hits = F.map_from_arrays("t", "y")
    rows = day_series(model_inputs, TERM_KEYS).withColumn("hits", hits).join(days, "publication")
    filled = rows.withColumn("y", F.transform("days.t", lambda t: F.coalesce(F.element_at("hits", t), F.lit(0).cast("long"))))
    return filled.select(*TERM_KEYS, F.col("days.t").alias("t"), "y", F.zip_with("days.n", "y", lambda n, y: n - y).alias("f"))


def fit_term(model_inputs: DataFrame, publication: str, term: str) -> DataFrame:
    """The fit of one chosen term of one outlet; no row when the term has no inputs."""
    chosen = model_inputs.where((F.col("publication") == publication) & (F.col("headline_term") == term))
    return fit_trends(chosen)


def fit_status_summary(fits: DataFrame, keys: Sequence[str] = ("publication",)) -> DataFrame:
    """How many terms of each status per key."""
    return fits.groupBy(*keys, "fit_status").agg(F.count(F.lit(1)).cast("long").alias("terms"))


def ok_fits(fits: DataFrame) -> DataFrame:
    return fits.where(F.col("fit_status") == "ok").drop("fit_status")


def model_window_sql(start, end, min_frequency: int = DEFAULT_MIN_FREQUENCY) -> str:
    """Reference SQL for ``model_window``."""
    return f"""
SELECT publication, headline_term,
       CAST(date_diff('day', DATE '{as_date(start)}', publication_date) AS INTEGER) AS cum_time_elapsed,
       successes, failures
FROM ({TERM_TRIALS_SQL})
WHERE publication_date BETWEEN DATE '{as_date(start)}' AND DATE '{as_date(end)}'
  AND headline_term_frequency >= {int(min_frequency)} AND headline_term <> ''
"""


def model_terms_sql(start, end, min_frequency: int = DEFAULT_MIN_FREQUENCY) -> str:
    """Reference SQL for ``model_terms``."""
    return f"""
SELECT publication, headline_term, CAST(count(*) AS INTEGER) AS n_days
FROM ({model_window_sql(start, end, min_frequency)}) GROUP BY 1, 2
"""


def _erfc_sql(x: str) -> str:
    """erfc(x) for x >= 0 as a SQL expression: Taylor series of erf below 3, continued fraction above."""
    import math as _m

    taylor = " + ".join(
        f"({(-1) ** k / (_m.factorial(k) * (2 * k + 1))!r}) * pow({x}, {2 * k + 1})" for k in range(60)
    )
    fraction = f"{x}"
    for k in range(80, 0, -1):
        fraction = f"({x} + ({k / 2!r}) / {fraction})" if k != 80 else f"({x} + ({k / 2!r}) / {x})"
    return (
        f"CASE WHEN {x} <= 3 THEN 1 - ({2 / _m.sqrt(_m.pi)!r}) * ({taylor}) "
        f"ELSE exp(-pow({x}, 2)) / ({_m.sqrt(_m.pi)!r}) / {fraction} END"
    )


def fit_trends_sql(inputs_sql: str, keys=TERM_KEYS, iterations: int = 40) -> str:
    """Reference SQL for ``fit_trends`` over any model-inputs query (IRLS as a recursive CTE)."""
    k = ", ".join(keys)
    on = " AND ".join(f"d.{c} = i.{c}" for c in keys)
    dk = ", ".join(f"d.{c}" for c in keys)
    stats = """
      sum(w) AS s0, sum(w * tc) AS s1, sum(w * tc * tc) AS s2, sum(r) AS r0, sum(r * tc) AS r1"""
    return f"""
WITH RECURSIVE src AS ({inputs_sql}),
series AS (
  SELECT {k}, count(*) AS days, min(cum_time_elapsed) AS t_lo, max(cum_time_elapsed) AS t_hi,
         min(cum_time_elapsed) FILTER (WHERE failures > 0) AS f_lo, max(cum_time_elapsed) FILTER (WHERE failures > 0) AS f_hi,
         avg(cum_time_elapsed) AS centre
  FROM src GROUP BY {k}),
status AS (
  SELECT *, CASE WHEN t_lo = t_hi THEN 'too_few_days'
                 WHEN f_lo IS NULL OR f_hi <= t_lo OR f_lo >= t_hi THEN 'not_converged' ELSE 'ok' END AS fit_status
  FROM series),
d AS (
  SELECT s.{", s.".join(keys)}, CAST(s.cum_time_elapsed AS DOUBLE) - st.centre AS tc, CAST(s.successes AS DOUBLE) AS y,
         CAST(s.successes + s.failures AS DOUBLE) AS n
  FROM src s JOIN status st USING ({k}) WHERE st.fit_status = 'ok'),
first AS (
  SELECT {k}, s0, s1, s2, r0, r1 FROM (
    SELECT {k}, {stats.strip()}
    FROM (SELECT *, n * mu * (1 - mu) AS w, n * mu * (1 - mu) * ln(mu / (1 - mu)) + y - n * mu AS r
          FROM (SELECT *, (y + 0.5) / (n + 1) AS mu FROM d)) GROUP BY {k})),
iter AS (
  SELECT {k}, 1 AS step, (s2 * r0 - s1 * r1) / (s0 * s2 - s1 * s1) AS b0, (s0 * r1 - s1 * r0) / (s0 * s2 - s1 * s1) AS b1
  FROM first
  UNION ALL
  SELECT {k}, step + 1, (s2 * r0 - s1 * r1) / (s0 * s2 - s1 * s1), (s0 * r1 - s1 * r0) / (s0 * s2 - s1 * s1)
  FROM (
    SELECT {dk}, i.step, {stats.strip()}
    FROM (SELECT d.*, i.step, d.n * m.mu * (1 - m.mu) AS w,
                 d.n * m.mu * (1 - m.mu) * (i.b0 + i.b1 * d.tc) + d.y - d.n * m.mu AS r
          FROM d JOIN iter i ON {on}
          CROSS JOIN LATERAL (SELECT 1 / (1 + exp(-(i.b0 + i.b1 * d.tc))) AS mu) m
          WHERE i.step < {iterations}) AS d
    JOIN iter i ON {on} AND i.step = d.step
    GROUP BY {dk}, i.step)),
final AS (SELECT * FROM iter WHERE step = {iterations}),
se AS (
  SELECT {dk}, f.b0, f.b1, sqrt(sum(w) / (sum(w) * sum(w * d.tc * d.tc) - pow(sum(w * d.tc), 2))) AS se
  FROM (SELECT d.*, d.n * mu * (1 - mu) AS w FROM (
          SELECT d.*, 1 / (1 + exp(-(f.b0 + f.b1 * d.tc))) AS mu FROM d JOIN final f ON {on.replace('i.', 'f.')}) d) d
  JOIN final f ON {on.replace('i.', 'f.')}
  GROUP BY {dk}, f.b0, f.b1)
SELECT {", ".join(f"st.{c}" for c in keys)},
  CASE WHEN st.fit_status = 'ok' THEN se.b0 - se.b1 * st.centre END AS coef_intercept,
  CASE WHEN st.fit_status = 'ok' THEN se.b1 END AS coef_time,
  CASE WHEN st.fit_status = 'ok' THEN se.se END AS se_time,
  CASE WHEN st.fit_status = 'ok' THEN CASE WHEN se.b1 = 0 THEN 'Infinity'::DOUBLE ELSE se.se / abs(se.b1) END END AS rse_time,
  CASE WHEN st.fit_status = 'ok' THEN {_erfc_sql("(abs(se.b1) / (se.se * sqrt(2)))")} END AS p_value_time,
  st.fit_status
FROM status st LEFT JOIN se ON {" AND ".join(f"se.{c} = st.{c}" for c in keys)}
"""
