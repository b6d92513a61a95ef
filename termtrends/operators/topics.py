"""Rank stored trend fits and return the daily share series of the chosen terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import MONTH_NAMES
from termtrends.operators.counts import TERM_TRIALS_SQL
from termtrends.operators.numbering import number_rows
from termtrends.operators.runs import fits_as_at, fits_as_at_sql

DEFAULT_MAX_RSE = 0.30
DEFAULT_TOP_N = 10
OUTPUT_COLUMNS = (
    "model_output_id",
    "headline_term",
    "coef_intercept",
    "coef_time",
    "rse_time",
    "p_value_time",
    "model_run_id",
)


def exclude_terms(outputs: DataFrame, terms: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Remove outputs whose term equals a listed term exactly (case-sensitive)."""
    return outputs.where(~F.col("headline_term").isin(list(terms))) if terms else outputs


def reliable_fits(outputs: DataFrame, max_rse: float = DEFAULT_MAX_RSE, excluded: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Outputs with rse_time strictly below ``max_rse`` (NaN and infinity fail), month names out."""
    precise = outputs.where((F.col("rse_time") < F.lit(float(max_rse))) & ~F.isnan("rse_time"))
    return exclude_terms(precise, excluded)


def sort_series(series: DataFrame) -> DataFrame:
    """Present a share series by term, then day."""
    return series.orderBy("headline_term", "publication_date")


def _slope_order(direction: str):
    slope = F.col("coef_time").desc() if direction == "growing" else F.col("coef_time").asc()
    return [slope, F.col("headline_term").asc(), F.col("model_output_id").asc()]


def rank_trends(
    outputs: DataFrame,
    runs: DataFrame,
    as_at,
    horizon_months: int | None = None,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Both slope ranks of every reliable output of each run ending on ``as_at``.

    Ranks are consecutive numbers within a run. They are assigned by a range-partitioned
    numbering, so a run with a very large vocabulary is spread over many tasks.
    """
    fits = reliable_fits(fits_as_at(outputs, runs, as_at, horizon_months), max_rse).select(
        "model_output_id", "model_run_id", "publication", "headline_term", "coef_time"
    )
    growing = number_rows(fits, _slope_order("growing"), ["model_run_id"], "top_growing")
    both = number_rows(growing, _slope_order("shrinking"), ["model_run_id"], "top_shrinking")
    return both.select(
        "model_output_id",
        "model_run_id",
        "publication",
        "headline_term",
        "coef_time",
        F.col("top_growing").cast("int"),
        F.col("top_shrinking").cast("int"),
    )


def top_fits(
    outputs: DataFrame,
    runs: DataFrame,
    as_at,
    direction: str,
    n: int = DEFAULT_TOP_N,
    horizon_months: int | None = None,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """The n best-ranked reliable outputs of each run, one way.

    ``row_number() <= n`` is planned as a partial top-n before the shuffle, so only n
    rows per run and task move.
    """
    fits = reliable_fits(fits_as_at(outputs, runs, as_at, horizon_months), max_rse)
    rank = F.row_number().over(Window.partitionBy("model_run_id").orderBy(*_slope_order(direction)))
    return fits.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def series_of(kept: DataFrame, trials: DataFrame, keys: Sequence[str] = ("model_run_id", "publication", "headline_term")) -> DataFrame:
    """Every trials row (all history) of each kept (key, term), as a daily share series."""
    chosen = kept.select(*keys).distinct()
    joined = trials.join(chosen, ["publication", "headline_term"], "inner")
    return joined.select(*keys, "publication_date", F.col("p_estimate").alias("relative_frequency"))


def topics(
    outputs: DataFrame,
    runs: DataFrame,
    trials: DataFrame,
    as_at,
    direction: str,
    n: int = DEFAULT_TOP_N,
    max_rse: float = DEFAULT_MAX_RSE,
    horizon_months: int | None = None,
) -> DataFrame:
    kept = top_fits(outputs, runs, as_at, direction, n, horizon_months, max_rse)
    return series_of(kept, trials).orderBy("headline_term", "publication_date", "model_run_id")


def trending_topics(outputs, runs, trials, as_at, n=DEFAULT_TOP_N, max_rse=DEFAULT_MAX_RSE, horizon_months=None):
    """Daily share series of the n reliable terms with the highest slope in each run ending on ``as_at``."""
    return topics(outputs, runs, trials, as_at, "growing", n, max_rse, horizon_months)


def shrinking_topics(outputs, runs, trials, as_at, n=DEFAULT_TOP_N, max_rse=DEFAULT_MAX_RSE, horizon_months=None):
    """Daily share series of the n reliable terms with the lowest slope in each run ending on ``as_at``."""
    return topics(outputs, runs, trials, as_at, "shrinking", n, max_rse, horizon_months)


def term_series(trials: DataFrame, publication: str, terms: Sequence[str]) -> DataFrame:
    """Daily share of the listed terms of one outlet over all history, by term then day."""
    rows = trials.where((F.col("publication") == publication) & F.col("headline_term").isin(sorted(set(terms))))
    return sort_series(rows.select("headline_term", "publication_date", F.col("p_estimate").alias("relative_frequency")))


_MONTHS_SQL = ", ".join(f"'{m}'" for m in MONTH_NAMES)


def reliable_fits_sql(max_rse: float = DEFAULT_MAX_RSE) -> str:
    return f"""
SELECT * FROM model_outputs
WHERE rse_time < {float(max_rse)} AND NOT isnan(rse_time) AND headline_term NOT IN ({_MONTHS_SQL})
"""


def rank_trends_sql(as_at_sql: str, max_rse: float = DEFAULT_MAX_RSE) -> str:
    return f"""
SELECT model_output_id, model_run_id, publication, headline_term, coef_time,
  CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY coef_time DESC, headline_term, model_output_id) AS INTEGER) AS top_growing,
  CAST(row_number() OVER (PARTITION BY model_run_id ORDER BY coef_time ASC, headline_term, model_output_id) AS INTEGER) AS top_shrinking
FROM ({fits_as_at_sql(as_at_sql)})
WHERE rse_time < {float(max_rse)} AND NOT isnan(rse_time) AND headline_term NOT IN ({_MONTHS_SQL})
"""


def topics_sql(as_at_sql: str, direction: str, n: int = DEFAULT_TOP_N, max_rse: float = DEFAULT_MAX_RSE) -> str:
    rank = "top_growing" if direction == "growing" else "top_shrinking"
    return f"""
SELECT k.model_run_id, k.publication, k.headline_term, t.publication_date, t.p_estimate AS relative_frequency
FROM (SELECT DISTINCT model_run_id, publication, headline_term FROM ({rank_trends_sql(as_at_sql, max_rse)})
      WHERE {rank} <= {int(n)}) k
JOIN ({TERM_TRIALS_SQL}) t ON t.publication = k.publication AND t.headline_term = k.headline_term
ORDER BY k.headline_term, t.publication_date
"""


def run_history(runs: DataFrame, outputs: DataFrame, max_rse: float = DEFAULT_MAX_RSE) -> DataFrame:
    """Every stored run with its window, number of outputs and number of reliable outputs."""
    reliable = (F.col("rse_time") < F.lit(float(max_rse))) & ~F.isnan("rse_time") & ~F.col("headline_term").isin(list(MONTH_NAMES))
    per_run = outputs.groupBy("model_run_id").agg(
        F.count(F.lit(1)).alias("outputs"), F.count(F.when(reliable, True)).alias("reliable_outputs")
    )
    joined = runs.join(per_run, "model_run_id", "left")
    return joined.select(
        "model_run_id",
        "publication",
        "min_publication_date",
        "max_publication_date",
        "created_by",
        "created_at",
        F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
        F.coalesce("reliable_outputs", F.lit(0)).cast("long").alias("reliable_outputs"),
    )


def popular_series(popular: DataFrame, trials: DataFrame) -> DataFrame:
    """Daily share over all history of each outlet's popular terms, by outlet, rank and day."""
    kept = popular.select("publication", "headline_term", "popularity_rank")
    series = trials.join(kept, ["publication", "headline_term"], "inner")
    return series.select(
        "publication", "headline_term", "popularity_rank", "publication_date",
        F.col("p_estimate").alias("relative_frequency"),
    ).orderBy("publication", "popularity_rank", "publication_date")


RUN_HISTORY_SQL = f"""
SELECT r.model_run_id, r.publication, r.min_publication_date, r.max_publication_date, r.created_by, r.created_at,
       CAST(coalesce(o.n, 0) AS BIGINT) AS outputs, CAST(coalesce(o.reliable, 0) AS BIGINT) AS reliable_outputs
FROM model_runs r LEFT JOIN (
  SELECT model_run_id, count(*) AS n,
         count(*) FILTER (WHERE rse_time < {DEFAULT_MAX_RSE} AND NOT isnan(rse_time) AND headline_term NOT IN ({_MONTHS_SQL})) AS reliable
  FROM model_outputs GROUP BY model_run_id) o ON o.model_run_id = r.model_run_id
"""


def popular_series_sql(popular_sql: str) -> str:
    return f"""
SELECT t.publication, t.headline_term, p.popularity_rank, t.publication_date, t.p_estimate AS relative_frequency
FROM ({TERM_TRIALS_SQL}) t JOIN ({popular_sql}) p ON p.publication = t.publication AND p.headline_term = t.headline_term
ORDER BY t.publication, p.popularity_rank, t.publication_date
"""


def term_lifecycle(trials: DataFrame, min_frequency: int = 50) -> DataFrame:
    """First and last day, active days and peak daily share of each frequent non-empty term.

    The peak day is the earliest day with the highest share. Grouping by (outlet, term)
    reuses the partitioning of the trials' all-time-frequency window.
    """
    frequent = trials.where((F.col("headline_term_frequency") >= min_frequency) & (F.col("headline_term") != ""))
    peak = F.min(F.struct((-F.col("p_estimate")).alias("neg_share"), F.col("publication_date").alias("day")))
    grouped = frequent.groupBy("publication", "headline_term").agg(
        F.min("publication_date").alias("first_day"),
        F.max("publication_date").alias("last_day"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
        F.max("headline_term_frequency").alias("total_frequency"),
        peak.alias("_peak"),
    )
    return grouped.select(
        "publication", "headline_term", "first_day", "last_day", "active_days", "total_frequency",
        (-F.col("_peak.neg_share")).alias("peak_share"), F.col("_peak.day").alias("peak_day"),
    )


def term_lifecycle_sql(min_frequency: int = 50) -> str:
    return f"""
SELECT publication, headline_term, min(publication_date) AS first_day, max(publication_date) AS last_day,
       CAST(count(*) AS BIGINT) AS active_days, max(headline_term_frequency) AS total_frequency,
       max(p_estimate) AS peak_share, arg_min(publication_date, (-p_estimate, publication_date)) AS peak_day
FROM ({TERM_TRIALS_SQL})
WHERE headline_term_frequency >= {int(min_frequency)} AND headline_term <> ''
GROUP BY publication, headline_term
"""
