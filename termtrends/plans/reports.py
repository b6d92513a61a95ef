"""Trend reports computed from the raw history alone, without stored runs.

Every outlet's terms are fitted over the window ending on ``as_at``; the n fastest
growing (or shrinking) reliable terms of each outlet are returned with their daily
share over all history. A backtest compares fits with what was published afterwards.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.dates import DEFAULT_HORIZON_MONTHS, as_date, elapsed_days, shift_months
from termtrends.functions.text import MONTH_NAMES
from termtrends.operators import model
from termtrends.operators.changes import change_points
from termtrends.operators.counts import TERM_TRIALS_SQL, count_terms, daily_term_counts, daily_totals
from termtrends.operators.groups import group_terms
from termtrends.operators.phrases import frequent_phrases
from termtrends.operators.significance import adjusted_p_values
from termtrends.operators.terms import clean_terms
from termtrends.operators.topics import DEFAULT_MAX_RSE, DEFAULT_TOP_N, exclude_terms, reliable_fits
from termtrends.plans.pipeline import Marts, counts_of
from termtrends.session import cut_lineage


def outlet_term_overlap(
    trials: DataFrame,
    as_at,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Terms that grow reliably in two or more outlets over one window, with their mean slope.

    Outlets in which the term shrinks, is rare or fits too loosely count for nothing.
    """
    end = as_date(as_at)
    fits = model.ok_fits(model.fit_trends(model.model_window(trials, shift_months(end, -int(horizon_months)), end, min_frequency)))
    growing = fits.where((F.col("rse_time") < F.lit(float(max_rse))) & (F.col("coef_time") > 0) & ~F.col("headline_term").isin(list(MONTH_NAMES)))
    shared = growing.groupBy("headline_term").agg(
        F.count(F.lit(1)).cast("int").alias("outlets"), F.avg("coef_time").alias("mean_coef_time")
    )
    return shared.where(F.col("outlets") >= 2)


def _whole_window(counts: DataFrame, start, end, min_frequency: int) -> DataFrame:
    """Series of each frequent term over all days of a window, those without the term included."""
    marts = Marts.of(counts)
    return model.all_day_series(model.model_window(marts.trials, start, end, min_frequency), marts.totals_by_day, start, end)


def significant_trends(
    counts: DataFrame,
    start,
    end,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_fdr: float = 0.05,
) -> DataFrame:
    """Terms whose use grew or shrank over a window, with at most ``max_fdr`` false finds expected.

    Fits see every day of the window, so a term that stops appearing shrinks. The terms of all
    outlets are tested together; month names are left out.
    """
    tested = model.ok_fits(model.fit_day_series(exclude_terms(_whole_window(counts, start, end, min_frequency))))
    found = adjusted_p_values(cut_lineage(tested.select(*model.TERM_KEYS, "coef_time", "p_value_time")))
    return found.where(F.col("adjusted_p_value") <= max_fdr)


def term_change_points(counts: DataFrame, start, end, min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """The stretches of steady share of each frequent term over a window."""
    return change_points(_whole_window(counts, start, end, min_frequency), start)


def topic_groups(
    articles: DataFrame,
    stop_words: DataFrame,
    start,
    end,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_fdr: float = 0.05,
    min_overlap_percent: float = 10,
) -> DataFrame:
    """Each outlet's significantly growing terms, gathered into topics by the headlines they share.

    A story moves several terms at once; this shows them as one topic, with the number of staged
    articles of the window that hold any of its terms.
    """
    counts = cut_lineage(daily_term_counts(clean_terms(articles), stop_words))
    growing = significant_trends(counts, start, end, min_frequency, max_fdr).where(F.col("coef_time") > 0)
    inside = articles.where(F.col("publication_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return group_terms(inside, cut_lineage(growing.select(*model.TERM_KEYS)), min_overlap_percent)


def phrase_trends(
    articles: DataFrame,
    stop_words: DataFrame,
    start,
    end,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Growing and shrinking phrases of staged articles, fitted over all days of a window.

    ``frequency`` counts a phrase over all history. Its share is taken of all term occurrences of a day.
    """
    phrases = cut_lineage(frequent_phrases(articles, stop_words, min_frequency))
    totals = cut_lineage(daily_totals(count_terms(clean_terms(articles))))
    inside = phrases.where(F.col("publication_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    inputs = inside.select(
        "publication", F.col("phrase").alias("headline_term"),
        elapsed_days(F.col("publication_date"), F.lit(as_date(start))).alias("cum_time_elapsed"),
        F.col("frequency").alias("successes"), F.lit(0).cast("long").alias("failures"),
    )
    fits = model.ok_fits(model.fit_day_series(model.all_day_series(inputs, totals, start, end)))
    reliable = fits.where((F.col("rse_time") < F.lit(float(max_rse))) & ~F.isnan("rse_time"))
    sizes = phrases.groupBy("publication", "phrase").agg(F.sum("frequency").alias("frequency"))
    found = reliable.withColumnRenamed("headline_term", "phrase").join(sizes, ["publication", "phrase"])
    return found.select("publication", "phrase", "frequency", "coef_time", "rse_time")


def trend_backtest(
    articles: DataFrame,
    stop_words: DataFrame,
    as_ats: list[dt.date],
    horizon_months: int = 3,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """What each reliable trend predicts for the month after its window, and what came.

    The fit for an ``as_at`` sees only article versions loaded by the end of that day, as it
    would have then. The month that follows is counted from all versions. A day's prediction
    is the fitted share of all its term occurrences, on days without the term too.
    """

    def fits_of(as_at: dt.date) -> DataFrame:
        loaded_by = F.lit(str(as_at + dt.timedelta(days=1))).cast("timestamp_ntz")
        trials = Marts.of(counts_of(articles.where(F.col("_etl_loaded_at_date") < loaded_by), stop_words)).trials
        inputs = model.model_window(trials, shift_months(as_at, -int(horizon_months)), as_at, min_frequency)
        return reliable_fits(model.ok_fits(model.fit_trends(inputs)), max_rse).withColumn("as_at", F.lit(as_at))

    fits = functools.reduce(DataFrame.unionByName, map(fits_of, as_ats))
    fits = cut_lineage(fits.select("publication", "as_at", "headline_term", "coef_intercept", "coef_time"))

    tested = F.explode(F.array(*map(F.lit, as_ats)))
    in_month = (F.col("publication_date") > F.col("as_at")) & (F.col("publication_date") <= F.add_months("as_at", 1))
    counts = cut_lineage(counts_of(articles, stop_words).withColumn("as_at", tested).where(in_month))
    elapsed = F.datediff("publication_date", F.add_months("as_at", -int(horizon_months)))
    days = counts.groupBy("publication", "as_at", "publication_date").agg(F.sum("frequency").alias("total"))
    months = days.groupBy("publication", "as_at").agg(F.sort_array(F.collect_list(F.struct(elapsed.alias("t"), "total"))).alias("days"))
    came = counts.groupBy("publication", "as_at", "headline_term").agg(F.sum("frequency").alias("came"))

    def expected(total, day):
        return total + day["total"] / (1 + F.exp(-(F.col("coef_intercept") + F.col("coef_time") * day["t"])))

    found = fits.join(months, ["publication", "as_at"], "left").join(came, ["publication", "as_at", "headline_term"], "left")
    return found.select(
        "publication",
        "as_at",
        "headline_term",
        "coef_time",
        F.coalesce(F.aggregate("days", F.lit(0.0), expected), F.lit(0.0)).alias("predicted_frequency"),
        F.coalesce("came", F.lit(0)).cast("long").alias("actual_frequency"),
    )


def terms_report(
    trials: DataFrame,
    as_at,
    direction: str = "growing",
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    n: int = DEFAULT_TOP_N,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Daily share of each outlet's n fastest growing or shrinking reliable terms."""
    end = as_date(as_at)
    start = shift_months(end, -int(horizon_months))
    fits = model.ok_fits(model.fit_trends(model.model_window(trials, start, end, min_frequency)))
    reliable = fits.where(
        (F.col("rse_time") < F.lit(float(max_rse))) & ~F.isnan("rse_time") & ~F.col("headline_term").isin(list(MONTH_NAMES))
    )
    slope = F.col("coef_time").desc() if direction == "growing" else F.col("coef_time").asc()
    rank = F.row_number().over(Window.partitionBy("publication").orderBy(slope, F.col("headline_term").asc()))
    kept = reliable.withColumn("_rank", rank).where(F.col("_rank") <= n).select("publication", "headline_term", "coef_time")
    # n rows per outlet: stored once so the series join does not refit.
    kept = cut_lineage(kept)
    series = trials.join(kept, ["publication", "headline_term"], "inner")
    return series.select(
        "publication",
        "headline_term",
        "publication_date",
        "coef_time",
        F.col("p_estimate").alias("relative_frequency"),
    )


def growing_terms_report(trials: DataFrame, as_at, **kw) -> DataFrame:
    return terms_report(trials, as_at, "growing", **kw)


def shrinking_terms_report(trials: DataFrame, as_at, **kw) -> DataFrame:
    return terms_report(trials, as_at, "shrinking", **kw)


def terms_report_sql(
    as_at,
    direction: str = "growing",
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    n: int = DEFAULT_TOP_N,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> str:
    """Reference SQL for ``terms_report`` (DuckDB, over the tables as views)."""
    end = as_date(as_at)
    start = shift_months(end, -int(horizon_months))
    order = "DESC" if direction == "growing" else "ASC"
    months = ", ".join(f"'{m}'" for m in MONTH_NAMES)
    fits = model.fit_trends_sql(model.model_window_sql(start, end, min_frequency))
    return f"""
WITH f AS ({fits}),
kept AS (
  SELECT publication, headline_term, coef_time FROM (
    SELECT *, row_number() OVER (PARTITION BY publication ORDER BY coef_time {order}, headline_term) AS rk
    FROM f WHERE fit_status = 'ok' AND rse_time < {float(max_rse)} AND headline_term NOT IN ({months}))
  WHERE rk <= {int(n)})
SELECT t.publication, t.headline_term, t.publication_date, k.coef_time, t.p_estimate AS relative_frequency
FROM ({TERM_TRIALS_SQL}) t JOIN kept k ON k.publication = t.publication AND k.headline_term = t.headline_term
"""
