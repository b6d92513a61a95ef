"""Refit stored runs whose articles changed after they were fitted.

A run saw the articles loaded by the time it was made. Later loads may add articles to its window
or revise them, which changes daily totals and thereby the share of every term of a day.

All runs are judged in one job. Each URL's versions become spans of load time in which one of them
was the latest, so the history as of any moment is a filter on the spans. The histories that runs
need, one for each outlet and load, are counted side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.operators import model
from termtrends.operators.articles import RAW_COLUMNS, drop_null_headlines, present_articles, unpack_version, version_rank
from termtrends.operators.counts import daily_term_counts, daily_totals, drop_stop_words, term_trials
from termtrends.operators.runs import WINDOW_COLUMNS
from termtrends.operators.terms import clean_terms
from termtrends.plans.modeling import output_id
from termtrends.plans.warehouse import Warehouse
from termtrends.session import cut_lineage

LOAD = "_etl_loaded_at_date"


def versions_over_time(raw_articles: DataFrame) -> DataFrame:
    """The latest version of every URL as of each of its loads, with ``seen_from`` and ``seen_until``.

    A URL has one row for each time it was loaded, however many versions a load holds.
    """
    loads = raw_articles.groupBy("publication", "url", F.col(LOAD).alias("seen_from")).agg(F.min(version_rank(raw_articles)).alias("v"))
    in_order = Window.partitionBy("publication", "url").orderBy("seen_from")
    spans = loads.withColumns({"v": F.min("v").over(in_order), "seen_until": F.lead("seen_from").over(in_order)})
    return unpack_version(spans, "seen_from", "seen_until")


def _history_label(load) -> F.Column:
    """Names an outlet's history as of a load; each history is counted like an outlet."""
    return F.concat_ws("|", load.cast("string"), "publication")


def _outdated(runs: DataFrame, raw_articles: DataFrame) -> DataFrame:
    """Runs made before the last load of their outlet, with the histories then and now."""
    loads = raw_articles.select("publication", F.col(LOAD).alias("load")).distinct()
    seen = runs.join(loads, "publication").groupBy("model_run_id", *WINDOW_COLUMNS, "created_at").agg(
        F.max(F.when(F.col("load") <= F.col("created_at"), F.col("load"))).alias("then"), F.max("load").alias("now")
    )
    outdated = seen.where(F.col("then").isNull() | (F.col("then") < F.col("now")))
    return outdated.select("model_run_id", *WINDOW_COLUMNS, "then", "now")


def stale_fits(raw_articles: DataFrame, stop_words: DataFrame, runs: DataFrame,
               min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """Fits of outdated runs from the articles they saw and from all articles, term by term.

    One row for each run and term of either side, with ``changed`` true if the term's days
    differ. Columns of the side that lacks the term are null.
    """
    outdated = cut_lineage(_outdated(runs, raw_articles))
    sides = {name: outdated.select("publication", F.col(name).alias("load")) for name in ("then", "now")}
    needed = sides["then"].unionByName(sides["now"]).where("load IS NOT NULL").distinct()
    spans = versions_over_time(raw_articles)
    seen = (F.col("seen_from") <= F.col("load")) & (F.col("seen_until").isNull() | (F.col("load") < F.col("seen_until")))
    histories = spans.join(needed, "publication").where(seen).withColumn("publication", _history_label(F.col("load")))
    articles = present_articles(drop_null_headlines(histories.select(*RAW_COLUMNS)))
    counts = cut_lineage(daily_term_counts(clean_terms(articles), stop_words))
    trials = term_trials(drop_stop_words(counts), daily_totals(counts))  # totals are few, so counts move once, by term

    days = list(WINDOW_COLUMNS[1:])
    windows = {name: outdated.withColumn("publication", _history_label(F.col(name))).where(F.col(name).isNotNull()) for name in sides}
    wanted = windows["then"].select(*WINDOW_COLUMNS).unionByName(windows["now"].select(*WINDOW_COLUMNS))
    keys = [*WINDOW_COLUMNS, "headline_term"]
    series = model.windows_series(trials, wanted, min_frequency).withColumn("content", F.xxhash64("t", "y", "f"))
    fits = cut_lineage(model.fit_day_series(series, [*keys, "content"]))

    def fits_of(name: str) -> DataFrame:
        found = windows[name].select("model_run_id", *WINDOW_COLUMNS).join(fits, list(WINDOW_COLUMNS))
        return found.select("model_run_id", "headline_term", F.struct("content", "fit_status", *model.FIT_STATS).alias(name))

    both = fits_of("then").join(fits_of("now"), ["model_run_id", "headline_term"], "full")
    changed = ~F.col("then.content").eqNullSafe(F.col("now.content"))
    return both.withColumn("changed", changed).join(outdated.select("model_run_id", F.col("publication"), *days), "model_run_id")


def refit_stale_runs(warehouse: Warehouse, min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """Refit every stored run whose window changed since it was made; return each changed term's slopes.

    The new fits replace the old ones under the same run id, for all runs in one step; other runs
    keep theirs. Runs keep the time they were made at, so a rerun finds and stores the same.
    """
    fits = cut_lineage(stale_fits(warehouse.raw_history(), warehouse.stop_words(), warehouse.runs(), min_frequency))
    changed = fits.where("changed")
    stale = [r[0] for r in changed.select("model_run_id").distinct().collect()]  # at most all runs
    if stale:
        refitted = fits.where(F.col("model_run_id").isin(stale) & (F.col("now.fit_status") == "ok"))
        outputs = refitted.select("model_run_id", "headline_term", "now.*").withColumn("model_output_id", output_id())
        warehouse.write_outputs(outputs, stale)
    return changed.select(
        "model_run_id", "publication", "headline_term",
        F.col("then.coef_time").alias("coef_time_before"), F.col("now.coef_time").alias("coef_time_after"),
    )
