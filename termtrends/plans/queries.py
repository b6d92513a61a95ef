"""Ready-to-run jobs over a folder of input tables: each takes (spark, root) -> DataFrame.

``root`` holds the tables as ``<name>.parquet``. Parameters default to a six-month
report window ending on 2025-01-01 and to outlet ``DEFAULT_PUBLICATION``.
Jobs over stored runs use the end date shared by most stored runs (latest on ties).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.functions.dates import DEFAULT_HORIZON_MONTHS, shift_months
from termtrends.operators import approx, articles, counts, model, quality, runs, terms, topics
from termtrends.plans import incremental, modeling, monthly, refits, reports
from termtrends.plans.pipeline import Marts, Sources, articles_of, counts_of
from termtrends.plans.warehouse import Warehouse
from termtrends.schemas import ARCHIVE_DOCS, RAW_ARTICLES
from termtrends.session import cut_lineage, materialize, scratch_path
from termtrends.sources import archives
from termtrends.sources.delimited import round_trip

DEFAULT_AS_AT = dt.date(2025, 1, 1)
DEFAULT_START = shift_months(DEFAULT_AS_AT, -DEFAULT_HORIZON_MONTHS)
DEFAULT_PUBLICATION = "Meridian Evening Ledger"
DEFAULT_SERIES_TERMS = 5

# SQL (DuckDB and Spark) for the stored-run end date the stored-run jobs default to.
BUSIEST_RUN_END_SQL = (
    "SELECT max_publication_date FROM model_runs GROUP BY max_publication_date "
    "ORDER BY count(*) DESC, max_publication_date DESC LIMIT 1"
)


def busiest_run_end(src: Sources) -> dt.date | None:
    """The end date shared by most stored runs, latest on ties (one tiny aggregate)."""
    row = (
        src.runs.groupBy("max_publication_date")
        .count()
        .orderBy(F.desc("count"), F.desc("max_publication_date"))
        .first()
    )
    return row[0] if row else None


# --- staging and counts -------------------------------------------------------------

def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).stop_words


def latest_per_url(spark: SparkSession, root: str) -> DataFrame:
    return articles.latest_per_url(Sources(spark, root).raw_articles)


def stage_articles(spark: SparkSession, root: str) -> DataFrame:
    return articles.stage_articles(Sources(spark, root).raw_articles)


def number_headlines(spark: SparkSession, root: str) -> DataFrame:
    numbered = articles.number_headlines(articles.staged_versions(Sources(spark, root).raw_articles))
    return numbered.select("publication", "url", "headline_id")


def raw_tokens(spark: SparkSession, root: str) -> DataFrame:
    return terms.raw_tokens(articles_of(Sources(spark, root).raw_articles))


def clean_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.clean_terms(articles_of(Sources(spark, root).raw_articles))


def daily_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """The count mart, written as a table; the totals are made from it."""
    return materialize(Sources(spark, root).counts(), "daily_term_counts", "table")


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return materialize(counts.daily_totals(daily_term_counts(spark, root)), "daily_totals", "table")


def term_totals(spark: SparkSession, root: str) -> DataFrame:
    return materialize(counts.term_totals(daily_term_counts(spark, root)), "term_totals", "table")


def term_trials(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).trials()


def popular_topics(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_AS_AT, n: int = 10) -> DataFrame:
    return counts.popular_topics(Sources(spark, root).counts(), start, end, n)


# --- model ----------------------------------------------------------------------------

def model_window(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_AS_AT,
                 min_frequency: int = model.DEFAULT_MIN_FREQUENCY, publication: str | None = None) -> DataFrame:
    return model.model_window(Sources(spark, root).trials(), start, end, min_frequency, publication)


def model_terms(spark: SparkSession, root: str, **kw) -> DataFrame:
    return model.model_terms(model_window(spark, root, **kw))


def fit_trends(spark: SparkSession, root: str, **kw) -> DataFrame:
    return model.fit_trends(model_window(spark, root, **kw))


def fit_status_summary(spark: SparkSession, root: str, **kw) -> DataFrame:
    return model.fit_status_summary(fit_trends(spark, root, **kw))


def most_popular_terms(src: Sources, publication: str, k: int, start=DEFAULT_START, end=DEFAULT_AS_AT) -> list[str]:
    """The k most frequent non-stop terms of an outlet in the window (k small)."""
    top = counts.popular_topics(src.counts().where(F.col("publication") == publication), start, end, k)
    return [r["headline_term"] for r in top.orderBy("popularity_rank").collect()]


def fit_term(spark: SparkSession, root: str, publication: str = DEFAULT_PUBLICATION, term: str | None = None,
             start=DEFAULT_START, end=DEFAULT_AS_AT, min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """Fit of one term; by default the outlet's most frequent term in the window."""
    src = Sources(spark, root)
    if term is None:
        top = most_popular_terms(src, publication, 1, start, end)
        term = top[0] if top else ""
    inputs = model.model_window(src.trials(), start, end, min_frequency, publication)
    return model.fit_term(inputs, publication, term)


def term_series(spark: SparkSession, root: str, publication: str = DEFAULT_PUBLICATION, terms_: list[str] | None = None) -> DataFrame:
    """Daily share of chosen terms; by default the outlet's five most frequent terms."""
    src = Sources(spark, root)
    if terms_ is None:
        terms_ = most_popular_terms(src, publication, DEFAULT_SERIES_TERMS)
    listed = spark.createDataFrame([(publication, t) for t in terms_], "publication string, headline_term string")
    return topics.term_series(_shares(src, listed), publication, terms_)


# --- runs and stored fits ---------------------------------------------------------------

def window_bounds(spark: SparkSession, root: str) -> DataFrame:
    return runs.window_bounds(Sources(spark, root).requests)


def pending_windows(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return runs.pending_windows(runs.window_bounds(src.requests), src.runs)


def _as_at(src: Sources, as_at):
    return as_at if as_at is not None else (busiest_run_end(src) or DEFAULT_AS_AT)


def fits_as_at(spark: SparkSession, root: str, as_at=None, horizon_months: int | None = None) -> DataFrame:
    src = Sources(spark, root)
    return runs.fits_as_at(src.outputs, src.runs, _as_at(src, as_at), horizon_months)


def reliable_fits(spark: SparkSession, root: str, max_rse: float = topics.DEFAULT_MAX_RSE) -> DataFrame:
    return topics.reliable_fits(Sources(spark, root).outputs, max_rse)


def rank_trends(spark: SparkSession, root: str, as_at=None, horizon_months: int | None = None,
                max_rse: float = topics.DEFAULT_MAX_RSE) -> DataFrame:
    src = Sources(spark, root)
    return topics.rank_trends(src.outputs, src.runs, _as_at(src, as_at), horizon_months, max_rse)


def _shares(src: Sources, chosen: DataFrame) -> DataFrame:
    """Daily shares of the chosen terms over the raw history, stop words left out."""
    kept = chosen.join(src.stop_words, F.col("headline_term") == F.col("stop_word"), "left_anti")
    return counts.chosen_shares(_terms(src).withColumn("frequency", F.lit(1)), kept)


def _topics(src: Sources, direction: str, as_at, n: int, max_rse: float, horizon_months: int | None) -> DataFrame:
    kept = topics.top_fits(src.outputs, src.runs, _as_at(src, as_at), direction, n, horizon_months, max_rse)
    kept = materialize(kept.select("model_run_id", "publication", "headline_term"), "chosen-terms", "table")
    return topics.series_of(kept, _shares(src, kept)).orderBy("headline_term", "publication_date", "model_run_id")


def trending_topics(spark: SparkSession, root: str, as_at=None, n: int = topics.DEFAULT_TOP_N,
                    max_rse: float = topics.DEFAULT_MAX_RSE, horizon_months: int | None = None) -> DataFrame:
    """Daily share series of the n reliable terms with the highest slope in each run ending on ``as_at``."""
    return _topics(Sources(spark, root), "growing", as_at, n, max_rse, horizon_months)


def shrinking_topics(spark: SparkSession, root: str, as_at=None, n: int = topics.DEFAULT_TOP_N,
                     max_rse: float = topics.DEFAULT_MAX_RSE, horizon_months: int | None = None) -> DataFrame:
    """Daily share series of the n reliable terms with the lowest slope in each run ending on ``as_at``."""
    return _topics(Sources(spark, root), "shrinking", as_at, n, max_rse, horizon_months)


def report_csv_export(spark: SparkSession, root: str, as_at=None, n: int = topics.DEFAULT_TOP_N,
                      max_rse: float = topics.DEFAULT_MAX_RSE, horizon_months: int | None = None,
                      path: str | None = None) -> DataFrame:
    """Write the trending report as comma-delimited text with a header; return what is read back."""
    report = trending_topics(spark, root, as_at, n, max_rse, horizon_months)
    columns = ["headline_term", "publication_date", "relative_frequency", "model_run_id", "publication"]
    return round_trip(report, columns, path or scratch_path(spark, "trending-report"), sep=",")


# --- archives -----------------------------------------------------------------------------

def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return archives.normalize_timestamps(Sources(spark, root).archive_docs)


def clean_bylines(spark: SparkSession, root: str, prefix_only: bool = False) -> DataFrame:
    return archives.clean_bylines(Sources(spark, root).archive_docs, prefix_only)


def flatten_archives(spark: SparkSession, root: str) -> DataFrame:
    return archives.flatten_archives(Sources(spark, root).archive_docs)


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    return archives.archive_rejects(Sources(spark, root).archive_docs)


# --- delimited exchange ---------------------------------------------------------------------

def articles_delimited_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    staged = articles.stage_articles(Sources(spark, root).raw_articles)
    columns = ["headline_id", "publication", "headline", "publication_date", "author", "news_desk", "url"]
    return round_trip(staged, columns, path or scratch_path(spark, "articles-delimited"))


def outputs_delimited_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    columns = ["headline_term", "coef_intercept", "coef_time", "rse_time", "p_value_time", "model_run_id", "model_output_id"]
    return round_trip(Sources(spark, root).outputs, columns, path or scratch_path(spark, "outputs-delimited"))


# --- data tests ---------------------------------------------------------------------------

def check_model_inputs(spark: SparkSession, root: str, strict: bool = False, **kw) -> DataFrame:
    report = quality.check_model_inputs(model_window(spark, root, **kw))
    return quality.enforce(report) if strict else report


def check_model_outputs(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_model_outputs(Sources(spark, root).outputs)


def check_run_references(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return quality.check_run_references(src.outputs, src.runs)


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    raw, outs, rns = src.raw_articles, src.outputs, src.runs
    return quality.check_lengths(
        [
            (raw, "loaded_articles", "author", 1000),
            (raw, "loaded_articles", "news_desk", 100),
            (raw, "loaded_articles", "url", 2083),
            (raw, "loaded_articles", "publication", 50),
            (outs, "model_outputs", "headline_term", 50),
            (rns, "model_runs", "publication", 50),
            (rns, "model_runs", "created_by", 50),
        ]
    )


@dataclass
class BuiltRelations:
    """The staged relations the data tests inspect, built once from the raw history."""

    staged: DataFrame
    day_articles: DataFrame
    marts: Marts

    @classmethod
    def of(cls, src: Sources) -> "BuiltRelations":
        staged = articles.stage_articles(src.raw_articles)
        day_articles = cut_lineage(articles_of(src.raw_articles))
        counts_ = cut_lineage(counts.daily_term_counts(terms.clean_terms(day_articles), src.stop_words))
        return cls(staged, day_articles, Marts.of(counts_))


def check_not_null(spark: SparkSession, root: str, built: BuiltRelations | None = None) -> DataFrame:
    built = built or BuiltRelations.of(Sources(spark, root))
    marts = built.marts
    return quality.union_all(
        [
            quality.null_checks(built.staged, "stage_articles", ["headline_id", "publication_date", "url"]),
            quality.null_checks(terms.raw_tokens(built.day_articles), "raw_tokens", ["publication_date"]),
            quality.null_checks(terms.clean_terms(built.day_articles), "clean_terms", ["publication_date"]),
            quality.null_checks(
                marts.counts, "daily_term_counts", ["publication", "headline_term", "stop_word", "publication_date"]
            ),
            quality.null_checks(marts.totals_by_day, "daily_totals", ["publication", "publication_date"]),
            quality.null_checks(marts.totals_by_term, "term_totals", ["publication", "headline_term"]),
            quality.null_checks(marts.trials, "term_trials", ["publication", "headline_term", "publication_date"]),
        ]
    )


def check_unique(spark: SparkSession, root: str, built: BuiltRelations | None = None) -> DataFrame:
    src = Sources(spark, root)
    built = built or BuiltRelations.of(src)
    staged, marts = built.staged, built.marts
    return quality.union_all(
        [
            quality.duplicate_keys(staged, "stage_articles", ["headline_id"]),
            quality.duplicate_keys(staged, "stage_articles", ["publication", "url"]),
            quality.duplicate_keys(marts.totals_by_day, "daily_totals", ["publication", "publication_date"]),
            quality.duplicate_keys(marts.totals_by_term, "term_totals", ["publication", "headline_term"]),
            quality.duplicate_keys(src.runs, "model_runs", ["model_run_id"]),
            quality.duplicate_keys(src.runs, "model_runs", ["publication", "min_publication_date", "max_publication_date"]),
            quality.duplicate_keys(src.outputs, "model_outputs", ["model_output_id"]),
        ]
    )


def warehouse_test_suite(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every declared data test in one report; strict mode raises after reporting."""
    built = BuiltRelations.of(Sources(spark, root))
    report = quality.union_all(
        [
            check_not_null(spark, root, built),
            check_unique(spark, root, built),
            check_lengths(spark, root),
            check_run_references(spark, root),
            check_model_outputs(spark, root),
        ]
    )
    return quality.enforce(report) if strict else report


# --- model jobs over a warehouse --------------------------------------------------------------

def _materialized_trials(src: Sources) -> DataFrame:
    """Trials over counts stored once, so several branches of a job read them without recounting."""
    return Marts.of(cut_lineage(src.counts())).trials


def growing_terms_report(spark: SparkSession, root: str, as_at=DEFAULT_AS_AT, **kw) -> DataFrame:
    return reports.growing_terms_report(_materialized_trials(Sources(spark, root)), as_at, **kw)


def shrinking_terms_report(spark: SparkSession, root: str, as_at=DEFAULT_AS_AT, **kw) -> DataFrame:
    return reports.shrinking_terms_report(_materialized_trials(Sources(spark, root)), as_at, **kw)


def _wire_articles(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_ARTICLES).parquet(f"{root}/wire_articles.parquet")


def outlet_term_overlap(spark: SparkSession, root: str, as_at=dt.date(2024, 12, 1), **kw) -> DataFrame:
    """Terms growing in several outlets at once, over the history in ``wire_articles``."""
    trials = Marts.of(counts_of(_wire_articles(spark, root), Sources(spark, root).stop_words)).trials
    return reports.outlet_term_overlap(trials, as_at, **kw)


def trend_backtest(spark: SparkSession, root: str, first=dt.date(2024, 9, 1), last=dt.date(2024, 11, 1), **kw) -> DataFrame:
    """Trends fitted at each month start, tested against the month that followed in ``wire_articles``."""
    return reports.trend_backtest(_wire_articles(spark, root), Sources(spark, root).stop_words, modeling.month_starts(first, last), **kw)


def wire_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A new warehouse that holds the history in ``wire_articles``."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.append_raw(_wire_articles(spark, root), "history")
    Sources(spark, root).table("stop_list").write.parquet(warehouse.path("stop_list"))
    return warehouse


def refit_stale_runs(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Refit the runs whose window changed in ``wire_articles`` after they were made."""
    warehouse = wire_warehouse(spark, root)
    warehouse.register(Sources(spark, root).runs)
    return refits.refit_stale_runs(warehouse, **kw)


def _wire_counts(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(counts_of(_wire_articles(spark, root), Sources(spark, root).stop_words))


def significant_trends(spark: SparkSession, root: str, start=dt.date(2024, 6, 1), end=dt.date(2024, 12, 1), **kw) -> DataFrame:
    """Terms of all outlets in ``wire_articles`` whose use really changed over a window."""
    return reports.significant_trends(_wire_counts(spark, root), start, end, **kw)


def term_change_points(spark: SparkSession, root: str, start=dt.date(2024, 6, 1), end=dt.date(2024, 12, 1), **kw) -> DataFrame:
    """When the use of each frequent term in ``wire_articles`` changed, and to what share."""
    return reports.term_change_points(_wire_counts(spark, root), start, end, **kw)


def topic_groups(spark: SparkSession, root: str, start=dt.date(2024, 6, 1), end=dt.date(2024, 12, 1), **kw) -> DataFrame:
    """Growing terms in ``wire_articles``, gathered into topics by the headlines they share."""
    staged = cut_lineage(articles_of(_wire_articles(spark, root)))
    return reports.topic_groups(staged, Sources(spark, root).stop_words, start, end, **kw)


def phrase_trends(spark: SparkSession, root: str, start=dt.date(2024, 6, 1), end=dt.date(2024, 12, 1), **kw) -> DataFrame:
    """Phrases in the headlines of ``wire_articles`` that grow or shrink over a window."""
    staged = cut_lineage(articles_of(_wire_articles(spark, root)))
    return reports.phrase_trends(staged, Sources(spark, root).stop_words, start, end, **kw)


def withdraw_load(spark: SparkSession, root: str, first=dt.date(2024, 11, 1), last=dt.date(2024, 11, 1),
                  publication: str | None = None) -> DataFrame:
    """Take the loads of some days back out of a warehouse that holds ``wire_articles``."""
    return incremental.withdraw_load(wire_warehouse(spark, root), first, last, publication)


def load_missing_documents(spark: SparkSession, root: str, loaded_at=dt.datetime(2025, 1, 1)) -> DataFrame:
    """Load what a warehouse with ``wire_articles`` lacks of the documents in ``wire_archives``."""
    archive_docs = spark.read.schema(ARCHIVE_DOCS).parquet(f"{root}/wire_archives.parquet")
    return incremental.load_missing_documents(wire_warehouse(spark, root), archive_docs, loaded_at)


def monthly_trend_cycle(spark: SparkSession, root: str, as_at=DEFAULT_AS_AT, **kw) -> DataFrame:
    """One monthly run in a new warehouse that holds the history in ``wire_articles``."""
    warehouse = wire_warehouse(spark, root)
    return monthly.monthly_trend_cycle(warehouse, spark.read.parquet(f"{root}/wire_archives.parquet"), as_at, **kw)


def rolling_trend_fits(spark: SparkSession, root: str, first=dt.date(2024, 7, 1), last=dt.date(2025, 7, 1),
                       horizon_months: int = DEFAULT_HORIZON_MONTHS,
                       min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    marts = Marts.of(cut_lineage(Sources(spark, root).counts()))
    return modeling.rolling_trend_fits(marts.trials, marts.totals_by_day, first, last, horizon_months, min_frequency)


def scratch_warehouse(spark: SparkSession, root: str, path: str | None = None) -> Warehouse:
    """A new, empty warehouse folder layered over the input tables under ``root``."""
    return Warehouse(spark, path or scratch_path(spark, "warehouse"), base_root=root)


def register_runs(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Register every pending requested window as a run; return the rows added."""
    wh = warehouse or scratch_warehouse(spark, root)
    existing = wh.runs()
    added = cut_lineage(runs.new_runs(runs.pending_windows(runs.window_bounds(Sources(spark, root).requests), existing), existing))
    wh.register(added)
    return added


def run_trend_model(spark: SparkSession, root: str, publication: str = DEFAULT_PUBLICATION, as_at=DEFAULT_AS_AT,
                    horizon_months: int = DEFAULT_HORIZON_MONTHS, min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
                    warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or scratch_warehouse(spark, root)
    return modeling.run_trend_model(wh, Sources(spark, root).trials(), publication, as_at, horizon_months, min_frequency)


def backfill_trend_models(spark: SparkSession, root: str, min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
                          warehouse: Warehouse | None = None) -> DataFrame:
    src = Sources(spark, root)
    wh = warehouse or scratch_warehouse(spark, root)
    return modeling.backfill_trend_models(wh, src.trials(), src.requests, min_frequency)


# --- approximate statistics ---------------------------------------------------------------------

def _terms(src: Sources) -> DataFrame:
    return terms.clean_terms(articles_of(src.raw_articles))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_vocabulary_size(_terms(Sources(spark, root)))


def approx_term_totals(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_term_totals(_terms(Sources(spark, root)))


def approx_popular_topics(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_AS_AT, n: int = 10) -> DataFrame:
    src = Sources(spark, root)
    flagged = counts.flag_stop_words(_terms(src).withColumn("frequency", F.lit(1)), src.stop_words)
    return approx.approx_popular_topics(flagged, start, end, n)


# --- reports on the warehouse itself ------------------------------------------------------------

def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected archive documents per outlet, archive month and reason."""
    return archives.quarantine_summary(archives.archive_rejects(Sources(spark, root).archive_docs))


def run_history(spark: SparkSession, root: str, max_rse: float = topics.DEFAULT_MAX_RSE) -> DataFrame:
    """Every stored run with its number of outputs and of reliable outputs."""
    src = Sources(spark, root)
    return topics.run_history(src.runs, src.outputs, max_rse)


def popular_topics_series(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_AS_AT, n: int = 10) -> DataFrame:
    """Daily share over all history of each outlet's n most popular terms in the window."""
    marts = Marts.of(cut_lineage(Sources(spark, root).counts()))
    popular = cut_lineage(counts.popular_topics(marts.counts, start, end, n))
    return topics.popular_series(popular, marts.trials)


# --- reference SQL of the data-test jobs (DuckDB, over the tables as views) ----------------------

def _nulls_sql(relation: str, source: str, columns) -> list[str]:
    return [
        f"SELECT 'not_null' AS \"check\", '{relation}' AS relation, '{c}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {source}"
        for c in columns
    ]


def _dups_sql(relation: str, source: str, keys) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT 'unique' AS \"check\", '{relation}' AS relation, '{','.join(keys)}' AS \"column\", "
        f"CAST(count(*) AS BIGINT) AS violations FROM (SELECT 1 FROM {source} WHERE {complete} "
        f"GROUP BY {', '.join(keys)} HAVING count(*) > 1)"
    )


CHECK_NOT_NULL_SQL = f"""
WITH s AS ({articles.STAGE_ARTICLES_SQL}), tok AS ({terms.RAW_TOKENS_SQL}), ct AS ({terms.CLEAN_TERMS_SQL}),
c AS ({counts.DAILY_TERM_COUNTS_SQL}), dt AS ({counts.DAILY_TOTALS_SQL}), tt AS ({counts.TERM_TOTALS_SQL}),
tr AS ({counts.TERM_TRIALS_SQL})
""" + "\nUNION ALL\n".join(
    _nulls_sql("stage_articles", "s", ["headline_id", "publication_date", "url"])
    + _nulls_sql("raw_tokens", "tok", ["publication_date"])
    + _nulls_sql("clean_terms", "ct", ["publication_date"])
    + _nulls_sql("daily_term_counts", "c", ["publication", "headline_term", "stop_word", "publication_date"])
    + _nulls_sql("daily_totals", "dt", ["publication", "publication_date"])
    + _nulls_sql("term_totals", "tt", ["publication", "headline_term"])
    + _nulls_sql("term_trials", "tr", ["publication", "headline_term", "publication_date"])
)

CHECK_UNIQUE_SQL = f"""
WITH s AS ({articles.STAGE_ARTICLES_SQL}), dt AS ({counts.DAILY_TOTALS_SQL}), tt AS ({counts.TERM_TOTALS_SQL})
""" + "\nUNION ALL\n".join(
    [
        _dups_sql("stage_articles", "s", ["headline_id"]),
        _dups_sql("stage_articles", "s", ["publication", "url"]),
        _dups_sql("daily_totals", "dt", ["publication", "publication_date"]),
        _dups_sql("term_totals", "tt", ["publication", "headline_term"]),
        _dups_sql("model_runs", "model_runs", ["model_run_id"]),
        _dups_sql("model_runs", "model_runs", ["publication", "min_publication_date", "max_publication_date"]),
        _dups_sql("model_outputs", "model_outputs", ["model_output_id"]),
    ]
)


def check_model_inputs_sql(start=DEFAULT_START, end=DEFAULT_AS_AT, min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> str:
    rows = [
        f"SELECT 'not_null' AS \"check\", 'model_inputs' AS relation, '{c}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM mi"
        for c in quality.MODEL_INPUT_COLUMNS
    ] + [
        f"SELECT 'non_negative', 'model_inputs', '{c}', CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) FROM mi"
        for c in quality.COUNT_COLUMNS
    ]
    return f"WITH mi AS ({model.model_window_sql(start, end, min_frequency)})\n" + "\nUNION ALL\n".join(rows)


WAREHOUSE_TEST_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sql})"
    for sql in (
        CHECK_NOT_NULL_SQL,
        CHECK_UNIQUE_SQL,
        quality.CHECK_LENGTHS_SQL,
        quality.CHECK_RUN_REFERENCES_SQL,
        quality.CHECK_MODEL_OUTPUTS_SQL,
    )
)


def term_lifecycle(spark: SparkSession, root: str, min_frequency: int = model.DEFAULT_MIN_FREQUENCY) -> DataFrame:
    """First and last day, active days and peak daily share of each frequent term per outlet."""
    return topics.term_lifecycle(Sources(spark, root).trials(), min_frequency)
