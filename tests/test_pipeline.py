"""From raw article versions to trials: a golden case and reference SQL on odd data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termtrends.operators import articles, counts, model, terms
from termtrends.plans.pipeline import Marts, Sources, articles_of, counts_of
from termtrends.schemas import RAW_ARTICLES
from termtrends.sources.stopwords import STOP_WORDS_SQL, stop_words

from .conftest import compare_with_sql

LOAD = dt.datetime(2024, 7, 3)


def ts(day, h, m=0, s=0):
    return dt.datetime(2024, 7, day, h, m, s)


GOLDEN = [
    ("P", "Old Draft", ts(1, 8), None, None, "u1", LOAD),
    ("P", "Mayor’s Plan for 2025", ts(1, 9), "Ada", "Metro", "u1", LOAD),
    ("P", "Storm — Its Path", ts(1, 10), None, "Metro", "u2", LOAD),
    ("P", "Storm After Storm", ts(2, 7), "Bo", None, "u3", LOAD),
    ("P", "Lost Story", ts(2, 8), "Cy", "Metro", "u4", LOAD),
    ("P", None, ts(2, 9), "Cy", "Metro", "u4", LOAD),
    ("P", "U.S. Mayor's Covid-19 Plan", ts(2, 23, 59, 59), "Di", "Metro", "u5", LOAD),
]
STOP = [("for",), ("its",), ("its",), ("after",), ("ours\t",)]


@pytest.fixture()
def golden(spark):
    raw = spark.createDataFrame(GOLDEN, RAW_ARTICLES)
    stop = stop_words(spark.createDataFrame(STOP, "stop_word string"))
    return raw, stop


def test_golden_articles(golden):
    raw, _ = golden
    staged = articles.stage_articles(raw).orderBy("headline_id").collect()
    assert [r["url"] for r in staged] == ["u1", "u2", "u3", "u5"]
    assert [r["headline_id"] for r in staged] == [1, 2, 3, 4]
    assert staged[1]["author"] == "Unknown" and staged[2]["news_desk"] == "Unknown"
    assert staged[0]["headline"] == "Mayor’s Plan for 2025"


def test_golden_counts_and_trials(golden):
    raw, stop = golden
    marts = Marts.of(counts_of(raw, stop))
    days = {r["publication_date"].day: r["total_frequency"] for r in marts.totals_by_day.collect()}
    assert days == {1: 7, 2: 6}
    c = marts.counts
    assert c.count() == 12
    flagged = {r["headline_term"] for r in c.where("stop_word = 1").collect()}
    assert flagged == {"for", "its", "after"}
    assert c.where("headline_term = ''").first()["frequency"] == 1
    trials = marts.trials
    assert trials.count() == 9
    storm = {r["publication_date"].day: (r["successes"], r["failures"], r["trials"], r["headline_term_frequency"])
             for r in trials.where("headline_term = 'storm'").collect()}
    assert storm == {1: (1, 6, 7, 3), 2: (2, 4, 6, 3)}
    assert trials.where("successes + failures != trials OR p_estimate <= 0 OR p_estimate > 1").count() == 0
    window = lambda k: model.model_window(trials, dt.date(2024, 7, 1), dt.date(2024, 7, 2), k).count()
    assert (window(1), window(2)) == (8, 4)


def test_tokens_rejoin_to_headline(spark, golden):
    raw, _ = golden
    toks = terms.raw_tokens(articles_of(raw))
    joined = toks.groupBy("publication", "url").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "token"))), lambda x: x["token"]), " ").alias("h")
    )
    staged = articles_of(raw).select("publication", "url", "headline")
    assert joined.join(staged, ["publication", "url"]).where("h != headline").count() == 0


def test_loading_twice_changes_no_count(spark, golden):
    raw, stop = golden
    again = raw.withColumn("_etl_loaded_at_date", F.lit(dt.datetime(2024, 7, 6)).cast("timestamp_ntz"))
    once = counts_of(raw, stop).collect()
    twice = counts_of(raw.unionByName(again), stop).collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)


def test_partition_count_changes_nothing(spark, odd_root):
    src = Sources(spark, odd_root)
    base = sorted(map(tuple, src.counts().collect()), key=repr)
    spread = sorted(map(tuple, counts_of(src.raw_articles.repartition(37), src.stop_words).collect()), key=repr)
    assert base == spread


def test_totals_agree(spark, odd_root):
    marts = Sources(spark, odd_root).marts()
    a = marts.totals_by_day.agg(F.sum("total_frequency")).first()[0]
    b = marts.totals_by_term.agg(F.sum("total_frequency")).first()[0]
    assert a == b == marts.counts.agg(F.sum("frequency")).first()[0]


@pytest.mark.parametrize(
    "name, build, sql",
    [
        ("stop_words", lambda s: s.stop_words, STOP_WORDS_SQL),
        ("latest_per_url", lambda s: articles.latest_per_url(s.raw_articles), articles.LATEST_PER_URL_SQL),
        ("stage_articles", lambda s: articles.stage_articles(s.raw_articles), articles.STAGE_ARTICLES_SQL),
        ("raw_tokens", lambda s: terms.raw_tokens(articles_of(s.raw_articles)), terms.RAW_TOKENS_SQL),
        ("clean_terms", lambda s: terms.clean_terms(articles_of(s.raw_articles)), terms.CLEAN_TERMS_SQL),
        ("daily_term_counts", lambda s: s.counts(), counts.DAILY_TERM_COUNTS_SQL),
        ("daily_totals", lambda s: s.marts().totals_by_day, counts.DAILY_TOTALS_SQL),
        ("term_totals", lambda s: s.marts().totals_by_term, counts.TERM_TOTALS_SQL),
        ("term_trials", lambda s: s.trials(), counts.TERM_TRIALS_SQL),
        ("popular_topics", lambda s: counts.popular_topics(s.counts(), "2024-01-01", "2024-12-31", 7),
         counts.popular_topics_sql("2024-01-01", "2024-12-31", 7)),
        ("model_terms", lambda s: model.model_terms(model.model_window(s.trials(), "2024-01-01", "2024-10-31", 5)),
         model.model_terms_sql("2024-01-01", "2024-10-31", 5)),
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name, build, sql):
    compare_with_sql(build(Sources(spark, odd_root)), odd_root, sql)


def test_number_headlines_is_dense_and_ordered(spark, odd_root):
    numbered = articles.number_headlines(articles.staged_versions(Sources(spark, odd_root).raw_articles))
    rows = numbered.select("headline_id", "publication_date").orderBy("headline_id").collect()
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    dated = [r[1] for r in rows if r[1] is not None]
    assert dated == sorted(dated)
    assert all(r[1] is None for r in rows[len(dated):])
