"""Archive files, delimited round trips and the stop list."""

import datetime as dt
import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from termtrends.schemas import MODEL_OUTPUTS, STAGED_ARTICLES
from termtrends.sources import archives
from termtrends.sources.delimited import round_trip
from termtrends.sources.stopwords import default_stop_words, stop_words

from .conftest import compare_with_sql


def _write_archive(folder, publication, year, month, landed, docs):
    path = os.path.join(folder, f"publication={publication}", f"archive_year={year}", f"archive_month={month}", f"landed={landed}")
    os.makedirs(path)
    with open(os.path.join(path, "archive.json"), "w") as fh:
        json.dump({"response": {"docs": docs}}, fh, indent=2)


def test_scan_and_flatten_landed_files(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # Made-up documents for the test.
    docs = [
        {"headline": {"main": "Storm Nears"}, "pub_date": "2024-09-01T23:25:54-0500", "byline": {"original": "By Ada Lee"},
         "news_desk": "", "web_url": "https://x.example/1"},
        {"headline": None, "pub_date": "2024-09-02T01:00:00+0000", "news_desk": "Metro", "web_url": "https://x.example/2"},
        {"headline": {"main": ""}, "pub_date": "invalid-date", "byline": {"original": None}, "news_desk": "Metro", "web_url": "https://x.example/3"},
        {"headline": {"main": "No Time"}, "byline": {"original": "By Bo"}, "web_url": "https://x.example/4"},
    ]
    _write_archive(folder, "Ledger", 2024, 9, "20241001T000612", docs)
    _write_archive(folder, "Ledger", 2024, 10, "20241101T000000", [])
    scanned = archives.scan_archives(spark, folder)
    assert scanned.count() == 4
    assert scanned.select("landed_at").distinct().first()[0] == dt.datetime(2024, 10, 1, 0, 6, 12)
    flat = {r["url"]: r for r in archives.flatten_archives(scanned).collect()}
    assert set(flat) == {"https://x.example/1", "https://x.example/2"}
    first = flat["https://x.example/1"]
    assert first["publication_date"] == dt.datetime(2024, 9, 1, 23, 25, 54)
    assert first["author"] == "Ada Lee" and first["news_desk"] is None
    assert flat["https://x.example/2"]["headline"] is None and flat["https://x.example/2"]["author"] is None
    rejects = {r["web_url"]: r["reason"] for r in archives.archive_rejects(scanned).collect()}
    assert rejects == {"https://x.example/3": "invalid", "https://x.example/4": "missing"}


def test_periods_and_load_time(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "archive_docs.parquet"))
    loaded = dt.datetime(2025, 7, 1)
    accepted, rejects = archives.ingest_rows(docs, loaded, periods=[(2024, 9)])
    chosen = docs.where("archive_year = 2024 AND archive_month = 9").count()
    assert accepted.count() + rejects.count() == chosen
    assert accepted.where(F.col("_etl_loaded_at_date") != F.lit(loaded).cast("timestamp_ntz")).count() == 0


def test_archive_functions_match_reference_sql(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "archive_docs.parquet"))
    compare_with_sql(archives.normalize_timestamps(docs), odd_root, archives.NORMALIZE_TIMESTAMPS_SQL)
    compare_with_sql(archives.clean_bylines(docs), odd_root, archives.CLEAN_BYLINES_SQL)
    compare_with_sql(archives.flatten_archives(docs), odd_root, archives.FLATTEN_ARCHIVES_SQL)
    compare_with_sql(archives.archive_rejects(docs), odd_root, archives.ARCHIVE_REJECTS_SQL)
    total = docs.count()
    assert archives.flatten_archives(docs).count() + archives.archive_rejects(docs).count() == total


def test_articles_round_trip_exactly(spark):
    # Made-up article text with every character the exchange format must survive.
    rows = [
        (1, "P|Q", 'say "hi" | back\\slash', dt.date(2024, 7, 1), "line\nbreak", "\ttab", "  outer  "),
        (2, "P", "", None, "Café ’s", "", "u,2"),
        (3, "P", None, dt.date(2024, 7, 2), None, "Unknown", '"'),
    ]
    df = spark.createDataFrame(rows, STAGED_ARTICLES)
    back = round_trip(df, df.columns, tempfile.mkdtemp() + "/articles")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_outputs_round_trip_keeps_doubles(spark):
    rows = [
        (1, "a", float("nan"), float("inf"), 0.30, 5e-324, 7),
        (2, "null", -0.0, 0.1 + 0.2, float("-inf"), 1.7976931348623157e308, 8),
    ]
    df = spark.createDataFrame(rows, MODEL_OUTPUTS)
    cols = ["headline_term", "coef_intercept", "coef_time", "rse_time", "p_value_time", "model_run_id", "model_output_id"]
    back = {r["model_output_id"]: r for r in round_trip(df, cols, tempfile.mkdtemp() + "/outputs", sep="|").collect()}
    for r in rows:
        got = back[r[0]]
        for name, v in zip(["coef_intercept", "coef_time", "rse_time", "p_value_time"], r[2:6]):
            g = got[name]
            assert (math.isnan(v) and math.isnan(g)) or (g == v and math.copysign(1, g) == math.copysign(1, v))
    assert back[2]["headline_term"] == "null"


def test_stop_words_trimmed_and_distinct(spark):
    raw = spark.createDataFrame([("its",), ("its",), ("ours\t",), (" whom ",), ("  ",), ("May",)], "stop_word string")
    assert sorted(r[0] for r in stop_words(raw).collect()) == ["May", "its", "ours", "whom"]
    defaults = {r[0] for r in default_stop_words(spark).collect()}
    assert {"its", "dont", "were", "can"} <= defaults and not any("'" in word for word in defaults)


def test_load_time_is_wall_clock_in_any_session_zone(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "archive_docs.parquet"))
    loaded = dt.datetime(2025, 7, 1, 0, 0, 0)
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            accepted, _ = archives.ingest_rows(docs, loaded)
            stamps = {r[0] for r in accepted.select("_etl_loaded_at_date").distinct().collect()}
            assert stamps == {loaded}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scan_prunes_to_chosen_periods(spark, tmp_path):
    # Made-up documents for the test.
    doc = {"headline": {"main": "A"}, "pub_date": "2024-09-01T10:00:00+0000", "web_url": "https://x.example/1"}
    _write_archive(str(tmp_path), "Ledger", 2024, 9, "20241001T000000", [doc])
    _write_archive(str(tmp_path), "Ledger", 2024, 10, "20241101T000000", [doc, doc])
    import contextlib
    import io

    chosen = archives.scan_archives(spark, str(tmp_path), periods=[(2024, 10)])
    assert chosen.count() == 2
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        chosen.explain()
    plan = text.getvalue()
    assert "PartitionFilters: [" in plan and "archive_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
