"""Loads taken back and missing documents loaded, against counts of the raw rows that remain."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termtrends.plans import incremental
from termtrends.plans.pipeline import Marts, Sources, counts_of
from termtrends.plans.warehouse import Warehouse
from termtrends.schemas import ARCHIVE_DOCS, RAW_ARTICLES
from termtrends.sources.archives import flatten_archives

KEYS = ("publication", "publication_date", "headline_term")
LOADED = dt.datetime(2025, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def frequencies(counts):
    return {tuple(r[k] for k in KEYS): r["frequency"] for r in counts.collect()}


def assert_in_line(warehouse):
    expected = Marts.of(counts_of(warehouse.raw_history(), warehouse.stop_words()).checkpoint())
    assert rows(warehouse.counts()) == rows(expected.counts)
    assert rows(warehouse.totals_by_day()) == rows(expected.totals_by_day)
    assert rows(warehouse.totals_by_term()) == rows(expected.totals_by_term)


@pytest.fixture()
def odd_articles(spark, odd_root):
    return Sources(spark, odd_root).raw_articles


def test_a_withdrawn_load_leaves_no_trace(spark, odd_articles, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    first_of_month = F.date_format("_etl_loaded_at_date", "yyyyMM")
    months = sorted(r[0] for r in odd_articles.select(first_of_month).distinct().collect())
    early = first_of_month < months[len(months) // 2]
    warehouse.append_raw(odd_articles.where(early), "early")
    incremental.merge_rows(warehouse, odd_articles.where(~early), "late")
    before = frequencies(warehouse.counts())
    day = odd_articles.where(~early).groupBy(F.to_date("_etl_loaded_at_date").alias("day")).count().orderBy(F.desc("count")).first()["day"]

    faulty = F.to_date("_etl_loaded_at_date") == F.lit(day)
    changes = incremental.withdraw_load(warehouse, day, day).collect()
    after = frequencies(warehouse.counts())
    assert warehouse.raw_history().count() == odd_articles.where(~faulty).count() < odd_articles.count()
    assert_in_line(warehouse)
    expected = {k: (before.get(k, 0), after.get(k, 0)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {tuple(r[k] for k in KEYS): (r["frequency_before"], r["frequency_after"]) for r in changes} == expected != {}

    assert incremental.withdraw_load(warehouse, day, day).count() == 0
    incremental.merge_rows(warehouse, odd_articles.where(faulty), "again")
    assert frequencies(warehouse.counts()) == before


def test_missing_documents_are_loaded_once(spark, odd_root, tmp_path):
    docs = spark.read.schema(ARCHIVE_DOCS).parquet(f"{odd_root}/archive_docs.parquet").checkpoint()
    flat = flatten_archives(docs, keep=["archive_year", "archive_month"])
    same = ["publication", "url", "publication_date", "headline"]
    held = flat.where(F.crc32(F.coalesce("url", F.lit(""))) % 2 == 0).withColumn("_etl_loaded_at_date", F.lit("2024-12-01").cast("timestamp_ntz"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append_raw(held, "history")
    known = {tuple(r) for r in held.select(*same).collect()}
    expected, loaded = {}, set()
    for r in docs.collect():
        expected.setdefault((r["publication"], r["archive_year"], r["archive_month"]), Counter())["documents"] += 1
    for r in sorted(flat.collect(), key=lambda r: (r["archive_year"], r["archive_month"])):
        article = tuple(r[c] for c in same)
        kind = "present" if article in known else "repeated" if article in loaded else "loaded"
        loaded |= {article} if kind == "loaded" else set()
        expected[r["publication"], r["archive_year"], r["archive_month"]][kind] += 1

    got = incremental.load_missing_documents(warehouse, docs, LOADED).collect()
    assert len(got) == len(expected) and loaded
    for r in got:
        counts = expected[r["publication"], r["archive_year"], r["archive_month"]]
        assert (r["documents"], r["present"], r["loaded"], r["repeated"]) == tuple(counts[k] for k in ("documents", "present", "loaded", "repeated"))
        assert r["rejected"] + r["present"] + r["loaded"] + r["repeated"] == r["documents"]
    assert warehouse.raw_history().count() == held.count() + len(loaded)
    assert warehouse.quarantine().count() == docs.count() - flat.count()
    assert_in_line(warehouse)
    again = incremental.load_missing_documents(warehouse, docs, LOADED).collect()
    assert all(r["loaded"] == r["repeated"] == 0 for r in again) and warehouse.raw_history().count() == held.count() + len(loaded)


def test_first_documents_of_an_empty_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert incremental.load_missing_documents(warehouse, spark.createDataFrame([], ARCHIVE_DOCS), LOADED).count() == 0
    assert incremental.withdraw_load(warehouse, LOADED.date(), LOADED.date()).count() == 0
    incremental.merge_rows(warehouse, spark.createDataFrame([("P", "Storm", LOADED, None, None, "u", LOADED)], RAW_ARTICLES), "one")
    assert_in_line(warehouse)


def test_partitions_are_found_by_hashes_of_urls(spark, odd_articles, tmp_path, monkeypatch):
    """The search reads every stored key, so it shuffles no texts; null URLs are found too."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append_raw(odd_articles, "all")
    incremental.prepare(warehouse, marts=False)
    searched, plain = [], incremental._values
    monkeypatch.setattr(incremental, "_values", lambda df, name: searched.append(df.columns) or plain(df, name))
    keys = odd_articles.where("url IS NULL OR crc32(url) % 5 = 0").select("publication", "url")
    found = incremental._stored_versions_of(warehouse, keys)
    assert rows(found.select("publication", "url")) == rows(keys.distinct())
    assert searched == [["_url", "_home"]]
