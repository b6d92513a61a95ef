"""Streams end in the same tables as the batch jobs, and restart without loss or duplicates."""

import datetime as dt
import random

import pytest

from termtrends import schemas
from termtrends.operators.articles import latest_per_url, present_articles, staged_versions
from termtrends.plans import incremental
from termtrends.plans.pipeline import Sources, counts_of
from termtrends.plans.warehouse import Warehouse
from termtrends.session import scratch_path
from termtrends.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _arrivals(spark, root, files=5):
    folder = scratch_path(spark, "arrivals")
    Sources(spark, root).raw_articles.repartitionByRange(files, "_etl_loaded_at_date").write.parquet(folder)
    return folder


def test_stream_counts_equal_batch_and_survive_restart(spark, odd_root):
    src = Sources(spark, odd_root)
    folder = _arrivals(spark, odd_root)
    wh = Warehouse(spark, scratch_path(spark, "stream-wh"))
    src.table("stop_list").write.parquet(wh.path("stop_list"))
    checkpoint = scratch_path(spark, "stream-ckpt")
    jobs.stream_daily_term_counts(spark, folder, wh, checkpoint, max_files=2)
    # A second start with the same checkpoint finds nothing new and changes nothing.
    again = jobs.stream_daily_term_counts(spark, folder, wh, checkpoint, max_files=2)
    assert rows(again) == rows(counts_of(src.raw_articles, src.stop_words))


def test_stream_latest_articles_equals_staging(spark, odd_root):
    src = Sources(spark, odd_root)
    folder = _arrivals(spark, odd_root, files=4)
    wh = Warehouse(spark, scratch_path(spark, "stream-wh"))
    got = jobs.stream_latest_articles(spark, folder, wh, scratch_path(spark, "stream-ckpt"), max_files=1)
    expected = present_articles(staged_versions(src.raw_articles)).select(*got.columns)
    assert rows(got) == rows(expected)


def test_replayed_batch_does_not_duplicate(spark, odd_root):
    src = Sources(spark, odd_root)
    wh = Warehouse(spark, scratch_path(spark, "replay-wh"))
    src.table("stop_list").write.parquet(wh.path("stop_list"))
    batch = src.raw_articles.where("_etl_loaded_at_date < TIMESTAMP_NTZ'2024-06-01 00:00:00'")
    incremental.merge_rows(wh, batch, "batch-0")
    first = rows(wh.counts())
    incremental.merge_rows(wh, batch, "batch-0")
    assert rows(wh.counts()) == first
    assert rows(wh.counts()) == rows(counts_of(batch, src.stop_words))


def test_stream_ingest_equals_batch_flatten_and_restarts(spark, tmp_path):
    import json
    import os

    from termtrends.sources import archives

    landing = tmp_path / "landing"
    # Made-up archive documents for the test; the third has no offset, the fourth no time.
    docs = [
        {"headline": {"main": "Storm Nears"}, "pub_date": "2024-09-01T23:25:54-0500", "byline": {"original": "By Ada"},
         "news_desk": "Metro", "web_url": "https://x.example/1"},
        {"headline": {"main": "Storm Nears"}, "pub_date": "2024-09-01T23:25:54-0500", "byline": {"original": "By Ada"},
         "news_desk": "Metro", "web_url": "https://x.example/1"},
        {"headline": {"main": "Late"}, "pub_date": "2024-09-02T10:00:00", "web_url": "https://x.example/2"},
        {"headline": {"main": "Undated"}, "web_url": "https://x.example/3"},
    ]
    for month, landed in ((9, "20241001T000000"), (10, "20241101T000000"), (11, "20241201T000000")):
        folder = landing / "publication=Ledger" / "archive_year=2024" / f"archive_month={month}" / f"landed={landed}"
        os.makedirs(folder)
        (folder / "a.json").write_text(json.dumps({"response": {"docs": docs}}))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "ckpt")
    got = jobs.stream_ingest_archives(spark, str(landing), wh, checkpoint, max_files=1)
    batch = archives.scan_archives(spark, str(landing))
    expected = archives.flatten_archives(batch)
    assert rows(got.drop("_etl_loaded_at_date")) == rows(expected)
    assert got.where("_etl_loaded_at_date IS NULL").count() == 0
    assert rows(wh.quarantine().drop("reason")) == rows(archives.archive_rejects(batch).drop("reason"))
    again = jobs.stream_ingest_archives(spark, str(landing), wh, checkpoint, max_files=1)
    assert again.count() == got.count() == 6


def test_stream_window_requests_equals_backfill(spark, small_root):
    from termtrends.plans import modeling
    from termtrends.plans.pipeline import Marts

    src = Sources(spark, small_root)
    trials = Marts.of(src.counts()).trials
    folder = scratch_path(spark, "requests")
    src.requests.repartitionByRange(3, "requested_at").write.parquet(folder)
    streamed_wh = Warehouse(spark, scratch_path(spark, "stream-wh"), base_root=small_root)
    streamed = jobs.stream_window_requests(spark, folder, streamed_wh, trials, scratch_path(spark, "ckpt"), 1, 5)
    batch_wh = Warehouse(spark, scratch_path(spark, "batch-wh"), base_root=small_root)
    batch = modeling.backfill_trend_models(batch_wh, trials, src.requests, 5)
    assert batch.count() > 0
    assert rows(streamed) == rows(batch)
    assert rows(streamed_wh.own_runs().drop("created_at")) == rows(batch_wh.own_runs().drop("created_at"))


def test_register_runs_once(spark, small_root):
    from termtrends.plans import queries as q

    wh = q.scratch_warehouse(spark, small_root)
    added = q.register_runs(spark, small_root, wh)
    pending = q.pending_windows(spark, small_root).count()
    assert added.count() == pending
    ids = {r["model_run_id"] for r in added.collect()}
    assert len(ids) == pending and not ids & {r[0] for r in Sources(spark, small_root).runs.select("model_run_id").collect()}
    assert q.register_runs(spark, small_root, wh).count() == 0
    assert wh.runs().groupBy("publication", "min_publication_date", "max_publication_date").count().where("count > 1").count() == 0


def _version(url, headline, day, loaded, author=None):
    return ("Ledger", headline, dt.datetime(2024, 3, day) if day else None, author, None, url, dt.datetime(2024, 4, loaded))


# Made-up versions: ties broken by load, headline and author, a version without a time, rows without a URL, repeats.
VERSIONS = [
    _version("a", "Storm nears", 1, 1), _version("a", "Storm passes", 2, 2), _version("a", "Storm passes", 2, 2), _version("a", "Late", 1, 9),
    _version("b", "Vote today", 5, 3, "Ada"), _version("b", "Vote today", 5, 3), _version("b", "Vote", 5, 3, "Bo"),
    _version("c", "Dated", 7, 1), _version("c", "Undated", None, 1), _version(None, "First", 3, 1), _version(None, "Second", 4, 1),
    _version("d", "Shown", 3, 1), _version("d", None, 4, 2),
]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_batch_result(spark, seed, monkeypatch):
    order = random.Random(seed).sample(VERSIONS, len(VERSIONS))
    folder = scratch_path(spark, "arrivals")
    for at in range(0, len(order), 4):
        spark.createDataFrame(order[at : at + 4], schemas.RAW_ARTICLES).coalesce(1).write.mode("append").parquet(folder)
    wh = Warehouse(spark, scratch_path(spark, "stream-wh"))
    monkeypatch.setattr(incremental, "_stored_versions_of", None)  # stored versions are not searched
    got = jobs.stream_daily_term_counts(spark, folder, wh, scratch_path(spark, "ckpt"), max_files=1)
    raw = spark.createDataFrame(order, schemas.RAW_ARTICLES)
    assert rows(got) == rows(counts_of(raw, wh.stop_words()))
    assert rows(wh.versions()) == rows(latest_per_url(raw).select(*wh.versions().columns))
    assert rows(wh.rebuild_marts()) == rows(got)


def test_stream_goes_on_after_other_loads(spark):
    folder, checkpoint = scratch_path(spark, "arrivals"), scratch_path(spark, "ckpt")
    wh = Warehouse(spark, scratch_path(spark, "stream-wh"))
    parts = [spark.createDataFrame(VERSIONS[i::4], schemas.RAW_ARTICLES) for i in range(4)]
    incremental.merge_rows(wh, parts[0], "before")
    parts[1].write.mode("append").parquet(folder)
    jobs.stream_daily_term_counts(spark, folder, wh, checkpoint)
    assert wh.state.version_stream == checkpoint
    incremental.merge_rows(wh, parts[2], "between")
    parts[3].write.mode("append").parquet(folder)
    got = jobs.stream_daily_term_counts(spark, folder, wh, checkpoint)
    assert wh.state.version_stream is None
    assert rows(got) == rows(counts_of(spark.createDataFrame(VERSIONS, schemas.RAW_ARTICLES), wh.stop_words()))


def test_state_is_asked_once_for_many_articles():
    from pyspark.sql import Row

    from termtrends.streaming.versions import ARRIVED, REPLACED, WINS, WinningVersions

    class Value:
        held, asked, written = None, 0, 0

        def getValueState(self, name, schema):
            return self

        def get(self):
            self.asked += 1
            return self.held

        def update(self, value):
            self.held, self.written = value, self.written + 1

    # Made-up versions of 50 articles that share a group.
    arrived = [Row(publication="Ledger", url=str(i), headline="Storm", author=None, news_desk=None, published=1, loaded=1, home=202404) for i in range(50)]
    state, processor = Value(), WinningVersions()
    processor.init(state)
    first = [r["change"] for r in processor.handleInputRows((7,), iter(arrived), None)]
    newer = Row(**{**arrived[3].asDict(), "published": 2, "home": 202405})
    then = [(r["url"], r["published"], r["home"], r["change"]) for r in processor.handleInputRows((7,), iter([newer]), None)]
    assert first == [ARRIVED] * 50 + [WINS] * 50
    assert then == [("3", 2, 202405, ARRIVED), ("3", 2, 202404, WINS), ("3", 1, 202404, REPLACED)]
    assert (state.asked, state.written, len(state.held[0])) == (2, 2, 50)


def test_merged_archives_are_appended_once(spark, odd_root, monkeypatch):
    docs = spark.read.schema(schemas.ARCHIVE_DOCS).parquet(f"{odd_root}/archive_docs.parquet")
    appended, append = [], Warehouse.append_raw
    monkeypatch.setattr(Warehouse, "append_raw", lambda self, records, key, files: appended.append(key) or append(self, records, key, files))
    wh = Warehouse(spark, scratch_path(spark, "merge-wh"))
    got = incremental.merge_latest_articles(wh, docs, dt.datetime(2025, 7, 1))
    assert len(appended) == 1
    assert rows(got) == rows(present_articles(staged_versions(wh.own_raw())).select(*got.columns))
