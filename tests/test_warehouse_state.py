"""Loads, rebuilds, merges and stops in any order leave the tables of a full rebuild."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from termtrends.plans import incremental
from termtrends.plans.pipeline import Marts, counts_of
from termtrends.plans.warehouse import Warehouse, build_warehouse
from termtrends.schemas import ARCHIVE_DOCS, RAW_ARTICLES

LOADED = dt.datetime(2024, 12, 1)


def archive(spark, month, headline, url="https://x.example/1", day=1):
    """A made-up archive document."""
    published = f"2024-{month:02d}-{day:02d}T10:00:00+0000"
    row = ("Ledger", 2024, month, dt.datetime(2024, month, 28), (headline,), published, ("By Ada",), "Metro", url)
    return spark.createDataFrame([row], ARCHIVE_DOCS)


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rebuilt(warehouse, terms):
    expected = Marts.of(counts_of(warehouse.raw_history(), warehouse.stop_words()))
    assert rows(warehouse.counts()) == rows(expected.counts)
    assert rows(warehouse.totals_by_day()) == rows(expected.totals_by_day)
    assert rows(warehouse.totals_by_term()) == rows(expected.totals_by_term)
    assert {r["headline_term"] for r in warehouse.counts().collect()} == terms


def test_two_loads_with_one_time_both_stay(spark, warehouse):
    build_warehouse(warehouse, archive(spark, 9, "Storm", "https://x.example/9"), LOADED)
    build_warehouse(warehouse, archive(spark, 10, "Flood", "https://x.example/10"), LOADED)
    assert_rebuilt(warehouse, {"storm", "flood"})
    incremental.incremental_mart_refresh(warehouse, archive(spark, 11, "Frost", "https://x.example/11"), LOADED)
    assert_rebuilt(warehouse, {"storm", "flood", "frost"})


def test_merge_build_merge_and_plain_ingest(spark, warehouse):
    incremental.incremental_mart_refresh(warehouse, archive(spark, 9, "First"), LOADED)
    build_warehouse(warehouse, archive(spark, 10, "Second"), LOADED)
    incremental.incremental_mart_refresh(warehouse, archive(spark, 11, "Third"), LOADED)
    assert_rebuilt(warehouse, {"third"})
    warehouse.ingest(archive(spark, 11, "Fourth", day=9), LOADED)
    incremental.incremental_mart_refresh(warehouse, archive(spark, 11, "Other", "https://x.example/2"), LOADED)
    assert_rebuilt(warehouse, {"fourth", "other"})


def test_documents_of_a_load_are_read_once(spark, warehouse):
    docs = archive(spark, 9, "Storm").unionByName(archive(spark, 10, "Flood", "https://x.example/2"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    undated = F.when(F.col("archive_month") == 9, F.col("pub_date")).alias("pub_date")
    docs = docs.select(*(undated if c == "pub_date" else c for c in docs.columns)).mapInArrow(counted, docs.schema)
    loaded = warehouse.ingest(docs, None)
    assert [r["headline"] for r in loaded.collect()] == ["Storm"]
    assert [r["web_url"] for r in warehouse.quarantine().collect()] == ["https://x.example/2"]
    assert read.value == 2
    assert not docs.storageLevel.useMemory


@pytest.mark.parametrize("job", [incremental.incremental_mart_refresh, build_warehouse])
def test_a_stop_inside_any_write_leaves_the_old_tables(spark, warehouse, monkeypatch, job):
    build_warehouse(warehouse, archive(spark, 8, "Kept", "https://x.example/8"), LOADED)
    incremental.incremental_mart_refresh(warehouse, archive(spark, 9, "Old words"), LOADED)
    write, revised = DataFrameWriter.parquet, archive(spark, 10, "New")
    stop_at, before = 0, warehouse.state
    while True:
        stop_at += 1
        calls = []

        def stopping(self, path, *args, **kwargs):
            write(self, path, *args, **kwargs)
            if path.startswith(warehouse.root) and "/state" not in path:
                calls.append(path)
                if len(calls) == stop_at:
                    raise KeyboardInterrupt

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        try:
            job(warehouse, revised, LOADED)
            break
        except KeyboardInterrupt:
            # Files are never written over, so an equal state means equal tables.
            assert warehouse.state == before == Warehouse(spark, warehouse.root).state
            if stop_at == 5:
                assert_rebuilt(warehouse, {"kept", "old", "words"})
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert stop_at >= 6
    assert_rebuilt(warehouse, {"kept", "new"})
    incremental.incremental_mart_refresh(warehouse, archive(spark, 11, "Late", "https://x.example/3"), LOADED)
    assert_rebuilt(Warehouse(spark, warehouse.root), {"kept", "new", "late"})


def test_merges_without_marts_rebuild_nothing(spark, warehouse, monkeypatch):
    for month in (8, 9):
        incremental.merge_latest_articles(warehouse, archive(spark, month, f"Word {month}"), LOADED)
    monkeypatch.setattr(Warehouse, "rebuild_versions", None)
    monkeypatch.setattr(Warehouse, "rebuild_marts", None)
    got = incremental.merge_latest_articles(warehouse, archive(spark, 10, "Last"), LOADED)
    assert [r["headline"] for r in got.collect()] == ["Last"]
    monkeypatch.undo()
    incremental.incremental_mart_refresh(warehouse, archive(spark, 11, "Counted"), LOADED)
    assert_rebuilt(warehouse, {"counted"})


def test_streamed_rows_outlive_a_rebuild(spark, warehouse):
    rows_of_load = spark.createDataFrame(
        [("Ledger", "Streamed", dt.datetime(2024, 9, 1), None, None, "https://x.example/1", LOADED)], RAW_ARTICLES
    )
    incremental.merge_rows(warehouse, rows_of_load, "stream-1")
    build_warehouse(warehouse, archive(spark, 10, "Built", "https://x.example/2"), LOADED)
    assert_rebuilt(warehouse, {"streamed", "built"})


def test_a_warehouse_keeps_its_partition_settings(spark, tmp_path):
    path = str(tmp_path / "warehouse")
    incremental.incremental_mart_refresh(Warehouse(spark, path, outlet_slots=4), archive(spark, 9, "Old"), LOADED)
    again = Warehouse(spark, path, outlet_slots=64)
    incremental.incremental_mart_refresh(again, archive(spark, 10, "New"), LOADED)
    assert again.outlet_slots == 4
    assert_rebuilt(again, {"new"})
