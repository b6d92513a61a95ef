"""Stored warehouse jobs: rebuilds, merges, model runs, backfills, and reruns after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termtrends.operators import model
from termtrends.plans import incremental, modeling
from termtrends.plans.pipeline import Marts, Sources, articles_of, counts_of
from termtrends.plans.warehouse import Warehouse, build_warehouse
from termtrends.schemas import ARCHIVE_DOCS, RAW_ARTICLES, WINDOW_REQUESTS
from termtrends.session import scratch_path
from termtrends.sources.archives import flatten_archives, with_load_time

LOADED = dt.datetime(2025, 7, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def warehouse(spark, odd_root):
    return Warehouse(spark, scratch_path(spark, "test-warehouse"), base_root=odd_root)


def docs(spark, root):
    return spark.read.schema(ARCHIVE_DOCS).parquet(os.path.join(root, "archive_docs.parquet"))


def expected_counts(spark, root):
    src = Sources(spark, root)
    raw = src.raw_articles.unionByName(with_load_time(flatten_archives(docs(spark, root)), LOADED))
    return counts_of(raw, src.stop_words), raw


def test_build_then_rerun_gives_same_tables(spark, odd_root, warehouse):
    built = rows(build_warehouse(warehouse, docs(spark, odd_root), LOADED))
    expected, _ = expected_counts(spark, odd_root)
    assert built == rows(expected)
    again = rows(build_warehouse(warehouse, docs(spark, odd_root), LOADED))
    assert again == built
    marts = warehouse.marts()
    total = marts.counts.agg(F.sum("frequency")).first()[0]
    assert marts.totals_by_day.agg(F.sum("total_frequency")).first()[0] == total
    assert marts.totals_by_term.agg(F.sum("total_frequency")).first()[0] == total
    assert warehouse.quarantine().count() == docs(spark, odd_root).count() - flatten_archives(docs(spark, odd_root)).count()


def test_incremental_merge_equals_rebuild_and_is_idempotent(spark, odd_root, warehouse):
    incremental.prepare(warehouse)
    merged = rows(incremental.incremental_mart_refresh(warehouse, docs(spark, odd_root), LOADED))
    expected, raw = expected_counts(spark, odd_root)
    assert merged == rows(expected)
    assert rows(incremental.incremental_mart_refresh(warehouse, docs(spark, odd_root), LOADED)) == merged
    rebuilt = Marts.of(expected)
    assert rows(warehouse.totals_by_day()) == rows(rebuilt.totals_by_day)
    assert rows(warehouse.totals_by_term()) == rows(rebuilt.totals_by_term)
    staged = incremental.staged_view(warehouse.versions())
    assert rows(staged) == rows(articles_of(raw))


def test_newer_version_moves_terms_across_months(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.createDataFrame([("the",)], "stop_word string").write.parquet(wh.path("stop_list"))
    first = spark.createDataFrame(
        [("P", "Storm Hits", dt.datetime(2024, 8, 31, 23), "A", "D", "u1", dt.datetime(2024, 9, 1))], RAW_ARTICLES
    )
    incremental.merge_rows(wh, first, "load-1")
    assert {r["publication_date"].month for r in wh.counts().collect()} == {8}
    revised = spark.createDataFrame(
        [("P", "Storm Passes", dt.datetime(2024, 9, 2, 8), "A", "D", "u1", dt.datetime(2024, 10, 1)),
         ("P", "Old Draft", dt.datetime(2024, 8, 1), "A", "D", "u1", dt.datetime(2024, 10, 1))], RAW_ARTICLES
    )
    incremental.merge_rows(wh, revised, "load-2")
    got = {(r["publication_date"].month, r["headline_term"]): r["frequency"] for r in wh.counts().collect()}
    assert got == {(9, "storm"): 1, (9, "passes"): 1}
    late_null = spark.createDataFrame([("P", None, dt.datetime(2024, 9, 3), "A", "D", "u1", dt.datetime(2024, 10, 1))], RAW_ARTICLES)
    incremental.merge_rows(wh, late_null, "load-3")
    assert wh.counts().count() == 0 and incremental.staged_view(wh.versions()).count() == 0


def _trials(spark, root):
    return Marts.of(Sources(spark, root).counts()).trials


def test_run_trend_model_skips_fitted_windows(spark, small_root):
    wh = Warehouse(spark, scratch_path(spark, "test-runs"), base_root=small_root)
    trials = _trials(spark, small_root)
    pub, as_at = "Meridian Evening Ledger", dt.date(2025, 1, 1)
    first = modeling.run_trend_model(wh, trials, pub, as_at)
    direct = model.ok_fits(model.fit_trends(model.model_window(trials, dt.date(2024, 7, 1), as_at, 50, pub)))
    assert first.count() == direct.count()
    run_ids = {r["model_run_id"] for r in first.collect()}
    assert len(run_ids) <= 1
    assert not run_ids & {r["model_run_id"] for r in Sources(spark, small_root).runs.collect()}
    assert wh.own_runs().count() == 1
    assert modeling.run_trend_model(wh, trials, pub, as_at).count() == 0
    assert wh.own_runs().count() == 1


def test_backfill_registers_every_window_once_and_recovers(spark, small_root):
    wh = Warehouse(spark, scratch_path(spark, "test-backfill"), base_root=small_root)
    src = Sources(spark, small_root)
    trials = _trials(spark, small_root)
    extra = spark.createDataFrame(
        [(1, "Meridian Evening Ledger", dt.date(2025, 1, 1), None, "me", dt.datetime(2025, 1, 2)),
         (2, "Meridian Evening Ledger", dt.date(2025, 1, 1), 6, "me", dt.datetime(2025, 1, 3))], WINDOW_REQUESTS
    )
    requests = src.requests.unionByName(extra)
    # A stop after outputs were written but before runs were registered.
    windows = modeling.new_runs(modeling.pending_windows(modeling.window_bounds(requests), wh.runs()), wh.runs())
    partial = model.ok_fits(model.fit_day_series(
        model.windows_series(trials, windows).join(windows.select("model_run_id", *modeling.WINDOW_COLUMNS),
                                                   list(modeling.WINDOW_COLUMNS)),
        ["model_run_id", *modeling.WINDOW_COLUMNS, "headline_term"])).withColumn("model_output_id", modeling.output_id())
    wh.write_outputs(partial.withColumn("coef_time", F.lit(99.0)))
    result = modeling.backfill_trend_models(wh, trials, requests)
    pending = modeling.pending_windows(modeling.window_bounds(requests), src.runs).count()
    assert wh.own_runs().count() == pending
    assert wh.own_outputs().where("coef_time = 99.0").count() == 0
    assert result.count() == wh.own_outputs().count()
    assert modeling.backfill_trend_models(wh, trials, requests).count() == 0
    assert wh.own_runs().count() == pending
    keys = wh.runs().groupBy("publication", "min_publication_date", "max_publication_date").count()
    assert keys.where("count > 1").count() == 0


def test_rolling_fits_equal_single_windows(spark, small_root):
    marts = Marts.of(Sources(spark, small_root).counts())
    rolled = modeling.rolling_trend_fits(marts.trials, marts.totals_by_day, dt.date(2024, 9, 15), dt.date(2024, 12, 1), 3, 20)
    ends = {r["max_publication_date"] for r in rolled.collect()}
    assert ends <= {dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)}
    one = model.ok_fits(model.fit_trends(model.model_window(marts.trials, dt.date(2024, 8, 1), dt.date(2024, 11, 1), 20)))
    window = rolled.where(F.col("max_publication_date") == dt.date(2024, 11, 1)).drop("min_publication_date", "max_publication_date")
    a = {(r["publication"], r["headline_term"]): r["coef_time"] for r in window.collect()}
    b = {(r["publication"], r["headline_term"]): r["coef_time"] for r in one.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k])) for k in a)


def test_merge_rewrites_only_home_partitions_of_touched_urls(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.createDataFrame([("the",)], "stop_word string").write.parquet(wh.path("stop_list"))
    def row(url, day, load):
        return ("P", f"Headline {url}", dt.datetime(2024, day[0], day[1], 9), "A", "D", url, load)
    july = [row(f"u{i}", (7, 1 + i), dt.datetime(2024, 8, 1)) for i in range(5)]
    incremental.merge_rows(wh, spark.createDataFrame(july, RAW_ARTICLES), "load-1")
    (first_home,) = {r["_home"] for r in wh.versions_with_home().collect()}
    assert first_home % 1_000_000 == 202408
    (home,) = wh.state.tables["versions"]
    august = [row(f"v{i}", (8, 1 + i), dt.datetime(2024, 9, 1)) for i in range(3)]
    incremental.merge_rows(wh, spark.createDataFrame(august, RAW_ARTICLES), "load-2")
    assert home in wh.state.tables["versions"]
    homes = sorted(folder.split("/")[1] for folder in wh.state.tables["versions"])
    assert homes == [f"_home={first_home}", f"_home={first_home + 1}"]
    revised = [("P", "Headline u1 revised", dt.datetime(2024, 8, 20, 9), "A", "D", "u1", dt.datetime(2024, 9, 2))]
    incremental.merge_rows(wh, spark.createDataFrame(revised, RAW_ARTICLES), "load-3")
    stored = {r["url"]: r for r in wh.versions_with_home().collect()}
    assert stored["u1"]["_home"] == first_home and stored["u1"]["headline"] == "Headline u1 revised"
    assert wh.versions().count() == 8


def test_load_of_one_outlet_leaves_other_outlets_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), outlet_slots=64)
    spark.createDataFrame([("the",)], "stop_word string").write.parquet(wh.path("stop_list"))
    def row(pub, url, load):
        return (pub, f"Storm {url}", dt.datetime(2024, 7, 5, 9), "A", "D", url, load)
    both = [row(p, f"{p}-{i}", dt.datetime(2024, 8, 1)) for p in ("Ledger", "Courier") for i in range(4)]
    incremental.merge_rows(wh, spark.createDataFrame(both, RAW_ARTICLES), "load-1")
    other = {r["_month"] for r in wh.raw_counts().where("publication = 'Courier'").collect()}
    before = {folder.split("/")[1]: folder for folder in wh.state.tables["daily_term_counts"]}
    one = [row("Ledger", "Ledger-9", dt.datetime(2024, 8, 2))]
    incremental.merge_rows(wh, spark.createDataFrame(one, RAW_ARTICLES), "load-2")
    after = {folder.split("/")[1]: folder for folder in wh.state.tables["daily_term_counts"]}
    assert after != before
    for m in other:
        assert after[f"_month={m}"] == before[f"_month={m}"]
    got = {(r["publication"], r["headline_term"]): r["frequency"] for r in wh.counts().collect()}
    assert got[("Ledger", "storm")] == 5 and got[("Courier", "storm")] == 4
