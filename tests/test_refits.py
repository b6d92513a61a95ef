"""Refits of outdated runs against a count of each history on its own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termtrends.operators import model
from termtrends.plans import refits
from termtrends.plans.pipeline import Marts, Sources, counts_of
from termtrends.plans.refits import refit_stale_runs, stale_fits, versions_over_time
from termtrends.plans.warehouse import OUTPUT_SCHEMA, Warehouse
from termtrends.schemas import MODEL_RUNS, RAW_ARTICLES

WINDOW = dt.date(2024, 6, 1), dt.date(2024, 10, 1)


@pytest.fixture(scope="module")
def wire(spark, small_root):
    return spark.read.schema(RAW_ARTICLES).parquet(f"{small_root}/wire_articles.parquet").checkpoint()


def slopes(spark, articles, stop, publication):
    trials = Marts.of(counts_of(articles.where(F.col("publication") == publication), stop)).trials
    inputs = model.model_window(trials, *WINDOW, 30).checkpoint()
    days = {}
    for r in inputs.collect():
        days.setdefault(r["headline_term"], set()).add((r["cum_time_elapsed"], r["successes"], r["failures"]))
    return days, {r["headline_term"]: r["coef_time"] for r in model.fit_trends(inputs).collect()}


def test_stale_runs_are_refitted_and_others_stay(spark, small_root, wire, tmp_path):
    stop = Sources(spark, small_root).stop_words
    outlet = "Meridian Evening Ledger"
    last = wire.where(F.col("publication") == outlet).agg(F.max("_etl_loaded_at_date")).first()[0]
    made = {1: dt.datetime(2024, 9, 1, 12), 2: dt.datetime(2024, 11, 2), 3: last, 4: dt.datetime(2020, 1, 1)}
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append_raw(wire, "history")
    Sources(spark, small_root).table("stop_list").write.parquet(warehouse.path("stop_list"))
    warehouse.register(spark.createDataFrame([(i, "ann", at, outlet, *WINDOW) for i, at in made.items()], MODEL_RUNS))
    old = [(10 + i, "storm", 1.0, 1.0, 0.1, 0.1, i, 0.1) for i in made]
    warehouse.write_outputs(spark.createDataFrame(old, OUTPUT_SCHEMA))

    got = {(r[0], r["headline_term"]): (r["coef_time_before"], r["coef_time_after"]) for r in refit_stale_runs(warehouse, 30).collect()}
    days_now, now = slopes(spark, wire, stop, outlet)
    expected = {}
    for run in (1, 2, 4):
        days, then = slopes(spark, wire.where(F.col("_etl_loaded_at_date") <= F.lit(str(made[run])).cast("timestamp_ntz")), stop, outlet)
        for term in days.keys() | days_now.keys():
            if days.get(term) != days_now.get(term):
                expected[run, term] = (then.get(term), now.get(term))
    assert got.keys() == expected.keys() and {run for run, _ in got} == {1, 2, 4}
    for side in (0, 1):
        fitted, plain = ({key: pair[side] for key, pair in found.items() if pair[side] is not None} for found in (got, expected))
        assert fitted == pytest.approx(plain, rel=1e-9)

    stored = {(r["model_run_id"], r["headline_term"]): r["coef_time"] for r in warehouse.outputs().collect()}
    fitted = {term: slope for term, slope in now.items() if slope is not None}
    assert stored == pytest.approx({(3, "storm"): 1.0} | {(run, t): s for run in (1, 2, 4) for t, s in fitted.items()})
    assert warehouse.runs().count() == 4


def test_latest_version_over_time(spark):
    # Made-up versions: the second load holds a revision and an older draft, the third a headline taken back.
    day = dt.datetime(2024, 9, 1)
    loads = [dt.datetime(2024, month, 1) for month in (10, 11, 12)]
    rows = [("P", "First", day, None, None, "u", loads[0]), ("P", "Revised", day + dt.timedelta(1), None, None, "u", loads[1]),
            ("P", "Draft", day - dt.timedelta(1), None, None, "u", loads[1]), ("P", None, day + dt.timedelta(2), None, None, "u", loads[2])]
    got = versions_over_time(spark.createDataFrame(rows, RAW_ARTICLES)).orderBy("seen_from").collect()
    assert [(r["headline"], r["seen_from"], r["seen_until"]) for r in got] == [
        ("First", loads[0], loads[1]), ("Revised", loads[1], loads[2]), (None, loads[2], None)
    ]


def test_trials_start_from_daily_totals_and_leave_stop_words_out(spark, monkeypatch):
    """Counts then move once, by term, and those of stop words not at all."""
    seen = []

    def trials(counts, totals_by_day=None):
        seen.append((counts, totals_by_day))
        return plain(counts, totals_by_day)

    plain = refits.term_trials
    monkeypatch.setattr(refits, "term_trials", trials)
    day, load = dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1)
    articles = spark.createDataFrame([("P", "the storm", day, None, None, "u", load)], RAW_ARTICLES)  # made up for the test
    runs = spark.createDataFrame([(1, "ann", dt.datetime(2024, 9, 2), "P", *WINDOW)], MODEL_RUNS)
    fits = stale_fits(articles, spark.createDataFrame([("the",)], "stop_word string"), runs, 1).collect()
    assert [r["headline_term"] for r in fits] == ["storm"]
    (counts, totals), = seen
    assert [r["headline_term"] for r in counts.collect()] == ["storm"]
    assert [r["total_frequency"] for r in totals.collect()] == [2]
