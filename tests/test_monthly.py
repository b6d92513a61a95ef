"""The monthly run against reports computed from the raw history, and run twice."""

import datetime as dt

from pyspark.sql import functions as F

from termtrends.plans.monthly import monthly_trend_cycle
from termtrends.plans.pipeline import Marts, Sources, counts_of
from termtrends.plans.reports import terms_report
from termtrends.plans.warehouse import Warehouse
from termtrends.schemas import RAW_ARTICLES
from termtrends.sources.archives import flatten_archives
from tests.conftest import assert_same_rows

AS_AT = dt.date(2025, 1, 1)


def test_reports_stored_trends_and_repeats_without_change(spark, small_root, tmp_path):
    history = spark.read.schema(RAW_ARTICLES).parquet(f"{small_root}/wire_articles.parquet")
    archives = spark.read.parquet(f"{small_root}/wire_archives.parquet")
    source = Sources(spark, small_root)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.append_raw(history, "history")
    source.table("stop_list").write.parquet(warehouse.path("stop_list"))

    first = monthly_trend_cycle(warehouse, archives, AS_AT).toPandas()
    runs = warehouse.runs().count()

    december = flatten_archives(archives.where("archive_year = 2024 AND archive_month = 12"))
    loaded = december.withColumn("_etl_loaded_at_date", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    trials = Marts.of(counts_of(history.unionByName(loaded.select(*history.columns)), source.stop_words).checkpoint()).trials
    both = [terms_report(trials, AS_AT, d).withColumn("direction", F.lit(d)) for d in ("growing", "shrinking")]
    assert len(first) and set(first["direction"]) == {"growing", "shrinking"}
    assert_same_rows(first, both[0].unionByName(both[1]).toPandas())

    assert_same_rows(monthly_trend_cycle(warehouse, archives, AS_AT).toPandas(), first)
    assert warehouse.runs().count() == runs > 0
