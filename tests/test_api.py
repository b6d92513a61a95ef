"""Small public helpers: publishing stages, relations, outlet labels, delimited appends."""

import datetime as dt

from termtrends.operators.articles import tag_publication
from termtrends.operators.topics import sort_series
from termtrends.schemas import STOP_LIST
from termtrends.session import materialize, scratch_path
from termtrends.sources.delimited import append_delimited, write_delimited
from termtrends.sources.tables import read_relation


def test_materialize_and_read_relation(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    view = materialize(df, "test_pairs", "view")
    assert view.count() == 2
    assert read_relation(spark, "test_pairs").count() == 2
    assert read_relation(spark, "SELECT k FROM test_pairs WHERE v > :m", {"m": 1}).collect()[0]["k"] == "b"
    table = materialize(df, "pairs", "table", scratch_path(spark, "pairs"))
    assert sorted(map(tuple, table.collect())) == [("a", 1), ("b", 2)]


def test_tag_publication_and_sort_series(spark):
    df = spark.createDataFrame([("b", dt.date(2024, 7, 2), 0.1), ("a", dt.date(2024, 7, 3), 0.2), ("a", dt.date(2024, 7, 1), 0.3)],
                               "headline_term string, publication_date date, relative_frequency double")
    assert {r["publication"] for r in tag_publication(df, "Ledger").collect()} == {"Ledger"}
    ordered = [(r[0], r[1].day) for r in sort_series(df).collect()]
    assert ordered == [("a", 1), ("a", 3), ("b", 2)]


def test_append_delimited_adds_rows(spark, tmp_path):
    staged = str(tmp_path / "staged")
    target = str(tmp_path / "table")
    write_delimited(spark.createDataFrame([("its",), ("ours\t",)], STOP_LIST), ["stop_word"], staged)
    append_delimited(spark, staged, STOP_LIST, target)
    append_delimited(spark, staged, STOP_LIST, target)
    assert sorted(r[0] for r in spark.read.schema(STOP_LIST).parquet(target).collect()) == ["its", "its", "ours\t", "ours\t"]
