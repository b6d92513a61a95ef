"""SQL users find the relations under their names."""

import datetime as dt

from termtrends import schemas
from termtrends.plans.views import VIEW_NAMES, register_views


def test_sql_over_planted_articles(spark, tmp_path):
    day, loaded = dt.datetime(2024, 3, 5, 9), dt.datetime(2024, 4, 1)
    articles = [("Ledger", "The storm nears", day, "Ada", "Metro", "u1", loaded), ("Ledger", "Storm, storm!", day, "Ada", "Metro", "u2", loaded)]
    tables = {
        "loaded_articles": (articles, schemas.RAW_ARTICLES),
        "stop_list": ([("the",)], "stop_word string"),
        "model_runs": ([], schemas.MODEL_RUNS),
        "model_outputs": ([], schemas.MODEL_OUTPUTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert register_views(spark, str(tmp_path)) == VIEW_NAMES
    found = spark.sql("SELECT headline_term, successes, trials FROM term_trials ORDER BY headline_term").collect()
    assert [tuple(r) for r in found] == [("nears", 1, 5), ("storm", 3, 5)]
