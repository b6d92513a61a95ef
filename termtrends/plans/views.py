"""Publish the warehouse relations as temporary views for SQL users.

After ``register_views(spark, root)`` the staged articles, the count marts, the trials
and the model tables can be queried with ``spark.sql`` under their mart names. The
views are lazy: each query plans over the input tables (or a stored warehouse).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from termtrends.plans.pipeline import Marts, Sources, articles_of
from termtrends.plans.warehouse import Warehouse

VIEW_NAMES = (
    "stg_articles",
    "daily_term_counts",
    "daily_totals",
    "term_totals",
    "term_trials",
    "model_runs",
    "model_outputs",
    "stop_words",
)


def register_views(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> tuple[str, ...]:
    """Register the relations as temporary views; stored marts are used when a warehouse is given."""
    src = Sources(spark, root)
    marts = warehouse.marts() if warehouse is not None else Marts.of(src.counts())
    relations = {
        "stg_articles": articles_of(src.raw_articles),
        "daily_term_counts": marts.counts,
        "daily_totals": marts.totals_by_day,
        "term_totals": marts.totals_by_term,
        "term_trials": marts.trials,
        "model_runs": warehouse.runs() if warehouse is not None else src.runs,
        "model_outputs": warehouse.outputs() if warehouse is not None else src.outputs,
        "stop_words": src.stop_words,
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return VIEW_NAMES
