"""The monthly run: load last month's archives, recount, fit every outlet, report.

Each step stores its result in the warehouse before the next one reads it, so a stopped
run is simply started again, and repeating a finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.dates import DEFAULT_HORIZON_MONTHS, as_date, shift_months
from termtrends.operators import model
from termtrends.operators.counts import chosen_shares, drop_stop_words
from termtrends.operators.topics import DEFAULT_MAX_RSE, DEFAULT_TOP_N, top_fits
from termtrends.plans.modeling import backfill_trend_models
from termtrends.plans.warehouse import Warehouse
from termtrends.session import materialize


def stored_trends(
    warehouse: Warehouse,
    as_at,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    n: int = DEFAULT_TOP_N,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Daily share of each outlet's n fastest growing and n fastest shrinking terms.

    Slopes come from the fits that the warehouse stores for windows ending on ``as_at``.
    With few reliable terms, one may be listed both ways.
    """

    def ranked(direction: str) -> DataFrame:
        best = top_fits(warehouse.outputs(), warehouse.runs(), as_at, direction, n, horizon_months, max_rse)
        return best.select("publication", F.lit(direction).alias("direction"), "headline_term", "coef_time")

    kept = materialize(ranked("growing").unionByName(ranked("shrinking")), "chosen-terms", "table")
    marts = warehouse.marts()
    shares = chosen_shares(drop_stop_words(marts.counts), kept, marts.totals_by_day)
    return shares.join(kept, ["publication", "headline_term"]).select(
        "publication",
        "direction",
        "headline_term",
        "publication_date",
        "coef_time",
        F.col("p_estimate").alias("relative_frequency"),
    )


def monthly_trend_cycle(
    warehouse: Warehouse,
    archive_docs: DataFrame,
    as_at=None,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
    n: int = DEFAULT_TOP_N,
    min_frequency: int = model.DEFAULT_MIN_FREQUENCY,
    max_rse: float = DEFAULT_MAX_RSE,
) -> DataFrame:
    """Bring the warehouse to ``as_at`` (default: the first of this month) and report its trends.

    Loads the archives of the month before, with undated documents put in quarantine,
    rebuilds the count marts, and fits each outlet's window that has no run yet.
    """
    end = as_date(as_at) if as_at is not None else dt.date.today().replace(day=1)
    month = shift_months(end.replace(day=1), -1)
    warehouse.ingest(archive_docs, dt.datetime.combine(end, dt.time()), [(month.year, month.month)])
    warehouse.rebuild_marts()
    marts = warehouse.marts()
    windows = marts.totals_by_day.select("publication").distinct().select(
        F.lit(0).alias("request_id"), "publication", F.lit(end).alias("as_at"), F.lit(int(horizon_months)).alias("horizon_months")
    )
    backfill_trend_models(warehouse, marts.trials, windows, min_frequency)
    return stored_trends(warehouse, end, horizon_months, n, max_rse)
