"""Model windows and runs: resolve requested windows, find pending ones, register runs.

Runs are read from files, so joins against them are broadcast by the planner's own
file-size check while the runs table is small, and shuffled beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.dates import DEFAULT_HORIZON_MONTHS, as_date, months_before, shift_months

WINDOW_COLUMNS = ("publication", "min_publication_date", "max_publication_date")
RUN_ID_SEED = "termtrends-model-run"
_POSITIVE = 0x7FFFFFFFFFFFFFFF


def window_bounds(requests: DataFrame, default_horizon: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Start and end of each requested window; a null horizon means ``default_horizon``."""
    horizon = F.coalesce(F.col("horizon_months"), F.lit(default_horizon)).cast("int")
    return requests.select(
        "request_id",
        "publication",
        horizon.alias("horizon_months"),
        months_before(F.col("as_at"), horizon).alias("min_publication_date"),
        F.col("as_at").alias("max_publication_date"),
    )


def pending_windows(bounds: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct requested windows with no run equal in publication and both bounds."""
    fitted = runs.select(*WINDOW_COLUMNS).distinct()
    return bounds.select(*WINDOW_COLUMNS).distinct().join(fitted, list(WINDOW_COLUMNS), "left_anti")


def run_id(salt: int = 0):
    """A stable, positive 63-bit id from the window's natural key."""
    return F.xxhash64(F.lit(RUN_ID_SEED), F.lit(salt), *[F.col(c) for c in WINDOW_COLUMNS]).bitwiseAND(
        F.lit(_POSITIVE)
    )


def new_runs(pending: DataFrame, runs: DataFrame) -> DataFrame:
    """Run rows for pending windows: id, user and commit time.

    The id is a hash of the window, so registering the same window again, or retrying
    after a crash, gives the same id. An id already used by another run is replaced
    by the hash with the next salt.
    """
    taken = runs.select(F.col("model_run_id").alias("_taken")).distinct()
    first = pending.withColumn("_id0", run_id(0)).withColumn("_id1", run_id(1))
    clash = first.join(taken, first["_id0"] == taken["_taken"], "left")
    return clash.select(
        F.when(F.col("_taken").isNull(), F.col("_id0")).otherwise(F.col("_id1")).alias("model_run_id"),
        F.current_user().alias("created_by"),
        F.localtimestamp().alias("created_at"),
        *WINDOW_COLUMNS,
    )


def fits_as_at(outputs: DataFrame, runs: DataFrame, as_at, horizon_months: int | None = None) -> DataFrame:
    """Stored outputs of runs whose window ends on ``as_at`` (and starts ``horizon_months`` before)."""
    end = as_date(as_at)
    chosen = runs.where(F.col("max_publication_date") == F.lit(end))
    if horizon_months is not None:
        chosen = chosen.where(F.col("min_publication_date") == F.lit(shift_months(end, -int(horizon_months))))
    chosen = chosen.select("model_run_id", *WINDOW_COLUMNS)
    return outputs.join(chosen, "model_run_id", "inner").select(
        "model_output_id",
        "headline_term",
        "coef_intercept",
        "coef_time",
        "rse_time",
        "p_value_time",
        "model_run_id",
        *WINDOW_COLUMNS,
    )


WINDOW_BOUNDS_SQL = """
SELECT request_id, publication, CAST(coalesce(horizon_months, 6) AS INTEGER) AS horizon_months,
       CAST(as_at - to_months(coalesce(horizon_months, 6)) AS DATE) AS min_publication_date,
       as_at AS max_publication_date
FROM window_requests
"""

PENDING_WINDOWS_SQL = f"""
SELECT DISTINCT b.publication, b.min_publication_date, b.max_publication_date
FROM ({WINDOW_BOUNDS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM model_runs r WHERE r.publication = b.publication
                  AND r.min_publication_date = b.min_publication_date
                  AND r.max_publication_date = b.max_publication_date)
"""


def fits_as_at_sql(as_at_sql: str, horizon_months: int | None = None) -> str:
    """Reference SQL for ``fits_as_at``; ``as_at_sql`` is a SQL date expression."""
    horizon = (
        ""
        if horizon_months is None
        else f" AND r.min_publication_date = CAST(({as_at_sql}) - to_months({int(horizon_months)}) AS DATE)"
    )
    return f"""
SELECT o.model_output_id, o.headline_term, o.coef_intercept, o.coef_time, o.rse_time, o.p_value_time,
       o.model_run_id, r.publication, r.min_publication_date, r.max_publication_date
FROM model_outputs o JOIN model_runs r ON o.model_run_id = r.model_run_id
WHERE r.max_publication_date = ({as_at_sql}){horizon}
"""
