"""Change points: split a term's days into stretches of steady share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.dates import as_date
from termtrends.operators.model import TERM_KEYS
from termtrends.session import ship_package


def _weighted_log(count: np.ndarray, share: np.ndarray) -> np.ndarray:
    return count * np.log(np.where(count > 0, share, 1.0))


def best_split(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """First day of the stretch before each day bound, for many series over the same days.

    ``hits`` has a row for each series; row i, column j of the result is where the last stretch of
    the cheapest split of days 0 to j of series i begins. A stretch costs -2 times its binomial
    log-likelihood; each one after the first costs ``2 * ln(days)`` more.
    """
    days = len(trials)
    hit_sums = np.concatenate([np.zeros((len(hits), 1)), np.cumsum(hits, axis=1)], axis=1)
    trial_sums = np.append(0.0, np.cumsum(trials))
    cost = np.zeros((len(hits), days + 1))
    cost[:, 0] = -2 * np.log(days)  # the first stretch is free
    begins = np.zeros((len(hits), days), np.int64)
    for end in range(1, days + 1):
        n = trial_sums[end] - trial_sums[:end]
        s = hit_sums[:, end : end + 1] - hit_sums[:, :end]
        fit = _weighted_log(s, s / n) + _weighted_log(n - s, (n - s) / n)
        total = cost[:, :end] - 2 * fit + 2 * np.log(days)
        begins[:, end - 1] = np.argmin(total, axis=1)
        cost[:, end] = np.min(total, axis=1)
    return begins


def _stretches(rows: pd.DataFrame) -> Iterator[tuple]:
    """Stretches of the series of one outlet, which all have the same days."""
    days = rows["t"].iloc[0]
    hits = np.stack(rows["y"].to_list()).astype(np.float64)
    trials = (rows["y"].iloc[0] + rows["f"].iloc[0]).astype(np.float64)
    begins = best_split(hits, trials)
    for i, (publication, term) in enumerate(zip(rows["publication"], rows["headline_term"])):
        end = len(days)
        while end:
            begin = begins[i, end - 1]
            yield publication, term, days[begin], days[end - 1], hits[i, begin:end].sum() / trials[begin:end].sum()
            end = begin


def change_points(series: DataFrame, start) -> DataFrame:
    """One row for each stretch of steady share of each term: its days and the share.

    ``series`` holds each term's days from ``start`` on, those without the term included. Of all
    splits into stretches the cheapest is taken (see ``best_split``); a term without a break has
    one stretch.
    """
    ship_package(series.sparkSession)
    columns = [*TERM_KEYS, "first_day", "last_day", "relative_frequency"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("publication", dropna=False):
                for low in range(0, len(rows), 1000):
                    yield pd.DataFrame(_stretches(rows.iloc[low : low + 1000]), columns=columns)

    found = series.mapInPandas(run, "publication string, headline_term string, first_day int, last_day int, relative_frequency double")
    first, last = (F.date_add(F.lit(as_date(start)), F.col(c)) for c in ("first_day", "last_day"))
    return found.select(*TERM_KEYS, first.alias("first_date"), last.alias("last_date"), "relative_frequency")
