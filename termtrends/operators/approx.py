"""Approximate term statistics with bounded error and bounded memory.

* vocabulary size: HLL sketches (DataSketches) per outlet and day;
* term totals: a Count-Min sketch per outlet, built and queried with Spark
  aggregates (never below the true count; above it by more than eps * N with
  probability at most delta);
* popular terms: mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
  Summaries", 2012): each task keeps at most k counters per outlet, summaries are
  summed and reduced again, and every estimate is below the true count by at most
  N / (k + 1).
"""

from __future__ import annotations

import math
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends.functions.dates import as_date
from termtrends.session import ship_package

HLL_LG_K = 14  # relative standard error about 0.8%; exact for small sets
CMS_EPSILON = 0.001
CMS_DELTA = 0.001
MG_EPSILON = 0.001


def approx_vocabulary_size(terms: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-empty terms per outlet and dated day, stop words included.

    Every dated day with any term gets a row; a day whose only term is the empty one
    estimates 0 (the sketch skips nulls).
    """
    dated = terms.where(F.col("publication_date").isNotNull())
    sketches = dated.groupBy("publication", "publication_date").agg(
        F.hll_sketch_agg(F.nullif(F.col("headline_term"), F.lit("")), lg_k).alias("_sketch")
    )
    return sketches.select(
        "publication", "publication_date", F.hll_sketch_estimate("_sketch").cast("long").alias("distinct_terms")
    )


def cms_shape(epsilon: float = CMS_EPSILON, delta: float = CMS_DELTA) -> tuple[int, int]:
    """(width, depth) of a Count-Min sketch with additive error eps * N w.p. 1 - delta."""
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))


def _cms_cells(df: DataFrame, width: int, depth: int) -> DataFrame:
    """One row per (term row, sketch row) with the cell the term hashes to."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    exploded = df.select("*", rows)
    bucket = F.pmod(F.xxhash64(F.col("headline_term"), F.col("_row")), F.lit(width)).cast("int")
    return exploded.withColumn("_bucket", bucket)


def approx_term_totals(terms: DataFrame, epsilon: float = CMS_EPSILON, delta: float = CMS_DELTA) -> DataFrame:
    """Count-Min estimates of every present term's all-time count per outlet.

    The sketch (outlets x depth x width cells) is built map-side with partial
    aggregation; each distinct term then reads its ``depth`` cells and keeps the least.
    """
    width, depth = cms_shape(epsilon, delta)
    occurrences = terms.select("publication", "headline_term")
    sketch = _cms_cells(occurrences, width, depth).groupBy("publication", "_row", "_bucket").agg(
        F.count(F.lit(1)).alias("_cell")
    )
    present = _cms_cells(occurrences.distinct(), width, depth)
    probed = present.join(sketch, ["publication", "_row", "_bucket"], "inner")
    return probed.groupBy("publication", "headline_term").agg(F.min("_cell").cast("long").alias("estimated_frequency"))


def _reduce_summary(summary: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep at most k counters per outlet: subtract each outlet's (k+1)-th largest count."""
    order = summary.groupby("publication")["count"].rank(method="first", ascending=False)
    cut = summary.loc[order == k + 1, ["publication", "count"]].rename(columns={"count": "_cut"})
    reduced = summary.merge(cut, on="publication", how="left")
    reduced["count"] = reduced["count"] - reduced["_cut"].fillna(0).astype("int64")
    return reduced.loc[reduced["count"] > 0, ["publication", "headline_term", "count"]]


def _misra_gries(k: int):
    """Per-task mergeable summary: at most k counters per outlet, vectorised per batch."""
    keys = ["publication", "headline_term"]

    def run(batches):
        summary = pd.DataFrame({"publication": pd.Series(dtype=object), "headline_term": pd.Series(dtype=object),
                                "count": pd.Series(dtype="int64")})
        for pdf in batches:
            if pdf.empty:
                continue
            local = pdf.groupby(keys, sort=False).size().rename("count").reset_index()
            summary = pd.concat([summary, local], ignore_index=True).groupby(keys, sort=False, as_index=False)["count"].sum()
            summary = _reduce_summary(summary, k)
        yield summary

    return run


def approx_popular_topics(
    counted_terms: DataFrame, start, end, n: int = 10, epsilon: float = MG_EPSILON
) -> DataFrame:
    """Approximate top-n non-stop, non-empty terms per outlet in [start, end].

    ``counted_terms`` has one row per term occurrence with publication, publication_date,
    headline_term and stop_word.
    """
    k = math.ceil(1.0 / epsilon)
    start, end = as_date(start), as_date(end)
    window = counted_terms.where(
        (F.col("stop_word") == 0)
        & (F.col("headline_term") != "")
        & F.col("publication_date").between(F.lit(start), F.lit(end))
    ).select("publication", "headline_term")
    ship_package(window.sparkSession)
    schema = T.StructType(
        [
            T.StructField("publication", T.StringType()),
            T.StructField("headline_term", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    )
    summaries = window.mapInPandas(_misra_gries(k), schema)
    summed = summaries.groupBy("publication", "headline_term").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("publication").orderBy(F.desc("count"), F.asc("headline_term"))
    ranked = summed.withColumn("_rank", F.row_number().over(order))
    # The (k+1)-th largest summed counter of each outlet, subtracted from all (0 if fewer).
    cut = ranked.where(F.col("_rank") == k + 1).select("publication", F.col("count").alias("_cut"))
    top = ranked.where(F.col("_rank") <= n).join(cut, "publication", "left")
    estimate = (F.col("count") - F.coalesce(F.col("_cut"), F.lit(0))).cast("long")
    kept = top.withColumn("estimated_frequency", estimate).where(F.col("estimated_frequency") > 0)
    rank = F.row_number().over(Window.partitionBy("publication").orderBy(F.desc("estimated_frequency"), F.asc("headline_term")))
    return kept.select(
        "publication", "headline_term", "estimated_frequency", rank.cast("int").alias("popularity_rank")
    )
