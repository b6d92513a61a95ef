"""Control of false finds among many tested terms (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.session import cut_lineage


def adjusted_p_values(fits: DataFrame, p_value: str = "p_value_time", name: str = "adjusted_p_value") -> DataFrame:
    """``fits`` with the smallest share of false finds at which each of them counts as a find.

    With m fits, of which r(p) have a p-value of p or less, that is the least ``m * p / r(p)``
    over all p at or above a fit's own. Equal p-values get equal results.

    Different p-values are dealt to tasks by range. Each task ranks its own; sums and minima of
    whole tasks, one row for each, carry over to the others.
    """
    spark = fits.sparkSession
    counted = fits.groupBy(F.col(p_value).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(counted.repartitionByRange(tasks, "_p").withColumn("_task", F.spark_partition_id()))
    by_task = Window.orderBy("_task")
    sizes = ordered.groupBy("_task").agg(F.sum("_n").alias("_size"))
    sizes = sizes.select(
        "_task",
        (F.sum("_size").over(by_task) - F.col("_size")).alias("_before"),
        F.sum("_size").over(by_task.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_m"),
    )
    within = Window.partitionBy("_task").orderBy("_p")
    ranked = ordered.join(F.broadcast(sizes), "_task").withColumn("_r", F.col("_before") + F.sum("_n").over(within))
    shares = ranked.select("_task", "_p", (F.col("_m") * F.col("_p") / F.col("_r")).alias("_q"))
    later = shares.groupBy("_task").agg(F.min("_q").alias("_least"))
    later = later.select("_task", F.min("_least").over(by_task.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    onwards = F.min("_q").over(within.rowsBetween(0, Window.unboundedFollowing))
    adjusted = shares.join(F.broadcast(later), "_task").select("_p", F.least(onwards, F.col("_later")).alias(name))
    return fits.join(adjusted, fits[p_value] == adjusted["_p"]).drop("_p")
