"""Consecutive row numbers over an ordering, without funnelling a group into one task.

``row_number()`` over a window puts a whole group (or, with no partition key, the
whole table) into one task. Here the rows are range-partitioned on the full sort key,
so a hot key is split across tasks by its ordering columns; each task numbers its rows
locally, the per-task counts (a table no larger than tasks x keys) give offsets, and
offset + local position is the global number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrends.session import cut_lineage

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..k within each ``partition_by`` group, in ``order``.

    Rows that tie on every ordering column get arbitrary but distinct numbers; make
    the ordering total when that matters.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    tagged = (
        df.repartitionByRange(n, *key)
        .sortWithinPartitions(*key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )
    # Store the tagged rows once, so counts and numbers see the same partitioning.
    tagged = cut_lineage(tagged)

    keys = [f"_key{i}" for i in range(len(partition_by))]
    counts = tagged.groupBy(F.col("_part").alias("_opart"), *[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_opart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_opart", *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if not partition_by:
        offsets = F.broadcast(offsets)  # at most one row per task of the range shuffle
    cond = [F.col("_part") == F.col("_opart")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    joined = tagged.join(offsets, cond, "inner")
    number = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long").alias(name)
    return joined.select(*df.columns, number)
