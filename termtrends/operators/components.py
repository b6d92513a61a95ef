"""Connected components of an edge table, without holding any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.session import materialize


def _to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Attach neighbours of every node to the least node among it and them.

    ``upwards`` looks at all neighbours and moves the larger ones; otherwise each node looks
    at its smaller neighbours and moves them and itself.
    """
    if upwards:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(least, "a")
    if upwards:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of the edges ``(a, b)`` but the least of each component.

    ``component`` is the least node that can be reached. Nodes are of any type with an order.
    Edges alternate between the two star steps until they form stars, in a number of steps that
    grows with the logarithm of the nodes. Each step is written to shared storage. Null ends and
    loops are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        edges = materialize(_to_least(_to_least(edges, True), False), "components", "table")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
