"""Gather terms into topics by the headlines they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import clean_term, has_digit, split_tokens
from termtrends.operators.components import connected_components
from termtrends.session import cut_lineage

TERM = ("publication", "headline_term")


def held_terms(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """``(article, publication, headline_term)``: the listed terms that each staged article holds, once each."""
    tokens = F.filter(split_tokens(F.col("headline")), lambda t: ~has_digit(t))
    held = F.explode(F.array_distinct(F.transform(tokens, clean_term)))
    numbered = articles.withColumn("article", F.monotonically_increasing_id())
    return numbered.select("article", "publication", held.alias("headline_term")).join(terms.select(*TERM).distinct(), list(TERM), "left_semi")


def group_terms(articles: DataFrame, terms: DataFrame, min_overlap_percent: float = 10) -> DataFrame:
    """``terms`` (publication, headline_term) with the ``topic`` of each and the topic's ``articles``.

    Two terms of an outlet are linked when the articles with both are at least
    ``min_overlap_percent`` percent of those with either. Linked terms form a topic, however long
    the chain; it is named after its first term. ``articles`` counts each article once.

    Only terms of one headline are paired, so the pairs grow with the articles, not with the
    square of the vocabulary.
    """
    if min_overlap_percent <= 0:
        raise ValueError("min_overlap_percent must be above 0")
    held = cut_lineage(held_terms(articles, terms))
    sizes = cut_lineage(held.groupBy(*TERM).agg(F.count(F.lit(1)).alias("n")))

    together = held.groupBy("article", "publication").agg(F.array_sort(F.collect_list("headline_term")).alias("terms")).where("size(terms) > 1")
    firsts = together.select("publication", "terms", F.posexplode("terms").alias("place", "a"))
    pairs = firsts.select("publication", "a", F.explode(F.expr("slice(terms, place + 2, size(terms))")).alias("b"))
    shared = pairs.groupBy("publication", "a", "b").agg(F.count(F.lit(1)).alias("both"))
    for end in ("a", "b"):
        shared = shared.join(sizes.select("publication", F.col("headline_term").alias(end), F.col("n").alias(f"n_{end}")), ["publication", end])
    linked = shared.where(100 * F.col("both") >= F.lit(min_overlap_percent) * (F.col("n_a") + F.col("n_b") - F.col("both")))
    node = {end: F.struct("publication", F.col(end).alias("headline_term")).alias(end) for end in ("a", "b")}
    labels = connected_components(linked.select(node["a"], node["b"]))
    labels = labels.select("node.*", F.col("component.headline_term").alias("topic"))

    named = terms.select(*TERM).distinct().join(labels, list(TERM), "left")
    named = cut_lineage(named.withColumn("topic", F.coalesce("topic", "headline_term")))
    per_topic = held.join(named, list(TERM)).groupBy("publication", "topic").agg(F.count_distinct("article").alias("articles"))
    found = named.join(per_topic, ["publication", "topic"], "left")
    return found.select(*TERM, "topic", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"))
