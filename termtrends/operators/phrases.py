"""Frequent phrases of headlines, of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import clean_term, has_digit, split_tokens
from termtrends.session import cut_lineage

PHRASE_KEYS = ("publication", "phrase")


def term_sequences(articles: DataFrame) -> DataFrame:
    """``(publication, publication_date, terms)``: the cleaned terms of each headline in order.

    Empty terms are left out. A token with a digit becomes null: no phrase runs across it.
    """
    terms = F.transform(split_tokens(F.col("headline")), lambda t: F.when(~has_digit(t), clean_term(t)))
    return articles.select("publication", "publication_date", F.filter(terms, lambda t: t.isNull() | (t != "")).alias("terms"))


def frequent_phrases(articles: DataFrame, stop_words: DataFrame, min_frequency: int) -> DataFrame:
    """``(publication, phrase, publication_date, frequency)`` of phrases with ``min_frequency`` occurrences.

    A phrase is two or more consecutive terms that neither starts nor ends with a stop word. All
    occurrences count, those inside longer phrases too; the threshold holds for all days together.

    Runs of terms grow by one term a round. A run can be frequent only if both runs one term
    shorter are, so a headline keeps just the places where frequent runs begin, and drops out
    when it has none next to each other. Runs travel without their headline, which is joined
    again once for all its places.
    """
    places = F.expr("filter(sequence(1, size(terms)), i -> terms[i - 1] IS NOT NULL)")
    open_ = term_sequences(articles).where("size(terms) > 1").withColumns({"id": F.monotonically_increasing_id(), "places": places})
    open_, size, found = cut_lineage(open_), 1, None
    while True:
        phrase = F.expr(f"array_join(slice(terms, place, {size}), ' ')")
        runs = open_.withColumn("place", F.explode("places")).select("id", "place", phrase.alias("phrase"), "publication", "publication_date")
        known = runs.groupBy(*PHRASE_KEYS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_frequency).drop("n")
        runs = cut_lineage(runs.join(known, list(PHRASE_KEYS), "left_semi"))
        if runs.isEmpty():
            break
        if size > 1:
            counted = runs.groupBy(*PHRASE_KEYS, "publication_date").agg(F.count(F.lit(1)).alias("frequency"))
            found = counted if found is None else found.unionByName(counted)
        both = F.expr("filter(frequent, i -> array_contains(frequent, i + 1))")
        places = runs.groupBy("id").agg(F.collect_set("place").alias("frequent")).select("id", both.alias("places")).where("size(places) > 0")
        open_ = cut_lineage(open_.drop("places").join(places, "id"))
        size += 1
    if found is None:
        return articles.sparkSession.createDataFrame([], "publication string, phrase string, publication_date date, frequency long")
    for end in (1, -1):
        stop = stop_words.select(F.col("stop_word").alias("_end")).distinct()
        found = found.withColumn("_end", F.substring_index("phrase", " ", end)).join(stop, "_end", "left_anti").drop("_end")
    return found
