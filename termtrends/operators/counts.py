"""Count marts: daily term counts, daily and all-time totals, binomial trials.

Counting is by occurrence, not by article. Map-side partial aggregation absorbs the
skew of very common words before the shuffle; the stop list is joined after counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.dates import as_date
from termtrends.operators.terms import CLEAN_TERMS_SQL
from termtrends.sources.stopwords import STOP_WORDS_SQL

COUNT_KEYS = ("publication", "publication_date", "headline_term")


def count_terms(terms: DataFrame) -> DataFrame:
    """Occurrences per publication, day and term (a null day is its own group)."""
    return terms.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("frequency"))


def flag_stop_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``stop_word`` = 1 when the term is on the (distinct) stop list, else 0.

    The stop list is read from a small file, so the planner's own file-size check
    broadcasts it; no explicit hint or counting job is needed.
    """
    stop = stop_words.select(F.col("stop_word").alias("_stop")).distinct()
    joined = counts.join(stop, counts["headline_term"] == stop["_stop"], "left")
    return joined.select(
        *COUNT_KEYS,
        F.when(F.col("_stop").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("stop_word"),
        "frequency",
    )


def daily_term_counts(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    return flag_stop_words(count_terms(terms), stop_words)


def total_frequency(counts: DataFrame, by: str) -> DataFrame:
    """Sum of frequency per publication and one other column."""
    return counts.groupBy("publication", by).agg(F.sum("frequency").cast("long").alias("total_frequency"))


def daily_totals(counts: DataFrame) -> DataFrame:
    """Occurrences per publication and day, stop words and the empty term included."""
    return total_frequency(counts, "publication_date")


def term_totals(counts: DataFrame) -> DataFrame:
    """All-time occurrences per publication and term."""
    return total_frequency(counts, "headline_term")


def drop_stop_words(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("stop_word") == 0)


def term_trials(counts: DataFrame, totals_by_day: DataFrame | None = None) -> DataFrame:
    """Successes, failures and trials per publication, non-stop term and dated day.

    Trials are the day's total over all terms, taken before any term is filtered out.
    Without stored daily totals both totals are window sums over the counts: one
    pipeline instead of two, and each window group is bounded (a day's distinct terms,
    a term's days). The (publication, term) window runs last, so its output is already
    partitioned for per-term work such as the trend fit. Stored daily totals are joined
    instead (they are small: one row per publication and day).
    """
    all_time = Window.partitionBy("publication", "headline_term")
    if totals_by_day is None:
        # Undated rows are dropped from trials but count towards all-time frequency; their
        # group is spread by term so an outlet's undated rows are never one task.
        spread = F.when(F.col("publication_date").isNull(), F.xxhash64("headline_term"))
        per_day = Window.partitionBy("publication", "publication_date", spread)
        with_totals = counts.withColumn("trials", F.sum("frequency").over(per_day)).withColumn(
            "headline_term_frequency", F.sum("frequency").over(all_time)
        )
        joined = drop_stop_words(with_totals).where(F.col("publication_date").isNotNull())
    else:
        with_total = counts.withColumn("headline_term_frequency", F.sum("frequency").over(all_time))
        kept = drop_stop_words(with_total).where(F.col("publication_date").isNotNull())
        days = totals_by_day.where(F.col("publication_date").isNotNull()).select(
            "publication", "publication_date", F.col("total_frequency").alias("trials")
        )
        joined = kept.join(days, ["publication", "publication_date"], "inner")
    return joined.select(
        "publication",
        "headline_term",
        "publication_date",
        F.col("frequency").cast("long").alias("successes"),
        (F.col("trials") - F.col("frequency")).cast("long").alias("failures"),
        F.col("trials").cast("long").alias("trials"),
        (F.col("frequency") / F.col("trials")).cast("double").alias("p_estimate"),
        F.col("headline_term_frequency").cast("long").alias("headline_term_frequency"),
    )


def chosen_shares(occurrences: DataFrame, chosen: DataFrame, totals_by_day: DataFrame | None = None) -> DataFrame:
    """``(publication, headline_term, publication_date, p_estimate)`` of the chosen terms on dated days.

    Equals ``term_trials`` for the rows of ``chosen`` (publication, headline_term; no stop words),
    without trials of any other term. ``occurrences`` are daily counts, or single terms with a
    ``frequency`` of 1. All terms but the chosen ones are counted as one, so what is shuffled does
    not grow with the vocabulary. Stored daily totals spare even that: only counts of the chosen
    terms are read then. A ``chosen`` read from a small file is broadcast by the planner.
    """
    keys = ["publication", "headline_term"]
    dated = occurrences.where(F.col("publication_date").isNotNull())
    chosen = chosen.select(*keys).distinct()
    if totals_by_day is not None:
        days = totals_by_day.select("publication", "publication_date", F.col("total_frequency").alias("trials"))
        found = dated.join(chosen, keys, "left_semi").join(days, ["publication", "publication_date"])
    else:
        marked = dated.join(chosen.withColumn("_chosen", F.lit(True)), keys, "left")
        term = F.when(F.col("_chosen"), F.col("headline_term")).alias("headline_term")
        counted = marked.groupBy("publication", "publication_date", term).agg(F.sum("frequency").alias("frequency"))
        day = Window.partitionBy("publication", "publication_date")
        found = counted.withColumn("trials", F.sum("frequency").over(day)).where(F.col("headline_term").isNotNull())
    return found.select(*keys, "publication_date", (F.col("frequency") / F.col("trials")).cast("double").alias("p_estimate"))


def popular_topics(counts: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The n most frequent non-stop, non-empty terms of each publication in [start, end]."""
    start, end = as_date(start), as_date(end)
    window = counts.where(
        (F.col("stop_word") == 0)
        & (F.col("headline_term") != "")
        & F.col("publication_date").between(F.lit(start), F.lit(end))
    )
    summed = window.groupBy("publication", "headline_term").agg(F.sum("frequency").cast("long").alias("frequency"))
    rank = F.row_number().over(
        Window.partitionBy("publication").orderBy(F.desc("frequency"), F.asc("headline_term"))
    )
    return (
        summed.withColumn("popularity_rank", rank)
        .where(F.col("popularity_rank") <= n)
        .withColumn("popularity_rank", F.col("popularity_rank").cast("int"))
    )


DAILY_TERM_COUNTS_SQL = f"""
WITH terms AS ({CLEAN_TERMS_SQL}), stop AS ({STOP_WORDS_SQL})
SELECT t.publication, t.publication_date, t.headline_term,
       CAST(max(CASE WHEN s.stop_word IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS stop_word,
       CAST(count(*) AS BIGINT) AS frequency
FROM terms t LEFT JOIN stop s ON t.headline_term = s.stop_word
GROUP BY t.publication, t.publication_date, t.headline_term
"""

DAILY_TOTALS_SQL = f"""
SELECT publication, publication_date, CAST(sum(frequency) AS BIGINT) AS total_frequency
FROM ({DAILY_TERM_COUNTS_SQL}) GROUP BY publication, publication_date
"""

TERM_TOTALS_SQL = f"""
SELECT publication, headline_term, CAST(sum(frequency) AS BIGINT) AS total_frequency
FROM ({DAILY_TERM_COUNTS_SQL}) GROUP BY publication, headline_term
"""

TERM_TRIALS_SQL = f"""
SELECT publication, headline_term, publication_date, frequency AS successes, trials - frequency AS failures, trials,
       frequency / trials AS p_estimate, headline_term_frequency
FROM (SELECT *, CAST(sum(frequency) OVER (PARTITION BY publication, publication_date) AS BIGINT) AS trials,
             CAST(sum(frequency) OVER (PARTITION BY publication, headline_term) AS BIGINT) AS headline_term_frequency
      FROM ({DAILY_TERM_COUNTS_SQL}))
WHERE stop_word = 0 AND publication_date IS NOT NULL
"""


def popular_topics_sql(start, end, n: int = 10) -> str:
    """Reference SQL for ``popular_topics`` with literal parameters."""
    return f"""
SELECT publication, headline_term, frequency, CAST(popularity_rank AS INTEGER) AS popularity_rank FROM (
  SELECT publication, headline_term, frequency,
         row_number() OVER (PARTITION BY publication ORDER BY frequency DESC, headline_term ASC) AS popularity_rank
  FROM (SELECT publication, headline_term, CAST(sum(frequency) AS BIGINT) AS frequency
        FROM ({DAILY_TERM_COUNTS_SQL})
        WHERE stop_word = 0 AND headline_term <> ''
          AND publication_date BETWEEN DATE '{as_date(start)}' AND DATE '{as_date(end)}'
        GROUP BY 1, 2))
WHERE popularity_rank <= {int(n)}
"""
