"""The stop-word list: trimmed, de-duplicated, case kept."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.functions.text import trimmed


def stop_words(stop_list: DataFrame) -> DataFrame:
    """One row per distinct trimmed, non-empty ``stop_word``."""
    word = trimmed(F.col("stop_word"))
    return stop_list.select(word.alias("stop_word")).where(F.col("stop_word") != "").distinct()


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Spark's English stop list, without apostrophes as in cleaned terms."""
    words = {w.replace("'", "") for w in StopWordsRemover.loadDefaultStopWords("english")}
    return spark.createDataFrame([(w,) for w in sorted(words)], "stop_word string")


STOP_WORDS_SQL = """
SELECT DISTINCT regexp_replace(stop_word, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g') AS stop_word
FROM stop_list
WHERE regexp_replace(stop_word, '^[ \\t\\r\\n\\f\\x0B]+|[ \\t\\r\\n\\f\\x0B]+$', '', 'g') <> ''
"""
