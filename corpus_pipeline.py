"""Raw documents to token ids, in five stages.

Each stage is ``(name, function)``; a function takes ``(spark, docs, root)``, where ``root``
holds the benchmark table, and returns what it keeps. All but the last return the columns
of ``docs``. Stages are written and read again in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from termtrends.llm.decontamination import drop_contaminated
from termtrends.llm.frames import stored
from termtrends.llm.language import keep_identified, train_language_model
from termtrends.llm.near_duplicates import drop_near_duplicates
from termtrends.llm.pieces import encode_pieces
from termtrends.llm.substrings import remove_repeats


def identified_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach, each labelled with its own.

    The text decides: missing and wrong labels are set right. Texts without a letter go, and so do
    those whose bytes speak for no language with a mean probability of a half. Where no document is
    labelled, all with a letter stay.
    """
    return keep_identified(docs, train_language_model(docs), min_score=0.5, label_col="lang")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: those that share 80% of their shingles or more."""
    return drop_near_duplicates(docs, min_percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand in an earlier one."""
    return remove_repeats(docs).select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def piece_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Language and token ids of each document; ids end with the end-of-text id."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("identified_language", identified_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmark_text", without_benchmark_text),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
