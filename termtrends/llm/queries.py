"""Ready-made text jobs over a folder of tables.

Each function takes ``(spark, root)``; ``root`` holds ``documents.parquet`` (doc_id, text,
lang) and, where it is used, ``benchmark.parquet`` (item_id, text). Results carry digests of
texts and ids in place of the texts, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.chats import format_conversations, parse, unescape
from termtrends.llm.collocations import collocations
from termtrends.llm.decontamination import find_benchmark_text
from termtrends.llm.frames import map_rows
from termtrends.llm.language import identify_language, train_language_model
from termtrends.llm.licenses import scan_licenses
from termtrends.llm.near_duplicates import near_duplicate_groups
from termtrends.llm.pieces import decode_pieces, encode_pieces
from termtrends.llm.quality import POLICIES, passes, quality_ledger
from termtrends.llm.ranking import rank_documents
from termtrends.llm.repeats import remove_repeated_bytes
from termtrends.llm.substrings import remove_repeats
from termtrends.llm.token_counts import count_tokens


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document, with their places."""
    return scan_licenses(_documents(spark, root)).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them.

    ``held_out`` marks that third, chosen by a checksum of the id; comparing ``lang_pred``
    with known labels there gives the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(_documents(spark, root, "lang").where(~held_out))
    found = identify_language(_documents(spark, root), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it stays."""
    return near_duplicate_groups(_documents(spark, root), min_percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document with the verdict of the full policy."""
    ledger = quality_ledger(_documents(spark, root))
    measures = [f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return ledger.select(
        "doc_id",
        *measures,
        (~passes(F.col("failures"), POLICIES["1"])).alias("base_failed"),
        passes(F.col("failures"), POLICIES["2"]).alias("kept"),
        "failures",
    )


def document_token_counts(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return count_tokens(_documents(spark, root), vocabulary_path or _tokenizer("word_bpe_49k.json")).drop("text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in earlier passages, and a digest of the others."""
    kept = remove_repeats(_documents(spark, root), min_words=20)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", _digest(words).alias("kept_sha256"))


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded to pieces and decoded again."""
    model_path = model_path or _tokenizer("piece_bpe_32k.model")
    encoded = encode_pieces(_documents(spark, root), model_path).select("doc_id", "ids")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(ids).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items in every document, and whether they make up a twentieth of it."""
    found = find_benchmark_text(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(names).alias("items_sha256"), "contaminated"
    )


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=20)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_documents(spark, root, "lang"), max_words=3, min_count=10, top=2000)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document lie in strings of 400 bytes that occur more than once."""
    kept = remove_repeated_bytes(_documents(spark, root), min_bytes=400)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Formatted conversations, described by what their formatted text says when read back."""
    formatted = format_conversations(messages)

    def make():
        def work(rows: pa.RecordBatch) -> list:
            turns, counts, learned = [], [], []
            for text, mask in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                said = parse(text)
                counts.append(len(said))
                turns.append("".join(f"{role}\n{words}\n" for role, words in said))
                learned.append("".join(unescape(text[place["start"] : place["end"]]) for place in mask))
            return [pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(learned, pa.string())]

        return work

    read = map_rows(formatted, make, "n_turns long, turns string, learned string")
    return read.select(
        "conv_id",
        "n_turns",
        _digest(F.col("turns")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        _digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
