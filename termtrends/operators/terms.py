"""Headline tokens and cleaned terms. Narrow operators: no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import clean_term, has_digit, split_tokens
from termtrends.operators.articles import STAGED_SQL


def raw_tokens(articles: DataFrame) -> DataFrame:
    """One row per space-separated token, with its 0-based position.

    ``articles`` are staged articles (day grain). The day is carried through the
    explode, so terms never need a join back to their article.
    """
    return articles.select(
        "publication",
        "url",
        "publication_date",
        F.posexplode(split_tokens(F.col("headline"))).alias("position", "token"),
    )


def drop_missing_tokens(tokens: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Drop null tokens; empty tokens stay unless ``drop_empty`` (they count as trials)."""
    kept = tokens.where(F.col("token").isNotNull())
    return kept.where(F.col("token") != "") if drop_empty else kept


def drop_numeric_tokens(tokens: DataFrame) -> DataFrame:
    """Drop every token that holds an ASCII digit."""
    return tokens.where(~has_digit(F.col("token")))


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Drop tokens with an ASCII digit; strip curly possessives and non-ASCII-alphanumerics; lower-case."""
    return drop_numeric_tokens(drop_missing_tokens(tokens)).select(
        "publication", "publication_date", clean_term(F.col("token")).alias("headline_term")
    )


def clean_terms(articles: DataFrame) -> DataFrame:
    """Cleaned terms of staged articles: publication, publication_date, headline_term."""
    tokens = articles.select(
        "publication", "publication_date", F.explode(split_tokens(F.col("headline"))).alias("token")
    )
    return clean_tokens(tokens)


RAW_TOKENS_SQL_TEMPLATE = """
SELECT publication, url, publication_date, CAST(unnest(range(len(toks))) AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT publication, url, publication_date, string_split(headline, ' ') AS toks FROM ({staged}))
"""

CLEAN_TERMS_SQL_TEMPLATE = """
SELECT publication, publication_date,
       lower(regexp_replace(replace(token, '’s', ''), '[^A-Za-z0-9]', '', 'g')) AS headline_term
FROM ({raw_tokens}) WHERE NOT regexp_matches(token, '[0-9]')
"""

RAW_TOKENS_SQL = RAW_TOKENS_SQL_TEMPLATE.format(staged=STAGED_SQL)
CLEAN_TERMS_SQL = CLEAN_TERMS_SQL_TEMPLATE.format(raw_tokens=RAW_TOKENS_SQL)
