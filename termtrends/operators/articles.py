"""Article versions: pick the latest version of each URL and stage it.

Loaded article versions are append-only: revisions, repeated loads and exact repeats
of one URL all sit side by side. The latest version decides what an article says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.dates import micros
from termtrends.operators.numbering import number_rows

RAW_COLUMNS = ("publication", "url", "headline", "publication_date", "author", "news_desk", "_etl_loaded_at_date")
UNKNOWN = "Unknown"


def version_rank(df: DataFrame):
    """A struct whose minimum is the winning version of a URL.

    Order: a null publication time first, then the latest time, the latest load, and
    headline, author and desk ascending in binary order with nulls last.
    """
    c = F.col
    return F.struct(
        c("publication_date").isNotNull().alias("k0"),
        (-micros(c("publication_date"))).alias("k1"),
        (-micros(c("_etl_loaded_at_date"))).alias("k2"),
        c("headline").isNull().alias("k3"),
        c("headline").alias("k4"),
        c("author").isNull().alias("k5"),
        c("author").alias("k6"),
        c("news_desk").isNull().alias("k7"),
        c("news_desk").alias("k8"),
        c("publication_date").alias("publication_date"),
        c("_etl_loaded_at_date").alias("_etl_loaded_at_date"),
    )


def unpack_version(ranked: DataFrame, *more: str) -> DataFrame:
    """The article columns of a ``version_rank`` struct ``v``, and the columns ``more``."""
    return ranked.select(
        "publication",
        "url",
        F.col("v.k4").alias("headline"),
        F.col("v.publication_date").alias("publication_date"),
        F.col("v.k6").alias("author"),
        F.col("v.k8").alias("news_desk"),
        F.col("v._etl_loaded_at_date").alias("_etl_loaded_at_date"),
        *more,
    )


def latest_per_url(raw_articles: DataFrame) -> DataFrame:
    """One row per (publication, url): the winning version, columns unchanged.

    Expressed as ``min`` over a sort-key struct rather than ``row_number`` over a window:
    the aggregate combines versions map-side, so a URL with very many versions (or the
    null-URL group of an outlet) never lands whole in one task.
    """
    return unpack_version(raw_articles.groupBy("publication", "url").agg(F.min(version_rank(raw_articles)).alias("v")))


def latest_with_first_load(raw_articles: DataFrame) -> DataFrame:
    """``latest_per_url`` plus ``_first_load``: the earliest load time of the URL."""
    best = raw_articles.groupBy("publication", "url").agg(
        F.min(version_rank(raw_articles)).alias("v"), F.min("_etl_loaded_at_date").alias("_first_load")
    )
    return unpack_version(best, "_first_load")


def drop_null_headlines(latest: DataFrame) -> DataFrame:
    """Drop winners without a headline. Runs after the version is chosen."""
    return latest.where(F.col("headline").isNotNull() & (F.col("headline") != ""))


def tag_publication(df: DataFrame, name: str) -> DataFrame:
    """Add the outlet label that keys every mart."""
    return df.withColumn("publication", F.lit(name))


def publication_day(df: DataFrame, column: str = "publication_date") -> DataFrame:
    """Truncate the wall-clock timestamp to its calendar day (null stays null)."""
    return df.withColumn(column, F.to_date(column))


def fill_unknown(df: DataFrame) -> DataFrame:
    return df.withColumn("author", F.coalesce("author", F.lit(UNKNOWN))).withColumn(
        "news_desk", F.coalesce("news_desk", F.lit(UNKNOWN))
    )


def staged_versions(raw_articles: DataFrame) -> DataFrame:
    """Latest versions with a headline, keeping the full publication timestamp."""
    return drop_null_headlines(latest_per_url(raw_articles))


def present_articles(staged: DataFrame) -> DataFrame:
    """Day grain and 'Unknown' fill: the staged article columns without an id."""
    return publication_day(fill_unknown(staged)).select(
        "publication", "url", "headline", "publication_date", "author", "news_desk"
    )


def number_headlines(staged: DataFrame) -> DataFrame:
    """Add ``headline_id`` 1..n over all outlets by publication time, then url, then outlet."""
    order = [
        F.col("publication_date").asc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("publication").asc_nulls_last(),
    ]
    return number_rows(staged, order, name="headline_id")


def stage_articles(raw_articles: DataFrame) -> DataFrame:
    """Staged articles with their dense ``headline_id``."""
    numbered = fill_unknown(number_headlines(staged_versions(raw_articles)))
    return numbered.select(
        "headline_id",
        "publication",
        "headline",
        F.to_date("publication_date").alias("publication_date"),
        "author",
        "news_desk",
        "url",
    )


_LATEST_SQL = """
SELECT publication, url, headline, publication_date, author, news_desk, _etl_loaded_at_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY publication, url
    ORDER BY publication_date DESC NULLS FIRST, _etl_loaded_at_date DESC,
             headline ASC NULLS LAST, author ASC NULLS LAST, news_desk ASC NULLS LAST
  ) AS rn
  FROM loaded_articles
) WHERE rn = 1
"""

LATEST_PER_URL_SQL = _LATEST_SQL

STAGED_SQL = f"""
SELECT publication, url, headline, publication_date AS ts, CAST(publication_date AS DATE) AS publication_date,
       coalesce(author, 'Unknown') AS author, coalesce(news_desk, 'Unknown') AS news_desk
FROM ({_LATEST_SQL}) WHERE headline IS NOT NULL AND headline <> ''
"""

NUMBER_HEADLINES_SQL = f"""
SELECT publication, url,
       row_number() OVER (ORDER BY ts ASC NULLS LAST, url ASC NULLS LAST, publication ASC) AS headline_id
FROM ({STAGED_SQL})
"""

STAGE_ARTICLES_SQL = f"""
SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, url ASC NULLS LAST, publication ASC) AS headline_id,
       publication, headline, publication_date, author, news_desk, url
FROM ({STAGED_SQL})
"""

STAGED_ARTICLES_NO_ID_SQL = f"""
SELECT publication, url, headline, publication_date, author, news_desk FROM ({STAGED_SQL})
"""
