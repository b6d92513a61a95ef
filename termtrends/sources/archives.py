"""Landed news archives: scan the files, validate times, clean bylines, flatten, quarantine.

A landed archive file is one JSON document per outlet and month with the articles
under ``response.docs``. Files are read with a fixed nested schema; every document
becomes one row of ``archive_docs``. Documents without a valid publication time go to
a quarantine rather than failing the month.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends.functions.dates import iso_offset, wall_clock, wall_clock_literal
from termtrends.functions.text import null_if_empty, strip_byline
from termtrends.schemas import ARCHIVE_FILE

PARTITIONS = T.StructType(
    [
        T.StructField("publication", T.StringType()),
        T.StructField("archive_year", T.IntegerType()),
        T.StructField("archive_month", T.IntegerType()),
        T.StructField("landed", T.StringType()),
    ]
)
LANDED_FORMAT = "yyyyMMdd'T'HHmmss"
LANDED_FILE = T.StructType(ARCHIVE_FILE.fields + PARTITIONS.fields)


def scan_archives(spark: SparkSession, root: str, periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Read the landed files below ``root`` (those of ``periods``, default all) into ``archive_docs`` rows.

    Files sit in ``publication=P/archive_year=Y/archive_month=M/landed=yyyyMMddTHHmmss/``,
    so choosing periods prunes whole folders. Each file is one JSON document
    (``multiLine``), so a file is one task; parallelism comes from outlets and months.
    """
    files = spark.read.schema(LANDED_FILE).option("multiLine", "true").option("mode", "FAILFAST").json(root)
    return archive_docs_of(select_periods(files, periods))


def archive_docs_of(files: DataFrame) -> DataFrame:
    """One row per document of landed archive files (batch or streaming)."""
    docs = files.select(
        "publication",
        "archive_year",
        "archive_month",
        F.to_timestamp_ntz("landed", F.lit(LANDED_FORMAT)).alias("landed_at"),
        F.explode("response.docs").alias("doc"),
    )
    return docs.select(
        "publication",
        "archive_year",
        "archive_month",
        "landed_at",
        "doc.headline",
        "doc.pub_date",
        "doc.byline",
        "doc.news_desk",
        "doc.web_url",
    )


def publication_time(archive_docs: DataFrame) -> Column:
    return wall_clock(F.col("pub_date"))


def normalize_timestamps(archive_docs: DataFrame) -> DataFrame:
    """Validity, wall-clock timestamp and ISO text of every document's ``pub_date``."""
    ts = publication_time(archive_docs)
    valid = ts.isNotNull()
    return archive_docs.select(
        "publication",
        "web_url",
        "pub_date",
        valid.alias("valid"),
        ts.alias("publication_date"),
        F.when(valid, iso_offset(F.col("pub_date"))).alias("iso_date"),
    )


def clean_bylines(archive_docs: DataFrame, prefix_only: bool = False) -> DataFrame:
    """Author names: the byline with the marker 'By ' removed (everywhere, or only as prefix)."""
    byline = F.col("byline.original")
    return archive_docs.select(
        "publication",
        "web_url",
        byline.alias("byline_original"),
        strip_byline(byline, prefix_only).alias("author"),
    )


def flatten_archives(archive_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat article record per document with a valid publication time.

    ``keep`` names extra input columns carried through unchanged.
    """
    ts = publication_time(archive_docs)
    return archive_docs.where(ts.isNotNull()).select(
        *keep,
        "publication",
        null_if_empty(F.col("headline.main")).alias("headline"),
        ts.alias("publication_date"),
        null_if_empty(strip_byline(F.col("byline.original"))).alias("author"),
        null_if_empty(F.col("news_desk")).alias("news_desk"),
        null_if_empty(F.col("web_url")).alias("url"),
    )


def archive_rejects(archive_docs: DataFrame) -> DataFrame:
    """Documents with no valid publication time, with the reason."""
    ts = publication_time(archive_docs)
    return archive_docs.where(ts.isNull()).select(
        "publication",
        "archive_year",
        "archive_month",
        "web_url",
        "pub_date",
        F.when(F.col("pub_date").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


def select_periods(archive_docs: DataFrame, periods: Iterable[tuple[int, int]] | None) -> DataFrame:
    """Documents of the given (year, month) files; all when ``periods`` is None."""
    if periods is None:
        return archive_docs
    wanted = [(int(y), int(m)) for y, m in periods]
    if not wanted:
        return archive_docs.limit(0)
    cond = F.lit(False)
    for y, m in wanted:
        cond = cond | ((F.col("archive_year") == y) & (F.col("archive_month") == m))
    return archive_docs.where(cond)


def with_load_time(records: DataFrame, loaded_at) -> DataFrame:
    """Stamp raw article rows with their load time."""
    stamp = wall_clock_literal(loaded_at) if loaded_at is not None else F.localtimestamp()
    return records.withColumn("_etl_loaded_at_date", stamp)


def ingest_rows(archive_docs: DataFrame, loaded_at, periods=None) -> tuple[DataFrame, DataFrame]:
    """Accepted raw rows (with load time) and rejects of the chosen periods."""
    chosen = select_periods(archive_docs, periods)
    return with_load_time(flatten_archives(chosen), loaded_at), archive_rejects(chosen)


def _sql_valid_time() -> str:
    return (
        "CASE WHEN regexp_full_match(pub_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})') "
        "THEN try_strptime(substr(pub_date, 1, 19), '%Y-%m-%dT%H:%M:%S') END"
    )


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT publication, web_url, pub_date, ts IS NOT NULL AS valid, ts AS publication_date,
  CASE WHEN ts IS NOT NULL THEN substr(pub_date, 1, 19) ||
    CASE WHEN substr(pub_date, 20) = 'Z' THEN '+00:00'
         WHEN length(substr(pub_date, 20)) = 5 THEN substr(pub_date, 20, 3) || ':' || substr(pub_date, 23, 2)
         ELSE substr(pub_date, 20) END END AS iso_date
FROM (SELECT *, {_sql_valid_time()} AS ts FROM archive_docs)
"""

CLEAN_BYLINES_SQL = """
SELECT publication, web_url, byline.original AS byline_original, replace(byline.original, 'By ', '') AS author
FROM archive_docs
"""

FLATTEN_ARCHIVES_SQL = f"""
SELECT publication, nullif(headline.main, '') AS headline, ts AS publication_date,
       nullif(replace(byline.original, 'By ', ''), '') AS author, nullif(news_desk, '') AS news_desk,
       nullif(web_url, '') AS url
FROM (SELECT *, {_sql_valid_time()} AS ts FROM archive_docs) WHERE ts IS NOT NULL
"""

ARCHIVE_REJECTS_SQL = f"""
SELECT publication, archive_year, archive_month, web_url, pub_date,
       CASE WHEN pub_date IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM (SELECT *, {_sql_valid_time()} AS ts FROM archive_docs) WHERE ts IS NULL
"""


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected documents per outlet, archive month and reason."""
    return rejects.groupBy("publication", "archive_year", "archive_month", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("documents")
    )


QUARANTINE_SUMMARY_SQL = f"""
SELECT publication, archive_year, archive_month, reason, CAST(count(*) AS BIGINT) AS documents
FROM ({ARCHIVE_REJECTS_SQL}) GROUP BY 1, 2, 3, 4
"""
