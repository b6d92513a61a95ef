"""Delimited text exchange: write with a header, read back by position with a fixed schema.

The options make the round trip exact: quotes are doubled rather than backslash-escaped,
outer white space is kept, embedded line breaks are allowed, an empty string is written
as "" and read back as '', a null is an unquoted empty field, and doubles keep their
shortest exact form including NaN and the infinities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read-side null marker: a Unicode noncharacter, so no text field ever equals it and
# only an unquoted empty field (how nulls are written) reads as null.
_NO_TEXT = "￿"

_COMMON = {
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_delimited(df: DataFrame, columns: Sequence[str], path: str, sep: str = "|", mode: str = "errorifexists") -> None:
    """Write ``columns`` in order, with one header line per file."""
    df.select(*columns).write.mode(mode).options(sep=sep, emptyValue='""', **_COMMON).csv(path)


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Read delimited files, binding columns by position to ``schema`` and skipping headers."""
    return (
        spark.read.schema(schema)
        .options(
            sep=sep,
            multiLine="true",
            enforceSchema="true",
            nullValue=_NO_TEXT,
            nanValue="NaN",
            positiveInf="Infinity",
            negativeInf="-Infinity",
            mode="FAILFAST",
            **_COMMON,
        )
        .csv(path)
    )


def append_delimited(spark: SparkSession, path: str, schema: T.StructType, target: str, sep: str = "|") -> DataFrame:
    """Bulk-append a staged delimited file to a Parquet table; return the appended rows."""
    rows = load_delimited(spark, path, schema, sep)
    rows.write.mode("append").parquet(target)
    return rows


def round_trip(df: DataFrame, columns: Sequence[str], path: str, sep: str = "|") -> DataFrame:
    """Write ``df`` as delimited text to a new folder and read it back with the same schema."""
    schema = T.StructType([df.schema[c] for c in columns])
    write_delimited(df, columns, path, sep)
    return load_delimited(df.sparkSession, path, schema, sep)
