"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrends.llm.wordscan import slices
from termtrends.session import scratch_path, ship_package

#: Stands for a missing id inside a job; it sorts before every real id.
NO_ID = -(1 << 63)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(key, version, text)`` of each row: a non-null id, a hash of the text, the text.

    Rows with one id and one text are one document; rows with one id and different texts
    are different documents, told apart by ``version``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _with_fields(df: DataFrame, fields: str) -> tuple[list[str], StructType]:
    names, schema = list(df.columns), StructType(list(df.schema.fields))
    for field in StructType.fromDDL(fields).fields:
        names.append(fresh_name(df, field.name))
        schema = schema.add(names[-1], field.dataType, True)
    return names, schema


def map_texts(
    docs: DataFrame, text_col: str, make: Callable[[], Callable[[pa.RecordBatch, pa.Array], list]], fields: str
) -> DataFrame:
    """``docs`` with the columns ``fields`` computed from each whole text.

    ``make`` runs once per task and returns a function from a slice of rows and its texts
    to the new columns. A slice holds a few megabytes of text, or one longer text. A new
    column whose name is taken gets underscores before it.
    """
    ship_package(docs.sparkSession)
    names, schema = _with_fields(docs, fields)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns, *work(part, part.column(at))], names=names)

    return docs.mapInArrow(run, schema)


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list]], fields: str, rows: int = 500) -> DataFrame:
    """``df`` with the columns ``fields`` computed from slices of ``rows`` rows."""
    ship_package(df.sparkSession)
    names, schema = _with_fields(df, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for low in range(0, len(batch), rows):
                part = batch.slice(low, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *work(part)], names=names)

    return df.mapInArrow(run, schema)
