"""Typed reads of the warehouse tables stored as Parquet below one root folder."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from termtrends.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_relation(spark: SparkSession, name_or_query: str, args: dict | None = None) -> DataFrame:
    """A registered view by name, or the result of a parameterised SQL query.

    The result stays a distributed, typed DataFrame.
    """
    if re.match(r"\s*(select|with)\b", name_or_query, re.IGNORECASE):
        return spark.sql(name_or_query, args=args)
    return spark.table(name_or_query)
