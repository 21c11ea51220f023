"""Small made-up tables for tests, built with the declared source schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import SOURCE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table from partial rows; unnamed columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(s: str) -> Decimal:
    return Decimal(s)
