"""Scanning the source extracts.

`read_source` enforces a table's declared schema: a missing column or a column of another type fails the read at once,
before any job runs, instead of surfacing as a wrong join or a cast error deep inside a load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return `df` reduced to the declared columns of table `name`, failing on a missing or retyped column."""
    declared = SOURCE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name} is missing")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source extract with its declared schema.

    The file schema is read from the Parquet footers (no data scan) and checked against the declaration; the returned
    DataFrame is a plain Parquet scan, so Catalyst still prunes columns and pushes filters into it.
    """
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return check_schema(spark.read.parquet(source_path(source_dir, name)), name)


def read_sources(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Scan several source extracts; all seven when `names` is omitted."""
    return {name: read_source(spark, source_dir, name) for name in (names or SOURCE_SCHEMAS)}
