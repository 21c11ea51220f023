"""Shared fixtures: one local Spark session, the extract folders and DuckDB views over them."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from starloom.runtime import shared_dir
from starloom.sources import SOURCE_TABLES

SCALES = ("sf0.001", "sf0.01", "sf0.1")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return f"{data_root().rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(r) for r in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    actual = rows_of(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
