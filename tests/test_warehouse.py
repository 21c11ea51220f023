"""The run-based warehouse: typed empty tables, replace and append, aligned inserts, reading as of a run, clones,
and a watermark that only a commit moves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from starloom.plans.warehouse import Warehouse, WarehouseError
from starloom.runtime import new_work_dir

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_replace_append_and_time_travel(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    assert wh.latest() is None and wh.watermark() is None
    run = wh.begin("create")
    run.empty("t", SCHEMA)
    run.commit(None)
    assert wh.table("t").count() == 0 and wh.table("t").schema == SCHEMA

    run = wh.begin("load")
    run.append("t", spark.createDataFrame([(1, "a")], SCHEMA))
    run.append_rows("t", spark.createDataFrame([(2,)], "k bigint"))
    run.commit(dt.date(2013, 12, 31))
    first = wh.latest().seq

    run = wh.begin("load")
    run.replace("t", spark.createDataFrame([(3, "c")], SCHEMA))
    run.commit(dt.date(2014, 3, 31))

    assert rows(wh.table("t")) == [(3, "c")]
    assert rows(wh.table("t", at=first)) == [(1, "a"), (2, None)]
    assert wh.watermark() == dt.date(2014, 3, 31)
    assert [r.last_updated for r in wh.last_updated().collect()] == [dt.date(2014, 3, 31)]
    with pytest.raises(WarehouseError):
        wh.begin("load").append_rows("t", spark.createDataFrame([(4, "d", 1)], "k bigint, v string, extra int"))


def test_uncommitted_attempt_is_invisible_and_watermark_rewinds(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh2"))
    run = wh.begin("load")
    run.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    run.commit(dt.date(2013, 12, 31))
    attempt = wh.begin("load")
    attempt.replace("t", spark.createDataFrame([(9, "z")], SCHEMA))
    # never committed: readers still see the committed table
    assert rows(Warehouse(spark, wh.root).table("t")) == [(1, "a")]
    wh.set_watermark(dt.date(2013, 6, 30))
    assert Warehouse(spark, wh.root).watermark() == dt.date(2013, 6, 30)
    assert rows(Warehouse(spark, wh.root).table("t")) == [(1, "a")]


def test_clone_shares_files_and_diverges(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh3"))
    run = wh.begin("load")
    run.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    run.commit(dt.date(2013, 12, 31))
    clone = wh.clone_into(new_work_dir(spark, "test-wh3-clone"))
    run = clone.begin("load")
    run.append("t", spark.createDataFrame([(2, "b")], SCHEMA))
    run.commit(dt.date(2014, 3, 31))
    assert rows(clone.table("t")) == [(1, "a"), (2, "b")]
    assert rows(Warehouse(spark, wh.root).table("t")) == [(1, "a")]
    with pytest.raises(WarehouseError):
        wh.clone_into(clone.root)
