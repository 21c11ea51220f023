"""A reload replaces the star in one step, and results follow changes of the source files."""

from __future__ import annotations

import shutil
import tempfile
from decimal import Decimal

import duckdb
import pytest

from conftest import rows_of, scale_dir
from starloom.functions.money import actual_unit_price
from starloom.jobs import loads
from starloom.jobs.shared import sources_for_batch
from starloom.plans import pipelines as pl
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_work_dir


@pytest.mark.parametrize("writes", [1, 3, 5])
def test_stopped_reload_leaves_the_old_star(spark, writes):
    sources = sources_for_batch(spark, scale_dir("sf0.001"), 0)
    root = new_work_dir(spark, "test-stopped-reload")
    pl.initial_load(spark, root, sources)
    before = rows_of(Warehouse(spark, root).table(pl.FACT))
    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == writes:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        pl.history_reload(spark, root, sources, progress=stop)
    wh = Warehouse(spark, root)
    assert rows_of(wh.table(pl.FACT)) == before and wh.watermark() == pl.INITIAL_WATERMARK
    pl.history_reload(spark, root, sources)
    assert list(wh.refresh().latest().stats) == [str(wh.latest().seq)]


def test_results_follow_the_source_files(spark):
    folder = tempfile.mkdtemp(prefix="extracts-", dir="/tmp")
    for name in ("src_customer", "src_person", "src_product", "src_order_header", "src_order_detail"):
        shutil.copyfile(f"{scale_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    first = loads.initial_load(spark, folder).count()
    half = f"{scale_dir('sf0.001')}/src_order_header.parquet"
    duckdb.sql(f"COPY (SELECT * FROM '{half}' WHERE sales_order_id % 2 = 0) TO '{folder}/src_order_header.parquet' (FORMAT PARQUET)")
    assert 0 < loads.initial_load(spark, folder).count() < first


def test_unit_price_is_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("0.0099"), Decimal("0.9950")), (Decimal("10.0001"), Decimal("0.5"))], "p decimal(19,4), r decimal(19,4)")
    assert [r[0] for r in rows.select(actual_unit_price("p", "r")).collect()] == [Decimal("0.0000"), Decimal("5.0001")]


def test_catch_up_goes_to_the_current_date(spark):
    wanted = spark.sql("SELECT current_date()").first()[0]
    source_dir = scale_dir("sf0.001")
    root = new_work_dir(spark, "test-catch-up")
    pl.initial_load(spark, root, sources_for_batch(spark, source_dir, 0))
    pl.incremental_load(spark, root, sources_for_batch(spark, source_dir, 2))
    wh = Warehouse(spark, root)
    assert wh.watermark() >= wanted
    assert rows_of(wh.table(pl.FACT)) == rows_of(loads.catch_up_load(spark, source_dir))
