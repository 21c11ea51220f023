"""Rejected sales that are tried again after later runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from starloom.jobs.loads import quarantine_retry
from starloom.jobs.shared import replayed_warehouse, run_seq
from starloom.plans import pipelines as pl
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_work_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retry_loads_what_has_all_keys_now(spark, scale):
    base = replayed_warehouse(spark, scale_dir(scale))
    before = base.table(pl.QUARANTINE, with_run=True).collect()
    got = quarantine_retry(spark, scale_dir(scale)).collect()
    first = run_seq(base, "initial")
    open_end = F.year("valid_to") == 9999
    buyers = dict(map(tuple, base.table(pl.D_CUSTOMER).where(open_end).select("individual_customer_id", "individual_customer_key").collect()))
    products = dict(map(tuple, base.table(pl.D_PRODUCT).where(open_end).select("product_id", "product_key").collect()))
    days = dict(map(tuple, base.table(pl.D_DATE).select("date_sql", "date_key").collect()))
    wanted = []
    for r in before:
        keys = days.get(r.order_date and r.order_date.date()), buyers.get(r.customer_id), products.get(r.line_product_id)
        loaded = None not in (*keys, r.order_qty, r.line_total)
        wanted.append((r.run - first, r.sales_order_id, r.sales_order_detail_id, *keys, loaded))
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str) and wanted


def test_retry_writes_once_and_keeps_the_rest(spark):
    base = replayed_warehouse(spark, scale_dir("sf0.01"))
    wh = base.clone_into(new_work_dir(spark, "retry-test"))
    tried = pl.retry_quarantine(spark, wh.root)
    loaded = tried.where("loaded")
    assert loaded.count() > 0
    after = Warehouse(spark, wh.root)
    assert rows_of(after.table(pl.QUARANTINE)) == rows_of(tried.where("not loaded").select(*after.table(pl.QUARANTINE).columns))
    old, new = base.table(pl.FACT), after.table(pl.FACT)
    assert old.exceptAll(new).count() == 0
    assert rows_of(new.exceptAll(old).select(*old.columns)) == rows_of(pl.fact_rows(loaded).select(*old.columns))
    assert new.groupBy("date_key", "individual_customer_key", "product_key").count().where("count > 1").count() == 0
    assert after.watermark() == base.watermark()
    for dimension in (pl.D_DATE, pl.D_CUSTOMER, pl.D_PRODUCT):
        assert rows_of(after.table(dimension)) == rows_of(base.table(dimension))
    pl.retry_quarantine(spark, wh.root)
    assert Warehouse(spark, wh.root).latest().seq == after.latest().seq


def test_retry_stopped_before_its_commit_changes_nothing(spark):
    base = replayed_warehouse(spark, scale_dir("sf0.01"))
    wh = base.clone_into(new_work_dir(spark, "retry-stopped"))

    def stop(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        pl.retry_quarantine(spark, wh.root, stop)
    assert rows_of(Warehouse(spark, wh.root).table(pl.QUARANTINE)) == rows_of(base.table(pl.QUARANTINE))
