"""End-to-end loads on a handful of made-up orders: initial and incremental facts, rejects, refusals and reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import table, ts
from starloom.operators.changes import customer_snapshot, product_snapshot
from starloom.plans import pipelines as pl
from starloom.plans.dimensions import extract_individuals
from starloom.plans.warehouse import Warehouse, WarehouseError
from starloom.runtime import new_work_dir

ROCK = "Rockrider All-Mountain Black, 50"


@pytest.fixture(scope="module")
def extracts(spark):
    customers = table(
        spark,
        "src_customer",
        [
            {"customer_id": 10, "person_id": 110},
            {"customer_id": 11, "person_id": 111, "store_id": 5},
            {"customer_id": 12, "store_id": 6},
        ],
    )
    persons = table(
        spark,
        "src_person",
        [
            {"business_entity_id": 110, "first_name": "Ann"},
            {"business_entity_id": 111, "first_name": "Bo", "last_name": "Li"},
        ],
    )
    products = table(
        spark,
        "src_product",
        [
            {"product_id": 1, "name": "Alpha", "list_price": Decimal("10")},
            {"product_id": 316, "name": "Blade", "list_price": Decimal("20")},
            {"product_id": 400, "name": "Gamma", "list_price": Decimal("30")},
        ],
    )
    changes = table(
        spark,
        "product_changes",
        [
            {"change_id": 1, "batch_id": 1, "op": "D", "product_id": 1},
            {"change_id": 2, "batch_id": 1, "op": "U", "product_id": 316, "name": "Blade L", "list_price": Decimal("20")},
            {"change_id": 3, "batch_id": 1, "op": "I", "product_id": 1000, "name": ROCK, "list_price": Decimal("65.7854")},
        ],
    )
    no_customer_changes = table(spark, "customer_changes", [])
    orders = table(
        spark,
        "src_order_header",
        [
            {"sales_order_id": 1, "order_date": ts("2013-12-31"), "customer_id": 10, "online_order_flag": True},
            {"sales_order_id": 2, "order_date": ts("2013-12-31 15:30"), "customer_id": 10, "online_order_flag": True},
            {"sales_order_id": 3, "order_date": ts("2013-06-01"), "customer_id": 11, "online_order_flag": False},
            {"sales_order_id": 4, "order_date": ts("2013-01-01"), "customer_id": 10, "online_order_flag": True},
            {"sales_order_id": 5, "order_date": ts("2014-01-01"), "customer_id": 10, "online_order_flag": True},
            {"sales_order_id": 6, "order_date": ts("2014-01-02"), "customer_id": 10, "online_order_flag": True},
            {"sales_order_id": 7, "order_date": ts("2014-01-03"), "customer_id": 10, "online_order_flag": None},
        ],
    )
    lines = table(
        spark,
        "src_order_detail",
        [
            {"sales_order_detail_id": 11, "sales_order_id": 1, "product_id": 316, "order_qty": 1, "line_total": Decimal("20")},
            {"sales_order_detail_id": 21, "sales_order_id": 2, "product_id": 316, "order_qty": 2, "line_total": Decimal("36")},
            {"sales_order_detail_id": 21, "sales_order_id": 2, "product_id": 316, "order_qty": 2, "line_total": Decimal("36")},
            {"sales_order_detail_id": 31, "sales_order_id": 3, "product_id": 400, "order_qty": 1, "line_total": Decimal("30")},
            {"sales_order_detail_id": 51, "sales_order_id": 5, "product_id": 316, "order_qty": 1, "line_total": Decimal("20")},
            {"sales_order_detail_id": 61, "sales_order_id": 6, "product_id": 1, "order_qty": 1, "line_total": Decimal("10")},
            {"sales_order_detail_id": 71, "sales_order_id": 7, "product_id": 400, "order_qty": 1, "line_total": Decimal("30")},
        ],
    )
    initial = pl.SalesSources(
        products.select("product_id", "name", "list_price"), extract_individuals(customers, persons), orders, lines
    )
    after1 = pl.SalesSources(
        product_snapshot(products, changes, 1),
        customer_snapshot(customers, persons, no_customer_changes, 1),
        orders,
        lines,
    )
    return initial, after1


def facts(df):
    return sorted(tuple(r) for r in df.collect())


def test_initial_then_incremental(spark, extracts):
    initial, after1 = extracts
    root = new_work_dir(spark, "test-golden")
    pl.initial_load(spark, root, initial, calendar_start="2011-01-01")
    wh = Warehouse(spark, root)
    assert wh.watermark() == dt.date(2013, 12, 31)
    assert facts(wh.table(pl.FACT)) == [(1096, 1, 2, 3, Decimal("56.000000"))]
    customer = wh.table(pl.D_CUSTOMER).collect()
    assert [(r.individual_customer_key, r.individual_customer_id, r.first_name, r.last_name) for r in customer] == [
        (1, 10, "Ann", "Unknown")
    ]
    rejected = {r.sales_order_id for r in wh.table(pl.QUARANTINE).collect()}
    assert rejected == {4}

    pl.incremental_load(spark, root, after1, "2014-06-30")
    wh.refresh()
    assert wh.watermark() == dt.date(2014, 6, 30)
    assert facts(wh.table(pl.FACT)) == [
        (1096, 1, 2, 3, Decimal("56.000000")),
        (1097, 1, 5, 1, Decimal("20.000000")),
    ]
    run = wh.latest().seq
    delta_rejects = wh.table(pl.QUARANTINE, with_run=True).where(F.col("run") == run).collect()
    assert [(r.sales_order_id, r.product_key) for r in delta_rejects] == [(6, None)]


def test_refusals_and_no_ops(spark, extracts):
    initial, after1 = extracts
    root = new_work_dir(spark, "test-refusals")
    with pytest.raises(WarehouseError):
        pl.incremental_load(spark, root, after1, "2014-06-30")
    pl.initial_load(spark, root, initial)
    with pytest.raises(WarehouseError):
        pl.initial_load(spark, root, initial)
    before = Warehouse(spark, root).latest().seq
    assert pl.incremental_load(spark, root, after1, "2013-12-31").skipped
    assert Warehouse(spark, root).latest().seq == before


def test_error_mode_loads_nothing(spark, extracts):
    initial, _ = extracts
    root = new_work_dir(spark, "test-error-mode")
    with pytest.raises(pl.RejectedRows):
        pl.initial_load(spark, root, initial, on_violation="error")
    wh = Warehouse(spark, root)
    assert wh.watermark() is None
    assert wh.table(pl.FACT).count() == 0


def test_stopped_run_then_rerun_equals_clean_run(spark, extracts):
    initial, after1 = extracts
    clean, retried = new_work_dir(spark, "test-clean"), new_work_dir(spark, "test-retried")
    for root in (clean, retried):
        pl.initial_load(spark, root, initial)
    pl.incremental_load(spark, clean, after1, "2014-06-30")

    class Stop(Exception):
        pass

    def stop_on_fact(name):
        if name == "quarantine":
            raise Stop

    with pytest.raises(Stop):
        pl.incremental_load(spark, retried, after1, "2014-06-30", progress=stop_on_fact)
    assert Warehouse(spark, retried).watermark() == dt.date(2013, 12, 31)
    pl.incremental_load(spark, retried, after1, "2014-06-30")
    a, b = Warehouse(spark, clean), Warehouse(spark, retried)
    for name in (pl.FACT, pl.D_PRODUCT, pl.D_CUSTOMER, pl.QUARANTINE):
        assert facts(a.table(name)) == facts(b.table(name)), name
    assert b.watermark() == dt.date(2014, 6, 30)


def test_history_reload_restarts_keys(spark, extracts):
    initial, after1 = extracts
    root = new_work_dir(spark, "test-reload")
    pl.initial_load(spark, root, initial)
    pl.incremental_load(spark, root, after1, "2014-06-30")
    pl.history_reload(spark, root, initial)
    wh = Warehouse(spark, root)
    keys = sorted(r.product_key for r in wh.table(pl.D_PRODUCT).collect())
    assert keys == [1, 2, 3]
    assert {r.valid_to for r in wh.table(pl.D_PRODUCT).collect()} == {dt.datetime(2099, 12, 31)}
    first = facts(wh.table(pl.FACT))
    pl.history_reload(spark, root, initial)
    assert facts(Warehouse(spark, root).table(pl.FACT)) == first
