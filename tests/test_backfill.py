"""Late orders loaded afterwards must leave the fact as if they had come in time."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import scale_dir
from starloom.jobs import loads
from starloom.jobs.shared import replayed_warehouse, src
from starloom.plans import pipelines as pl
from starloom.plans.sales import FACT_KEYS


def _rows(fact):
    return {tuple(r[k] for k in FACT_KEYS): (r["product_quantity"], r["line_total"]) for r in fact.collect()}


def test_backfill_completes_the_fact(spark):
    folder = scale_dir("sf0.001")
    orders, lines = src(spark, folder, "src_order_header"), src(spark, folder, "src_order_detail")
    wh = loads.punctual_warehouse(spark, folder)
    before, watermark = _rows(wh.table(pl.FACT)), wh.watermark()
    dimensions = {t: wh.latest().tables[t] for t in (pl.D_DATE, pl.D_CUSTOMER, pl.D_PRODUCT)}
    pl.backfill_late_orders(spark, wh.root, orders, lines)
    wh.refresh()
    replay = replayed_warehouse(spark, folder)
    expected, found = _rows(replay.table(pl.FACT)), _rows(wh.table(pl.FACT))
    assert found == expected and len(found) == wh.table(pl.FACT).count()
    assert wh.table(pl.QUARANTINE).count() == replay.table(pl.QUARANTINE).count()
    assert wh.latest().stats == replay.latest().stats
    assert wh.watermark() == watermark
    assert dimensions == {t: wh.latest().tables[t] for t in dimensions}

    added = _rows(wh.table(pl.LATE_SALES))
    for key, (quantity, total) in expected.items():
        old = before.get(key, (0, 0))
        assert added.get(key, (0, 0)) == (quantity - old[0], total - old[1])
    assert added and before != expected

    assert pl.backfill_late_orders(spark, wh.root, orders, lines).skipped
    assert _rows(wh.refresh().table(pl.FACT)) == expected


def test_backfill_job_reports_each_changed_row(spark):
    out = loads.late_order_backfill(spark, scale_dir("sf0.001"))
    assert out.columns == [*FACT_KEYS, "added_quantity", "added_line_total", "product_quantity", "line_total"]
    assert out.count() == out.select(*FACT_KEYS).distinct().count() > 0
    assert out.where(F.col("added_quantity") > F.col("product_quantity")).isEmpty()
