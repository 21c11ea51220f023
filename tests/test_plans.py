"""Physical plans of the main jobs: no Python in the hot path, no pairing of all rows, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import scale_dir
from starloom.jobs import extracts, loads, reports
from starloom.jobs.shared import replayed_warehouse, run_seq, sources_for_batch
from starloom.plans import pipelines as pl
from starloom.plans.sales import fact_rows, stage_sales


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    [
        extracts.sales_extract,
        extracts.daily_customer_product_sales,
        extracts.product_snapshot,
        extracts.customer_snapshot,
        loads.merged_purchases,
        reports.monthly_sales_by_product,
        reports.top_customers_by_year,
        reports.daily_online_sales,
    ],
)
def test_no_python_or_all_pairs(spark, job):
    plan = plan_of(job(spark, scale_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (job.__name__, op)


def test_staging_pushes_filters_and_prunes_columns(spark):
    source_dir = scale_dir("sf0.001")
    wh = replayed_warehouse(spark, source_dir)
    seq = run_seq(wh, "initial")
    sources = sources_for_batch(spark, source_dir, 0)
    lookups = pl.key_lookups(wh.table(pl.D_DATE, at=seq), wh.table(pl.D_CUSTOMER, at=seq), wh.table(pl.D_PRODUCT, at=seq))
    plan = plan_of(fact_rows(stage_sales(sources.orders, sources.lines, lookups, through="2013-12-31")))
    assert "EqualTo(online_order_flag,true)" in plan
    assert "LessThan(order_date,2014-01-01T00:00)" in plan
    assert "ReadSchema: struct<sales_order_id:bigint,order_date:timestamp_ntz,online_order_flag:boolean,customer_id:bigint>" in plan
    for op in FORBIDDEN:
        assert op not in plan


def test_top_customers_limits_rows_before_the_shuffle(spark):
    plan = plan_of(reports.top_customers_by_year(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
