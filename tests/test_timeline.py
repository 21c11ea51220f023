"""Values carried along ordered streams, as-of lookups, histories by change time and the fact written by month."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from helpers import ts
from starloom.jobs import loads
from starloom.jobs.shared import src
from starloom.operators.timeline import as_of, carried, history_of_changes, in_order
from starloom.plans import dated
from starloom.plans import pipelines as pl
from starloom.plans.dimensions import calendar_dimension
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_work_dir
from test_plans import plan_of

ORIGIN, END = ts("2020-01-01"), ts("9999-12-31")
EVENT = "id long, changed_at timestamp_ntz, change_id long, op string, state struct<v: string>"


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keep small ranges apart, so that keys are cut as they are in large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def replay(base, changes):
    """(id, value, valid_from, valid_to) by applying the changes of each key one by one."""
    out = []
    for key in {*base, *(c[0] for c in changes)}:
        value, spans = base.get(key, "-"), [[ORIGIN, base.get(key, "-")]]
        for _, at, _, op, new in sorted({c for c in changes if c[0] == key}, key=lambda c: c[1:3]):
            value = "-" if op == "D" else new if op == "I" or value != "-" else value
            if spans[-1][0] == max(at, ORIGIN):
                spans.pop()
            if not spans or spans[-1][1] != value:
                spans.append([max(at, ORIGIN), value])
        ends = [s[0] for s in spans[1:]] + [END]
        out += [(key, v, start, end) for (start, v), end in zip(spans, ends) if v not in ("-", None)]
    return sorted(out)


def made_up_changes(rng, n):
    return [
        (rng.choice([1, 1, 1, 2, 3, 4]), ORIGIN + dt.timedelta(days=rng.randrange(-2, 30)), i, rng.choice("IUUUD"), rng.choice(["a", "b", "c", None]))
        for i in range(n)
    ]


def events(spark, changes):
    return spark.createDataFrame([(k, at, i, op, None if v is None else (v,)) for k, at, i, op, v in changes], EVENT)


def start(spark, base):
    return spark.createDataFrame([(k, None, None, "I", (v,)) for k, v in base.items()], EVENT)


def rows(df):
    return sorted((r.id, r.state.v, r.valid_from, r.valid_to) for r in df.collect())


def test_carried_values_cross_ranges(spark):
    rng = random.Random(5)
    data = [(rng.choice([7, 7, 7, 8, 9]), t, rng.choice([None, None, None, t])) for t in range(500)]
    df = spark.createDataFrame(data, "k long, t long, v long").repartition(5)
    ordered = in_order(df, "k", ["t"])
    assert ordered.where("k = 7").select("_sl_range").distinct().count() > 1  # the hot key is cut
    out = carried(carried(ordered, "k", F.col("v"), "before", own=False), "k", F.col("v"), "behind", backward=True)
    for r in out.collect():
        seen = [v for k, t, v in data if k == r.k and t < r.t and v is not None]
        ahead = [v for k, t, v in data if k == r.k and t >= r.t and v is not None]
        assert r.before == (seen[-1] if seen else None) and r.behind == (ahead[0] if ahead else None)


def test_as_of_equals_a_nested_loop(spark):
    rng = random.Random(6)
    day = lambda n: ORIGIN + dt.timedelta(days=n)
    versions = [(k, f"{k}-{a}", day(a), day(a + rng.choice([5, 10]))) for k in (1, 2, 3) for a in range(0, 200, 10)]
    sales = [(i, rng.choice([1, 1, 2, 3, 4, None]), ORIGIN + dt.timedelta(hours=rng.randrange(-50, 5000))) for i in range(1500)]
    found = as_of(
        spark.createDataFrame(sales, "sale long, product long, at timestamp_ntz"),
        spark.createDataFrame(versions, "id long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        "product", "at", "id", {"name": "version"},
    )
    expected = [(i, k, at, next((n for key, n, a, b in versions if key == k and a <= at < b), None)) for i, k, at in sales]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_ignores_the_order_of_arrival(spark, seed):
    rng = random.Random(seed)
    base, changes = {1: "a", 2: "b", 5: "c"}, made_up_changes(rng, 60)
    expected = replay(base, changes)
    assert rows(history_of_changes(start(spark, base).unionByName(events(spark, changes)), "id", ORIGIN)) == expected
    rng.shuffle(changes)
    root = new_work_dir(spark, "history-test")
    batches = [changes[:20], changes[20:45] + changes[:5], changes[45:]]  # some changes come twice
    for n, batch in enumerate(batches, 1):
        dated.apply_changes_by_time(spark, root, start(spark, base), events(spark, batch), "id", ORIGIN)
        assert rows(Warehouse(spark, root).table(dated.HISTORY)) == replay(base, sum(batches[:n], []))
    again = dated.apply_changes_by_time(spark, root, start(spark, base), events(spark, batches[0]), "id", ORIGIN)
    assert again.skipped and rows(Warehouse(spark, root).table(dated.HISTORY)) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_at_order_time_lose_nothing(spark, scale):
    folder = scale_dir(scale)
    root = new_work_dir(spark, "dated-sales-test")
    sources = [src(spark, folder, t) for t in ("src_order_header", "src_order_detail")]
    products, buyers = loads.product_history_by_change_time(spark, folder), loads.customer_history_by_change_time(spark, folder)
    dated.load_sales_at_order_time(spark, root, *sources, buyers, products, "2014-06-30")
    wh = Warehouse(spark, root)
    fact, rejected = wh.table(dated.DATED_FACT), wh.table(pl.QUARANTINE)
    heads = sources[0].where("online_order_flag AND order_date < '2014-07-01'").select("sales_order_id")
    staged = sources[1].dropDuplicates(["sales_order_detail_id"]).join(heads, "sales_order_id")
    total = lambda df, q: df.agg(F.sum(q), F.sum("line_total")).first()
    accepted, set_aside, all_of_it = total(fact, "quantity"), total(rejected, "order_qty"), total(staged, "order_qty")
    assert (accepted[0] + set_aside[0], accepted[1] + set_aside[1]) == tuple(all_of_it)


def test_a_month_reads_only_its_files(spark, small_dir):
    root = new_work_dir(spark, "month-test")
    sources = [src(spark, small_dir, t) for t in ("src_order_header", "src_order_detail")]
    buyers, products = loads.customer_history_by_change_time(spark, small_dir), loads.product_history_by_change_time(spark, small_dir)
    dated.load_sales_at_order_time(spark, root, *sources, buyers, products, "2014-06-30")
    wh = Warehouse(spark, root)
    march = wh.table(dated.DATED_FACT).where("month = DATE'2013-03-01'")
    assert "month=2013-03-01" in march.inputFiles()[0] or len(march.inputFiles()) > 1
    assert {r[0].split("month=")[1][:10] for r in march.select(F.input_file_name()).distinct().collect()} == {"2013-03-01"}
    assert "PartitionFilters: [isnotnull(month" in plan_of(march)
    report = dated.sales_by_day(wh, calendar_dimension(spark).where("year = 2013 AND month_number = 3"))
    assert "dynamicpruning" in plan_of(report)
    assert report.agg(F.sum("quantity")).first() == march.agg(F.sum("quantity")).first()


@pytest.mark.parametrize("dimension", ["product", "customer"])
def test_a_stopped_history_run_leaves_the_dimension(spark, small_dir, dimension):
    dim, _ = loads.versioned_dimension(spark, small_dir, dimension, runs=1)
    table, spec = (pl.D_PRODUCT, pl.PRODUCT_SPEC) if dimension == "product" else (pl.D_CUSTOMER, pl.CUSTOMER_SPEC)
    wh = Warehouse(spark, new_work_dir(spark, "stopped-run"))
    run = wh.begin("dimension")
    run.replace(table, dim)
    run.commit(None)
    before = sorted(map(tuple, wh.table(table).collect()))

    def stop(name):
        raise loads.StopRun(name)

    snapshot = dim.where("valid_to = TIMESTAMP_NTZ'9999-12-31'").select(spec.natural_key, *spec.tracked).limit(10)
    with pytest.raises(loads.StopRun):
        pl.version_dimension(wh, table, "classes", snapshot, spec, "2014-03-31", progress=stop)
    assert sorted(map(tuple, wh.refresh().table(table).collect())) == before
    pl.version_dimension(wh, table, "classes", snapshot, spec, "2014-03-31")
    assert wh.table(table).where("valid_to = TIMESTAMP_NTZ'9999-12-31'").count() == 10
