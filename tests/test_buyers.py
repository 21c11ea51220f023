"""Buyer reports, quantiles and name groups against plain loops over the same rows.

Names, purchases and sales are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from helpers import money, table, ts
from starloom.jobs import buyers, reports
from starloom.jobs.shared import replayed_warehouse
from starloom.operators.names import name_groups
from starloom.plans import pipelines as pl
from starloom.plans.quantiles import add_sales, sales_quantiles
from starloom.runtime import new_work_dir

DAY = dt.timedelta(days=1)


def purchases(spark, source_dir):
    wh = replayed_warehouse(spark, source_dir)
    rows = wh.table(pl.FACT).join(wh.table(pl.D_DATE), "date_key").join(wh.table(pl.D_CUSTOMER), "individual_customer_key")
    return rows.select("individual_customer_id", "date_sql", "line_total").collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_active_buyers_equal_a_count_for_every_day(spark, scale):
    days = defaultdict(set)
    for buyer, day, _ in purchases(spark, scale_dir(scale)):
        for n in range(90):
            days[day + n * DAY].add(buyer)
    got = buyers.active_buyers_90_days(spark, scale_dir(scale)).orderBy("date_sql").collect()
    assert [r.date_sql for r in got] == [reports.BUYERS_START + n * DAY for n in range(1277)]
    for r in got:
        now, before = days[r.date_sql], days[r.date_sql - DAY]
        assert (r.active_buyers, r.joined, r.lapsed) == (len(now), len(now - before), len(before - now))


def test_purchases_just_within_and_beyond_the_days(spark):
    start = dt.date(2020, 1, 1)
    calendar = spark.createDataFrame([(start + n * DAY,) for n in range(12)], "date_sql date")
    bought = spark.createDataFrame([(1, start), (1, start + 3 * DAY), (1, start + 7 * DAY), (2, start - DAY)], "buyer long, at date")
    got = buyers.active_by_day(bought, calendar, 3).orderBy("date_sql").collect()
    assert [r.active_buyers for r in got] == [1, 1, 1, 1, 1, 1, 0, 1, 1, 1, 0, 0]
    assert [n for n, r in enumerate(got) if r.joined] == [0, 7] and [n for n, r in enumerate(got) if r.lapsed] == [6, 10]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_buying_runs_equal_a_walk_through_the_months(spark, scale):
    spent = defaultdict(lambda: defaultdict(int))
    for buyer, day, total in purchases(spark, scale_dir(scale)):
        spent[buyer][day.year * 12 + day.month - 1] += total
    wanted = set()
    for buyer, months in spent.items():
        for first in (m for m in months if m - 1 not in months):
            last = first
            while last + 1 in months:
                last += 1
            wanted.add((buyer, dt.date(first // 12, first % 12 + 1, 1), last - first + 1, sum(months[m] for m in range(first, last + 1))))
    got = [tuple(r) for r in buyers.monthly_buying_runs(spark, scale_dir(scale)).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_runs_go_on_over_the_turn_of_the_year(spark):
    months = [dt.date(2012, 11, 1), dt.date(2012, 12, 1), dt.date(2013, 1, 1), dt.date(2013, 3, 1)]
    rows = spark.createDataFrame([(1, m, money("2.5")) for m in months], "buyer long, at date, line_total decimal(38,6)")
    got = {(r.first_month, r.months, r.line_total) for r in buyers.buying_runs(rows).collect()}
    assert got == {(months[0], 3, money("7.5")), (months[3], 1, money("2.5"))}


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def groups_by_pairs(names: dict[int, str]) -> set[tuple[int, int, int]]:
    label = {k: k for k in names}
    for _ in names:
        for a, x in names.items():
            for b, y in names.items():
                if label[a] != label[b] and within_one_edit(x, y):
                    label[a] = label[b] = min(label[a], label[b])
    sizes = defaultdict(int)
    for g in label.values():
        sizes[g] += 1
    return {(k, g, sizes[g]) for k, g in label.items() if sizes[g] > 1}


def test_name_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    for letters, length in (("abé", 5), ("abcdefgh", 4), ("ab", 9)):
        names = {i: "".join(rng.choices(letters, k=rng.randrange(1, length))) for i in range(1, 60)}
        rows = spark.createDataFrame([*names.items(), (None, "a"), (99, None)], "id long, name string")
        assert {tuple(r) for r in name_groups(rows, "id", F.col("name")).collect()} == groups_by_pairs(names)
    assert name_groups(rows.limit(0), "id", F.col("name")).count() == 0


def test_name_groups_gather_no_side_on_the_driver(spark):
    rows = spark.range(3000).selectExpr("id", "concat('Buyer ', lpad(id, 9, '0')) as name")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert name_groups(rows, "id", F.col("name")).agg(F.max("members")).first()[0] == 3000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def off(q: float, value: float, values: list[float]) -> float:
    """How far the value's rank lies from q."""
    below, upto = (sum(f(v) for v in values) / len(values) for f in (lambda v: v < value, lambda v: v <= value))
    return max(below - q, q - upto, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_lie_within_the_stated_ranks(spark, scale):
    online = {}
    for r in spark.read.parquet(f"{scale_dir(scale)}/src_order_header.parquet").where("online_order_flag").collect():
        if reports.BUYERS_START <= r.order_date.date() <= reports.BUYERS_END:
            online[r.sales_order_id] = r.order_date
    lines = [r for r in spark.read.parquet(f"{scale_dir(scale)}/src_order_detail.parquet").distinct().collect() if r.sales_order_id in online]
    worth, prices, orders = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in lines:
        worth[r.sales_order_id] += r.line_total
        for month in (0, online[r.sales_order_id].month):
            group = r.product_id, online[r.sales_order_id].year, month
            prices[group].append(float(round(r.unit_price * (1 - r.unit_price_discount), 4)))
            orders[group].add(r.sales_order_id)
    got = {(r.product_id, r.year, r.month_number): r for r in reports.price_and_basket_quantiles(spark, scale_dir(scale)).collect()}
    assert got.keys() == prices.keys()
    for group, r in got.items():
        baskets = [float(worth[o]) for o in orders[group]]
        assert r.lines == len(prices[group])
        assert max(off(0.5, r.price_median, prices[group]), off(0.9, r.price_p90, prices[group])) <= 0.02
        assert max(off(0.5, r.basket_median, baskets), off(0.9, r.basket_p90, baskets)) <= 0.02


def test_large_groups_over_several_windows(spark):
    rng = random.Random(5)
    value = {i: money(str(rng.randrange(1, 10**6))) for i in range(1, 12001)}
    orders = table(spark, "src_order_header", [{"sales_order_id": i, "online_order_flag": True, "order_date": ts(f"2013-0{1 + i % 6}-05")} for i in value])
    lines = table(spark, "src_order_detail", [{"sales_order_detail_id": i, "sales_order_id": i, "product_id": 1, "unit_price": v, "unit_price_discount": money("0"), "line_total": v} for i, v in value.items()])
    root = new_work_dir(spark, "quantile-test")
    for through in (dt.date(2013, 2, 28), dt.date(2013, 4, 30), dt.date(2013, 6, 30), dt.date(2013, 6, 30)):
        summary = add_sales(spark, root, orders, lines, through)
    year = sales_quantiles(summary).where("month_number = 0").first()
    values = [float(v) for v in value.values()]
    assert year.lines == len(values)
    for q, got in ((0.5, year.price_median), (0.9, year.price_p90), (0.5, year.basket_median), (0.9, year.basket_p90)):
        assert off(q, got, values) <= 0.02
