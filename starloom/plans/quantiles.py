"""Quantiles of prices and baskets for each product, kept up to date load by load.

Each load window stores one row for each product and month it has sales of: the number of lines and a sketch each of
the lines' prices and of the orders' baskets. Sketches of several windows or months merge into that of all their sales,
so a later load never rereads earlier ones. Sketches of `SKETCH_SIZE` keep groups of a few hundred values exactly; the
rank of a quantile of more values is off by less than 0.01 in practice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import actual_unit_price
from starloom.operators.transforms import day_window, filter_online
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpointed

SUMMARY = "sales_summary"
SKETCH_SIZE = 512
WHOLE_YEAR = 0  # stands in place of a month


def summarise_sales(orders: DataFrame, lines: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    """(product_id, year, month_number, lines, prices, baskets) of the online orders placed on days in (after, through].

    A line that was delivered several times counts once. A basket is the value of all lines of an order; it counts
    once for each product in the order.
    """
    day = F.to_date("order_date")
    placed = day_window(filter_online(orders), "order_date", after, through).select("sales_order_id", F.year(day).alias("year"), F.month(day).alias("month_number"))
    price = actual_unit_price("unit_price", "unit_price_discount").cast("double").alias("price")
    sold = lines.select("sales_order_id", "sales_order_detail_id", "product_id", price, "line_total")
    sold = checkpointed(sold.join(placed, "sales_order_id").distinct())
    group = ["product_id", "year", "month_number"]
    prices = sold.groupBy(*group).agg(F.count("*").alias("lines"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))
    worth = sold.groupBy("sales_order_id").agg(F.sum("line_total").cast("double").alias("basket"))
    baskets = sold.select("sales_order_id", *group).distinct().join(worth, "sales_order_id")
    return prices.join(baskets.groupBy(*group).agg(F.kll_sketch_agg_double("basket", SKETCH_SIZE).alias("baskets")), group)


def add_sales(spark: SparkSession, root: str, orders: DataFrame, lines: DataFrame, through: dt.date) -> Warehouse:
    """Add the sales up to the day `through` that the warehouse at `root` has not summarised yet.

    A window becomes visible as a whole. If its run is stopped before that, the next one adds the same days again;
    days that are stored already are never added twice.
    """
    wh = Warehouse(spark, root)
    after = wh.watermark()
    if after is None or after < through:
        run = wh.begin("sales summary")
        run.append(SUMMARY, summarise_sales(orders, lines, after, through))
        run.commit(through)
    return wh


def sales_quantiles(wh: Warehouse) -> DataFrame:
    """Median and 0.9 quantile of prices and baskets for each product and month, and for its whole years (month 0)."""
    periods = wh.table(SUMMARY).withColumn("month_number", F.explode(F.array("month_number", F.lit(WHOLE_YEAR))))
    merged = periods.groupBy("product_id", "year", "month_number").agg(
        F.sum("lines").alias("lines"), *(F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in ("prices", "baskets"))
    )

    def quantile(sketch: str, q: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(q))

    return merged.select(
        "product_id", "year", "month_number", "lines",
        quantile("prices", 0.5).alias("price_median"), quantile("prices", 0.9).alias("price_p90"),
        quantile("baskets", 0.5).alias("basket_median"), quantile("baskets", 0.9).alias("basket_p90"),
    )
