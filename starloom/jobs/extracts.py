"""Jobs over the extracts alone: private buyers, online orders, dimensions, snapshots and staged lines.

Every job takes a Spark session and the folder holding the extracts, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.shared import src
from starloom.operators import changes
from starloom.operators.transforms import day_window, filter_online
from starloom.plans import dimensions as dims
from starloom.plans import sales

DAILY_SALES_START = dt.date(2011, 1, 1)
DAILY_SALES_END = dt.date(2014, 12, 31)


def individual_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Private buyers (an account with a person and no store) with their person's raw names."""
    return dims.extract_individuals(src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person"))


def online_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed online; an unknown flag counts as not online."""
    return filter_online(src(spark, source_dir, "src_order_header")).select(
        "sales_order_id", "order_date", "customer_id", "modified_date"
    )


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """First version of the individual-customer dimension: repaired names, first validity stamps, dense keys."""
    return dims.customer_dimension(individual_customers(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """First version of the product dimension over the whole catalogue."""
    return dims.product_dimension(src(spark, source_dir, "src_product"))


def person_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-draft customer dimension keyed by person, store contacts included."""
    return dims.person_dimension(src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person"))


def order_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-draft date dimension: one row per online order."""
    return dims.order_date_dimension(src(spark, source_dir, "src_order_header"))


def product_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue after change batch 1 and after change batch 2, tagged with the batch."""
    products = src(spark, source_dir, "src_product")
    feed = src(spark, source_dir, "product_changes")
    return changes.product_snapshot(products, feed, 1).withColumn("snapshot_batch", F.lit(1)).unionByName(
        changes.product_snapshot(products, feed, 2).withColumn("snapshot_batch", F.lit(2))
    ).select("snapshot_batch", "product_id", "name", "list_price")


def customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Private buyers before any customer change batch, after batch 1 and after batch 2."""
    customers = src(spark, source_dir, "src_customer")
    persons = src(spark, source_dir, "src_person")
    feed = src(spark, source_dir, "customer_changes")
    out = None
    for batch in (0, 1, 2):
        snap = changes.customer_snapshot(customers, persons, feed, batch).withColumn("snapshot_batch", F.lit(batch))
        out = snap if out is None else out.unionByName(snap)
    return out.select("snapshot_batch", "customer_id", "first_name", "last_name")


def sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online orders with their distinct lines by left joins from the header."""
    return sales.sales_extract(
        src(spark, source_dir, "src_order_header"),
        src(spark, source_dir, "src_order_detail"),
        src(spark, source_dir, "src_product"),
    )


def sales_extract_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-draft staging by inner joins."""
    return sales.sales_extract_inner(
        src(spark, source_dir, "src_order_header"),
        src(spark, source_dir, "src_order_detail"),
        src(spark, source_dir, "src_product"),
        src(spark, source_dir, "src_customer"),
    )


def daily_customer_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, private buyer and product: quantity, exact revenue and the number of orders, by natural keys."""
    heads = day_window(
        filter_online(src(spark, source_dir, "src_order_header")),
        "order_date",
        after=DAILY_SALES_START - dt.timedelta(days=1),
        through=DAILY_SALES_END,
    ).select("sales_order_id", "customer_id", F.to_date("order_date").alias("order_day"))
    heads = heads.join(individual_customers(spark, source_dir).select("customer_id"), "customer_id", "left_semi")
    lines = src(spark, source_dir, "src_order_detail").select(*sales.LINE_COLUMNS)
    staged = sales.by_order(heads, lines, distinct=True).join(
        src(spark, source_dir, "src_product").select("product_id"), "product_id", "left_semi"
    )
    return staged.groupBy("order_day", "customer_id", "product_id").agg(
        F.sum(F.col("order_qty").cast("bigint")).alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
        F.countDistinct("sales_order_id").alias("orders"),
    )
