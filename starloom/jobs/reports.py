"""Reports over the loaded star (after the initial load and both incremental runs) and over online orders.

Facts are aggregated to the report grain before they meet a dimension wherever the grain allows, so joins see one
row per key rather than one per fact row. The calendar is broadcast (its size is fixed by its date range); Spark
broadcasts other dimensions where it has measured that they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.audits import EXACT_BELOW, approx_distinct
from starloom.jobs.shared import RUNS, replayed_warehouse, src
from starloom.operators.transforms import day_window, dealt_by, filter_online
from starloom.plans import pipelines as pl
from starloom.plans.quantiles import add_sales, sales_quantiles
from starloom.runtime import new_work_dir

TOP_BUYERS = 10
TOP_PARTNERS = 10
BUYERS_START = dt.date(2011, 1, 1)
BUYERS_END = dt.date(2014, 6, 30)


def monthly_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity, revenue and distinct buyers per product, all product versions together.

    The fact is first summed to (month, product version, buyer version), which needs only the broadcast calendar;
    that smaller result is what meets the customer dimension.
    """
    wh = replayed_warehouse(spark, source_dir)
    calendar = F.broadcast(wh.table(pl.D_DATE).select("date_key", "year", "month_number"))
    products = wh.table(pl.D_PRODUCT).select("product_key", "product_id")
    customers = wh.table(pl.D_CUSTOMER).select("individual_customer_key", "individual_customer_id")
    monthly = (
        wh.table(pl.FACT)
        .join(calendar, "date_key")
        .groupBy("year", "month_number", "product_key", "individual_customer_key")
        .agg(
            F.sum(F.col("product_quantity").cast("bigint")).alias("q"),
            F.sum("line_total").alias("t"),
        )
    )
    rows = monthly.join(products, "product_key").join(customers, "individual_customer_key")
    return rows.groupBy("year", "month_number", "product_id").agg(
        F.sum("q").cast("bigint").alias("quantity"),
        F.sum("t").cast("decimal(38,6)").alias("line_total"),
        F.countDistinct("individual_customer_id").alias("buyers"),
    )


def top_customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten private buyers with the highest revenue in each year, ties to the smaller id.

    Revenue is summed per (year, buyer version) next to the broadcast calendar before the customer dimension is
    joined. The rank filter lets Spark keep only the leading rows of each year inside every task before the shuffle,
    so a year's whole buyer list never gathers in one task.
    """
    wh = replayed_warehouse(spark, source_dir)
    calendar = F.broadcast(wh.table(pl.D_DATE).select("date_key", "year"))
    customers = wh.table(pl.D_CUSTOMER).select("individual_customer_key", "individual_customer_id")
    per_key = (
        wh.table(pl.FACT)
        .join(calendar, "date_key")
        .groupBy("year", "individual_customer_key")
        .agg(F.sum("line_total").alias("t"))
    )
    revenue = (
        per_key.join(customers, "individual_customer_key")
        .groupBy("year", "individual_customer_id")
        .agg(F.sum("t").cast("decimal(38,6)").alias("line_total"))
    )
    order = Window.partitionBy("year").orderBy(F.col("line_total").desc(), F.col("individual_customer_id").asc())
    return (
        revenue.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TOP_BUYERS)
        .select("year", F.col("rank").cast("int").alias("rank"), "individual_customer_id", "line_total")
    )


def buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by the month of their first purchase: how many buy again in each later month, and for how much.

    After the first aggregation a buyer has one row per month at most, so neither window meets a large group.
    """
    wh = replayed_warehouse(spark, source_dir)
    calendar = F.broadcast(wh.table(pl.D_DATE).select("date_key", F.trunc("date_sql", "month").alias("month")))
    customers = wh.table(pl.D_CUSTOMER).select("individual_customer_key", "individual_customer_id")
    per_key = wh.table(pl.FACT).join(calendar, "date_key").groupBy("individual_customer_key", "month").agg(F.sum("line_total").alias("t"))
    months = per_key.join(customers, "individual_customer_key").groupBy("individual_customer_id", "month").agg(F.sum("t").alias("t"))
    first = F.min("month").over(Window.partitionBy("individual_customer_id"))
    cohorts = (
        months.withColumn("cohort_month", first)
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("t").cast("decimal(38,6)").alias("line_total"))
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "buyers", everyone.alias("cohort_buyers"), "line_total")


def daily_online_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, revenue and fact rows per calendar day, zero on days without sales."""
    wh = replayed_warehouse(spark, source_dir)
    per_day = wh.table(pl.FACT).groupBy("date_key").agg(
        F.sum(F.col("product_quantity").cast("bigint")).alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    return (
        wh.table(pl.D_DATE)
        .join(per_day, "date_key", "left")
        .select(
            "date_sql",
            F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce("line_total", F.lit(0).cast("decimal(38,6)")).alias("line_total"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        )
    )


def _sales_by_version(dim: DataFrame, fact: DataFrame, sk: str) -> DataFrame:
    per_key = fact.groupBy(sk).agg(
        F.sum(F.col("product_quantity").cast("bigint")).alias("_sl_q"),
        F.sum("line_total").cast("decimal(38,6)").alias("_sl_t"),
    )
    return (
        dim.join(per_key, sk, "left")
        .withColumn("quantity", F.coalesce("_sl_q", F.lit(0)).cast("bigint"))
        .withColumn("line_total", F.coalesce("_sl_t", F.lit(0).cast("decimal(38,6)")))
        .drop("_sl_q", "_sl_t")
    )


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and revenue booked against each product version."""
    wh = replayed_warehouse(spark, source_dir)
    return _sales_by_version(wh.table(pl.D_PRODUCT), wh.table(pl.FACT), "product_key")


def sales_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and revenue booked against each version of each private buyer."""
    wh = replayed_warehouse(spark, source_dir)
    return _sales_by_version(wh.table(pl.D_CUSTOMER), wh.table(pl.FACT), "individual_customer_key")


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: exact online order count and an approximate count of distinct buyers.

    Buyers are counted with an HLL sketch in one pass; months estimated below a few hundred buyers are
    recounted exactly, which is cheap at that size and makes small counts exact.
    """
    orders = day_window(
        filter_online(src(spark, source_dir, "src_order_header")),
        "order_date",
        after=BUYERS_START - dt.timedelta(days=1),
        through=BUYERS_END,
    ).select(F.trunc(F.to_date("order_date"), "month").alias("month"), "customer_id")
    approx = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), approx_distinct(orders, "customer_id").alias("_sl_approx")
    ).checkpoint(eager=True)
    small = approx.where(F.col("_sl_approx") < EXACT_BELOW).select("month")
    exact = (
        orders.join(F.broadcast(small), "month", "left_semi")
        .groupBy("month")
        .agg(F.countDistinct("customer_id").alias("_sl_exact"))
    )
    return approx.join(exact, "month", "left").select(
        "month", "orders", F.coalesce("_sl_exact", "_sl_approx").cast("bigint").alias("buyers_approx")
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten others that share most online orders with it; ties by smaller product id."""
    orders = filter_online(src(spark, source_dir, "src_order_header")).select("sales_order_id")
    catalogue = src(spark, source_dir, "src_product").select("product_id")
    # Pairs outnumber lines many times over, so tasks are dealt by a bounded number of lines, not of bytes read.
    lines = dealt_by(src(spark, source_dir, "src_order_detail").select("sales_order_id", "product_id"), "sales_order_id")
    basket = lines.join(orders, "sales_order_id", "left_semi").join(catalogue, "product_id", "left_semi").distinct()
    other = basket.withColumnRenamed("product_id", "other_product_id")
    # Each pair is counted once and then read from both sides; the counts grow with the catalogue, not the orders.
    pairs = basket.join(other, "sales_order_id").where("product_id < other_product_id")
    counts = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders"))
    both = counts.unionByName(counts.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "orders"))
    ranked = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_PARTNERS).select("product_id", "rank", "other_product_id", "orders")


def price_and_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high prices of each product, and values of the orders it is in, by month and year.

    The sales are summarised load window by load window, as the loads bring them.
    """
    orders = day_window(src(spark, source_dir, "src_order_header"), "order_date", after=BUYERS_START - dt.timedelta(days=1))
    lines, root = src(spark, source_dir, "src_order_detail"), new_work_dir(spark, "quantiles")
    for through in (pl.INITIAL_WATERMARK, *(day for _, day in RUNS)):
        summary = add_sales(spark, root, orders, lines, through)
    return sales_quantiles(summary)
