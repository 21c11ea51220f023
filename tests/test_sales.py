"""Orders meet their lines in tasks of a bounded number of lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.plans import sales
from starloom.plans.sales import by_order


@pytest.mark.parametrize("distinct", [False, True])
def test_a_task_holds_a_bounded_number_of_lines(spark, distinct):
    # 4000 orders of three lines, each line delivered twice; orders 0 and 1 have 2000 further lines; some lack an id.
    lines = spark.range(12_000).select((F.col("id") % 4000).alias("sales_order_id"), F.col("id").alias("line"))
    lines = lines.unionByName(lines).unionByName(spark.range(20_000, 24_000).select(F.col("id") % 2, "id").toDF("sales_order_id", "line"))
    lines = lines.unionByName(spark.range(5).select(F.lit(None).cast("long").alias("sales_order_id"), F.col("id").alias("line")))
    heads = spark.range(0, 8000, 2).unionByName(spark.range(1, 2)).unionByName(spark.range(2, 3)).toDF("sales_order_id").withColumn("buyer", F.col("sales_order_id") * 7)
    wanted = Counter(map(tuple, heads.join(lines.distinct() if distinct else lines, "sales_order_id").collect()))
    found = by_order(heads, lines, distinct, rows=1000)
    assert Counter(map(tuple, found.select("sales_order_id", "buyer", "line").collect())) == wanted
    usual = found.where("sales_order_id > 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(usual) >= 20 and max(r["count"] for r in usual) < 1500


def test_only_lines_of_the_staged_days_are_joined(spark, monkeypatch):
    # 5000 orders on 50 days, three lines each.
    orders = spark.range(5000).selectExpr("id as sales_order_id", "id % 9 as customer_id", "timestamp_ntz '2014-01-01 08:00:00' + make_dt_interval(int(id % 50)) as order_date", "true as online_order_flag")
    lines = spark.range(15_000).selectExpr("id as sales_order_detail_id", "id div 3 as sales_order_id", "1L as product_id", "1 as order_qty", "cast(5 as decimal(38,6)) as line_total")
    days = spark.range(50).selectExpr("date_add(date '2014-01-01', int(id)) as date_sql", "id as date_key")
    lookups = sales.Lookups(days, spark.range(9).selectExpr("id as individual_customer_id", "id as individual_customer_key"), spark.range(1, 2).selectExpr("id as product_id", "id as product_key"))
    joined, pair = [], sales.pair_with_lines
    monkeypatch.setattr(sales, "pair_with_lines", lambda heads, lines: joined.append(lines.count()) or pair(heads, lines))
    staged = sales.stage_sales(orders, lines, lookups, after="2014-01-10", through="2014-01-12")
    assert staged.count() == 600 and 600 <= joined[0] < 5000
