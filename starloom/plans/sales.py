"""Staging online order lines and turning them into the sales fact.

The staged rows follow the header: every online order is paired with each of its distinct lines, and an order
without lines still gives one row, with NULL product and measures. Keys are then looked up by natural key; a row whose
lookup or measure fails is rejected instead of silently dropped, and the rest are summed to the fact grain
(day, customer, product).

Join order is chosen for scale. The customer key is looked up on the headers, before they are paired with lines
(there are about 3.4 lines per order, so the shuffle by customer moves the smaller side). Headers and lines are paired
by an inner join in tasks of a bounded number of lines, should one order carry a huge share of the lines as well, plus
an anti join that adds the orders without lines (a left join could not be split on its line side). Product and calendar keys
come from sides whose size is checked or bounded before they are broadcast: the catalogue and the calendar do not
grow with the orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import actual_unit_price
from starloom.operators.keys import lookup_key
from starloom.operators.transforms import computed_columns, day_window, filter_online, likely_among, merge_to_grain

FACT_KEYS = ("date_key", "individual_customer_key", "product_key")
FACT_MEASURES = {"product_quantity": ("order_qty", "int"), "line_total": ("line_total", "decimal(38,6)")}
STAGED_COLUMNS = (
    "sales_order_id",
    "sales_order_detail_id",
    "line_product_id",
    "customer_id",
    "order_date",
    "date_key",
    "individual_customer_key",
    "product_key",
    "order_qty",
    "line_total",
)
REJECT_COLUMNS = STAGED_COLUMNS[:8]
LINE_COLUMNS = ("sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "line_total")

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
#: Order lines that a task sorts and compares at a time.
TASK_LINES = 500_000


def distinct_lines(lines: DataFrame, cols: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Order lines with identical repeated deliveries counted once."""
    return lines.select(*cols).dropDuplicates()


def by_order(heads: DataFrame, lines: DataFrame, distinct: bool = False, rows: int = TASK_LINES) -> DataFrame:
    """`heads` joined with `lines`, or with their distinct rows, on the order id, in tasks of about `rows` lines.

    Spark sizes tasks by the bytes shuffled. Lines take few of these but much memory while they are sorted and compared,
    so tasks over a large table would spill. An order with more than `rows` lines doesn't fit such a task: its header is
    sent to the lines where they are. There is at most one such order for every `rows` lines.
    """
    once = (lambda part: part.dropDuplicates()) if distinct else (lambda part: part)
    total, parallelism = lines.count(), lines.sparkSession.sparkContext.defaultParallelism
    if total <= rows * parallelism:
        return heads.join(once(lines), "sales_order_id", "inner")
    sizes = lines.groupBy("sales_order_id").count()
    large = [r["sales_order_id"] for r in sizes.where(F.col("count") > rows).select("sales_order_id").collect()]
    usual = lines
    if large:
        is_large = F.coalesce(F.col("sales_order_id").isin(large), F.lit(False))
        usual = lines.where(~is_large)
    found = heads.join(once(usual.repartition(max(parallelism, -(-total // rows)), "sales_order_id")), "sales_order_id", "inner")
    if large:
        found = found.unionByName(F.broadcast(heads.where(is_large)).join(once(lines.where(is_large)), "sales_order_id", "inner"))
    return found


def order_lines(heads: DataFrame, lines: DataFrame, cols: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Each header with each of its lines, identical repeated deliveries of a line counted once.

    Copies are dropped after the join, so that only lines of the orders at hand are compared; headers are unique, so
    no two different lines become equal. The comparison hashes whole rows, never one hot key.
    """
    return by_order(heads, lines.select(*cols)).dropDuplicates()


def pair_with_lines(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """`order_lines`, and one row with NULL line columns for a header without lines.

    The same rows as a left join from the headers, built as an inner join (splittable on both sides under skew) plus
    the headers whose order id is absent from the lines (an anti join against the lines' distinct order ids).
    """
    with_lines = lines.select("sales_order_id").distinct()
    lineless = heads.join(with_lines, "sales_order_id", "left_anti")
    return order_lines(heads, lines).unionByName(lineless, allowMissingColumns=True)


def online_order_rows(
    orders: DataFrame, after: dt.date | str | None = None, through: dt.date | str | None = None
) -> DataFrame:
    """Online orders whose order day lies in (after, through], reduced to the columns staging needs."""
    return day_window(filter_online(orders), "order_date", after, through).select(
        "sales_order_id", "customer_id", "order_date"
    )


@dataclass(frozen=True)
class Lookups:
    """The dimensions keys are looked up in, each reduced to (natural key, surrogate key)."""

    calendar: DataFrame  # date_sql, date_key
    customers: DataFrame  # individual_customer_id, individual_customer_key
    products: DataFrame  # product_id, product_key
    strict: bool = True
    # The calendar is generated with one row per day of a fixed range (tens of thousands of rows at most), so it is
    # broadcast without a size check and needs no reduction to one row per day.
    calendar_bounded: bool = True


def stage_sales(
    orders: DataFrame,
    lines: DataFrame,
    lookups: Lookups,
    after: dt.date | str | None = None,
    through: dt.date | str | None = None,
) -> DataFrame:
    """Staged rows of online orders in (after, through] with their three looked-up keys (see the module notes)."""
    heads = online_order_rows(orders, after, through)
    # The extract holds the lines of all orders ever placed; those of other days and channels need not be shuffled.
    lines = likely_among(lines, heads, "sales_order_id")
    heads = lookup_key(
        heads, lookups.customers, "individual_customer_id", "individual_customer_key", "customer_id", lookups.strict
    )
    staged = pair_with_lines(heads, lines).withColumnRenamed("product_id", "line_product_id")
    staged = lookup_key(
        staged,
        lookups.products,
        "product_id",
        "product_key",
        "line_product_id",
        lookups.strict,
    )
    staged = staged.withColumn("order_day", F.to_date("order_date"))
    staged = lookup_key(
        staged,
        lookups.calendar,
        "date_sql",
        "date_key",
        "order_day",
        lookups.strict,
        broadcast=lookups.calendar_bounded,
        unique=lookups.calendar_bounded,
    )
    return staged.select(*STAGED_COLUMNS)


def rejected_condition():
    """A staged row is rejected when a key lookup failed or a measure is missing."""
    cond = F.lit(False)
    for c in (*FACT_KEYS, "order_qty", "line_total"):
        cond = cond | F.col(c).isNull()
    return cond


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot enter the fact, before any summing."""
    return staged.where(rejected_condition())


def fact_rows(staged: DataFrame) -> DataFrame:
    """The accepted staged rows summed to the fact grain."""
    return merge_to_grain(staged.where(~rejected_condition()), FACT_KEYS, FACT_MEASURES)


def sales_extract(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Online orders with their distinct lines by left joins; product_id is NULL when the catalogue lacks it."""
    catalogue = products.select(F.col("product_id").alias("_sl_pid")).distinct()
    staged = pair_with_lines(online_order_rows(orders), lines)
    staged = staged.join(catalogue, staged["product_id"] == catalogue["_sl_pid"], "left")
    return staged.select(
        "sales_order_id",
        "sales_order_detail_id",
        "customer_id",
        F.to_date("order_date").alias("order_day"),
        F.col("product_id").alias("line_product_id"),
        F.col("_sl_pid").alias("product_id"),
        "order_qty",
        "line_total",
    )


def sales_extract_inner(orders: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """First-draft staging by inner joins: lines whose order is online and whose product and customer exist."""
    cols = (*LINE_COLUMNS, "unit_price", "unit_price_discount")
    heads = online_order_rows(orders).join(customers.select("customer_id"), "customer_id", "left_semi")
    staged = order_lines(heads, lines, cols).join(products.select("product_id"), "product_id", "left_semi")
    return staged.select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        "customer_id",
        "order_qty",
        "line_total",
        "unit_price",
        "unit_price_discount",
    )


def line_fact(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    person_dim: DataFrame,
    product_dim: DataFrame,
    order_date_dim: DataFrame,
) -> DataFrame:
    """First-draft fact: one row per distinct online line, keyed by person, product and order, with unit prices."""
    cols = (*LINE_COLUMNS, "unit_price", "unit_price_discount")
    heads = online_order_rows(orders).join(
        customers.select("customer_id", "person_id"), "customer_id", "inner"
    )
    # Keys of the order are looked up on the headers. The lines then meet them in one join, which can be split.
    heads = lookup_key(heads, order_date_dim, "date_id", "date_key", "sales_order_id")
    heads = lookup_key(heads, person_dim, "individual_customer_id", "individual_customer_key", "person_id", strict=False)
    staged = order_lines(heads, lines, cols).withColumnRenamed("product_id", "line_product_id")
    staged = lookup_key(staged, product_dim, "product_id", "product_key", "line_product_id")
    ok = (
        F.col("date_key").isNotNull()
        & F.col("individual_customer_key").isNotNull()
        & F.col("product_key").isNotNull()
        & F.col("order_qty").between(SMALLINT_MIN, SMALLINT_MAX)
    )
    rows = staged.where(ok).select(
        "date_key",
        "individual_customer_key",
        "product_key",
        F.col("order_qty").cast("smallint").alias("order_product_quantity"),
        "line_total",
        "unit_price",
        F.col("unit_price_discount").alias("discount_unit_price"),
    )
    # The actual price is derived from its own row when the row is written, as a stored computed column would be.
    return computed_columns(rows, {"actual_unit_price": actual_unit_price("unit_price", "discount_unit_price")})
