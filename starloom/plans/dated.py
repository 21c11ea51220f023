"""Histories kept by the time of each change, and the sales fact that refers to them.

The loads of `pipelines` version a dimension by load dates and book sales on the versions open at load time. Here a
change counts from the moment it was made, however late it arrives, and a sale gets the versions of its own moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.changes import INSERT
from starloom.operators.timeline import as_of, history_of_changes
from starloom.plans.dimensions import FIRST_VALID_FROM
from starloom.plans.pipelines import QUARANTINE, LoadResult
from starloom.plans.sales import online_order_rows, pair_with_lines
from starloom.plans.warehouse import Warehouse
from starloom.runtime import checkpointed

HISTORY, APPLIED, DATED_FACT = "history_by_change_time", "applied_changes", "f_sales_at_order_time"
UNKNOWN = "Unknown"


def _event(key: str, state: F.Column, op=None, changed_at=None, change_id=None) -> list[F.Column]:
    """The columns of an event; without `op` it is a key's state at the start."""
    return [
        F.col(key).cast("long").alias(key), (F.lit(None) if changed_at is None else F.col(changed_at)).cast("timestamp_ntz").alias("changed_at"),
        (F.lit(None) if change_id is None else F.col(change_id)).cast("long").alias("change_id"), (F.lit(INSERT) if op is None else F.col(op)).alias("op"), state.alias("state"),
    ]


def product_events(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogue at the start, and its changes, as events with state (product_name, current_price)."""
    state = F.struct(F.coalesce("name", F.lit(UNKNOWN)).alias("product_name"), F.col("list_price").cast("decimal(19,4)").alias("current_price"))
    return products.select(*_event("product_id", state)), changes.select(*_event("product_id", state, "op", "changed_at", "change_id"))


def buyer_events(customers: DataFrame, persons: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts at the start, and their changes, as events with state (first_name, last_name).

    The state is null while an account is no private buyer: it has no person, or has a store, or its names are unknown
    because it was never changed and its person is missing.
    """
    names = F.struct(*[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("first_name", "last_name")])
    private = F.col("person_id").isNotNull() & F.col("store_id").isNull()
    known = persons.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name", F.lit(True).alias("known"))
    start = customers.select("customer_id", "person_id", "store_id").join(known, "person_id", "left")
    return (
        start.select(*_event("customer_id", F.when(private & F.col("known"), names))),
        changes.select(*_event("customer_id", F.when(private, names), "op", "changed_at", "change_id")),
    )


def apply_changes_by_time(spark: SparkSession, root: str, start: DataFrame, changes: DataFrame, key: str, origin: dt.datetime = FIRST_VALID_FROM) -> LoadResult:
    """Bring the history at `root` up to date with a batch of changes, which may lie before those applied earlier.

    start: the keys' states at `origin`; changes: events with a change_id, which tells copies and changes applied
    before. The histories of the keys in the batch are built anew from all their changes, closed versions included;
    those of other keys stay. A batch without new changes writes nothing.
    """
    wh = Warehouse(spark, root)
    run = wh.begin("changes")
    new = changes.dropDuplicates(["change_id"])
    if APPLIED in run.tables:
        earlier = run.table(APPLIED)
        new = checkpointed(new.join(earlier, "change_id", "left_anti").select(*changes.columns))
        if new.isEmpty():
            return LoadResult(wh, None, skipped=True)
        touched = new.select(key).distinct()
        events = start.unionByName(earlier).unionByName(new).join(touched, key, "left_semi")
        rest = run.table(HISTORY).join(touched, key, "left_anti")
        history = rest.unionByName(history_of_changes(events, key, origin))
    else:
        new = checkpointed(new)
        history = history_of_changes(start.unionByName(new), key, origin)
    run.append(APPLIED, new)
    run.replace(HISTORY, history, sort_by=(key, "valid_from"))
    run.commit(wh.watermark())
    return LoadResult(wh, run.seq)


def history(wh: Warehouse, key: str) -> DataFrame:
    """The stored history with the state's columns side by side."""
    return wh.table(HISTORY).select(key, "state.*", "valid_from", "valid_to")


def load_sales_at_order_time(
    spark: SparkSession, root: str, orders: DataFrame, lines: DataFrame, buyers: DataFrame, products: DataFrame, through: dt.date | str
) -> LoadResult:
    """Load online sales up to the day `through` with the buyer and product versions valid when each order was placed.

    buyers and products are histories with customer_id or product_id, valid_from and valid_to. The fact is written in
    one folder for each month of order days, so that a month's report reads only its own. Rows lacking a version, a
    quantity or a line total go to the quarantine table.
    """
    wh = Warehouse(spark, root)
    run = wh.begin("sales")
    # Buyers are looked up on the order headers, which are fewer than the lines.
    heads = as_of(online_order_rows(orders, through=through), buyers, "customer_id", "order_date", "customer_id", {"valid_from": "customer_valid_from"})
    staged = as_of(pair_with_lines(heads, lines), products, "product_id", "order_date", "product_id", {"valid_from": "product_valid_from"})
    staged = checkpointed(staged)
    rejected = F.lit(False)
    for c in ("customer_valid_from", "product_valid_from", "order_qty", "line_total"):
        rejected = rejected | F.col(c).isNull()
    grain = ["date_sql", "customer_id", "customer_valid_from", "product_id", "product_valid_from"]
    fact = (
        staged.where(~rejected).withColumn("date_sql", F.to_date("order_date")).groupBy(*grain)
        .agg(F.sum(F.col("order_qty").cast("long")).alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("line_total"))
        .withColumn("month", F.trunc("date_sql", "month"))
    )
    run.append(QUARANTINE, staged.where(rejected))
    run.append(DATED_FACT, fact.hint("rebalance", "month"), sort_by=("month", "date_sql"), partition_by=("month",))
    run.commit(wh.watermark())
    return LoadResult(wh, run.seq)


def sales_by_day(wh: Warehouse, calendar: DataFrame) -> DataFrame:
    """Quantity and revenue for each day of `calendar` (date_sql) with sales; reads only the months it holds."""
    days = F.broadcast(calendar.select("date_sql", F.trunc("date_sql", "month").alias("month")))
    sales = wh.table(DATED_FACT).join(days, ["month", "date_sql"])
    return sales.groupBy("date_sql").agg(F.sum("quantity").alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("line_total"))
