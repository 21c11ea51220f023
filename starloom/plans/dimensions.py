"""Dimension builders: calendar, individual customers, products, and the first-draft person and order-date tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END, as_date, month_name, month_name_case
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.transforms import conform, fill_unknown, filter_individuals, filter_online, stamp_validity

# The first validity start of every member loaded by the initial load.
FIRST_VALID_FROM = dt.datetime(2011, 5, 31)

# Calendar ranges: the versioned star covers 2011 to 2014, the unversioned loads thirty years from 2010.
CALENDAR_START = dt.date(2011, 1, 1)
CALENDAR_END = dt.date(2014, 12, 31)
LONG_CALENDAR_START = dt.date(2010, 1, 1)
LONG_CALENDAR_END = dt.date(2039, 12, 31)


def calendar_dimension(
    spark: SparkSession,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    include_last_day: bool = True,
    first_key: int = 1,
) -> DataFrame:
    """One row per day from `start` to `end`; date_key is the day's offset from `start` plus `first_key`.

    `include_last_day=False` stops a day early, as a loop on `<` over the end date does. The rows come from
    `spark.range`, so no data is read and nothing is shuffled.
    """
    start, end = as_date(start), as_date(end)
    days = (end - start).days + (1 if include_last_day else 0)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(max(days, 0)).select(
        (F.col("id") + F.lit(first_key)).cast("bigint").alias("date_key"),
        day.alias("date_sql"),
        F.month(day).alias("month_number"),
        month_name(day).alias("month_name"),
        F.year(day).alias("year"),
        F.dayofmonth(day).alias("day_of_month"),
    )


def extend_calendar(spark: SparkSession, calendar: DataFrame, through: dt.date | str) -> DataFrame | None:
    """Rows that extend `calendar` day by day through `through`, continuing its keys; None when it already does."""
    row = calendar.agg(F.max("date_sql").alias("last"), F.max("date_key").alias("key")).first()
    last, key = row["last"], row["key"]
    through = as_date(through)
    if last is None:
        raise ValueError("the calendar is empty; load it before extending it")
    if last >= through:
        return None
    return calendar_dimension(spark, last + dt.timedelta(days=1), through, first_key=int(key) + 1)


def extract_individuals(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Private buyers with their person's raw names: (customer_id, first_name, last_name).

    An account whose person is missing is left out (inner join).
    """
    accounts = filter_individuals(customers).select("customer_id", "person_id")
    names = persons.select(
        F.col("business_entity_id").alias("person_id"), "first_name", "last_name"
    )
    return accounts.join(names, "person_id", "inner").select("customer_id", "first_name", "last_name")


def customer_dimension(
    individuals: DataFrame,
    valid_from: dt.datetime | None = FIRST_VALID_FROM,
    open_end: dt.datetime = OPEN_END,
    start_after: int = 0,
) -> DataFrame:
    """The individual-customer dimension from (customer_id, first_name, last_name) rows.

    NULL names become 'Unknown'; keys follow ascending customer id. Without `valid_from` the dimension is unversioned.
    """
    rows = fill_unknown(
        individuals.select(F.col("customer_id").alias("individual_customer_id"), "first_name", "last_name"),
        ["first_name", "last_name"],
    )
    if valid_from is not None:
        rows = stamp_validity(rows, valid_from, open_end)
    return assign_surrogate_keys(rows, "individual_customer_key", ["individual_customer_id"], start_after)


def product_dimension(
    products: DataFrame,
    valid_from: dt.datetime | None = FIRST_VALID_FROM,
    open_end: dt.datetime = OPEN_END,
    start_after: int = 0,
) -> DataFrame:
    """The product dimension from (product_id, name, list_price) rows of the whole catalogue, unfiltered."""
    rows = product_snapshot_for_dimension(products)
    if valid_from is not None:
        rows = stamp_validity(rows, valid_from, open_end)
    return assign_surrogate_keys(rows, "product_key", ["product_id"], start_after)


def product_snapshot_for_dimension(snapshot: DataFrame) -> DataFrame:
    """A catalogue snapshot shaped like the tracked product attributes, a NULL name read as 'Unknown'."""
    shaped = conform(
        snapshot,
        {"product_id": "product_id", "product_name": "name", "current_price": "list_price"},
        {"current_price": "decimal(19,4)"},
    )
    return fill_unknown(shaped, ["product_name"])


def customer_snapshot_for_dimension(snapshot: DataFrame) -> DataFrame:
    """A private-buyer snapshot shaped like the tracked customer attributes, NULL names read as 'Unknown'."""
    return fill_unknown(
        snapshot.select(F.col("customer_id").alias("individual_customer_id"), "first_name", "last_name"),
        ["first_name", "last_name"],
    )


def extract_persons(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Every account with a person, store contacts included, with the person's raw names:
    (customer_id, person_id, first_name, last_name)."""
    accounts = customers.where(F.col("person_id").isNotNull()).select("customer_id", "person_id")
    names = persons.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    return accounts.join(names, "person_id", "inner")


def person_dimension(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """First-draft customer dimension keyed by person: every account with a person, store contacts included.

    A person behind two accounts gives two rows; keys follow (person_id, customer_id).
    """
    rows = fill_unknown(extract_persons(customers, persons), ["first_name", "last_name"])
    keyed = assign_surrogate_keys(rows, "individual_customer_key", ["person_id", "customer_id"])
    return keyed.select(
        "individual_customer_key",
        F.col("person_id").alias("individual_customer_id"),
        "first_name",
        "last_name",
    )


def order_date_dimension(orders: DataFrame) -> DataFrame:
    """First-draft date dimension: one row per online order with its timestamp and month, keyed by order id."""
    rows = filter_online(orders).select(
        F.col("sales_order_id").alias("date_id"),
        F.col("order_date").alias("order_date_sql"),
        F.month("order_date").alias("order_month_number"),
        month_name_case(F.month("order_date")).alias("order_month_name"),
    )
    return assign_surrogate_keys(rows, "date_key", ["date_id"])
