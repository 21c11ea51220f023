"""Reports on how private buyers behave over time, all versions of a buyer together.

Each starts from at most one row for a buyer and day, or month, of purchase. Windows over a buyer therefore see no more
rows than the calendar has days, however many purchases one buyer makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.reports import BUYERS_END, BUYERS_START
from starloom.jobs.shared import replayed_warehouse
from starloom.plans import pipelines as pl
from starloom.plans.warehouse import Warehouse

ACTIVE_DAYS = 90


def _purchases(wh: Warehouse, unit: str) -> DataFrame:
    """(buyer, at, line_total): what each buyer spent in each `unit` of time, day or month, with a purchase."""
    calendar = F.broadcast(wh.table(pl.D_DATE).select("date_key", F.to_date(F.date_trunc(unit, "date_sql")).alias("at")))
    versions = wh.table(pl.D_CUSTOMER).select("individual_customer_key", F.col("individual_customer_id").alias("buyer"))
    total = F.sum("line_total").alias("line_total")
    per_version = wh.table(pl.FACT).join(calendar, "date_key").groupBy("individual_customer_key", "at").agg(total)
    return per_version.join(versions, "individual_customer_key").groupBy("buyer", "at").agg(total)


def buying_runs(months: DataFrame) -> DataFrame:
    """The unbroken runs of months in (buyer, at, line_total), which has one row for each buyer and month."""
    number = F.year("at") * 12 + F.month("at")
    # Month numbers and row numbers rise together within a run, so their difference names it.
    run = number - F.row_number().over(Window.partitionBy("buyer").orderBy("at"))
    return (
        months.withColumn("run", run)
        .groupBy("buyer", "run")
        .agg(F.min("at").alias("first_month"), F.count("*").cast("int").alias("months"), F.sum("line_total").cast("decimal(38,6)").alias("line_total"))
        .drop("run")
    )


def monthly_buying_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's unbroken runs of months with online purchases: first month, length and revenue."""
    runs = buying_runs(_purchases(replayed_warehouse(spark, source_dir), "month"))
    return runs.withColumnRenamed("buyer", "individual_customer_id")


def active_by_day(purchases: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """For each day of `calendar` (date_sql): buyers with a purchase on it or within the `days` - 1 days before.

    purchases: (buyer, at), one row for each buyer and day. Purchases close enough together form one active time; only
    its two ends are counted, and the counts are summed along the calendar, so no buyer is repeated for every day.
    Purchases before the calendar's first day don't count.
    """
    first = calendar.agg(F.min("date_sql")).first()[0]
    ordered = Window.partitionBy("buyer").orderBy("at")
    seen = purchases.where(F.col("at") >= F.lit(first))
    apart = lambda a, b: F.coalesce(F.date_diff(a, b) > days, F.lit(True))  # without a neighbour the time begins or ends
    steps = seen.select("at", apart(F.col("at"), F.lag("at").over(ordered)).alias("starts"), apart(F.lead("at").over(ordered), F.col("at")).alias("ends"))
    changes = (
        steps.where("starts or ends")
        .select(F.explode(F.array(F.struct("at", F.col("starts").cast("long").alias("joined"), F.lit(0).cast("long").alias("lapsed")), F.struct(F.date_add("at", days).alias("at"), F.lit(0).cast("long").alias("joined"), F.col("ends").cast("long").alias("lapsed")))).alias("c"))
        .groupBy(F.col("c.at").alias("date_sql"))
        .agg(F.sum("c.joined").alias("joined"), F.sum("c.lapsed").alias("lapsed"))
    )
    by_day = calendar.select("date_sql").join(changes, "date_sql", "left").fillna(0, ["joined", "lapsed"])
    # One row a day: the only ones that a single task puts in order.
    active = F.sum(F.col("joined") - F.col("lapsed")).over(Window.orderBy("date_sql"))
    return by_day.select("date_sql", active.alias("active_buyers"), "joined", "lapsed")


def active_buyers_90_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every day, how many buyers bought within the last 90 days, how many joined them and how many dropped out."""
    wh = replayed_warehouse(spark, source_dir)
    calendar = wh.table(pl.D_DATE).where(F.col("date_sql").between(F.lit(BUYERS_START), F.lit(BUYERS_END)))
    return active_by_day(_purchases(wh, "day"), calendar, ACTIVE_DAYS)
