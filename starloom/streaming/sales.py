"""The daily sales fact kept current from the order header and order line feeds read as streams.

Headers and lines arrive in any order: a line may come before or after its order, and a line may be delivered more
than once. Structured Streaming does the matching: both feeds are deduplicated by their keys and joined on the order
id with a stream-stream inner join, whose state holds each side until its partner arrives. Every micro-batch of
matched rows then goes through the same key lookups as the batch loads (the dimensions are fixed for the stream),
rejected rows are quarantined, and accepted rows are summed to the fact grain and written as that batch's partial
fact. The fact is the sum of the partial facts per key triple.

Progress is exactly-once: the stream's checkpoint records offsets and join state, and each micro-batch writes to a
folder named by its batch id, replaced whole if the batch is replayed after a failure. A restart therefore neither
loses nor counts a line twice.

Lineless orders contribute nothing here (an inner join), unlike the batch loads, which stage them as rejects.

The join keeps every row it has seen, since nothing bounds how far apart an order and its lines arrive: no row is ever
dropped for being late. That state lives in RocksDB on the executors' disks, not in memory, and the lines of one order
are spread over several partitions of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.sales import FACT_KEYS, FACT_MEASURES, Lookups, STAGED_COLUMNS, rejected_condition
from starloom.operators.keys import lookup_key
from starloom.operators.transforms import day_window, filter_online, merge_to_grain

#: Partitions of the join state that one order's lines may fall into.
SPREAD = 4
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamingSalesFact:
    """A streaming load of the daily fact into `root` (partial facts, quarantine and the stream checkpoint)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        first_day: dt.date,
        last_day: dt.date,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookups = lookups
        self.first_day = first_day
        self.last_day = last_day

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def matched(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Streaming plan: online headers in the day range joined with distinct lines (both streams)."""
        heads = day_window(
            filter_online(headers), "order_date", self.first_day - dt.timedelta(days=1), self.last_day
        ).select("sales_order_id", "customer_id", "order_date")
        heads = heads.dropDuplicates(["sales_order_id"]).withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        items = lines.select(
            "sales_order_detail_id",
            F.col("sales_order_id").alias("line_order_id"),
            F.col("product_id").alias("line_product_id"),
            "order_qty",
            "line_total",
            F.pmod(F.xxhash64("sales_order_detail_id"), F.lit(SPREAD)).cast("int").alias("line_spread"),
        ).dropDuplicates(["sales_order_detail_id"])
        on = (heads["sales_order_id"] == items["line_order_id"]) & (heads["spread"] == items["line_spread"])
        return heads.join(items, on, "inner").drop("line_order_id", "spread", "line_spread")

    def stage(self, matched: DataFrame) -> DataFrame:
        """Key lookups on one micro-batch of matched rows, as in the batch loads."""
        lk = self.lookups
        rows = lookup_key(matched, lk.customers, "individual_customer_id", "individual_customer_key", "customer_id")
        rows = lookup_key(rows, lk.products, "product_id", "product_key", "line_product_id")
        rows = rows.withColumn("order_day", F.to_date("order_date"))
        rows = lookup_key(rows, lk.calendar, "date_sql", "date_key", "order_day", broadcast=lk.calendar_bounded, unique=lk.calendar_bounded)
        return rows.select(*STAGED_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.stage(batch).persist()
        try:
            staged.where(rejected_condition()).write.mode("overwrite").parquet(
                f"{self.root}/quarantine/batch={batch_id}"
            )
            partial = merge_to_grain(staged.where(~rejected_condition()), FACT_KEYS, FACT_MEASURES)
            partial.write.mode("overwrite").parquet(f"{self.root}/partial_fact/batch={batch_id}")
        finally:
            staged.unpersist()

    def start(self, headers: DataFrame, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        # A query takes the session's settings when it starts.
        before = self.spark.conf.get(_STORE)
        self.spark.conf.set(_STORE, _ON_DISK)
        try:
            return self._start(headers, lines, available_now)
        finally:
            self.spark.conf.set(_STORE, before)

    def _start(self, headers: DataFrame, lines: DataFrame, available_now: bool) -> StreamingQuery:
        writer = self.matched(headers, lines).writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def fact(self) -> DataFrame:
        """The fact so far: partial facts summed per key triple."""
        partial = self.spark.read.parquet(f"{self.root}/partial_fact").drop("batch")
        return partial.groupBy(*FACT_KEYS).agg(
            F.sum(F.col("product_quantity").cast("bigint")).cast("int").alias("product_quantity"),
            F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
        )

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")
