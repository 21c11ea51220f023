"""Ordered streams per key: values carried along, versions looked up as of a time, histories built from dated changes.

One key may hold a large share of all rows, so no step gathers a key in one task. Rows are sorted by key and time into
ranges that may cut a key anywhere; each range is worked on by itself, and what a key brings along from the ranges
before it (one value per range at most) is added afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END, ntz
from starloom.operators.changes import DELETE, INSERT
from starloom.runtime import checkpointed

_RANGE, _PLACE = "_sl_range", "_sl_place"


def in_order(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The rows sorted by key and `order`, marked with their range and place for `carried`."""
    ordered = checkpointed(rows.orderBy(key, *order))
    return ordered.withColumn(_RANGE, F.spark_partition_id()).withColumn(_PLACE, F.monotonically_increasing_id())


def carried(ordered: DataFrame, key: str, value: Column, name: str, own: bool = True, backward: bool = False) -> DataFrame:
    """Add `name`: the last value that isn't null among the rows of the same key up to each row.

    Without `own` only earlier rows count; `backward` looks at the rows behind instead. Rows with a null key see only
    those of their own range.
    """
    rows = ordered.withColumn("_sl_value", value)
    place = F.desc(_PLACE) if backward else F.col(_PLACE)
    within = Window.partitionBy(_RANGE, key).orderBy(place).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    nearest, edge = (F.min_by, F.max) if backward else (F.max_by, F.min)
    # Only the first key of a range (looking backward, the last) can go on from another: one row for each range.
    edges = rows.groupBy(F.col(_RANGE).alias("_sl_at")).agg(edge(key).alias("_sl_key"))
    known = rows.where("_sl_value IS NOT NULL").select(_RANGE, F.col(key).alias("_sl_key"), "_sl_value", _PLACE)
    pieces = known.join(F.broadcast(edges.select("_sl_key").distinct()), "_sl_key").groupBy("_sl_key", _RANGE).agg(nearest("_sl_value", _PLACE).alias("_sl_piece"))
    beyond = F.col(_RANGE) > F.col("_sl_at") if backward else F.col(_RANGE) < F.col("_sl_at")
    brought = edges.join(pieces, "_sl_key").where(beyond).groupBy("_sl_at", "_sl_key").agg(nearest("_sl_piece", _RANGE).alias("_sl_brought"))
    joined = rows.join(F.broadcast(brought), (F.col(_RANGE) == F.col("_sl_at")) & (F.col(key) == F.col("_sl_key")), "left")
    return joined.withColumn(name, F.coalesce(F.last("_sl_value", ignorenulls=True).over(within), "_sl_brought")).drop("_sl_value", "_sl_at", "_sl_key", "_sl_brought")


def as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, take: dict[str, str], valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Each row of `df` with columns of the version of its key that is valid at its time: valid_from <= at < valid_to.

    take: column of `versions` -> its name in the result; all are null where no version is valid. No row is lost or
    repeated. The versions of a key must not overlap.
    """
    row = F.struct(*df.columns)
    version = F.struct(F.col(valid_to).alias("until"), *[F.col(c).alias(name) for c, name in take.items()])
    asked = df.select(F.col(key).alias("_sl_id"), F.col(at).alias("_sl_time"), F.lit(1).alias("_sl_side"), row.alias("_sl_row"))
    starts = versions.select(F.col(version_key).alias("_sl_id"), F.col(valid_from).alias("_sl_time"), F.lit(0).alias("_sl_side"), version.alias("_sl_version"))
    stream = in_order(starts.where("_sl_id IS NOT NULL").unionByName(asked, allowMissingColumns=True), "_sl_id", ["_sl_time", "_sl_side"])
    met = carried(stream, "_sl_id", F.col("_sl_version"), "_sl_last").where("_sl_side = 1")
    valid = F.col("_sl_time") < F.col("_sl_last.until")
    return met.select("_sl_row.*", *[F.when(valid, F.col("_sl_last")[name]).alias(name) for name in take.values()])


def history_of_changes(events: DataFrame, key: str, origin: dt.datetime, open_end: dt.datetime = OPEN_END) -> DataFrame:
    """(key, state, valid_from, valid_to): the longest stretches of time in which a key keeps the same state.

    events: key, changed_at, change_id, op ('I', 'U' or 'D') and state, a struct or null. They apply per key in
    (changed_at, change_id) order, whatever order they arrive in, and not before `origin`; those without changed_at
    come first. 'D' removes the key, 'I' gives it the event's state, and so does 'U' if the key is present. Times
    without the key or with a null state give no row, nor do states that last no time. valid_to is exclusive.
    """
    at = F.greatest("changed_at", ntz(origin))
    events = in_order(events.select(key, "changed_at", "change_id", "op", "state", at.alias("_sl_time")), key, ["changed_at", "change_id"])
    # A present key's state is that of its latest event: an insert or an applied update.
    rows = carried(events, key, F.when(F.col("op").isin(INSERT, DELETE), F.col("op")), "_sl_presence")
    rows = carried(rows, key, F.col("_sl_time"), "_sl_next", own=False, backward=True)
    lasting = F.col("_sl_next").isNull() | (F.col("_sl_next") > F.col("_sl_time"))
    rows = checkpointed(rows.where(lasting).withColumn("state", F.when(F.col("_sl_presence") == INSERT, F.col("state"))))
    rows = carried(rows, key, F.struct("state"), "_sl_before", own=False)
    rows = checkpointed(rows.where(F.col("_sl_before").isNull() | ~F.col("_sl_before.state").eqNullSafe(F.col("state"))))
    rows = carried(rows, key, F.col("_sl_time"), "_sl_until", own=False, backward=True)
    return rows.where("state IS NOT NULL").select(key, "state", F.col("_sl_time").alias("valid_from"), F.coalesce("_sl_until", ntz(open_end)).alias("valid_to"))
