"""Constraint checks as jobs that return the offending rows.

Parquet enforces neither keys nor NOT NULL, so each constraint of the warehouse design is a query: an empty result
means the constraint holds. The checks aggregate or anti-join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import checkpointed
from starloom.functions.dates import OPEN_END, ntz


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of the required columns."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, cols: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Key values held by more than one row (counting `existing` stored rows too), with their row count."""
    rows = df.select(*cols)
    if existing is not None:
        rows = rows.unionByName(existing.select(*cols))
    return rows.groupBy(*cols).count().where(F.col("count") > 1)


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-null key is absent from the dimension."""
    ref = dim.select(F.col(dim_key or key).alias("_sl_ref")).distinct()
    return fact.where(F.col(key).isNotNull()).join(ref, F.col(key) == F.col("_sl_ref"), "left_anti")


def check_domain(
    df: DataFrame, table_name: str, row_id: str, rules: Mapping[str, Column]
) -> DataFrame:
    """(table_name, row_id, column_name) for every row breaking a column rule; repeated rows reported once.

    Each rule is a boolean expression that is true for a breaking value; NULL counts as not breaking.
    """
    out = None
    for column, broken in rules.items():
        hits = df.where(F.coalesce(broken, F.lit(False))).select(
            F.lit(table_name).alias("table_name"),
            F.col(row_id).cast("bigint").alias("row_id"),
            F.lit(column).alias("column_name"),
        )
        out = hits if out is None else out.unionByName(hits)
    return out.distinct()


def too_long(c: str, limit: int) -> Column:
    """Text longer than `limit` characters (Unicode code points as stored)."""
    return F.char_length(F.col(c)) > F.lit(limit)


def outside(c: Column | str, low, high) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c < F.lit(low)) | (c > F.lit(high))


def overlapping_versions(
    dim: DataFrame, nk: str, sk: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Natural keys with two versions whose closed validity intervals share an instant.

    Sorted by (member, start), a version overlaps an earlier one exactly when it starts on or before the latest end
    seen before it. That running maximum is computed without gathering a member in one task: the sort is range
    partitioned (a member with a huge history spans several partitions) and checkpointed; each (partition, member)
    piece gets its own running maximum, and the maxima of earlier partitions are carried over through a table with one
    row per (partition, member). No pairs of versions are formed. A reversed version covers no instant and is left out.
    """
    from pyspark.sql import Window

    lasting = dim.where(F.col(valid_from) <= F.col(valid_to)).select(nk, sk, valid_from, valid_to)
    ordered = (
        checkpointed(lasting.orderBy(nk, valid_from, valid_to, sk))
        .withColumn("_sl_part", F.spark_partition_id())
        .withColumn("_sl_pos", F.monotonically_increasing_id())
    )
    inside = Window.partitionBy("_sl_part", nk).orderBy("_sl_pos").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("_sl_part", nk).agg(F.max(valid_to).alias("_sl_piece_end"))
    before = Window.partitionBy(nk).orderBy("_sl_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.withColumn("_sl_carry", F.max("_sl_piece_end").over(before)).select("_sl_part", nk, "_sl_carry")
    prev_end = F.greatest(F.max(valid_to).over(inside), F.col("_sl_carry"))
    return (
        ordered.join(carried, ["_sl_part", nk], "left")
        .withColumn("_sl_prev_end", prev_end)
        .where(F.col(valid_from) <= F.col("_sl_prev_end"))
        .select(nk)
        .distinct()
    )


def versioned_integrity(
    dim: DataFrame,
    dimension: str,
    nk: str,
    sk: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    open_end=OPEN_END,
) -> DataFrame:
    """(dimension, natural_id, rule) for broken history: several open versions, overlap, reversal, reused key."""
    end = ntz(open_end)
    per_member = dim.groupBy(nk).agg(F.sum((F.col(valid_to) == end).cast("int")).alias("_sl_open"))
    open_versions = per_member.where(F.col("_sl_open") > 1).select(F.col(nk), F.lit("open_versions").alias("rule"))
    overlap = overlapping_versions(dim, nk, sk, valid_from, valid_to).select(F.col(nk), F.lit("overlap").alias("rule"))
    reversed_ = dim.where(F.col(valid_from) > F.col(valid_to)).select(F.col(nk), F.lit("reversed").alias("rule"))
    reused = dim.join(
        dim.groupBy(sk).count().where(F.col("count") > 1).select(sk), sk, "left_semi"
    ).select(F.col(nk), F.lit("key_reused").alias("rule"))
    return (
        open_versions.unionByName(overlap)
        .unionByName(reversed_)
        .unionByName(reused)
        .select(F.lit(dimension).alias("dimension"), F.col(nk).cast("bigint").alias("natural_id"), "rule")
        .distinct()
    )
