"""Surrogate keys: dense numbering and key lookups that never change a row count.

Numbering is the one step that needs a global order. It is done without a single-partition window: rows are range
partitioned and sorted by Spark, the sorted result is checkpointed so its partitions are fixed, and each row's key is
the count of rows in earlier partitions plus its position in its own partition. Only one count per partition returns
to the driver. Keys therefore depend on the sort order alone, never on how the input happened to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above the low 33 bits


def max_key(dim: DataFrame, sk: str) -> int:
    """The highest surrogate key in `dim`, 0 when it is empty."""
    value = dim.agg(F.max(sk)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(
    rows: DataFrame, sk: str, order_by: Sequence[Column | str], start_after: int = 0
) -> DataFrame:
    """Number `rows` start_after+1, start_after+2, ... in `order_by` order; `sk` becomes the first column.

    `order_by` must be a total order of the rows for the numbering to be repeatable.
    """
    ordered = checkpointed(rows.orderBy(*order_by))
    tagged = ordered.withColumn("_sl_part", F.spark_partition_id()).withColumn(
        "_sl_pos", F.monotonically_increasing_id()
    )
    counts = {r["_sl_part"]: r["count"] for r in tagged.groupBy("_sl_part").count().collect()}
    if not counts:
        return rows.select(F.lit(None).cast("bigint").alias(sk), *rows.columns)
    offsets = []
    running = start_after
    for part in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_sl_part") + 1)
    position = F.col("_sl_pos") - F.shiftleft(F.col("_sl_part").cast("bigint"), _POSITION_BITS)
    return tagged.select((offset + position + 1).cast("bigint").alias(sk), *rows.columns)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    nk: str,
    sk: str,
    df_key: str | None = None,
    strict: bool = True,
    broadcast: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Add `sk` to every row of `df` by matching `df[df_key]` with `dim[nk]`.

    A row without a match gets NULL and no row is ever repeated: the dimension side is first reduced to one row per
    natural key. With `strict`, a row of `df` whose natural key matches several dimension rows is an error; without
    it, the lowest surrogate key is taken. `broadcast` is for a side whose size is bounded by construction; the others
    are left to Spark, which broadcasts them once it has measured that they are small. `unique` skips the reduction
    for a dimension unique on `nk` by construction (a generated calendar).
    """
    side = dim.where(F.col(nk).isNotNull())
    if unique:
        side = side.select(F.col(nk).alias("_sl_nk"), F.col(sk).cast("bigint").alias(sk), F.lit(1).alias("_sl_n"))
    else:
        side = side.groupBy(F.col(nk).alias("_sl_nk")).agg(F.min(sk).cast("bigint").alias(sk), F.count(F.lit(1)).alias("_sl_n"))
    key = df_key or nk
    found = df.join(F.broadcast(side) if broadcast else side, df[key] == side["_sl_nk"], "left")
    if strict and not unique:
        several = F.concat(F.lit(f"natural key {nk} = "), F.col("_sl_nk").cast("string"), F.lit(" matches several rows"))
        found = found.withColumn(sk, F.when(F.col("_sl_n") > 1, F.raise_error(several)).otherwise(F.col(sk)))
    return found.drop("_sl_nk", "_sl_n")


def lookup_key_first(df: DataFrame, dim: DataFrame, nk: str, sk: str, df_key: str | None = None, **kw) -> DataFrame:
    """Lookup that tolerates a repeated natural key by taking the lowest surrogate key."""
    return lookup_key(df, dim, nk, sk, df_key=df_key, strict=False, **kw)


def lookup_key_current(
    df: DataFrame,
    dim: DataFrame,
    nk: str,
    sk: str,
    df_key: str | None = None,
    valid_to: str = "valid_to",
    open_end=None,
    **kw,
) -> DataFrame:
    """Strict lookup against the open versions of a versioned dimension, whatever the date of the row."""
    from starloom.operators.transforms import current_rows

    return lookup_key(df, current_rows(dim, valid_to, open_end), nk, sk, df_key=df_key, strict=True, **kw)
