"""Row-level operators of the loads: conforming, filters, repairs, validity stamps, set differences and windows.

Each takes and returns a DataFrame and adds nothing but built-in expressions to the plan, so Catalyst can still push
filters and prune columns through them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END, as_date, at_midnight, ntz
from starloom.functions.money import AMOUNT_TYPE

UNKNOWN = "Unknown"


def conform(df: DataFrame, mapping: Mapping[str, Column | str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and convert: each target name takes its source column or expression, cast when typed."""
    types = types or {}
    cols = []
    for target, source in mapping.items():
        c = F.col(source) if isinstance(source, str) else source
        if target in types:
            c = c.cast(types[target])
        cols.append(c.alias(target))
    return df.select(*cols)


def parse_date(s: Column | str) -> Column:
    """A date given as 'yyyyMMdd' or ISO 'yyyy-MM-dd'; anything else is NULL."""
    s = F.col(s) if isinstance(s, str) else s
    return F.coalesce(F.try_to_date(s, "yyyyMMdd"), F.try_to_date(s, "yyyy-MM-dd"))


def filter_individuals(customers: DataFrame, person_col: str = "person_id", store_col: str = "store_id") -> DataFrame:
    """Private buyers: accounts with a person and no store."""
    return customers.where(F.col(person_col).isNotNull() & F.col(store_col).isNull())


def filter_online(orders: DataFrame, flag_col: str = "online_order_flag") -> DataFrame:
    """Orders placed online; a NULL flag counts as not online."""
    return orders.where(F.col(flag_col) == F.lit(True))


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = UNKNOWN) -> DataFrame:
    """Replace NULL in the given text columns; empty strings and blanks are kept as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Assign columns on the rows matching `cond` (all rows when omitted), leaving other rows unchanged."""
    if cond is None:
        return df.withColumns(dict(assignments))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def stamp_validity(
    df: DataFrame,
    valid_from: dt.datetime,
    open_end: dt.datetime = OPEN_END,
    from_col: str = "valid_from",
    to_col: str = "valid_to",
) -> DataFrame:
    """Give every row the same validity start and the open end."""
    return df.withColumns(
        {
            from_col: ntz(valid_from),
            to_col: ntz(open_end),
        }
    )


def current_rows(dim: DataFrame, valid_to: str = "valid_to", open_end: dt.datetime | None = None) -> DataFrame:
    """The open version of each member: rows whose validity ends at the open end."""
    return dim.where(F.col(valid_to) == ntz(open_end or OPEN_END))


def computed_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Derive stored columns from their own row, as done before every write."""
    return df.withColumns(dict(exprs))


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of `df` whose key is among `keys` (`IN (subquery)`)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str | None = None) -> DataFrame:
    """Rows of `df` whose key is not among `keys`, with SQL `NOT IN` semantics.

    A NULL among `keys` makes `NOT IN` unknown for every row, so the result is empty; a NULL key in `df` never
    qualifies. Whether `keys` holds a NULL is one scalar, read before the plan is built.
    """
    right_on = right_on or left_on
    k = keys.select(F.col(right_on).alias("_sl_k"))
    if k.where(F.col("_sl_k").isNull()).limit(1).count() > 0:
        return df.limit(0)
    return df.where(F.col(left_on).isNotNull()).join(k, F.col(left_on) == F.col("_sl_k"), "left_anti")


def scalar(control: DataFrame, col: str):
    """The value of `col` in a one-row control table; NULL (None) when the table is empty."""
    row = control.select(col).limit(1).first()
    return None if row is None else row[0]


def with_scalar(df: DataFrame, control: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Attach the single value of a one-row control table to every row as a literal; an empty table gives NULL."""
    dtype = control.schema[col].dataType
    return df.withColumn(alias or col, F.lit(scalar(control, col)).cast(dtype))


def except_keys(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Distinct keys of `left` absent from `right`, NULLs compared as equal (`EXCEPT`)."""
    return left.select(key).subtract(right.select(F.col(right_key or key).alias(key)))


def except_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Whole-row difference chained left to right, `(A - B) - C`, without duplicates and NULL-safe."""
    out = first
    for other in others:
        out = out.subtract(other.select(*first.columns))
    return out


def merge_to_grain(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Sum measures per grain key; NULL keys group together.

    `measures` maps each output column to (input column, output type). Decimal sums are exact; the partial
    aggregation runs before the shuffle, so a hot key costs one row per map task.
    """
    aggs = []
    for out, (src, dtype) in measures.items():
        if dtype.startswith("decimal"):
            aggs.append(F.sum(F.col(src).cast(AMOUNT_TYPE)).cast(dtype).alias(out))
        else:
            aggs.append(F.sum(F.col(src).cast("bigint")).cast(dtype).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def dealt_by(df: DataFrame, key: str, rows: int = 500_000) -> DataFrame:
    """`df` partitioned by `key` into parts of about `rows` rows, so that what a task holds doesn't grow with the table.

    There are at least as many parts as Spark's default parallelism. Rows of one key stay together.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(parts, key)


def likely_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`df` without most of the rows whose `key` is not in `keys`; no other row is lost.

    For a large table of which a join keeps a small part: what is dropped here need not be shuffled. Every key of `keys`
    sets one of at least eight times as many bits, which are broadcast: 32 MB at most, however many keys there are.
    """
    size = min(max(8 * keys.count(), 1 << 15), 1 << 28)
    # A bucket has 2^15 bits, kept as 512 numbers of 64 bits.
    cell = F.pmod(F.xxhash64(key), F.lit(size)) + 1
    marked = keys.where(F.col(key).isNotNull()).select(F.bitmap_bucket_number(cell).alias("_sl_bucket"), F.bitmap_bit_position(cell).alias("bit"))
    word = lambda i: F.conv(F.hex(F.substring("bits", i * 8 + 1, F.lit(8))), 16, -10).cast("long")
    words = F.transform(F.sequence(F.lit(0), F.lit(511)), word).alias("_sl_words")
    marks = marked.groupBy("_sl_bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).select("_sl_bucket", words)
    bit = F.bitmap_bit_position(cell)
    place = F.shiftright(bit, 6).cast("int")
    # Bytes rise from left to right, bits within a byte from right to left.
    shift = (F.lit(56) - F.shiftleft(F.shiftright(bit, 3).bitwiseAND(F.lit(7)), 3) + bit.bitwiseAND(F.lit(7))).cast("int")
    found = df.withColumn("_sl_bucket", F.bitmap_bucket_number(cell)).join(F.broadcast(marks), "_sl_bucket")
    return found.where(F.getbit(F.get("_sl_words", place), shift) == 1).select(*df.columns)


def day_window(
    df: DataFrame, col: str, after: dt.date | str | None = None, through: dt.date | str | None = None
) -> DataFrame:
    """Rows whose timestamp falls on a day in (after, through]; either bound may be open.

    Both bounds are written as timestamp comparisons at midnight so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if after is not None:
        start = at_midnight(as_date(after) + dt.timedelta(days=1))
        cond = cond & (F.col(col) >= ntz(start))
    if through is not None:
        end = at_midnight(as_date(through) + dt.timedelta(days=1))
        cond = cond & (F.col(col) < ntz(end))
    return df.where(cond)


def history_window(df: DataFrame, col: str, watermark: dt.date | str) -> DataFrame:
    """Rows on or before the watermark day, the whole day included."""
    return day_window(df, col, through=watermark)


def incremental_window(
    df: DataFrame, col: str, watermark: dt.date | str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Rows strictly after the watermark day and, when given, on or before `as_of`."""
    return day_window(df, col, after=watermark, through=as_of)
