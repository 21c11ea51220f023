"""Type-2 slowly changing dimensions, maintained by diffing a source snapshot against the dimension.

No change log is read: a run compares today's snapshot with the dimension and classifies every member as new,
deleted, changed or unchanged. Old versions close at the previous watermark W (00:00) and new versions open at
W 01:00, so both ends of a validity interval are inclusive and consecutive versions never share an instant. Nothing
is deleted physically.

Two modes are offered:

* ``history="current"`` compares the snapshot with the open versions only. One full outer join of open versions and
  snapshot classifies everything, NULL-safely; a member that was deleted and returns gets a new version, and a value
  that is changed back is versioned again.
* ``history="all"`` compares with every version: a snapshot row equal to any earlier
  version counts as unchanged, a returning member stays closed, and closing rewrites the end of every version of a
  member, closed ones included.

New versions are keyed after the highest existing key: new members first, then changed ones, each in ascending
natural key, with the dense numbering of `assign_surrogate_keys`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime import checkpointed
from starloom.functions.dates import OPEN_END, as_date, at_midnight, ntz
from starloom.operators.keys import assign_surrogate_keys, max_key

NEW, DELETED, CHANGED = "new", "deleted", "changed"


@dataclass(frozen=True)
class DimensionSpec:
    """How a versioned dimension is keyed and which attributes it tracks."""

    surrogate_key: str
    natural_key: str
    tracked: tuple[str, ...]
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.natural_key, *self.tracked, self.valid_from, self.valid_to]


PRODUCT_SPEC = DimensionSpec("product_key", "product_id", ("product_name", "current_price"))
CUSTOMER_SPEC = DimensionSpec("individual_customer_key", "individual_customer_id", ("first_name", "last_name"))


@dataclass
class Scd2Result:
    """The whole dimension after a run, and the members the run classified (natural key, change class).

    Both are lazy and share one persisted classification; call `release` once they have been written.
    """

    dimension: DataFrame
    classes: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def _bounds(watermark: dt.date | str) -> tuple[Column, Column]:
    w = at_midnight(as_date(watermark))
    return (
        ntz(w),
        ntz(w + dt.timedelta(hours=1)),
    )


def _same(a: Column, b: Column, collation: str | None = None) -> Column:
    """NULL-safe equality; text compared under `collation` when one is given (binary otherwise)."""
    if collation is not None:
        a, b = F.collate(a, collation), F.collate(b, collation)
    return a.eqNullSafe(b)


def _text(df: DataFrame, cols) -> set[str]:
    from pyspark.sql.types import StringType

    return {c for c in cols if isinstance(df.schema[c].dataType, StringType)}


def _new_versions(
    rows: DataFrame, spec: DimensionSpec, start_after: int, opens: Column, open_end: dt.datetime
) -> DataFrame:
    """Key the rows (natural key, tracked attributes, class) as open versions: new before changed, by natural key."""
    order = [F.when(F.col("_sl_class") == NEW, 0).otherwise(1), F.col(spec.natural_key)]
    keyed = assign_surrogate_keys(rows, spec.surrogate_key, order, start_after=start_after)
    return keyed.select(
        spec.surrogate_key,
        spec.natural_key,
        *spec.tracked,
        opens.alias(spec.valid_from),
        ntz(open_end).alias(spec.valid_to),
    )


def scd2_current(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    watermark: dt.date | str,
    open_end: dt.datetime = OPEN_END,
    collation: str | None = None,
) -> Scd2Result:
    """One run against the open versions. `snapshot` holds the natural key and the tracked attributes, unique by key.

    Tracked text is compared byte for byte unless a `collation` is given (e.g. ``UTF8_LCASE_RTRIM`` to ignore case
    and trailing blanks).
    """
    closes, opens = _bounds(watermark)
    nk, sk = spec.natural_key, spec.surrogate_key
    end = ntz(open_end)
    is_open = F.col(spec.valid_to) == end
    dim = dim.select(*spec.columns)
    history = dim.where(~is_open | F.col(spec.valid_to).isNull())
    current = dim.where(is_open)
    snap = snapshot.select(F.col(nk).alias("_sl_nk"), *[F.col(c).alias(f"_sl_{c}") for c in spec.tracked])
    joined = current.join(snap, current[nk] == snap["_sl_nk"], "full_outer")
    differs = ~F.lit(True)
    text = _text(dim, spec.tracked)
    for c in spec.tracked:
        differs = differs | ~_same(F.col(c), F.col(f"_sl_{c}"), collation if c in text else None)
    change_class = (
        F.when(F.col(sk).isNull(), F.lit(NEW))
        .when(F.col("_sl_nk").isNull(), F.lit(DELETED))
        .when(differs, F.lit(CHANGED))
    )
    # The classification feeds the kept versions, the new versions and the classes: computed once.
    classified = joined.withColumn("_sl_class", change_class).persist(StorageLevel.MEMORY_AND_DISK)

    kept = classified.where(F.col(sk).isNotNull()).select(
        sk,
        nk,
        *spec.tracked,
        spec.valid_from,
        F.when(F.col("_sl_class").isin(DELETED, CHANGED), closes).otherwise(F.col(spec.valid_to)).alias(spec.valid_to),
    )
    incoming = classified.where(F.col("_sl_class").isin(NEW, CHANGED)).select(
        F.col("_sl_nk").alias(nk), *[F.col(f"_sl_{c}").alias(c) for c in spec.tracked], "_sl_class"
    )
    fresh = _new_versions(incoming, spec, max_key(dim, sk), opens, open_end)
    classes = classified.where(F.col("_sl_class").isNotNull()).select(
        F.coalesce(F.col(nk), F.col("_sl_nk")).alias(nk), F.col("_sl_class").alias("change_class")
    )
    return Scd2Result(history.unionByName(kept).unionByName(fresh), classes, (classified,))


def scd2_all_history(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    watermark: dt.date | str,
    open_end: dt.datetime = OPEN_END,
    collation: str | None = None,
) -> Scd2Result:
    """One run against every version (see the module notes)."""
    closes, opens = _bounds(watermark)
    nk, sk = spec.natural_key, spec.surrogate_key
    dim = dim.select(*spec.columns)
    snap = snapshot.select(nk, *spec.tracked).persist(StorageLevel.MEMORY_AND_DISK)
    known = dim.select(nk).distinct()

    new = snap.join(known, nk, "left_anti").withColumn("_sl_class", F.lit(NEW))
    deleted = known.join(snap.select(nk), nk, "left_anti").withColumn("_sl_class", F.lit(DELETED))
    versions = dim.select(*[F.col(c).alias(f"_sl_{c}") for c in (nk, *spec.tracked)])
    match = _same(F.col(nk), F.col(f"_sl_{nk}"))
    text = _text(dim, spec.tracked)
    for c in spec.tracked:
        match = match & _same(F.col(c), F.col(f"_sl_{c}"), collation if c in text else None)
    changed = (
        snap.join(known, nk, "left_semi").join(versions, match, "left_anti").withColumn("_sl_class", F.lit(CHANGED))
    )

    closing = deleted.select(nk).unionByName(changed.select(nk))
    marked = dim.join(closing.withColumn("_sl_close", F.lit(True)), nk, "left")
    updated = marked.select(
        sk,
        nk,
        *spec.tracked,
        spec.valid_from,
        F.when(F.col("_sl_close"), closes).otherwise(F.col(spec.valid_to)).alias(spec.valid_to),
    )
    fresh = _new_versions(new.unionByName(changed), spec, max_key(dim, sk), opens, open_end)
    classes = (
        new.select(nk, "_sl_class")
        .unionByName(deleted.select(nk, "_sl_class"))
        .unionByName(changed.select(nk, "_sl_class"))
        .withColumnRenamed("_sl_class", "change_class")
    )
    return Scd2Result(updated.unionByName(fresh), classes, (snap,))


def scd2(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    watermark: dt.date | str,
    history: str = "current",
    open_end: dt.datetime = OPEN_END,
    collation: str | None = None,
) -> Scd2Result:
    """Run one type-2 update in the chosen history mode."""
    if history == "current":
        return scd2_current(dim, snapshot, spec, watermark, open_end, collation)
    if history == "all":
        return scd2_all_history(dim, snapshot, spec, watermark, open_end, collation)
    raise ValueError(f"history must be 'current' or 'all', not {history!r}")


# -- The same run, step by step ------------------------------------------------------------------------------------
#
# The four steps of a run, one after another. Composed in this order they give exactly the fused run
# above (the tests check it); they are kept for callers that need one step alone, e.g. only expiring deleted members.


def _open(dim: DataFrame, spec: DimensionSpec, open_end: dt.datetime) -> DataFrame:
    return dim.where(F.col(spec.valid_to) == ntz(open_end))


def _compared(dim: DataFrame, spec: DimensionSpec, history: str, open_end: dt.datetime) -> DataFrame:
    """The versions a run compares against: the open ones, or all of them."""
    return _open(dim, spec, open_end) if history == "current" else dim


def scd2_insert_new(
    dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, watermark, history: str = "current",
    open_end: dt.datetime = OPEN_END,
) -> DataFrame:
    """Add an open version for each snapshot member the compared versions lack."""
    _, opens = _bounds(watermark)
    nk = spec.natural_key
    dim = dim.select(*spec.columns)
    new = snapshot.select(nk, *spec.tracked).join(
        _compared(dim, spec, history, open_end).select(nk), nk, "left_anti"
    ).withColumn("_sl_class", F.lit(NEW))
    return dim.unionByName(_new_versions(new, spec, max_key(dim, spec.surrogate_key), opens, open_end))


def scd2_expire_deleted(
    dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, watermark, history: str = "current",
    open_end: dt.datetime = OPEN_END,
) -> DataFrame:
    """Close the members missing from the snapshot: their open version, or every version in all-history mode."""
    closes, _ = _bounds(watermark)
    nk = spec.natural_key
    dim = dim.select(*spec.columns)
    gone = dim.select(nk).distinct().join(snapshot.select(nk), nk, "left_anti").withColumn("_sl_gone", F.lit(True))
    marked = dim.join(gone, nk, "left")
    close = F.col("_sl_gone") & (
        (F.col(spec.valid_to) == ntz(open_end)) if history == "current" else F.lit(True)
    )
    return marked.select(
        *[F.when(close, closes).otherwise(F.col(c)).alias(c) if c == spec.valid_to else F.col(c) for c in spec.columns]
    )


def scd2_detect_changed(
    dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, history: str = "current",
    open_end: dt.datetime = OPEN_END,
) -> DataFrame:
    """Snapshot rows of known members whose tracked attributes equal none of the compared versions (NULL-safe)."""
    from starloom.operators.transforms import except_rows

    nk = spec.natural_key
    cols = [nk, *spec.tracked]
    compared = _compared(dim, spec, history, open_end).select(*cols)
    return except_rows(snapshot.select(*cols), compared).join(compared.select(nk).distinct(), nk, "left_semi")


def scd2_version_changed(
    dim: DataFrame, changed: DataFrame, spec: DimensionSpec, watermark, history: str = "current",
    open_end: dt.datetime = OPEN_END,
) -> DataFrame:
    """Close the earlier version(s) of each changed member and add an open version with the new values."""
    closes, opens = _bounds(watermark)
    nk = spec.natural_key
    dim = dim.select(*spec.columns)
    hit = changed.select(nk).distinct().withColumn("_sl_hit", F.lit(True))
    marked = dim.join(hit, nk, "left")
    close = F.col("_sl_hit") & (
        (F.col(spec.valid_to) == ntz(open_end)) if history == "current" else F.lit(True)
    )
    closed = marked.select(
        *[F.when(close, closes).otherwise(F.col(c)).alias(c) if c == spec.valid_to else F.col(c) for c in spec.columns]
    )
    rows = changed.select(nk, *spec.tracked).withColumn("_sl_class", F.lit(CHANGED))
    return closed.unionByName(_new_versions(rows, spec, max_key(dim, spec.surrogate_key), opens, open_end))


def scd2_stepwise(
    dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, watermark, history: str = "current",
    open_end: dt.datetime = OPEN_END,
) -> DataFrame:
    """New, then deleted, then changed, each step reading what the previous one produced."""
    step1 = checkpointed(scd2_insert_new(dim, snapshot, spec, watermark, history, open_end))
    step2 = checkpointed(scd2_expire_deleted(step1, snapshot, spec, watermark, history, open_end))
    changed = scd2_detect_changed(step2, snapshot, spec, history, open_end)
    return scd2_version_changed(step2, changed, spec, watermark, history, open_end)


def scd2_products(dim: DataFrame, products: DataFrame, watermark, history: str = "current") -> Scd2Result:
    """One run on the product dimension from a catalogue snapshot (product_id, name, list_price)."""
    from starloom.plans.dimensions import product_snapshot_for_dimension

    return scd2(dim, product_snapshot_for_dimension(products), PRODUCT_SPEC, watermark, history)


def scd2_customers(dim: DataFrame, individuals: DataFrame, watermark, history: str = "current") -> Scd2Result:
    """One run on the customer dimension from a private-buyer snapshot (customer_id, first_name, last_name)."""
    from starloom.plans.dimensions import customer_snapshot_for_dimension

    return scd2(dim, customer_snapshot_for_dimension(individuals), CUSTOMER_SPEC, watermark, history)
