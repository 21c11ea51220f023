"""Applying keyed change batches (insert, update, delete) to a source snapshot.

The catalogue and the customer accounts arrive as a base extract plus change batches. Replaying the changes row by
row is a fold per key, but its outcome only depends on two rows per key: the last change overall, and the last insert
or delete. Both are found by one aggregation (`max_by` over the change order), which Spark combines map-side, so a key
with millions of changes still costs one partial row per task. The result is then joined to the base extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "I", "U", "D"


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    through_batch: int | None = None,
    order_cols: Sequence[str] = ("batch_id", "change_id"),
    op_col: str = "op",
    changed_flag: str | None = None,
) -> DataFrame:
    """The snapshot after applying `changes` (batches up to `through_batch`) to `base`.

    Changes apply per key in `order_cols` order; identical repeated rows apply once. 'D' removes the key if present;
    'I' inserts it or replaces its values; 'U' replaces the values of a present key and is ignored otherwise. Values
    are taken as given, NULL included. Returns `key` and `value_cols`, plus a boolean `changed_flag` column, when
    named, that is true for keys whose values come from a change.
    """
    if through_batch is not None:
        changes = changes.where(F.col(order_cols[0]) <= F.lit(through_batch))
    order = F.struct(*[F.col(c) for c in order_cols])
    summary = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_sl_last"),
        F.max(F.when(F.col(op_col).isin(INSERT, DELETE), F.struct(*[F.col(c) for c in order_cols], F.col(op_col)))).alias(
            "_sl_last_id"
        ),
    )
    base_side = base.select(key, *value_cols).withColumn("_sl_in_base", F.lit(True))
    joined = base_side.join(summary, key, "full_outer")
    last_id_op = F.col("_sl_last_id")[op_col]
    present = (
        F.when(last_id_op == INSERT, F.lit(True))
        .when(last_id_op == DELETE, F.lit(False))
        .otherwise(F.coalesce(F.col("_sl_in_base"), F.lit(False)))
    )
    from_change = F.col("_sl_last").isNotNull()
    out = [F.col(key)]
    for c in value_cols:
        out.append(F.when(from_change, F.col("_sl_last")[c]).otherwise(F.col(c)).alias(c))
    if changed_flag:
        out.append(from_change.alias(changed_flag))
    return joined.where(present).select(*out)


def product_snapshot(products: DataFrame, product_changes: DataFrame, through_batch: int) -> DataFrame:
    """The catalogue (product_id, name, list_price) after change batches up to `through_batch`."""
    return apply_changes(
        products.select("product_id", "name", "list_price"),
        product_changes,
        "product_id",
        ["name", "list_price"],
        through_batch=through_batch,
    )


def customer_snapshot(
    customers: DataFrame, persons: DataFrame, customer_changes: DataFrame, through_batch: int
) -> DataFrame:
    """Private buyers (customer_id, first_name, last_name) after customer change batches up to `through_batch`.

    A change carries the account's whole state, names included. An account never changed takes its names from its
    person, and only counts when that person exists; a changed account takes them from its last change.
    """
    state = ["person_id", "store_id", "first_name", "last_name"]
    base = customers.select(
        "customer_id",
        "person_id",
        "store_id",
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
    )
    accounts = apply_changes(
        base,
        customer_changes,
        "customer_id",
        state,
        through_batch=through_batch,
        changed_flag="_sl_changed",
    )
    individuals = accounts.where(F.col("person_id").isNotNull() & F.col("store_id").isNull())
    names = persons.select(
        F.col("business_entity_id").alias("_sl_person"),
        F.col("first_name").alias("_sl_first"),
        F.col("last_name").alias("_sl_last"),
    )
    joined = individuals.join(names, individuals["person_id"] == names["_sl_person"], "left")
    return joined.where(F.col("_sl_changed") | F.col("_sl_person").isNotNull()).select(
        "customer_id",
        F.when(F.col("_sl_changed"), F.col("first_name")).otherwise(F.col("_sl_first")).alias("first_name"),
        F.when(F.col("_sl_changed"), F.col("last_name")).otherwise(F.col("_sl_last")).alias("last_name"),
    )
