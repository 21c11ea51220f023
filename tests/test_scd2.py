"""Type-2 history on a three-product catalogue through two change runs, in both history modes.

The catalogue, names and prices are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END
from starloom.operators.scd2 import PRODUCT_SPEC, scd2
from starloom.plans.dimensions import product_dimension, product_snapshot_for_dimension

ROCK = "Rockrider All-Mountain Black, 50"
SNAP1 = [(1, "Alpha", "10"), (316, "Blade", "20"), (400, "Gamma", "30")]
SNAP2 = [(316, "Blade L", "20"), (400, "Gamma", "30"), (1000, ROCK, "65.7854")]
SNAP3 = [(1, "Alpha", "10"), (316, "Blade", "20"), (400, "Gamma", "30"), (1000, ROCK, "70")]
W1, W2 = dt.date(2013, 12, 31), dt.date(2014, 6, 30)


def snap(spark, rows):
    df = spark.createDataFrame(
        [(i, n, Decimal(p)) for i, n, p in rows], "product_id bigint, name string, list_price decimal(19,4)"
    )
    return product_snapshot_for_dimension(df)


def rows(dim):
    return sorted(
        (r.product_key, r.product_id, r.product_name, r.current_price, r.valid_from, r.valid_to) for r in dim.collect()
    )


def t(s):
    return dt.datetime.fromisoformat(s)


def test_current_mode_golden(spark):
    first = product_dimension(
        spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in SNAP1], "product_id bigint, name string, list_price decimal(19,4)")
    )
    run1 = scd2(first, snap(spark, SNAP2), PRODUCT_SPEC, W1)
    dim1 = run1.dimension.checkpoint()
    classes1 = {(r.product_id, r.change_class) for r in run1.classes.collect()}
    assert classes1 == {(1, "deleted"), (316, "changed"), (1000, "new")}
    run2 = scd2(dim1, snap(spark, SNAP3), PRODUCT_SPEC, W2)
    got = rows(run2.dimension)
    start = t("2011-05-31")
    assert got == [
        (1, 1, "Alpha", Decimal("10.0000"), start, t("2013-12-31")),
        (2, 316, "Blade", Decimal("20.0000"), start, t("2013-12-31")),
        (3, 400, "Gamma", Decimal("30.0000"), start, OPEN_END),
        (4, 1000, ROCK, Decimal("65.7854"), t("2013-12-31 01:00"), t("2014-06-30")),
        (5, 316, "Blade L", Decimal("20.0000"), t("2013-12-31 01:00"), t("2014-06-30")),
        (6, 1, "Alpha", Decimal("10.0000"), t("2014-06-30 01:00"), OPEN_END),
        (7, 316, "Blade", Decimal("20.0000"), t("2014-06-30 01:00"), OPEN_END),
        (8, 1000, ROCK, Decimal("70.0000"), t("2014-06-30 01:00"), OPEN_END),
    ]


def test_all_history_mode_misses_returns_and_reverts(spark):
    first = product_dimension(
        spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in SNAP1], "product_id bigint, name string, list_price decimal(19,4)")
    )
    dim1 = scd2(first, snap(spark, SNAP2), PRODUCT_SPEC, W1, history="all").dimension.checkpoint()
    got = rows(scd2(dim1, snap(spark, SNAP3), PRODUCT_SPEC, W2, history="all").dimension)
    start = t("2011-05-31")
    assert got == [
        (1, 1, "Alpha", Decimal("10.0000"), start, t("2013-12-31")),
        (2, 316, "Blade", Decimal("20.0000"), start, t("2013-12-31")),
        (3, 400, "Gamma", Decimal("30.0000"), start, OPEN_END),
        (4, 1000, ROCK, Decimal("65.7854"), t("2013-12-31 01:00"), t("2014-06-30")),
        (5, 316, "Blade L", Decimal("20.0000"), t("2013-12-31 01:00"), OPEN_END),
        (6, 1000, ROCK, Decimal("70.0000"), t("2014-06-30 01:00"), OPEN_END),
    ]


def test_all_history_restamps_every_version_of_a_changed_member(spark):
    first = product_dimension(
        spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in SNAP1], "product_id bigint, name string, list_price decimal(19,4)")
    )
    dim1 = scd2(first, snap(spark, SNAP2), PRODUCT_SPEC, W1, history="all").dimension.checkpoint()
    renamed = [(1, "Alpha", "10"), (316, "Blade XL", "20"), (400, "Gamma", "30"), (1000, ROCK, "65.7854")]
    got = {r[0]: r[5] for r in rows(scd2(dim1, snap(spark, renamed), PRODUCT_SPEC, W2, history="all").dimension)}
    assert got[2] == t("2014-06-30") and got[5] == t("2014-06-30")


@pytest.mark.parametrize("history", ["current", "all"])
def test_unchanged_snapshot_changes_nothing(spark, history):
    first = product_dimension(
        spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in SNAP1], "product_id bigint, name string, list_price decimal(19,4)")
    )
    result = scd2(first, snap(spark, SNAP1), PRODUCT_SPEC, W1, history=history)
    assert rows(result.dimension) == rows(first)
    assert result.classes.count() == 0


def test_null_attribute_is_compared_null_safely(spark):
    schema = "product_id bigint, name string, list_price decimal(19,4)"
    base = spark.createDataFrame([(1, "A", None), (2, "B", None)], schema)
    first = product_dimension(base)
    after = spark.createDataFrame([(1, "A", None), (2, "B", Decimal("5"))], schema)
    result = scd2(first, product_snapshot_for_dimension(after), PRODUCT_SPEC, W1)
    assert {(r.product_id, r.change_class) for r in result.classes.collect()} == {(2, "changed")}


def test_empty_snapshot_closes_everything(spark):
    schema = "product_id bigint, name string, list_price decimal(19,4)"
    first = product_dimension(
        spark.createDataFrame([(i, n, Decimal(p)) for i, n, p in SNAP1], schema)
    )
    result = scd2(first, product_snapshot_for_dimension(spark.createDataFrame([], schema)), PRODUCT_SPEC, W1)
    assert result.dimension.where(F.col("valid_to") == F.lit(OPEN_END)).count() == 0
    assert result.dimension.count() == 3


@pytest.mark.parametrize("history", ["current", "all"])
def test_stepwise_equals_fused_on_extracts(spark, history):
    from conftest import scale_dir
    from starloom.jobs.shared import src
    from starloom.operators.changes import customer_snapshot, product_snapshot
    from starloom.operators.scd2 import CUSTOMER_SPEC, scd2_stepwise
    from starloom.plans.dimensions import customer_dimension, customer_snapshot_for_dimension, extract_individuals

    source_dir = scale_dir("sf0.01")
    products = src(spark, source_dir, "src_product")
    dim = product_dimension(products).checkpoint()
    snapshot = product_snapshot_for_dimension(product_snapshot(products, src(spark, source_dir, "product_changes"), 1))
    fused = scd2(dim, snapshot, PRODUCT_SPEC, W1, history).dimension
    assert rows(fused) == rows(scd2_stepwise(dim, snapshot, PRODUCT_SPEC, W1, history))

    customers, persons = src(spark, source_dir, "src_customer"), src(spark, source_dir, "src_person")
    cdim = customer_dimension(extract_individuals(customers, persons)).checkpoint()
    csnap = customer_snapshot_for_dimension(
        customer_snapshot(customers, persons, src(spark, source_dir, "customer_changes"), 1)
    )
    as_tuples = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_tuples(scd2(cdim, csnap, CUSTOMER_SPEC, W1, history).dimension) == as_tuples(
        scd2_stepwise(cdim, csnap, CUSTOMER_SPEC, W1, history)
    )


@pytest.mark.parametrize("history", ["current", "all"])
def test_collation_ignores_case_and_trailing_blanks(spark, history):
    schema = "product_id bigint, name string, list_price decimal(19,4)"
    first = product_dimension(spark.createDataFrame([(1, "Bolt", Decimal("1")), (2, "Nut", Decimal("2"))], schema))
    after = product_snapshot_for_dimension(
        spark.createDataFrame([(1, "bolt ", Decimal("1")), (2, "Nuts", Decimal("2"))], schema)
    )
    binary = scd2(first, after, PRODUCT_SPEC, W1, history)
    assert {r.product_id for r in binary.classes.collect()} == {1, 2}
    relaxed = scd2(first, after, PRODUCT_SPEC, W1, history, collation="UTF8_LCASE_RTRIM")
    assert {r.product_id for r in relaxed.classes.collect()} == {2}
