"""Surrogate keys are dense, follow the natural key and ignore partitioning; lookups never fan out."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException


from starloom.operators.keys import assign_surrogate_keys, lookup_key, lookup_key_first


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_dense_and_partitioning_free(spark, partitions):
    ids = [7, 3, 100, 42, 5, 8, 1000, 2, 64, 9]
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id bigint, name string").repartition(partitions)
    got = {r.id: r.k for r in assign_surrogate_keys(df, "k", ["id"], start_after=10).collect()}
    assert got == {i: 11 + rank for rank, i in enumerate(sorted(ids))}


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert assign_surrogate_keys(df, "k", ["id"]).count() == 0


def test_lookup_strict_fails_on_a_probed_duplicate(spark):
    dim = spark.createDataFrame([(1, 10), (2, 11), (1, 12)], "nk bigint, sk bigint")
    facts = spark.createDataFrame([(1,), (3,)], "nk bigint")
    with pytest.raises(PySparkException):
        lookup_key(facts, dim, "nk", "sk").collect()


def test_lookup_first_takes_lowest_key_and_keeps_rows(spark):
    dim = spark.createDataFrame([(1, 12), (2, 11), (1, 10)], "nk bigint, sk bigint")
    facts = spark.createDataFrame([(1,), (1,), (3,), (None,)], "nk bigint")
    got = sorted(lookup_key_first(facts, dim, "nk", "sk").select("sk").collect(), key=lambda r: (r.sk is None, r.sk))
    assert [r.sk for r in got] == [10, 10, None, None]


def test_strict_lookup_fails_only_for_probed_keys(spark):
    dim = spark.createDataFrame([(1, 10), (2, 11), (2, 12)], "nk bigint, sk bigint")
    assert lookup_key(spark.createDataFrame([(1,)], "nk bigint"), dim, "nk", "sk").first().sk == 10
    with pytest.raises(Exception, match="matches several rows"):
        lookup_key(spark.createDataFrame([(1,), (2,)], "nk bigint"), dim, "nk", "sk").collect()
