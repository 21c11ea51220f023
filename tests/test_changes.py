"""Change batches applied by one aggregation must equal a row-by-row replay.

The catalogue and change rows are generated at random for the test.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from starloom.operators.changes import apply_changes, customer_snapshot
from tests_support import replay


def random_case(seed: int):
    rng = random.Random(seed)
    base = {k: (f"n{k}", Decimal(k)) for k in rng.sample(range(12), 6)}
    changes = []
    for change_id in range(1, 40):
        key = rng.randrange(14)
        op = rng.choice("IUD")
        name = None if op == "D" else rng.choice([None, f"v{change_id}", f"n{key}"])
        price = None if op == "D" else rng.choice([None, Decimal(change_id)])
        changes.append((change_id, rng.choice([1, 2]), op, key, name, price))
    # some rows delivered twice
    changes += rng.sample(changes, 5)
    return base, changes


@pytest.mark.parametrize("seed", range(6))
def test_apply_changes_equals_replay(spark, seed):
    base, changes = random_case(seed)
    base_df = spark.createDataFrame(
        [(k, n, p) for k, (n, p) in base.items()], "product_id bigint, name string, list_price decimal(19,4)"
    )
    changes_df = spark.createDataFrame(
        changes, "change_id bigint, batch_id int, op string, product_id bigint, name string, list_price decimal(19,4)"
    )
    for through in (1, 2):
        got = {
            r.product_id: (r.name, r.list_price)
            for r in apply_changes(base_df, changes_df, "product_id", ["name", "list_price"], through).collect()
        }
        expected = replay(base, changes, through)
        assert got == expected


def test_customer_snapshot_names(spark):
    # accounts and persons below are made up for the test
    customers = spark.createDataFrame(
        [(10, 110, None), (11, 111, 5), (12, None, 6), (13, 999, None), (14, 114, None)],
        "customer_id bigint, person_id bigint, store_id bigint",
    )
    persons = spark.createDataFrame(
        [(110, "Ann", None), (111, "Bo", "Li"), (114, "Cy", "Do")],
        "business_entity_id bigint, first_name string, last_name string",
    )
    changes = spark.createDataFrame(
        [
            (1, 1, "U", 14, 114, 7, "Cy", "Do"),  # gains a store
            (2, 1, "I", 20, 555, None, "New", None),  # new account, person unknown to the extract
            (3, 1, "U", 99, 1, None, "Ghost", "X"),  # update of a missing account: ignored
            (4, 2, "U", 14, 114, None, "Cy", "Do2"),  # loses the store again, new last name
            (5, 2, "D", 10, None, None, None, None),
        ],
        "change_id bigint, batch_id int, op string, customer_id bigint, person_id bigint, store_id bigint, "
        "first_name string, last_name string",
    )
    snap = lambda b: sorted(tuple(r) for r in customer_snapshot(customers, persons, changes, b).collect())
    assert snap(0) == [(10, "Ann", None), (14, "Cy", "Do")]
    assert snap(1) == [(10, "Ann", None), (20, "New", None)]
    assert snap(2) == [(14, "Cy", "Do2"), (20, "New", None)]
