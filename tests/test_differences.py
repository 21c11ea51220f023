"""Differences between two states of a table against a comparison in plain Python. Rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from conftest import scale_dir
from starloom.jobs import loads
from starloom.jobs.shared import sources_for_batch
from starloom.operators.differences import differences
from starloom.plans import pipelines as pl
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_work_dir

SCHEMA = "day int, id int, n int, m int"


def compared(kept: dict, new: dict) -> set:
    changes = set()
    for key in kept.keys() | new.keys():
        a, b = kept.get(key), new.get(key)
        if a != b:
            a, b = a or (None, None), b or (None, None)
            change = "added" if key not in kept else "removed" if key not in new else "changed"
            changes.add((*key, change, a[0], b[0], a[1], b[1]))
    return changes


def test_differences_equal_a_plain_comparison(spark):
    rng = random.Random(2)
    kept = {(d, i): (rng.choice([None, 1, 2]), rng.choice([None, 1])) for d in range(12) for i in range(9)}
    new = dict(kept)
    for key in rng.sample(sorted(kept), 12):
        new[key] = (rng.choice([None, 1, 2]), rng.choice([None, 1]))
    for key in rng.sample(sorted(kept), 5):
        del new[key]
    new |= {(3, 100): (None, None), (50, 1): (1, 1)}
    new[0, 0], kept[0, 0] = (None, 1), (1, None)  # a null in another place
    a, b = (spark.createDataFrame([(*k, *v) for k, v in t.items()], SCHEMA) for t in (kept, new))
    got = [tuple(r) for r in differences(a, b, ["day", "id"], ["n", "m"], part="day").collect()]
    assert len(got) == len(set(got)) and set(got) == compared(kept, new)
    assert differences(a, a, ["day", "id"], ["n", "m"], part="day").count() == 0
    assert differences(a.limit(0), b, ["day", "id"], ["n", "m"], part="day").count() == len(new)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_turn_the_kept_fact_into_the_reload(spark, scale):
    source_dir = scale_dir(scale)
    kept = loads.punctual_warehouse(spark, source_dir)
    before = kept.watermark(), len(kept.history())
    root = new_work_dir(spark, "reload-test")
    pl.initial_load(spark, root, sources_for_batch(spark, source_dir, 2), watermark="2014-06-30")
    old, new = ({tuple(r)[:3]: tuple(r)[3:] for r in loads.sales_by_source_ids(wh).collect()} for wh in (kept, Warehouse(spark, root)))
    got = [tuple(r) for r in loads.reload_preview(spark, source_dir).collect()]
    assert got and len(got) == len(set(got)) and set(got) == compared(old, new)
    assert (kept.refresh().watermark(), len(kept.history())) == before
