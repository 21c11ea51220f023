"""Constraint checks find planted violations and stay quiet on clean input; approximate counts stay within 5%."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck_for, scale_dir
from starloom.jobs import reports
from starloom.operators import quality as q


def t(s):
    return dt.datetime.fromisoformat(s)


def test_versioned_integrity_finds_planted_problems(spark):
    dim = spark.createDataFrame(
        [
            (1, 100, t("2011-05-31"), t("2013-12-31")),
            (2, 100, t("2013-12-31 01:00"), t("9999-12-31")),  # clean history
            (3, 200, t("2011-05-31"), t("9999-12-31")),
            (4, 200, t("2013-12-31"), t("9999-12-31")),  # two open, overlapping
            (5, 300, t("2014-01-02"), t("2014-01-01")),  # reversed
            (5, 400, t("2011-05-31"), t("9999-12-31")),  # key reused
        ],
        "product_key bigint, product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    got = {(r.natural_id, r.rule) for r in q.versioned_integrity(dim, "product", "product_id", "product_key").collect()}
    assert got == {
        (200, "open_versions"),
        (200, "overlap"),
        (300, "reversed"),
        (300, "key_reused"),
        (400, "key_reused"),
    }


def test_check_domain_unique_foreign_key(spark):
    df = spark.createDataFrame([(1, "x" * 51, 40000), (1, "x" * 51, 40000), (2, "é", None)], "id bigint, n string, q int")
    got = q.check_domain(df, "t", "id", {"n": q.too_long("n", 50), "q": q.outside("q", -32768, 32767)}).collect()
    assert sorted((r.row_id, r.column_name) for r in got) == [(1, "n"), (1, "q")]
    assert q.check_unique(df, ["id"]).collect()[0]["count"] == 2
    dim = spark.createDataFrame([(2,)], "id bigint")
    assert [r.id for r in q.check_foreign_key(df, dim, "id").collect()] == [1, 1]
    assert q.check_not_null(df, ["q"]).count() == 1


def test_approx_monthly_buyers_within_bounds(spark):
    source_dir = scale_dir("sf0.01")
    con = duck_for(source_dir)
    exact = {
        m: (o, b)
        for m, o, b in con.sql(
            "SELECT date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_id) FROM src_order_header "
            "WHERE online_order_flag AND CAST(order_date AS DATE) BETWEEN DATE '2011-01-01' AND DATE '2014-06-30' "
            "GROUP BY 1"
        ).fetchall()
    }
    got = {r.month: (r.orders, r.buyers_approx) for r in reports.approx_monthly_buyers(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for month, (orders, buyers) in exact.items():
        assert got[month][0] == orders
        tolerance = 0 if buyers < 100 else 0.05 * buyers
        assert abs(got[month][1] - buyers) <= tolerance


def test_overlap_found_when_one_member_spans_many_partitions(spark):
    # one made-up member with many back-to-back versions, one planted overlap deep inside, spread over partitions
    rows = []
    start = dt.datetime(2000, 1, 1)
    for i in range(400):
        begin = start + dt.timedelta(days=2 * i)
        rows.append((i + 1, 7, begin, begin + dt.timedelta(days=1)))
    rows.append((1000, 7, dt.datetime(2000, 6, 1, 12), dt.datetime(2000, 6, 1, 13)))  # inside another version
    rows += [(2000 + i, 8 + i, start, start) for i in range(50)]
    dim = spark.createDataFrame(
        rows, "product_key bigint, product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ).repartition(13)
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {r.product_id for r in q.overlapping_versions(dim, "product_id", "product_key").collect()}
        clean = dim.where("product_key <> 1000")
        assert q.overlapping_versions(clean, "product_id", "product_key").count() == 0
        # the planted version sits in the middle of the member's history, far from its first partition
        late = dim.where("product_key = 1000 or product_key > 300")
        assert {r.product_id for r in q.overlapping_versions(late, "product_id", "product_key").collect()} == set()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == {7}
