"""Scalar functions and row operators on small made-up inputs, including awkward values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import actual_unit_price, case_map, date_shift, month_name, month_name_case
from starloom.operators import transforms as tr
from starloom.plans.dimensions import calendar_dimension, extend_calendar


def test_month_names_and_case(spark):
    df = spark.createDataFrame([(dt.date(2014, 9, 1), 9), (dt.date(2012, 2, 29), 13)], "d date, m int")
    got = df.select(month_name("d").alias("a"), month_name_case("m").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("September", "September"), ("February", None)]
    assert df.select(case_map("m", {9: "x"}).alias("c")).collect()[1].c is None


def test_date_shift_keeps_timestamps_zone_free(spark):
    df = spark.createDataFrame([(dt.date(2013, 12, 31),)], "d date")
    row = df.select(
        date_shift("d", "hour", 1).alias("h"), date_shift("d", "dd", -1).alias("p"), date_shift("d", "year", 1).alias("y")
    ).first()
    assert row.h == dt.datetime(2013, 12, 31, 1, 0)
    assert row.p == dt.date(2013, 12, 30)
    assert row.y == dt.date(2014, 12, 31)


def test_actual_unit_price_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("10.0001"), Decimal("0.5"))], "p decimal(19,4), r decimal(19,4)")
    assert df.select(actual_unit_price("p", "r").alias("a")).first().a == Decimal("5.0001")


def test_anti_join_has_not_in_semantics(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    keys = spark.createDataFrame([(2,)], "k bigint")
    assert sorted(r.k for r in tr.anti_join(df, keys, "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert tr.anti_join(df, with_null, "k").count() == 0


def test_except_rows_is_null_safe_and_distinct(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([(2, "x")], "k bigint, v string")
    assert [tuple(r) for r in tr.except_rows(a, b).collect()] == [(1, None)]
    assert tr.except_keys(a, b, "k").collect()[0].k == 1


def test_fill_unknown_keeps_empty_and_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "n string")
    assert [r.n for r in tr.fill_unknown(df, ["n"]).collect()] == ["Unknown", "", " "]


def test_day_windows_include_whole_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2013, 12, 31, 23, 59),), (dt.datetime(2014, 1, 1),), (dt.datetime(2014, 3, 31, 12),)],
        "t timestamp_ntz",
    )
    assert tr.history_window(df, "t", "2013-12-31").count() == 1
    assert tr.incremental_window(df, "t", "2013-12-31", "2014-03-31").count() == 2


def test_merge_to_grain_groups_null_keys_together(spark):
    df = spark.createDataFrame(
        [(None, 1, Decimal("1.5")), (None, 2, Decimal("2.5")), (7, 40000, Decimal("1"))], "k bigint, q int, t decimal(38,6)"
    )
    got = sorted(
        (r.k is None, r.qty, r.total)
        for r in tr.merge_to_grain(df, ["k"], {"qty": ("q", "int"), "total": ("t", "decimal(38,6)")}).collect()
    )
    assert got == [(False, 40000, Decimal("1.000000")), (True, 3, Decimal("4.000000"))]


def test_update_where_and_parse_date(spark):
    df = spark.createDataFrame([(1, "20140331"), (2, "2014-03-31"), (3, "junk")], "k int, s string")
    out = tr.update_where(df, {"k": F.lit(0)}, F.col("k") > 1).select("k", tr.parse_date("s").alias("d")).collect()
    assert [(r.k, r.d) for r in out] == [(1, dt.date(2014, 3, 31)), (0, dt.date(2014, 3, 31)), (0, None)]


def test_calendar_covers_leap_day_and_extends(spark):
    cal = calendar_dimension(spark, "2012-02-28", "2012-03-01")
    assert [(r.date_key, r.date_sql, r.month_name) for r in cal.collect()] == [
        (1, dt.date(2012, 2, 28), "February"),
        (2, dt.date(2012, 2, 29), "February"),
        (3, dt.date(2012, 3, 1), "March"),
    ]
    assert calendar_dimension(spark, "2011-01-01", "2014-12-31", include_last_day=False).count() == 1460
    ext = extend_calendar(spark, cal, "2012-03-03")
    assert [(r.date_key, r.date_sql) for r in ext.collect()] == [(4, dt.date(2012, 3, 2)), (5, dt.date(2012, 3, 3))]
    assert extend_calendar(spark, cal, "2012-03-01") is None


def test_wall_clock_literals_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1,)], "k int")
            row = tr.stamp_validity(df, dt.datetime(2011, 5, 31)).first()
            assert (row.valid_from, row.valid_to) == (dt.datetime(2011, 5, 31), dt.datetime(9999, 12, 31))
            ts = spark.range(1).select(
                F.lit("2013-12-31 23:59:59").cast("timestamp_ntz").alias("a"),
                F.lit("2014-01-01 00:00:00").cast("timestamp_ntz").alias("b"),
            )
            late = ts.select(F.col("a").alias("t")).unionByName(ts.select(F.col("b").alias("t")))
            assert tr.history_window(late, "t", "2013-12-31").count() == 1
            assert tr.incremental_window(late, "t", "2013-12-31").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_dealt_by_a_key_fill_parts_of_bounded_size(spark):
    rows = spark.range(40_000).selectExpr("id div 4 as key")
    dealt = tr.dealt_by(rows, "key", rows=1000)
    parts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.countDistinct("key").alias("keys")).collect()
    assert len(parts) == 40 and max(p.n for p in parts) < 1500
    assert sum(p["keys"] for p in parts) == 10_000  # no key in two parts


def test_rows_likely_among_keys_keep_every_row_of_a_key(spark):
    rows = spark.range(-30_000, 30_000).selectExpr("id div 2 as key", "id").unionByName(spark.sql("SELECT CAST(NULL AS long) AS key, 1L AS id"))
    keys = spark.range(-20_000, 40_000, 100).selectExpr("id as key").unionByName(spark.sql("SELECT CAST(NULL AS long) AS key"))
    found = tr.likely_among(rows, keys, "key")
    assert found.columns == ["key", "id"]
    wanted = rows.join(keys, "key", "left_semi")
    assert wanted.count() > 0 and wanted.exceptAll(found).isEmpty() and found.exceptAll(rows).isEmpty()
    assert found.count() < wanted.count() + 0.2 * rows.count()
    assert tr.likely_among(rows, keys.limit(0), "key").isEmpty()
