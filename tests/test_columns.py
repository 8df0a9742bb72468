"""Typing rules of raw values and UTC bucketing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import columns as C


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_text(spark):
    values = ["4.99", "4.995", "-4.995", "+3", ".5", "7.", "1,299.00", "$4.99", "", "N/A", "free", "1e3", " 4.99",
              "12345678901234567.00", None]
    assert one(spark, C.to_money, values) == [
        Decimal("4.99"), Decimal("5.00"), Decimal("-5.00"), Decimal("3.00"), Decimal("0.50"), Decimal("7.00"),
        None, None, None, None, None, None, None, None, None,
    ]


def test_counts_outside_smallint_are_null(spark):
    assert one(spark, C.to_count, [1, 32767, 32768, 40000, -32768, -32769, None], "bigint") == [
        1, 32767, None, None, -32768, None, None]
    assert one(spark, C.to_count, ["7", "40000", "abc", None]) == [7, None, None, None]


def test_flags(spark):
    assert one(spark, C.yes_no, [True, False, None], "boolean") == ["Y", "N", None]
    assert one(spark, C.yes_no, ["true", "FALSE", "yes", None]) == ["Y", "N", None, None]


def test_untypable_flags_only_set_bad_values(spark):
    from tillroll.functions import spec

    money = spec.Field("x", "X", spec.MONEY)
    assert one(spark, lambda c: C.untypable(money, c), ["1.00", "N/A", None, "1,299.00"]) == [False, True, False, True]


def test_utc_buckets_ignore_session_time_zone(spark):
    # 2021-01-31 23:59:59.999 UTC and 2021-02-01 00:00:00 UTC.
    df = spark.createDataFrame([(1612137599999,), (1612137600000,)], "ms long").select(C.epoch_millis("ms").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [(r.d, r.m) for r in df.select(C.utc_day("ts").alias("d"), C.utc_month("ts").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.date(2021, 1, 31), dt.date(2021, 1, 1)), (dt.date(2021, 2, 1), dt.date(2021, 2, 1))]


def test_blank_keeps_tabs(spark):
    assert one(spark, C.is_blank, ["", "   ", "\t", " a ", None]) == [True, True, False, False, None]
