"""Column expressions: strict date texts, day keys, store ids, basket text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlab.functions import (
    is_valid_day_text,
    is_valid_time_text,
    items_to_text,
    load_day,
    parse_day_id,
    parse_invoice_day,
    short_store_id,
    split_items,
    weekday_name,
)

DAY_TEXTS = [
    ("1/5/2022", dt.date(2022, 1, 5)),
    ("01/05/2022", dt.date(2022, 1, 5)),
    ("12/31/2023", dt.date(2023, 12, 31)),
    ("2/29/2024", dt.date(2024, 2, 29)),
    ("2/29/2023", None),
    ("13/1/2022", None),
    ("25/13/2022", None),
    ("2022-01-05", None),
    ("1/5/22", None),
    ("unknown", None),
    ("#N/A", None),
    ("", None),
    (" 1/5/2022", None),
    (None, None),
]


def test_day_texts(spark):
    df = spark.createDataFrame([(t,) for t, _ in DAY_TEXTS], "t string")
    got = [r[0] for r in df.select(parse_invoice_day("t")).collect()]
    assert got == [d for _, d in DAY_TEXTS]
    valid = [r[0] for r in df.select(is_valid_day_text("t")).collect()]
    assert valid == [d is not None for _, d in DAY_TEXTS]


def test_weekday_names(spark):
    df = spark.createDataFrame([("12/1/2010",), ("12/2/2010",), ("1/1/2023",)], "t string")
    assert [r[0] for r in df.select(weekday_name(parse_invoice_day("t"))).collect()] == [
        "Wednesday", "Thursday", "Sunday"]


@pytest.mark.parametrize(
    "text,ok",
    [("1/5/2022 9:05", True), ("1/5/2022 23:59", True), ("1/5/2022 24:00", False), ("1/5/2022 9:60", False),
     ("1/5/2022 9:5", False), ("2/30/2022 9:05", False), ("1/5/2022", False), ("1/5/2022  9:05", False),
     (None, False)],
)
def test_time_texts(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_valid_time_text("t")).first()[0] is ok


def test_day_ids(spark):
    df = spark.createDataFrame([(20161125,), (20230231,), (20221301,), (0,), (2022011,), (None,)], "d int")
    assert [r[0] for r in df.select(parse_day_id("d")).collect()] == [dt.date(2016, 11, 25), None, None, None, None, None]


def test_short_store_ids(spark):
    df = spark.createDataFrame([(9000000000010042,), (7,), (123,), (1234,), (None,)], "s bigint")
    assert [r[0] for r in df.select(short_store_id("s")).collect()] == ["0042", "7", "123", "1234", None]


def test_split_and_join_items(spark):
    # Made-up basket lines with uneven blanks, a tab inside a token and repeats.
    df = spark.createDataFrame([("  b a  b\t\tc ",), ("",), ("   ",), ("x12345a X12345A",)], "v string")
    got = [r[0] for r in df.select(split_items("v")).collect()]
    assert got == [["a", "b", "b\t\tc"], [], [], ["X12345A", "x12345a"]]
    assert df.select(items_to_text(split_items("v"))).first()[0] == "a,b,b\t\tc"


def test_load_day_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2, 23, 59, 59),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = df.select(load_day(F.to_utc_timestamp(F.col("ts"), "America/New_York"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == dt.date(2023, 1, 3)
