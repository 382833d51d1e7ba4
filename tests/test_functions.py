"""Scalar helpers: decimal text, labels, white space, dates."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import compact_label, parse_decimal, parse_nano_text_timestamp, strip_unicode_space, utc_date
from ledgerloom.sources.extended_json import ej_double, ej_long, parsed


def one_column(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_compact_label(spark):
    values = [999, 1250, 999_999, 2_500_000_000, -1500, 1000, 0, 1_050_000, 1_150_000]
    got = [r[0] for r in one_column(spark, values, "bigint").select(compact_label("x")).collect()]
    assert got == ["999", "1.2K", "1000.0K", "2.5B", "-1500", "1.0K", "0", "1.0M", "1.2M"]


def test_labels_above_a_billion_round_once(spark):
    values = [1_050_000_001, 1_250_000_001, 1_050_000_000, 1_150_000_000, 9_223_372_036_854_775_807]
    got = [r[0] for r in one_column(spark, values, "bigint").select(compact_label("x")).collect()]
    assert got == ["1.1B", "1.3B", "1.0B", "1.2B", "9223372036.9B"]


def test_json_ends_with_its_first_value(spark):
    lines = ['{"a": 1}', ' {"a": [2]}\n', '{"a": 1}}', '{"a": 1} {"a": 2}', '{"a": 1},{}', '{"a": 1}][', "5 6", "5", "[1]"]
    got = [r[0] for r in one_column(spark, lines, "string").select(parsed(F.col("x")).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, True, True]


def test_extended_json_numbers(spark):
    line = '{"limit": 5000.0, "part": 5.5, "price": {"$numberDouble": "1.25"}}'
    v = parsed(F.lit(line))
    row = spark.range(1).select(ej_long(v, "$['limit']"), ej_long(v, "$['part']"), ej_double(v, "$['price']")).first()
    assert list(row) == [5000, None, 1.25]


def test_parse_decimal(spark):
    values = [" 12.5 ", "-3e2", "4.365712e+01", "", "NaN", "abc", None, ".5", "+7", "1.2.3", "\t8\n"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_decimal("x")).collect()]
    assert got == [12.5, -300.0, 43.65712, None, None, None, None, 0.5, 7.0, None, 8.0]


def test_strip_unicode_space(spark):
    values = ["\t Brokerage ", "  Commodity", "Currency Service ", None, "　X "]
    got = [r[0] for r in one_column(spark, values, "string").select(strip_unicode_space("x")).collect()]
    assert got == ["Brokerage", "Commodity", "Currency Service", None, "X"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1_483_228_799_000_000,)], "m long").select(F.timestamp_micros("m").alias("t"))
        assert df.select(utc_date("t")).first()[0] == dt.date(2016, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nano_text_timestamp(spark):
    values = ["2016-03-01 10:11:12.123456789", "2015-01-01 00:00:00.5", "bad", None, "2016-03-01 10:11:12"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_nano_text_timestamp("x")).collect()]
    assert got[0] == dt.datetime(2016, 3, 1, 10, 11, 12, 123456)
    assert got[1] == dt.datetime(2015, 1, 1, 0, 0, 0, 500000)
    assert got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2016, 3, 1, 10, 11, 12)
