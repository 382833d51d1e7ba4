"""Collection scans with loader options."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans import cursors
from ledgerloom.sources.collections import enforce_schema, scan, scan_database
from tests.builders import oid, ts


def docs(spark):
    rows = [(oid(i), f"n{i}", "m1" if i % 2 else "m2", ts(2005, 1, 1) + dt.timedelta(days=i) if i != 5 else None, "t")
            for i in range(10)]
    rows.append(rows[3])  # an exact repeat of one document
    return spark.createDataFrame(rows, "_id string, name string, movie_id string, date timestamp, text string")


def test_projection_keeps_key_and_cursor(spark):
    out = scan(docs(spark), cursor="date", include=["name"])
    assert out.columns == ["_id", "date", "name"]
    out = scan(docs(spark), cursor="date", exclude=["_id", "date", "text"])
    assert set(out.columns) == {"_id", "name", "movie_id", "date"}


def test_filter_narrows_the_cursor_range(spark):
    got = scan(docs(spark), cursor="date", start=ts(2005, 1, 3), where=F.col("date") < F.lit(ts(2005, 1, 8)))
    assert sorted(r["_id"] for r in got.collect()) == [oid(i) for i in (2, 3, 4, 6)]
    got = scan(docs(spark), cursor="date", start=ts(2005, 1, 3), where="date > timestamp'2004-01-01 00:00:00'")
    assert got.count() == 7


def test_ordered_limits_and_falling_cursor(spark):
    got = scan(docs(spark), cursor="date", rising=False, start=ts(2005, 1, 8), ordered=True, limit=-3)
    assert [r["_id"] for r in got.collect()] == [oid(7), oid(6), oid(4)]
    assert scan(docs(spark), cursor="date", limit=0).count() == 9


def test_schema_wins_over_projection(spark):
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("date", T.StringType())])
    got = scan(docs(spark), schema=schema, include=["name"])
    assert got.columns == ["_id", "date"] and dict(got.dtypes)["date"] == "string"


def test_enforce_schema_parses_decimal_text(spark):
    df = spark.createDataFrame([([("1.5",), (" x ",), None],), (None,)], "a array<struct<p: string>>")
    schema = T.StructType([T.StructField("a", T.ArrayType(T.StructType([T.StructField("p", T.DoubleType())])))])
    got = [r["a"] for r in enforce_schema(df, schema).collect()]
    assert got[0][0]["p"] == 1.5 and got[0][1]["p"] is None and got[0][2] is None and got[1] is None


def test_database_scan_limits_each_collection(spark, sf001):
    scans = scan_database(spark, sf001, ["accounts", "comments"], distinct=False, limit=-7)
    assert {name: df.count() for name, df in scans.items()} == {"accounts": 7, "comments": 7}
    counts = {r["collection"]: r["documents"] for r in cursors.database_scan(spark, sf001, limit=5).collect()}
    assert set(counts.values()) == {5}
