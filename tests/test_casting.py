from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from vaultweave.functions.casting import cast_declared, cast_failures, parse_source_time


def _cast(spark, values, kind):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.c for r in df.select(cast_declared(F.col("v"), kind).alias("c")).orderBy("i").collect()]


def test_integer_rules(spark):
    assert _cast(spark, ["12", " -7 ", "199 4", "n/a", "1.0", None, "9223372036854775808"], "INTEGER") == [
        12, -7, None, None, None, None, None]


def test_float_rules(spark):
    assert _cast(spark, ["5.8", "9,3", "1e3", "NaN", "Infinity", ".5", "Not Available"], "FLOAT") == [
        5.8, None, 1000.0, None, None, 0.5, None]


def test_numeric_and_date_rules(spark):
    assert _cast(spark, ["4.0", "4,0", "6", "n/a", "-1.25"], "NUMERIC") == [
        Decimal("4.000000000"), None, Decimal("6.000000000"), None, Decimal("-1.250000000")]
    assert _cast(spark, ["2024-02-29", "2024-02-30", "31/12/2023", "yesterday", "2023-1-5"], "DATE") == [
        date(2024, 2, 29), None, None, None, date(2023, 1, 5)]


def test_source_time_forms(spark):
    texts = ["2024", "2024-03", "2024-03-05", "2024-03-05 10:11:12", "2024-03-05T10:11:12Z",
             "2024-03-05T10:11:12+02:00", "05.03.2024", "2024-03-05 10:11:12     x", "", None, "2024-02-30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ts for r in df.select(parse_source_time(F.col("t")).alias("ts")).orderBy("i").collect()]

    def utc(*a):
        return datetime(*a, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)

    assert got[:6] == [utc(2024, 1, 1), utc(2024, 3, 1), utc(2024, 3, 5), utc(2024, 3, 5, 10, 11, 12),
                       utc(2024, 3, 5, 10, 11, 12), utc(2024, 3, 5, 8, 11, 12)]
    assert got[6:] == [None] * 5


def test_cast_failures_keep_raw_value(spark):
    df = spark.createDataFrame([(1, "12", "4,0"), (2, "x", ""), (3, None, "3.5")], "id int, a string, b string")
    rows = cast_failures(df, {"a": "INTEGER", "b": "FLOAT"}, ["id"]).orderBy("id", "field").collect()
    assert [(r.id, r.field, r.raw_value) for r in rows] == [(1, "b", "4,0"), (2, "a", "x")]
