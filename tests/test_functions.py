"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F
from tidemark.functions.parsing import (
    parse_cursor, parse_record_timestamp, strict_bigint, strict_date, timestamp_text, truncate_to, whole_number_bigint,
)
from tidemark.functions.records import members, record, record_is_object


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cursor_text(spark):
    values = ["2025-01-27 09:42:49.561238\n", " 2025-01-30 04:55:14.805756  ", "2025-01-29T11:57:19", "", None,
              "2025-02-30 00:00:00", "2025-01-01 00:00:00.1234567", "2025-1-1 00:00:00"]
    assert one_column(spark, values, parse_cursor) == [
        dt.datetime(2025, 1, 27, 9, 42, 49, 561238), dt.datetime(2025, 1, 30, 4, 55, 14, 805756),
        dt.datetime(2025, 1, 29, 11, 57, 19), None, None, None, None, None]


def test_strict_integers(spark):
    values = ["34", " 30 ", "+5", "-7", "001", "30.0", "50000.50", "1_000", "9223372036854775807",
              "9223372036854775808", "", "-", None, "1e3", "٣"]
    assert one_column(spark, values, strict_bigint) == [
        34, 30, 5, -7, 1, None, None, None, 9223372036854775807, None, None, None, None, None, None]
    assert one_column(spark, ["34.0", "34.00", "34.5", " 7 "], whole_number_bigint) == [34, 34, None, 7]


def test_dates_and_timestamps(spark):
    assert one_column(spark, ["2024-02-29", "2024-02-30", "2024-1-5", "", " 2024-01-05", None], strict_date) == [
        dt.date(2024, 2, 29), None, None, None, None, None]
    assert one_column(spark, ["2025-01-01 00:03:02", "2025-01-01 00:03:02.5", "2025-01-01T00:03:02", "x",
                              "2025-01-01 00:03:02\n"], parse_record_timestamp) == [
        dt.datetime(2025, 1, 1, 0, 3, 2), dt.datetime(2025, 1, 1, 0, 3, 2, 500000), None, None, None]
    assert one_column(spark, ["2024-01-05\n"], strict_date) == [None]
    ts = [dt.datetime(2025, 1, 1, 0, 3, 2), dt.datetime(2025, 1, 1, 0, 3, 2, 500)]
    df = spark.createDataFrame([(t,) for t in ts], "v timestamp_ntz")
    assert [r[0] for r in df.select(timestamp_text(F.col("v"))).collect()] == [
        "2025-01-01 00:03:02", "2025-01-01 00:03:02.000500"]


def test_json_numbers_keep_their_form(spark):
    values = ['{"id": 1.50, "age":1e3,"salary" : -0.10 }', '{"name":"x\\": 1.50, \\"y\\": 2.0","age":2.50}', '{"n":{"a":[1]},"age":7,"salary":3.0,"o":[1,"]"]}',
              '{"age":01.5}', '{"age":1.}', '{"age":"34.0"}']
    got = one_column(spark, values, members)
    assert got[0] == {"id": "1.50", "age": "1e3", "salary": "-0.10"} and got[1] == {"name": 'x": 1.50, "y": 2.0', "age": "2.50"}
    assert {k: got[2][k] for k in ("age", "salary")} == {"age": "7", "salary": "3.0"}
    assert got[3:] == [None, None, {"age": "34.0"}]


def test_json_members(spark):
    # Made-up message values, including a byte-order mark inside a member name.
    values = ['{"id": 1000, "name": null, "age": ""}', '{"﻿id": "1"}', "{}", "[]", "{bad", "", None]
    got = one_column(spark, values, members)
    assert got[0] == {"id": "1000", "name": None, "age": ""}
    assert got[1] == {"﻿id": "1"}
    assert got[2] == {}
    assert got[3:] == [None, None, None, None]


def test_malformed_json_is_no_object(spark):
    # Made-up message values that a lenient reader takes for objects.
    values = ["{'id':'1'}", '{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id": NaN}', "[1]", "1", ' {"id":"1"} ']
    assert one_column(spark, values, lambda v: record_is_object(record(v))) == [False] * 7 + [True]
    assert one_column(spark, values, members) == [None] * 7 + [{"id": "1"}]


def test_timestamp_text_ignores_the_session_zone(spark):
    skipped = dt.datetime(2025, 3, 9, 2, 30)  # an hour that New York's clocks leave out
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00' AS v")
        assert df.select(timestamp_text(F.col("v"))).first()[0] == str(skipped)
        assert df.select(truncate_to(F.col("v")).cast("string")).first()[0] == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_keys_end_exactly_in_csv(spark):
    from tidemark.sources.landing import is_csv_key
    keys = ["a/b.csv", "a/b.CSV", "a/b.csv.tmp", "a/b.txt", "a/b.csv\n", "deep/er/x.csv"]
    assert one_column(spark, keys, is_csv_key) == [True, False, False, False, False, True]
