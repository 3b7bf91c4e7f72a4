"""Column expressions: safe casts, lenient numbers, safe division."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.functions import (
    batch_file_name,
    iso_utc,
    lenient_double,
    lenient_long,
    safe_date,
    safe_divide,
    safe_timestamp,
    validity_flag,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_safe_timestamp_accepts_iso_date_times_only(spark):
    got = one_column(
        spark,
        [
            "2024-03-20T09:13:20.634951+05:30",
            "2024-04-20T10:13:20Z",
            "2024-03-01T06:18:42.493Z",
            "2024-13-45T25:61:00Z",
            "not-a-date",
            "",
            None,
            "2024-03-01",
            "2024",
            "03:13:55",
            "2026-06-06 junk",
        ],
        safe_timestamp,
    )
    assert got[:3] == [
        dt.datetime(2024, 3, 20, 3, 43, 20, 634951),
        dt.datetime(2024, 4, 20, 10, 13, 20),
        dt.datetime(2024, 3, 1, 6, 18, 42, 493000),
    ]
    assert got[3:] == [None] * 8


def test_safe_date_needs_a_real_day(spark):
    got = one_column(spark, ["2024-02-29", "2024-02-30", "2024-3-5", "03/05/2024", "2024", None], safe_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_lenient_numbers(spark):
    assert one_column(spark, ["1.5", "n/a", "NaN", None, "1e3"], lenient_double) == [1.5, None, None, None, 1000.0]
    assert one_column(spark, ["2.5", "3.5", "12.7", "1e3", "x", "9223372036854775808"], lenient_long) == [
        2,
        4,
        13,
        1000,
        None,
        None,
    ]
    assert one_column(spark, ["9007199254740993"], lenient_long) == [9007199254740993]


def test_safe_divide_is_null_on_zero_null_or_overflow(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1e308, 1e-308), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None, None, 1.5]


def test_run_clock_formatting(spark):
    df = spark.createDataFrame([("2026-06-01T23:30:00-04:00",)], "c string")
    row = df.select(iso_utc(safe_timestamp("c")).alias("e"), batch_file_name(safe_timestamp("c")).alias("b")).first()
    assert row.e == "2026-06-02T03:30:00.000000Z"
    assert row.b == "coins_markets_20260602T033000Z.parquet"


def test_validity(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("", 1.0), (None, 1.0), ("a", 0.0), ("a", -1.0), ("a", float("nan")), ("a", None)],
        "coin_id string, current_price double",
    )
    assert [r[0] for r in df.select(validity_flag()).collect()] == [True, True, False, False, False, False, False]
