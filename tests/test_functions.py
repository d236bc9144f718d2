"""Scalar functions: title case, reward parsing, time zones and ISO text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refwatch.functions.text import first_number, title_case
from refwatch.functions.time import format_iso_instant, localize, localize_instant, parse_iso_instant


def test_title_case_runs_of_letters(spark):
    # Made-up names covering digits, apostrophes, hyphens, accents and spacing.
    rows = [("ab1cd9ef",), ("o'neil mc-x",), ("ÁNA  rü",), ("  edge  ",), ("",), (None,), ("PAID",), ("paid",)]
    df = spark.createDataFrame(rows, "s string").select("s", title_case("s").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got["ab1cd9ef"] == "Ab1Cd9Ef"
    assert got["o'neil mc-x"] == "O'Neil Mc-X"
    assert got["ÁNA  rü"] == "Ána  Rü"
    assert got["  edge  "] == "  Edge  "
    assert got[""] == ""
    assert got[None] is None
    assert got["PAID"] == got["paid"] == "Paid"


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("mIxEd-case o'x 3rd",)], "s string")
    once = df.select(title_case("s").alias("s"))
    twice = once.select(title_case("s").alias("s"))
    assert once.collect() == twice.collect()


def test_first_number(spark):
    values = ["10 days", " 7 days ", "30 Days", "0 days", "-3.5 d", "none", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", first_number("v").alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == {"10 days": 10.0, " 7 days ": 7.0, "30 Days": 30.0, "0 days": 0.0, "-3.5 d": 3.0,
                   "none": None, None: None}


def test_localize_follows_daylight_saving(spark):
    rows = [(dt.datetime(2024, 3, 10, 6, 59, 59), "America/New_York"),
            (dt.datetime(2024, 3, 10, 7, 0, 0), "America/New_York"),
            (dt.datetime(2024, 3, 10, 7, 0, 0), None)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, z string").select(localize("t", "z").alias("o"))
    assert [r.o for r in df.collect()] == [
        dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0, 0), dt.datetime(2024, 3, 10, 7, 0, 0)]


def test_transaction_shifted_twice(spark):
    # A payment at 01:00Z shows 15:00 (Jakarta), 17:00 (Makassar) and 08:00 (no zone, default Jakarta).
    rows = [("Asia/Jakarta",), ("Asia/Makassar",), (None,)]
    base = spark.createDataFrame(rows, "z string").withColumn(
        "t", F.lit(dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)).cast("timestamp"))
    once = base.withColumn("local", localize_instant("t", "z"))
    twice = once.select(localize("local", F.coalesce(F.col("z"), F.lit("Asia/Jakarta"))).alias("shown"))
    assert [r.shown.hour for r in twice.collect()] == [15, 17, 8]


def test_unknown_zone_fails(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp_ntz").select(
        localize("t", F.lit("Mars/Base")).alias("o"))
    with pytest.raises(Exception):
        df.collect()


def test_iso_round_trip_and_fractions(spark):
    utc = dt.timezone.utc
    instants = [dt.datetime(2024, 5, 1, 6, 17, 3, 250000, tzinfo=utc), dt.datetime(2024, 5, 1, 6, 17, 3, tzinfo=utc),
                dt.datetime(2024, 5, 1, 6, 17, 3, 123000, tzinfo=utc)]
    df = spark.createDataFrame([(i,) for i in instants], "t timestamp").withColumn("text", format_iso_instant("t"))
    back = df.withColumn("p", parse_iso_instant("text")).collect()
    assert [r.text for r in back] == ["2024-05-01T06:17:03.25Z", "2024-05-01T06:17:03Z", "2024-05-01T06:17:03.123Z"]
    assert all(r.p == r.t for r in back)


def test_iso_text_keeps_microseconds(spark):
    fractions = {123456: ".123456", 1: ".000001", 100: ".0001", 120340: ".12034", 100000: ".10", 999999: ".999999"}
    instants = [(dt.datetime(2024, 5, 1, 6, 17, 3, micros, tzinfo=dt.timezone.utc),) for micros in fractions]
    df = spark.createDataFrame(instants, "t timestamp").withColumn("text", format_iso_instant("t"))
    back = df.withColumn("p", parse_iso_instant("text")).collect()
    assert [r.text for r in back] == [f"2024-05-01T06:17:03{f}Z" for f in fractions.values()]
    assert all(r.p == r.t for r in back)


@pytest.mark.parametrize("text", ["2024-13-01T00:00:00Z", "2024-01-01 00:00:00", "yesterday"])
def test_malformed_time_text_fails(spark, text):
    df = spark.createDataFrame([(text,)], "s string").select(parse_iso_instant("s").alias("p"))
    with pytest.raises(Exception):
        df.collect()
