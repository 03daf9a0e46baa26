"""Column functions: event time, geohash, IPv4 and numeric text."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from rollwise.functions.geohash import with_geohash
from rollwise.functions.ipv4 import ipv4_number
from rollwise.functions.jsonvals import numeric_text_value
from rollwise.functions.timeparse import bucket_start, parse_event_time

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC).replace(tzinfo=None)


def test_event_time_accepts_iso_and_offsets(spark):
    cases = [
        ("2024-01-01T00:07:00", _utc(2024, 1, 1, 0, 7)),
        ("2024-01-01T12:07:00", _utc(2024, 1, 1, 12, 7)),
        ("2024-01-01T13:07:00", _utc(2024, 1, 1, 13, 7)),
        ("2024-01-01T09:07:00+08:00", _utc(2024, 1, 1, 1, 7)),
        ("2024-01-01T09:07:00-02:30", _utc(2024, 1, 1, 11, 37)),
        ("2024-01-01T09:07:00Z", _utc(2024, 1, 1, 9, 7)),
        ("2024-01-01T09:07:00.987Z", _utc(2024, 1, 1, 9, 7)),
        ("2024-02-29T23:59:59", _utc(2024, 2, 29, 23, 59, 59)),
    ]
    rejected = ["junk", "", "2024-01-01 09:07:00", "1503368699", "2023-02-29T10:00:00",
                "2024-01-01T24:00:00", "2024-01-01T10:60:00", "2024-01-01T10:00:60",
                "2024-13-01T10:00:00", " 2024-01-01T10:00:00", "2024-01-01T10:00:00+24:00"]
    rows = [(t,) for t, _ in cases] + [(t,) for t in rejected]
    df = spark.createDataFrame(rows, "t string").select(
        "t", parse_event_time(F.col("t")).alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    for text, want in cases:
        assert got[text] == want, text
    for text in rejected:
        assert got[text] is None, text


def test_bucket_start_epoch_aligned(spark):
    df = spark.createDataFrame([(1503368699,), (1503368400,), (300,), (299,)], "s long")
    out = df.select(F.unix_seconds(bucket_start(F.timestamp_seconds("s"))).alias("b")).collect()
    assert [r.b for r in out] == [1503368400, 1503368400, 300, 0]


def test_geohash_vectors(spark):
    pts = [(57.64911, 10.40744, "u4pruy"), (42.6, -5.6, "ezs42e"),
           (-33.8688, 151.2093, "r3gx2f"), (0.0, 0.0, "s00000"),
           (90.0, 180.0, "zzzzzz"), (-90.0, -180.0, "000000")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lat double, lon double")
    got = [r.g for r in with_geohash(df, "lat", "lon", "g").collect()]
    assert got == [g for _, _, g in pts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90, allow_nan=False),
                          st.floats(-180, 180, allow_nan=False)), min_size=1, max_size=40),
       st.sampled_from([1, 4, 6, 7, 9, 12]))
def test_geohash_matches_bisection(spark, points, precision):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r.g for r in with_geohash(df, "lat", "lon", "g", precision).collect()]
    assert got == [M.geohash(a, b, precision) for a, b in points]


def test_ipv4_strict(spark):
    cases = {"10.0.0.1": 167772161, "255.255.255.255": 4294967295, "0.0.0.0": 0,
             "10.300.2.1": None, "unknown": None, "": None, " 10.0.0.1": None,
             "10.0.0": None, "10.0.0.1.2": None, "::1": None, "1.2.3.0004": None}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ipv4_number(F.col("ip")).alias("n")).collect()}
    assert got == cases


def test_numeric_text(spark):
    cases = {"12": 12.0, "007": 7.0, "1e3": 1000.0, "-2.5": -2.5, "1.5E-2": 0.015,
             "NaN": None, "": None, " 12": None, "1d": None, "12,5": None, "0x1p3": None,
             "+3": None, "1.": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", numeric_text_value(F.col("t")).alias("n")).collect()}
    for k, v in cases.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v), k
