"""Overlaps are reported beyond the address space too. The ranges are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollwise.operators.geo import block_width, ip_lookup, lookup_table, range_problems

LIMIT = 4294967295


def test_overlap_with_a_range_out_of_space(spark):
    rows = [(10, 20), (LIMIT - 5, LIMIT), (LIMIT - 2, LIMIT + 9), (LIMIT + 9, LIMIT + 10), (-9, -5), (-5, 3), (30, 40)]
    ranges = spark.createDataFrame([(lo, hi, 1.0, 2.0, 1) for lo, hi in rows],
                                   "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    found = {(r.ip_lo, r.problem) for r in range_problems(ranges).collect()}
    outside = {LIMIT - 2, LIMIT + 9, -9, -5}
    assert found == {(lo, "out_of_space") for lo in outside} | {(lo, "overlap") for lo in outside | {LIMIT - 5}}
    assert {r.ip_lo for r in lookup_table(ranges).collect()} == {10, LIMIT - 5, 30}


def test_an_address_meets_few_ranges_of_a_dense_table(spark):
    """20,000 ranges of two addresses each inside one /16 network, every third address free."""
    ranges = spark.range(20_000).select(
        (F.lit(655_360_000) + F.col("id") * 3).alias("ip_lo"), (F.lit(655_360_001) + F.col("id") * 3).alias("ip_hi"),
        F.col("id").cast("double").alias("latitude"), F.lit(2.0).alias("longitude"), F.lit(1).alias("accuracy_km"))
    bits, rows = block_width(ranges)
    table = lookup_table(ranges, bits=bits)
    assert table.count() == rows <= 30_000
    assert table.groupBy("block").count().agg(F.max("count")).first()[0] <= 8
    events = spark.range(60_000).select(F.col("id").alias("idx"), (F.lit(655_360_000) + F.col("id")).alias("ip_num"))
    found = ip_lookup(events, ranges, "ip_num", ("idx",))
    expected = F.when(F.col("idx") % 3 < 2, F.floor(F.col("idx") / 3).cast("double"))
    assert found.count() == 60_000
    assert found.filter(~F.col("ip_latitude").eqNullSafe(expected)).count() == 0
