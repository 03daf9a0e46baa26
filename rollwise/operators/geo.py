"""Locating events: IP range lookup as an equi-join, then a geohash cell.

An IP range lookup has no equality key, and a bare range predicate would plan
as a nested-loop join. Each range is therefore listed once per block of addresses
it touches, and events join on (block, address between bounds). The more ranges
there are, the smaller the blocks (``block_width``), so an event is compared with a
few ranges however long the table is. Since ranges do not overlap, the listed table
has at most half as many rows again as the range table, or ``ranges + 65536``: it
grows with the range table, never with the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.geohash import valid_coordinates, with_geohash
from rollwise.functions.ipv4 import BLOCK_BITS, MAX_ADDRESS, address_block
from rollwise.operators.joins import broadcast_if_bounded, spread_null_key



def range_problems(ranges: DataFrame) -> DataFrame:
    """One row per range and problem: inverted, out_of_space, overlap, half_point, bad_point."""
    lo, hi = F.col("ip_lo"), F.col("ip_hi")
    lat, lon = F.col("latitude"), F.col("longitude")
    simple = ranges.select(
        "ip_lo", "ip_hi",
        F.array_compact(F.array(
            F.when(lo > hi, F.lit("inverted")),
            F.when(lo.isNull() | hi.isNull() | (lo < 0) | (hi < 0)
                   | (lo > MAX_ADDRESS) | (hi > MAX_ADDRESS), F.lit("out_of_space")),
            F.when(lat.isNull() != lon.isNull(), F.lit("half_point")),
            F.when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("bad_point")),
        )).alias("problems"))
    simple = simple.select("ip_lo", "ip_hi", F.explode("problems").alias("problem"))
    overlaps = (overlapping_ranges(ranges)
                .select("ip_lo", "ip_hi", F.lit("overlap").alias("problem")))
    return simple.unionByName(overlaps)


def _listed_by_block(ranges: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Ranges with ordered bounds, one row per block of 2**bits addresses they touch.

    What lies below or above the address space counts as one more block on each side.
    """
    def block(address: Column) -> Column:
        return F.greatest(F.lit(-1), F.least(F.lit(1 << (32 - bits)), address_block(address, bits).cast("bigint")))
    lo, hi = F.col("ip_lo"), F.col("ip_hi")
    return ranges.filter(lo <= hi).withColumn("block", F.explode(F.sequence(block(lo), block(hi))))


def _inside_space(ranges: DataFrame) -> DataFrame:
    return ranges.filter((F.col("ip_lo") >= 0) & (F.col("ip_hi") <= MAX_ADDRESS))


def overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that share an address with another range.

    Two ranges that overlap both contain the later range's first address, so
    they meet in that address's block; within a block, sorted by ip_lo, a range
    overlaps a later one exactly when the next ip_lo is at or below its ip_hi,
    and an earlier one when some earlier ip_hi reaches its ip_lo. A block holds
    at most 65536 ranges, so each window partition is bounded.
    """
    listed = _listed_by_block(ranges)
    w = Window.partitionBy("block").orderBy("ip_lo")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = listed.select(
        "ip_lo", "ip_hi",
        ((F.lead("ip_lo").over(w) <= F.col("ip_hi"))
         | (F.max("ip_hi").over(earlier) >= F.col("ip_lo"))).alias("overlaps"))
    return (flagged.filter(F.col("overlaps")).select("ip_lo", "ip_hi").distinct())


def block_width(ranges: DataFrame) -> tuple[int, int]:
    """(bits, rows): the block width to look addresses up by, and the rows of that lookup table.

    These are the smallest blocks that add at most half as many rows as there are ranges,
    which leaves about three ranges to a block. Few wide ranges keep the widest blocks.
    """
    lo, hi = F.col("ip_lo"), F.col("ip_hi")
    listed = [F.coalesce(F.sum(address_block(hi, b) - address_block(lo, b) + 1), F.lit(0)) for b in range(BLOCK_BITS + 1)]
    count, *rows = _inside_space(ranges).filter(lo <= hi).agg(F.count(F.lit(1)), *listed).first()
    bits = next((b for b, n in enumerate(rows) if n <= 1.5 * count), BLOCK_BITS)
    return bits, rows[bits]


def lookup_table(ranges: DataFrame, drop_overlaps: bool = True, bits: int = BLOCK_BITS) -> DataFrame:
    """Ranges ready for lookup: (block, ip_lo, ip_hi, latitude, longitude).

    Overlapping ranges are left out so that an address matches at most one
    range; ``range_problems`` reports them. A range beyond the address space is
    left out first, so it takes no other range with it.
    """
    ranges = _inside_space(ranges)
    listed = _listed_by_block(ranges, bits)
    if drop_overlaps:
        listed = listed.join(overlapping_ranges(ranges).select("ip_lo"), "ip_lo", "left_anti")
    return listed.select("block", "ip_lo", "ip_hi", "latitude", "longitude")


def ip_lookup(events: DataFrame, ranges: DataFrame, ip_col: str = "ip_num",
              key_cols: tuple[str, ...] = ("shard_id", "seq_no", "idx")) -> DataFrame:
    """Left-join each event's address to its range.

    Adds ip_lo, ip_latitude, ip_longitude (NULL on a miss). Exactly one output
    row per input row. The range side is broadcast when its counted rows are under
    the broadcast limit; otherwise the join shuffles on the
    block, with NULL addresses spread so they cannot pile onto one task, and
    AQE splits a hot block.
    """
    bits, bound = block_width(ranges)
    table = lookup_table(ranges, bits=bits).select(
        F.col("block").alias("_r_block"), F.col("ip_lo"),
        F.col("ip_hi").alias("_r_hi"),
        F.col("latitude").alias("ip_latitude"), F.col("longitude").alias("ip_longitude"))
    table = broadcast_if_bounded(table, bound)
    present = [c for c in key_cols if c in events.columns] or [ip_col]
    ev = events.withColumn("_e_block", spread_null_key(address_block(F.col(ip_col), bits), *present))
    cond = ((F.col("_e_block") == F.col("_r_block"))
            & F.col(ip_col).between(F.col("ip_lo"), F.col("_r_hi")))
    return ev.join(table, cond, "left").drop("_e_block", "_r_block", "_r_hi")


def locate(events: DataFrame, ranges: DataFrame, precision: int = 6,
           key_cols: tuple[str, ...] = ("shard_id", "seq_no", "idx")) -> DataFrame:
    """Give each event a point and geohash: coordinates first, else its IP range.

    Needs columns latitude, longitude, ip_num (see events.with_fields). Adds
    geo_source ('coordinates', 'ip' or 'none'), geo_latitude, geo_longitude,
    geohash, and ip_lo / ip_latitude / ip_longitude from the lookup. Only events
    without usable coordinates are looked up.
    """
    coords = valid_coordinates(F.col("latitude"), F.col("longitude"))
    ev = events.withColumn("has_coordinates", coords)
    ev = ev.withColumn("_lookup_ip", F.when(~F.col("has_coordinates"), F.col("ip_num")))
    ev = ip_lookup(ev, ranges, "_lookup_ip", key_cols).drop("_lookup_ip")
    ip_point = F.col("ip_latitude").isNotNull() & F.col("ip_longitude").isNotNull()
    source = (F.when(F.col("has_coordinates"), "coordinates")
              .when(ip_point, "ip").otherwise("none"))
    ev = ev.withColumn("geo_source", source)
    lat = (F.when(F.col("geo_source") == "coordinates", F.col("latitude"))
           .when(F.col("geo_source") == "ip", F.col("ip_latitude")))
    lon = (F.when(F.col("geo_source") == "coordinates", F.col("longitude"))
           .when(F.col("geo_source") == "ip", F.col("ip_longitude")))
    ev = ev.withColumn("geo_latitude", lat).withColumn("geo_longitude", lon)
    return with_geohash(ev, "geo_latitude", "geo_longitude", "geohash", precision)
