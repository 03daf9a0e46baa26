"""Geohash cells as a pure column expression (no UDF).

The standard geohash bisects longitude and latitude alternately, starting with
longitude; each bit halves the interval and picks the upper half when the value
is at or above the midpoint. After ``n`` bits the interval index is exactly
``floor((x - lo) / (range / 2**n))``. That index is computed in double
arithmetic and then corrected against the exact cell boundaries (which are
exact binary fractions), so the result equals bit-by-bit bisection.

Bits are interleaved (longitude first) and read five at a time through the
base-32 alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(x: Column, lo: float, hi: float, bits: int) -> Column:
    """Bisection index of x in [lo, hi] after ``bits`` halvings."""
    cells = 1 << bits
    step = (hi - lo) / cells
    guess = F.floor((x - F.lit(lo)) / F.lit(step))
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(cells - 1))
    lower = F.lit(lo) + guess * F.lit(step)
    upper = F.lit(lo) + (guess + 1) * F.lit(step)
    fixed = (F.when((x < lower) & (guess > 0), guess - 1)
             .when((x >= upper) & (guess < cells - 1), guess + 1)
             .otherwise(guess))
    return fixed.cast("long")


def _spread_bits(x: Column, bits: int) -> Column:
    """Move bit i of a value below 2**bits (bits <= 30) to bit 2i (Morton spreading).

    Each step refers to its input twice, so ``x`` should be a column reference,
    not a large expression.
    """
    masks = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
             (2, 0x3333333333333333), (1, 0x5555555555555555)]
    for shift, mask in masks:
        if shift < bits:
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def geohash_from_cells(lon_idx: Column, lat_idx: Column, precision: int = 6) -> Column:
    """Geohash text from the bisection cell indices of longitude and latitude."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    # Longitude takes the first bit, so with an odd total it has one bit more
    # and sits one position higher than latitude in the interleaved code.
    if total % 2 == 0:
        code = F.shiftleft(_spread_bits(lon_idx, lon_bits), 1).bitwiseOR(
            _spread_bits(lat_idx, lat_bits))
    else:
        code = _spread_bits(lon_idx, lon_bits).bitwiseOR(
            F.shiftleft(_spread_bits(lat_idx, lat_bits), 1))
    chars = []
    for i in range(precision):
        digit = F.shiftright(code, 5 * (precision - 1 - i)).bitwiseAND(F.lit(31))
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), digit.cast("int") + 1, 1))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash",
                 precision: int = 6) -> DataFrame:
    """Add column ``out``: the geohash of (lat, lon), NULL if either is NULL.

    Callers pass only in-range coordinates (latitude in [-90, 90], longitude in
    [-180, 180]); the end points fall into the last cell. The two cell indices
    are computed as columns first so the bit interleave refers to them cheaply.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    la, lo = F.col(lat), F.col(lon)
    df = (df.withColumn("_gh_lon", _cell_index(lo, -180.0, 180.0, (total + 1) // 2))
            .withColumn("_gh_lat", _cell_index(la, -90.0, 90.0, total // 2)))
    cell = geohash_from_cells(F.col("_gh_lon"), F.col("_gh_lat"), precision)
    df = df.withColumn(out, F.when(la.isNotNull() & lo.isNotNull(), cell))
    return df.drop("_gh_lon", "_gh_lat")


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True when both are present and inside the latitude/longitude ranges."""
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
            & lon.between(-180.0, 180.0))
