"""Join helpers: size-checked broadcast and skew-safe keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. A lookup row
# here is a few numbers (under 64 bytes), so this keeps a broadcast well under
# 150 MB per executor. Larger sides are left to a shuffle join, which AQE can
# still turn into a broadcast once it has measured the side.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(side: DataFrame, row_bound: int,
                         max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the caller has proven ``side`` is small.

    ``row_bound`` is an upper bound on the rows of ``side``, derived from a
    counted input (for example the row count of a configuration table).
    """
    return F.broadcast(side) if row_bound <= max_rows else side


def counted_rows(df: DataFrame) -> int:
    """Row count of a (small, configuration-sized) input; one Spark job."""
    return df.count()


def spread_null_key(key: Column, *spread_cols: str, buckets: int = 1024) -> Column:
    """A join key whose NULLs become distinct negative values that never match.

    NULL keys all hash to one shuffle partition; in an outer join that can be a
    large share of the rows (every event without the looked-up attribute).
    Spreading them over ``buckets`` values keeps them off a single task, and the
    negative values match no real key.
    """
    spread = -1 - F.pmod(F.xxhash64(*spread_cols), F.lit(buckets))
    return F.coalesce(key, spread)
