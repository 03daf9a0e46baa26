"""Distinct-count summaries that can be stored and merged later.

An estimate alone cannot be added to another: a user active in two buckets would count
twice. A stored HyperLogLog sketch can. It takes a fixed, small size whatever the number
of values, and the union of sketches estimates the distinct values of all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sketch_size(rsd: float) -> int:
    """Base-2 logarithm of the number of registers that reach relative standard error ``rsd``."""
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def distinct_sketch(values: Column, rsd: float) -> Column:
    """Aggregate: a summary of the distinct non-NULL values."""
    return F.hll_sketch_agg(values, sketch_size(rsd))


def merged_distinct(sketches: Column) -> Column:
    """Aggregate: estimated distinct values over stored summaries; NULL summaries count as empty."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches, F.lit(True))), F.lit(0)).cast("long")
