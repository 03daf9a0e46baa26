"""Rollup aggregates: value statistics, identity distinct counts, partial merges.

All aggregates are algebraic or sketch-based, so Spark computes them as a
partial aggregate before the shuffle and a final one after it: a hot group
(one tenant, bucket or cell holding a large share of the events) is combined
map-side and never lands on one task whole. Exact distinct counts are planned
by Spark with an extra shuffle on (group, value), which also spreads a hot
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the identity distinct-count sketch: a very
# coarse, very cheap sketch by default, a parameter for tighter estimates.
IDENTITY_RSD = 0.39
# Default relative standard deviation for configured distinct-count metrics.
METRIC_RSD = 0.05


def value_stats(col: str = "value", prefix: str = "value") -> list[Column]:
    """min, max, mean, sum and count of the non-NULL values of ``col``."""
    c = F.col(col)
    return [F.min(c).alias(f"{prefix}_min"), F.max(c).alias(f"{prefix}_max"),
            F.avg(c).alias(f"{prefix}_avg"), F.sum(c).alias(f"{prefix}_sum"),
            F.count(c).alias(f"{prefix}_count")]


def distinct_count(col: str, exact: bool, rsd: float, alias: str) -> Column:
    """Exact distinct count, or a HyperLogLog++ estimate at ``rsd``."""
    c = F.col(col)
    if exact:
        return F.count_distinct(c).alias(alias)
    return F.approx_count_distinct(c, rsd).alias(alias)


def core_rollup(events: DataFrame, keys: list[str], exact: bool = True,
                rsd: float = IDENTITY_RSD, with_targets: bool = True) -> DataFrame:
    """Group by ``keys``: event_count, value statistics, distinct users and targets."""
    aggs = [F.count(F.lit(1)).alias("event_count"), *value_stats()]
    aggs.append(distinct_count("user_id", exact, rsd, "distinct_users"))
    if with_targets:
        aggs.append(distinct_count("target_id", exact, rsd, "distinct_targets"))
    return events.groupBy(*keys).agg(*aggs)


def partial_rollup(events: DataFrame, keys: list[str]) -> DataFrame:
    """Rollup of algebraic parts only, so partial rows can be merged later."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"), *value_stats())


def merge_partials(partials: DataFrame, keys: list[str], count_rows_as: str | None = "partial_rows",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Merge partial rollup rows per key.

    Counts and sums add, minima and maxima combine, the mean is recomputed as
    value_sum / value_count (NULL when no values). ``extra`` names further aggregates.
    """
    aggs = [F.sum("event_count").cast("long").alias("event_count"),
            F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("value_count").cast("long").alias("value_count")]
    if count_rows_as:
        aggs.append(F.count(F.lit(1)).alias(count_rows_as))
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    merged = partials.groupBy(*keys).agg(*aggs)
    merged = merged.withColumn(
        "value_sum", F.when(F.col("value_count") > 0, F.col("value_sum")))
    merged = merged.withColumn(
        "value_avg", F.when(F.col("value_count") > 0, F.col("value_sum") / F.col("value_count")))
    cols = [*keys, "event_count", "value_min", "value_max", "value_avg", "value_sum",
            "value_count"]
    if count_rows_as:
        cols.append(count_rows_as)
    return merged.select(*cols, *(extra or {}))
