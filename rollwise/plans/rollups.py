"""Rollup jobs over the payload stream (as a batch) and the shared events table.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.timeparse import ONE_HOUR, floor_time, floor_wall_clock, utc_date
from rollwise.operators import feed
from rollwise.operators.rollup import IDENTITY_RSD, core_rollup, distinct_count, value_stats
from rollwise.operators.tenants import configured_only
from rollwise.sources import tables

ROLLUP_FIELDS = ("tenant_id", "event_time", "bucket", "event_type", "target_id", "user_id",
                 "value")


def timed_configured_events(spark: SparkSession, data_dir: str,
                            fields: tuple[str, ...] = ROLLUP_FIELDS,
                            locate: bool = True, exact_numbers: bool = False) -> DataFrame:
    """Distinct-record events of configured tenants with a parsed event time."""
    payloads = tables.payloads(spark, data_dir)
    tenants = tables.tenants(spark, data_dir)

    def wanted(ev: DataFrame) -> DataFrame:
        # Applied before copies are dropped and before the location join.
        return configured_only(ev.filter(F.col("event_time").isNotNull()), tenants)

    if locate:
        return feed.located_record_events(payloads, tables.ip_ranges(spark, data_dir), fields,
                                          where=wanted, arrival=False)
    return feed.record_events(payloads, fields, where=wanted, arrival=False, exact_numbers=exact_numbers)


def _core(spark: SparkSession, data_dir: str, time_key: str, time_col, exact: bool,
          rsd: float = IDENTITY_RSD) -> DataFrame:
    ev = timed_configured_events(spark, data_dir)
    ev = ev.withColumn(time_key, time_col)
    out = core_rollup(ev, ["tenant_id", time_key, "event_type", "geohash"], exact, rsd)
    return out.select("tenant_id", time_key, "event_type", "geohash", "event_count",
                      "value_min", "value_max", "value_avg", "value_sum", "value_count",
                      F.col("distinct_users").cast("long"), F.col("distinct_targets").cast("long"))


def core_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute rollup per configured tenant, event type and geohash cell.

    Value statistics plus exact distinct users and targets. Groups with a NULL
    event type or cell are ordinary groups.
    """
    return _core(spark, data_dir, "bucket", F.col("bucket"), exact=True)


def core_rollup_approx_job(spark: SparkSession, data_dir: str,
                           rsd: float = IDENTITY_RSD) -> DataFrame:
    """The five-minute rollup with distinct users and targets estimated (HLL++ at ``rsd``)."""
    return _core(spark, data_dir, "bucket", F.col("bucket"), exact=False, rsd=rsd)


def daily_core_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core rollup on UTC-day buckets."""
    return _core(spark, data_dir, "day", utc_date(F.col("event_time")), exact=True)


def hourly_rollup_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows per tenant, event type and cell, with exact distinct users.

    Computed from events rather than from stored five-minute rows, because
    distinct users of an hour cannot be added up from its buckets; the sums and
    counts equal those of the twelve buckets.
    """
    out = _core(spark, data_dir, "hour", floor_time(F.col("event_time"), ONE_HOUR), exact=True)
    return out.drop("distinct_targets")


def _identity(spark: SparkSession, data_dir: str, exact: bool, rsd: float) -> DataFrame:
    ev = timed_configured_events(spark, data_dir,
                                 ("tenant_id", "event_time", "bucket", "target_id", "user_id"),
                                 locate=False)
    out = ev.groupBy("tenant_id", "bucket").agg(
        F.count(F.lit(1)).alias("events"),
        distinct_count("user_id", exact, rsd, "users"),
        distinct_count("target_id", exact, rsd, "targets"))
    return out.select("tenant_id", "bucket", "events", F.col("users").cast("long"),
                      F.col("targets").cast("long"))


def identity_distinct_job(spark: SparkSession, data_dir: str,
                          rsd: float = IDENTITY_RSD) -> DataFrame:
    """Estimated distinct users and targets per tenant and five-minute bucket."""
    return _identity(spark, data_dir, exact=False, rsd=rsd)


def identity_distinct_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and targets per tenant and five-minute bucket."""
    return _identity(spark, data_dir, exact=True, rsd=IDENTITY_RSD)


def tenant_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per tenant and UTC event day: events, users, located, valued, event types."""
    ev = timed_configured_events(spark, data_dir,
                                 ("tenant_id", "event_time", "event_type", "user_id", "value"))
    ev = ev.withColumn("day", utc_date(F.col("event_time")))
    return ev.groupBy("tenant_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count("geohash").alias("located"),
        F.count("value").alias("valued"),
        F.count_distinct("event_type").alias("event_types"))


def target_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct users per content target for each tenant."""
    ev = timed_configured_events(spark, data_dir,
                                 ("tenant_id", "event_time", "target_id", "user_id"),
                                 locate=False, exact_numbers=True)
    ev = ev.filter(F.col("target_id").isNotNull()).withColumn("day", utc_date(F.col("event_time")))
    return (ev.groupBy("tenant_id", "day", F.col("target_id").alias("target"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def geohash_prefix_rollup_job(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Daily events and users per tenant on geohash prefixes of ``length`` characters."""
    ev = timed_configured_events(spark, data_dir, ("tenant_id", "event_time", "user_id"))
    ev = (ev.filter(F.col("geohash").isNotNull())
          .withColumn("day", utc_date(F.col("event_time")))
          .withColumn("cell", F.substring("geohash", 1, length)))
    return ev.groupBy("tenant_id", "day", "cell").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def geohash_daily_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users and tenants per six-character cell across configured tenants."""
    ev = timed_configured_events(spark, data_dir, ("tenant_id", "event_time", "user_id"))
    ev = (ev.filter(F.col("geohash").isNotNull())
          .withColumn("day", utc_date(F.col("event_time"))))
    return ev.groupBy("day", "geohash").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("tenant_id").alias("tenants"))


# --- the shared flat events table -------------------------------------------

def _events_bucket(spark: SparkSession, data_dir: str, exact: bool, rsd: float) -> DataFrame:
    ev = tables.events(spark, data_dir).select("ts", "user_id", "event_type", "value")
    ev = ev.filter(F.col("ts").isNotNull()).withColumn("bucket", floor_wall_clock(F.col("ts")))
    out = ev.groupBy("bucket", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), *value_stats(),
        distinct_count("user_id", exact, rsd, "distinct_users"))
    return out.withColumn("distinct_users", F.col("distinct_users").cast("long"))


def events_bucket_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute rollup of the flat events table per event type, exact distinct users.

    Buckets floor the wall-clock timestamp (no zone conversion); every row is
    an event, repeats included.
    """
    return _events_bucket(spark, data_dir, exact=True, rsd=IDENTITY_RSD)


def events_bucket_rollup_approx_job(spark: SparkSession, data_dir: str,
                                    rsd: float = IDENTITY_RSD) -> DataFrame:
    """The flat-table five-minute rollup with distinct users estimated at ``rsd``."""
    return _events_bucket(spark, data_dir, exact=False, rsd=rsd)


__all__ = [n for n in dir() if n.endswith("_job")] + ["timed_configured_events"]


# DuckDB statement of the flat-table five-minute rollup, used to test the job.
EVENTS_BUCKET_ROLLUP_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 300000000) * 300000000 AS BIGINT)) AS bucket,
       event_type,
       count(*) AS event_count,
       min(value) AS value_min,
       max(value) AS value_max,
       avg(value) AS value_avg,
       sum(value) AS value_sum,
       count(value) AS value_count,
       count(DISTINCT user_id) AS distinct_users
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
"""
