"""Audience sizes per hour, day and week, answered from summaries the stream stored.

Each micro-batch appends one row per tenant and five-minute bucket: the number of its
events and mergeable summaries of its distinct users and targets. Any longer period is
the union of its buckets, so no question about it reads an event again, and late events,
which only add rows to old buckets, are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.rollup import METRIC_RSD
from rollwise.operators.sinks import read_partitioned, write_partitioned
from rollwise.operators.sketches import distinct_sketch, merged_distinct
from rollwise.operators.tenants import configured_only
from rollwise.streaming.jobs import checkpoint_of
from rollwise.streaming.source import each_new_record, payload_stream, start

SUMMARY_SCHEMA = ("bucket timestamp, events bigint, users binary, targets binary, "
                  "tenant_id bigint, bucket_day date, batch_id bigint")
HOUR, DAY, WEEK = 3600, 86_400, 604_800
# The epoch was a Thursday; weeks start on Monday.
MONDAY_OFFSET = 3 * DAY


def audience_summaries(spark: SparkSession, source: str | DataFrame, tenants: DataFrame, out_dir: str,
                       rsd: float = METRIC_RSD, max_files_per_trigger: int = 1,
                       trigger: dict | None = None, output: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's summaries under ``summaries/``, by tenant, bucket day and batch.

    A replayed batch replaces its own rows.
    """
    s = payload_stream(spark, source, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        ev = feed.record_events(batch, ("tenant_id", "event_time", "bucket", "user_id", "target_id"))
        ev = configured_only(ev.filter(F.col("event_time").isNotNull()), tenants)
        part = ev.groupBy("tenant_id", "bucket").agg(
            F.count(F.lit(1)).alias("events"), distinct_sketch(F.col("user_id"), rsd).alias("users"),
            distinct_sketch(F.col("target_id"), rsd).alias("targets"))
        part = part.withColumn("bucket_day", utc_date(F.col("bucket"))).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(part, f"{out_dir}/summaries", ["tenant_id", "bucket_day", "batch_id"], **(output or {}))

    return start(s.writeStream.foreachBatch(each_new_record(spark, out_dir, each)), checkpoint_of(out_dir), trigger)


def audience_by_period(summaries: DataFrame) -> DataFrame:
    """Events, estimated users and estimated targets per tenant and UTC hour, day and week.

    Buckets are merged into hours first, so the longer periods unite few rows.
    """
    def period(rows: DataFrame, name: str, seconds: int, offset: int = 0) -> DataFrame:
        at = F.unix_seconds("at") + offset
        begin = F.timestamp_seconds(at - F.pmod(at, F.lit(seconds)) - offset)
        return rows.select("tenant_id", F.lit(name).alias("period"), begin.alias("period_start"), "events", "users", "targets")

    at = F.unix_seconds("bucket")
    hours = summaries.groupBy("tenant_id", F.timestamp_seconds(at - F.pmod(at, F.lit(HOUR))).alias("at")).agg(
        F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"), F.hll_union_agg("targets").alias("targets"))
    rows = period(hours, "hour", HOUR).union(period(hours, "day", DAY)).union(period(hours, "week", WEEK, MONDAY_OFFSET))
    return rows.groupBy("tenant_id", "period", "period_start").agg(
        F.sum("events").cast("long").alias("events"), merged_distinct(F.col("users")).alias("users"),
        merged_distinct(F.col("targets")).alias("targets"))


def read_audience(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """``audience_by_period`` of everything stored so far."""
    return audience_by_period(read_partitioned(spark, f"{out_dir}/summaries", SUMMARY_SCHEMA, fmt))
