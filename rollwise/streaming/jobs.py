"""Structured Streaming jobs over the payload stream.

Each function starts one streaming query over ``source``, a folder of payload files
(capped per trigger) or any stream opened with ``payload_stream``, and writes under
``out_dir``. ``output`` holds further arguments of ``write_partitioned``, such as the
file format or the number of files per partition; progress is
kept in ``<out_dir>/checkpoint`` so a stopped query resumes where it left
off. Writes done inside ``foreachBatch`` are keyed by the batch id (dynamic
partition overwrite), so a batch replayed after a failure replaces its own
output instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.functions.timeparse import FIVE_MINUTES, utc_date
from rollwise.operators import feed
from rollwise.operators.rollup import IDENTITY_RSD, METRIC_RSD, merge_partials, value_stats
from rollwise.operators.sinks import read_partitioned, replace_keys, write_partitioned
from rollwise.operators.sketches import distinct_sketch, merged_distinct
from rollwise.operators.tenants import configured_only
from rollwise.plans.ingest import rejects
from rollwise.plans.sinks import ingest_events
from rollwise.streaming.source import distinct_records, each_new_record, payload_stream, start

ROLLUP_KEY = ["tenant_id", "bucket", "event_type", "geohash"]
ROLLUP_FIELDS = ("tenant_id", "event_time", "bucket", "event_type", "target_id", "user_id",
                 "value")


def checkpoint_of(out_dir: str) -> str:
    return f"{out_dir}/checkpoint"


# --- intake ------------------------------------------------------------------------

def payload_intake(spark: SparkSession, source: str | DataFrame, out_dir: str,
                   max_files_per_trigger: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Land every record unchanged (copies included) with its payload size in bytes.

    The file sink commits each micro-batch exactly once through its log.
    """
    s = payload_stream(spark, source, max_files_per_trigger)
    s = s.withColumn("n_bytes", F.octet_length("payload").cast("int"))
    w = s.writeStream.format("parquet").option("path", f"{out_dir}/records").outputMode("append")
    return start(w, checkpoint_of(out_dir), trigger)


# --- event ingest ----------------------------------------------------------------------

def event_ingest(spark: SparkSession, source: str | DataFrame, ranges: DataFrame, out_dir: str,
                 max_files_per_trigger: int = 1, trigger: dict | None = None,
                 output: dict | None = None) -> StreamingQuery:
    """Decode, locate and store events by tenant and arrival day; quarantine rejects.

    Writes ``events/`` partitioned by tenant_id, arrival_day and batch_id, and
    ``rejects/`` partitioned by batch_id.
    """
    s = payload_stream(spark, source, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        ev = ingest_events(batch, ranges).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(ev, f"{out_dir}/events", ["tenant_id", "arrival_day", "batch_id"],
                          **(output or {}))
        rej = rejects(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(rej, f"{out_dir}/rejects", ["batch_id"], **(output or {}))

    return start(s.writeStream.foreachBatch(each_new_record(spark, out_dir, each)), checkpoint_of(out_dir), trigger)


# --- per-batch rollup (partial rows) -----------------------------------------------------

def batch_events(batch: DataFrame, tenants: DataFrame, ranges: DataFrame,
                 fields: tuple[str, ...] = ROLLUP_FIELDS, with_ev: bool = False) -> DataFrame:
    """Located, timed events of configured tenants in one micro-batch."""
    ev = feed.located_record_events(batch, ranges, fields, with_ev=with_ev)
    ev = configured_only(ev.filter(F.col("event_time").isNotNull()), tenants)
    return ev.withColumn("day", utc_date(F.col("arrival_ts")))


def microbatch_rollup(spark: SparkSession, source: str | DataFrame, tenants: DataFrame,
                      ranges: DataFrame, out_dir: str, max_files_per_trigger: int = 1,
                      trigger: dict | None = None,
                      rsd: float = IDENTITY_RSD,
                      output: dict | None = None) -> StreamingQuery:
    """Roll up each micro-batch on its own and append its partial rows.

    A late event, however old, adds a partial row to its bucket; readers merge the rows.
    Rows go to ``rollup/`` under tenant_id, processing (arrival) day and
    batch_id; read them merged with ``read_merged_rollup``.
    """
    s = payload_stream(spark, source, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        ev = batch_events(batch, tenants, ranges)
        part = ev.groupBy("tenant_id", "day", "bucket", "event_type", "geohash").agg(
            F.count(F.lit(1)).alias("event_count"), *value_stats(),
            distinct_sketch(F.col("user_id"), rsd).alias("users"),
            distinct_sketch(F.col("target_id"), rsd).alias("targets"))
        write_partitioned(part.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/rollup",
                          ["tenant_id", "day", "batch_id"], **(output or {}))

    return start(s.writeStream.foreachBatch(each_new_record(spark, out_dir, each)), checkpoint_of(out_dir), trigger)


PARTIAL_SCHEMA = ("bucket timestamp, event_type string, geohash string, event_count bigint, "
                  "value_min double, value_max double, value_avg double, value_sum double, "
                  "value_count bigint, users binary, targets binary, "
                  "tenant_id bigint, day date, batch_id bigint")


def read_merged_rollup(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Appended partial rows merged per key; ``partial_rows`` counts the rows merged.

    Distinct users and targets are estimated from the rows' merged summaries, so one
    that appears in several micro-batches counts once.
    """
    rows = read_partitioned(spark, f"{out_dir}/rollup", PARTIAL_SCHEMA, fmt)
    return merge_partials(rows, ROLLUP_KEY, extra={
        "distinct_users_estimate": merged_distinct(F.col("users")),
        "distinct_targets_estimate": merged_distinct(F.col("targets"))})


# --- running state ---------------------------------------------------------------------

def stream_events(spark: SparkSession, source: str | DataFrame, fields: tuple[str, ...],
                  tenants: DataFrame, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming events of configured tenants from distinct records."""
    s = distinct_records(payload_stream(spark, source, max_files_per_trigger))
    ev = feed.record_events(s, fields, dedup=False)
    return configured_only(ev, tenants)


BUCKET_COUNTS_SCHEMA = "bucket timestamp, events bigint, tenant_id bigint, bucket_day date"


def bucket_counts(spark: SparkSession, source: str | DataFrame, tenants: DataFrame, out_dir: str,
                  max_files_per_trigger: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Running event counts per tenant and five-minute bucket, with no lateness limit.

    The aggregation keeps its counts in the state store; each micro-batch emits
    the keys it changed with their full counts (update mode), which replace the
    stored rows of ``counts/`` (partitioned by tenant and bucket day).
    """
    ev = stream_events(spark, source, ("tenant_id", "event_time", "bucket"), tenants,
                       max_files_per_trigger)
    counts = (ev.filter(F.col("event_time").isNotNull())
              .groupBy("tenant_id", "bucket").agg(F.count(F.lit(1)).alias("events")))

    def each(updates: DataFrame, batch_id: int) -> None:
        rows = updates.withColumn("bucket_day", utc_date(F.col("bucket")))
        replace_keys(spark, f"{out_dir}/counts", rows, ["tenant_id", "bucket"],
                     ["tenant_id", "bucket_day"], BUCKET_COUNTS_SCHEMA)

    w = counts.writeStream.outputMode("update").foreachBatch(each)
    return start(w, checkpoint_of(out_dir), trigger)


DISTINCT_USERS_SCHEMA = "events bigint, users bigint, tenant_id bigint, day date"


def distinct_users(spark: SparkSession, source: str | DataFrame, tenants: DataFrame, out_dir: str,
                   rsd: float = METRIC_RSD, max_files_per_trigger: int = 1,
                   trigger: dict | None = None) -> StreamingQuery:
    """Estimated distinct users per tenant and event day, kept as sketch state."""
    ev = stream_events(spark, source, ("tenant_id", "event_time", "user_id"), tenants,
                       max_files_per_trigger)
    daily = (ev.filter(F.col("event_time").isNotNull())
             .withColumn("day", utc_date(F.col("event_time")))
             .groupBy("tenant_id", "day")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.approx_count_distinct("user_id", rsd).alias("users")))

    def each(updates: DataFrame, batch_id: int) -> None:
        replace_keys(spark, f"{out_dir}/users", updates, ["tenant_id", "day"],
                     ["tenant_id", "day"], DISTINCT_USERS_SCHEMA)

    w = daily.writeStream.outputMode("update").foreachBatch(each)
    return start(w, checkpoint_of(out_dir), trigger)


# --- watermarked rollup ------------------------------------------------------------------

def watermarked_rollup(spark: SparkSession, source: str | DataFrame, tenants: DataFrame,
                       ranges: DataFrame, out_dir: str, lateness: str = "5 minutes",
                       rsd: float = IDENTITY_RSD, max_files_per_trigger: int = 1,
                       trigger: dict | None = None) -> StreamingQuery:
    """One final row per tenant, bucket, event type and cell, after the allowed lateness.

    Events later than the watermark (latest event time minus ``lateness``) are
    dropped; a bucket is written once, when the watermark passes its end
    (append mode, exactly-once file sink).
    """
    s = payload_stream(spark, source, max_files_per_trigger)
    ev = feed.record_events(s, (*ROLLUP_FIELDS, *feed.GEO_INPUTS), dedup=False)
    ev = ev.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    # One watermark per query: copies of a record are dropped on the event key
    # plus event time, so the state is evicted by the same event-time watermark
    # and a copy arriving after that is late for the rollup anyway.
    # Only events that can reach the rollup are kept there.
    ev = configured_only(ev, tenants).dropDuplicates([*feed.EVENT_KEY, "event_time"])
    ev = feed.located(ev, ranges)
    out = ev.groupBy(F.window("event_time", f"{FIVE_MINUTES} seconds"),
                     "tenant_id", "event_type", "geohash").agg(
        F.count(F.lit(1)).alias("event_count"), *value_stats(),
        F.approx_count_distinct("user_id", rsd).alias("distinct_users"),
        F.approx_count_distinct("target_id", rsd).alias("distinct_targets"))
    out = out.select("tenant_id", F.col("window.start").alias("bucket"), "event_type", "geohash",
                     "event_count", "value_min", "value_max", "value_avg", "value_sum",
                     "value_count", "distinct_users", "distinct_targets")
    w = out.writeStream.format("parquet").option("path", f"{out_dir}/rollup").outputMode("append")
    return start(w, checkpoint_of(out_dir), trigger)
