"""Storage jobs: event ingest to a partitioned table, replay-safe rollup output,
rollup upserts and merging of partial (per micro-batch) rollup rows."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.events import with_fields
from rollwise.operators.rollup import core_rollup, merge_partials, partial_rollup
from rollwise.operators.sinks import read_partitioned, upsert_partitions, write_partitioned
from rollwise.operators.tenants import configured_only
from rollwise.plans.ingest import rejects
from rollwise.session import cut_lineage, fresh_dir
from rollwise.sources import tables

INGEST_FIELDS = ("tenant_id", "event_time", "bucket", "event_type", "target_id", "user_id")

EVENTS_TABLE_SCHEMA = ("shard_id string, seq_no bigint, idx int, event_time timestamp, "
                       "bucket timestamp, event_type string, target_id string, user_id bigint, "
                       "geohash string, event_json string, tenant_id bigint, arrival_day date")
EVENT_COLUMNS = ["shard_id", "seq_no", "idx", "tenant_id", "event_time", "bucket", "event_type",
                 "target_id", "user_id", "geohash", "arrival_day", "event_json"]


def ingest_events(payloads: DataFrame, ranges: DataFrame) -> DataFrame:
    """Typed, located events of every distinct record, with the event as JSON text.

    Ingest keeps each whole event, so copies are dropped on the raw records
    (copies are identical rows) before decoding: each record is decoded once
    and the shuffle carries the payload bytes only once.
    """
    records = payloads.select("shard_id", "seq_no", "arrival_ts", "payload")
    if not records.isStreaming:
        records = records.distinct()
    return typed_events(feed.record_events(records, with_ev=True, dedup=False, spread=False), ranges)


def typed_events(events: DataFrame, ranges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded events (event key, arrival_ts, ev) as rows of the stored events table."""
    ev = with_fields(events, *INGEST_FIELDS, *feed.GEO_INPUTS)
    ev = ev.withColumn("event_json", F.to_json(F.col("ev"))).drop("ev")
    ev = feed.located(ev, ranges)
    return ev.withColumn("arrival_day", utc_date(F.col("arrival_ts"))).select(*EVENT_COLUMNS, *keep)


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode payloads into located events stored by tenant and arrival day.

    Rejected records and elements go to a quarantine table beside the events.
    Returns the stored events.
    """
    out_dir = fresh_dir(spark, "event-ingest")
    payloads = tables.payloads(spark, data_dir)
    ev = ingest_events(payloads, tables.ip_ranges(spark, data_dir))
    write_partitioned(ev, f"{out_dir}/events", ["tenant_id", "arrival_day"])
    rejects(payloads).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return read_partitioned(spark, f"{out_dir}/events", EVENTS_TABLE_SCHEMA).select(*EVENT_COLUMNS)


SINK_ROLLUP_SCHEMA = ("bucket timestamp, event_type string, geohash string, event_count bigint, "
                      "value_min double, value_max double, value_avg double, value_sum double, "
                      "value_count bigint, distinct_users bigint, distinct_targets bigint, "
                      "tenant_id bigint, arrival_day date, batch_id int")


def rollup_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rollup grouped also by the processing (arrival) day."""
    ev = feed.located_record_events(tables.payloads(spark, data_dir),
                                    tables.ip_ranges(spark, data_dir),
                                    ("tenant_id", "event_time", "bucket", "event_type",
                                     "target_id", "user_id", "value"))
    ev = configured_only(ev.filter(F.col("event_time").isNotNull()), tables.tenants(spark, data_dir))
    ev = ev.withColumn("arrival_day", utc_date(F.col("arrival_ts")))
    return core_rollup(ev, ["tenant_id", "arrival_day", "bucket", "event_type", "geohash"])


def replay_safe_rollup_sink_job(spark: SparkSession, data_dir: str,
                                files_per_partition: int | None = None,
                                batch_id: int = 0) -> DataFrame:
    """Write one batch's rollup under tenant and processing day twice; the re-run replaces its rows.

    The batch id is part of the destination, so other batches of the day stay.
    """
    out_dir = fresh_dir(spark, "rollup-sink")
    for _ in range(2):
        r = rollup_by_arrival_day(spark, data_dir).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(r, f"{out_dir}/rollup", ["tenant_id", "arrival_day", "batch_id"],
                          files_per_partition=files_per_partition)
    stored = read_partitioned(spark, f"{out_dir}/rollup", SINK_ROLLUP_SCHEMA)
    return stored.select("tenant_id", "arrival_day", "bucket", "event_type", "geohash",
                         "event_count", "value_min", "value_max", "value_avg", "value_sum",
                         "value_count", "distinct_users", "distinct_targets")


ROLLUP_KEY = ["tenant_id", "bucket", "event_type", "geohash"]
PARTIAL_FIELDS = ("tenant_id", "event_time", "bucket", "event_type", "value")

STORED_PARTIAL_SCHEMA = ("tenant_id bigint, bucket timestamp, event_type string, "
                         "geohash string, event_count bigint, value_min double, "
                         "value_max double, value_avg double, value_sum double, "
                         "value_count bigint, bucket_day date")


def _partial_input(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed.located_record_events(tables.payloads(spark, data_dir),
                                    tables.ip_ranges(spark, data_dir), PARTIAL_FIELDS)
    return configured_only(ev.filter(F.col("event_time").isNotNull()),
                           tables.tenants(spark, data_dir))


def rollup_upsert_job(spark: SparkSession, data_dir: str,
                      split_at: str = "2026-03-09 00:00:00") -> DataFrame:
    """Merge a later batch's partial rollup into a stored rollup table by key.

    The stored table holds the rollup of records that arrived before
    ``split_at`` (UTC); the batch holds that of later records. Matching keys
    are updated (counts and sums add, extremes combine, the mean is
    recomputed), new keys are inserted and other stored rows are untouched.
    Only the (tenant, bucket day) partitions the batch touches are rewritten.
    """
    table = f"{fresh_dir(spark, 'rollup-upsert')}/rollup"
    ev = _partial_input(spark, data_dir)
    epoch = calendar.timegm(dt.datetime.strptime(split_at, "%Y-%m-%d %H:%M:%S").timetuple())
    cut = F.timestamp_seconds(F.lit(epoch))
    # Both batches come from one pass over the payloads.
    both = cut_lineage(partial_rollup(ev.withColumn("later", F.col("arrival_ts") >= cut), [*ROLLUP_KEY, "later"]))
    before, after = both.filter("not later").drop("later"), both.filter("later").drop("later")
    day = utc_date(F.col("bucket"))
    write_partitioned(before.withColumn("bucket_day", day), table, ["tenant_id", "bucket_day"])

    def merge(rows: DataFrame) -> DataFrame:
        merged = merge_partials(rows, [*ROLLUP_KEY, "bucket_day"], count_rows_as=None)
        return merged

    upsert_partitions(spark, table, after.withColumn("bucket_day", day),
                      ["tenant_id", "bucket_day"], STORED_PARTIAL_SCHEMA, merge)
    stored = read_partitioned(spark, table, STORED_PARTIAL_SCHEMA)
    return stored.select(*ROLLUP_KEY, "event_count", "value_min", "value_max", "value_avg",
                         "value_sum", "value_count")


def partial_bucket_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each arrival minute on its own, then merge the partial rows per key.

    ``partial_rows`` counts the minutes that contributed to a row.
    """
    ev = _partial_input(spark, data_dir)
    minute = F.timestamp_seconds(F.unix_seconds("arrival_ts") - F.pmod(F.unix_seconds("arrival_ts"), 60))
    partials = partial_rollup(ev.withColumn("batch", minute), [*ROLLUP_KEY, "batch"])
    return merge_partials(partials, ROLLUP_KEY)
