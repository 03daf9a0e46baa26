"""Archive backfill: archived JSON event lines into the same events and rollups.

Archived days were kept as JSON-lines files; each line holds one event (or an
array of events). Repeated lines are separate events. Unparseable lines are
quarantined with their file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.envelope import explode_elements
from rollwise.operators.geo import locate
from rollwise.operators.rollup import core_rollup
from rollwise.operators.sinks import read_partitioned, write_partitioned
from rollwise.operators.tenants import configured_only
from rollwise.session import fresh_dir
from rollwise.sources import tables

LINE_EVENT_FIELDS = ("tenant_id", "event_time", "bucket", "event_type", "target_id", "user_id",
                     "value", "latitude", "longitude", "ip_num")

BACKFILL_EVENTS_SCHEMA = ("file_name string, line_no bigint, idx int, event_time timestamp, "
                          "bucket timestamp, event_type string, target_id string, "
                          "user_id bigint, geohash string, tenant_id bigint, event_day date")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows for archive lines: (file_name, line_no, idx, reason, line).

    Whole lines: bad_json (not one JSON value) or not_array (a JSON scalar);
    elements of array lines: not_object or duplicate_key; an object line that
    repeats a key: duplicate_key with idx 0.
    """
    dec = feed.line_elements(lines)
    bad_lines = (dec.filter(F.col("status") != "ok")
                 .select("file_name", "line_no", F.lit(None).cast("int").alias("idx"),
                         F.col("status").alias("reason"), "line"))
    el = explode_elements(dec).filter(~F.col("is_event"))
    bad_elements = el.select(
        "file_name", "line_no", "idx",
        F.when(F.col("kind") == "object", "duplicate_key").otherwise("not_object").alias("reason"),
        "line")
    return bad_lines.unionByName(bad_elements)


def located_line_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, located events of every archive line."""
    ev = feed.line_events(tables.backfill_lines(spark, data_dir), LINE_EVENT_FIELDS)
    return locate(ev, tables.ip_ranges(spark, data_dir), key_cols=tuple(feed.LINE_KEY))


def backfill_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines to typed events stored by tenant and event day; bad lines quarantined.

    Writes ``events/`` (partitioned by tenant_id and event_day) and
    ``rejects/`` under a fresh folder of the shared work area and returns the
    stored events.
    """
    out_dir = fresh_dir(spark, "backfill-ingest")
    lines = tables.backfill_lines(spark, data_dir)
    ev = located_line_events(spark, data_dir).withColumn(
        "event_day", utc_date(F.col("event_time")))
    ev = ev.select("file_name", "line_no", "idx", "event_time", "bucket", "event_type",
                   "target_id", "user_id", "geohash", "tenant_id", "event_day")
    write_partitioned(ev, f"{out_dir}/events", ["tenant_id", "event_day"])
    line_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    stored = read_partitioned(spark, f"{out_dir}/events", BACKFILL_EVENTS_SCHEMA)
    return stored.select("file_name", "line_no", "idx", "tenant_id", "event_time", "bucket",
                         "event_type", "target_id", "user_id", "geohash", "event_day")


ROLLUP_SCHEMA = ("bucket timestamp, event_type string, geohash string, event_count bigint, "
                 "value_min double, value_max double, value_avg double, value_sum double, "
                 "value_count bigint, distinct_users bigint, distinct_targets bigint, "
                 "tenant_id bigint, day date")


def backfill_core_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute core rollup over archive lines, stored by tenant and event day."""
    out_dir = fresh_dir(spark, "backfill-rollup")
    lines = tables.backfill_lines(spark, data_dir)
    ev = located_line_events(spark, data_dir).filter(F.col("event_time").isNotNull())
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    r = core_rollup(ev, ["tenant_id", "bucket", "event_type", "geohash"])
    r = r.withColumn("day", utc_date(F.col("bucket")))
    write_partitioned(r, f"{out_dir}/rollup", ["tenant_id", "day"])
    line_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    stored = read_partitioned(spark, f"{out_dir}/rollup", ROLLUP_SCHEMA)
    return stored.select("tenant_id", "bucket", "event_type", "geohash", "event_count",
                         "value_min", "value_max", "value_avg", "value_sum", "value_count",
                         "distinct_users", "distinct_targets")


def union_event_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and archive events as one feed, labelled by source, duplicates kept."""
    stream = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id",))
    stream = stream.select(
        F.lit("stream").alias("source"),
        F.concat_ws("/", "shard_id", F.col("seq_no").cast("string")).alias("origin"),
        "idx", "tenant_id")
    archive = feed.line_events(tables.backfill_lines(spark, data_dir), ("tenant_id",))
    archive = archive.select(
        F.lit("backfill").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("origin"),
        "idx", "tenant_id")
    return stream.unionByName(archive)


def backfill_stream_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured tenant and event day: events held by the stream and by the archive."""
    tenants = tables.tenants(spark, data_dir)
    stream = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id", "event_time"))
    stream = stream.select("tenant_id", "event_time", F.lit(1).alias("s"), F.lit(0).alias("b"))
    archive = feed.line_events(tables.backfill_lines(spark, data_dir), ("tenant_id", "event_time"))
    archive = archive.select("tenant_id", "event_time", F.lit(0).alias("s"), F.lit(1).alias("b"))
    both = stream.unionByName(archive).filter(F.col("event_time").isNotNull())
    both = configured_only(both, tenants).withColumn("day", utc_date(F.col("event_time")))
    out = both.groupBy("tenant_id", "day").agg(
        F.sum("s").cast("long").alias("stream_events"),
        F.sum("b").cast("long").alias("backfill_events"))
    return out.withColumn("both", (F.col("stream_events") > 0) & (F.col("backfill_events") > 0))
