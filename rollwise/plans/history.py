"""One complete history of events from the stream and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.jsontext import sent_json
from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.sinks import read_partitioned, write_partitioned
from rollwise.session import fresh_dir
from rollwise.sources import tables

FIELDS = ("tenant_id", "event_time")
HISTORY_COLUMNS = ["source", "origin", "idx", "tenant_id", "event_time", "copies", "stream_copies", "event_json"]
HISTORY_SCHEMA = ("source string, origin string, idx int, event_time timestamp, copies bigint, "
                  "stream_copies bigint, event_json string, tenant_id bigint, event_day date")


def event_history(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Every different event once, with the number of its copies in both sources.

    Events are equal when their parsed JSON is: the JSON text lists members in a fixed
    order and every number as it was sent, so 7 and 7.0 differ. Stream copies are preferred,
    the earliest first. Copies are summed before the shuffle, so an event sent very
    often costs one row per task.
    """
    text = sent_json(F.col("ev"))
    content = [F.sha2(text, 256).alias("digest"), text.alias("event_json"), *FIELDS]
    stream = feed.drop_copies(feed.record_events(payloads, FIELDS, with_ev=True, dedup=False, exact_numbers=True).select(
        *feed.EVENT_KEY, "arrival_ts", *content), feed.EVENT_KEY)
    stream = stream.select(
        F.lit(0).alias("archived"), "arrival_ts", F.col("shard_id").alias("place"), F.col("seq_no").alias("number"),
        "idx", "digest", "event_json", *FIELDS)
    archive = feed.line_events(lines, FIELDS, with_ev=True, exact_numbers=True).select(
        F.lit(1).alias("archived"), F.lit(None).cast("timestamp").alias("arrival_ts"), F.col("file_name").alias("place"),
        F.col("line_no").alias("number"), "idx", *content)
    best = F.min(F.struct("archived", "arrival_ts", "place", "number", "idx", *FIELDS, "event_json"))
    merged = stream.unionByName(archive).groupBy("digest").agg(
        best.alias("kept"), F.count(F.lit(1)).alias("copies"), F.sum(1 - F.col("archived")).alias("stream_copies"))
    archived = F.col("kept.archived") == 1
    return merged.select(
        F.when(archived, "backfill").otherwise("stream").alias("source"),
        F.concat("kept.place", F.when(archived, ":").otherwise("/"), F.col("kept.number").cast("string")).alias("origin"),
        "kept.idx", "kept.tenant_id", "kept.event_time", "copies", "stream_copies", "kept.event_json")


def complete_event_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged history, stored by tenant and event day.

    An event's tenant and day never change, so writing the history to the same
    ``out_dir`` again replaces its partitions and adds no copies.
    """
    path = f"{out_dir or fresh_dir(spark, 'event-history')}/events"
    history = event_history(tables.payloads(spark, data_dir), tables.backfill_lines(spark, data_dir))
    write_partitioned(history.withColumn("event_day", utc_date(F.col("event_time"))), path, ["tenant_id", "event_day"])
    return read_partitioned(spark, path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)
