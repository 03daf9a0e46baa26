"""Recovery of events from records that ingest had to quarantine.

A truncated, damaged or wrongly wrapped payload often still holds whole events before
the place where it breaks. They are read from there and stored with the ingested ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.functions import jsonvals as J
from rollwise.functions.jsonprefix import body_objects
from rollwise.operators import feed
from rollwise.operators.envelope import decode_records
from rollwise.operators.events import TENANT_FIELD
from rollwise.operators.joins import broadcast_if_bounded, counted_rows
from rollwise.operators.sinks import read_partitioned, write_partitioned
from rollwise.plans.ingest import rejects
from rollwise.plans.sinks import EVENT_COLUMNS, EVENTS_TABLE_SCHEMA, ingest_events, typed_events
from rollwise.session import cut_lineage, fresh_dir
from rollwise.sources import tables

RECOVERED_SCHEMA = f"{EVENTS_TABLE_SCHEMA}, arrival_ts timestamp, reason string, recovered boolean"


FOUND_TYPE = T.ArrayType(T.StructType().add("idx", T.IntegerType()).add("whole", T.BooleanType())
                         .add("text", T.StringType()))


@F.pandas_udf(FOUND_TYPE)
def complete_objects(payloads: pd.Series) -> pd.Series:
    """Objects that end before a payload stops being JSON; invalid bytes become U+FFFD."""
    return payloads.map(lambda p: [
        {"idx": idx, "whole": whole, "text": text}
        for idx, whole, text in body_objects(bytes(p).decode("utf-8", errors="replace"))])


def recovered_events(payloads: DataFrame) -> DataFrame:
    """Events held by records refused as a whole: event key, arrival_ts, reason, ev.

    Only refused records reach Python. An object that repeats a key is no event; one
    that is the whole body counts only if it names a tenant field.
    """
    records = feed.spread_for_decode(payloads.select("shard_id", "seq_no", "arrival_ts", "payload"))
    refused = (decode_records(records).filter(F.col("status") != "ok")
               .select("shard_id", "seq_no", "arrival_ts", F.col("status").alias("reason"), "payload")
               .distinct())
    found = refused.select("shard_id", "seq_no", "arrival_ts", "reason",
                           F.explode(complete_objects("payload")).alias("found"))
    events = found.select(*feed.RECORD_KEY, "found.idx", "arrival_ts", "reason", "found.whole",
                          F.try_parse_json("found.text").alias("ev"))
    is_event = F.col("ev").isNotNull() & (~F.col("whole") | J.member(F.col("ev"), TENANT_FIELD).isNotNull())
    return events.filter(is_event).drop("whole")


def refused_as_a_whole(payloads: DataFrame, refused: DataFrame) -> DataFrame:
    """The records that quarantine lists without an element, so that only those are decoded again."""
    keys = refused.filter(F.col("idx").isNull()).select(*feed.RECORD_KEY).distinct()
    same = [payloads[c].eqNullSafe(keys[c]) for c in feed.RECORD_KEY]
    return payloads.join(broadcast_if_bounded(keys, counted_rows(keys)), same, "left_semi")


def recover_rejected_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events saved from quarantined records, stored in one table with the ingested ones.

    The table is partitioned by ``recovered`` first, so recovering again replaces the
    recovered rows and leaves ingested ones alone. Records that yield nothing, and
    refused elements, stay in the quarantine table.
    """
    out_dir = fresh_dir(spark, "recovered-events")
    payloads, ranges = tables.payloads(spark, data_dir), tables.ip_ranges(spark, data_dir)
    partitions = ["recovered", "tenant_id", "arrival_day"]
    write_partitioned(ingest_events(payloads, ranges).withColumn("recovered", F.lit(False)),
                      f"{out_dir}/events", partitions)
    refused = cut_lineage(rejects(payloads))
    saved = typed_events(recovered_events(refused_as_a_whole(payloads, refused)), ranges, keep=("arrival_ts", "reason"))
    write_partitioned(saved.withColumn("recovered", F.lit(True)), f"{out_dir}/events", partitions)
    stored = read_partitioned(spark, f"{out_dir}/events", RECOVERED_SCHEMA).filter("recovered")
    emptied = stored.select(*feed.RECORD_KEY).distinct()
    refused.join(emptied, feed.RECORD_KEY, "left_anti").write.parquet(f"{out_dir}/rejects")
    return stored.select(*feed.EVENT_KEY, "reason", "tenant_id", "event_time", "arrival_ts")
