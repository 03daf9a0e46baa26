"""Batch readers for the rollup's input tables, each with a declared schema.

Declaring the schema avoids a schema-inference pass over the files and makes a
missing or retyped column fail at read time instead of mid-job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw stream records: one row per record the stream accepted. A record the
# stream delivered again after a restart appears as an identical row.
PAYLOADS_SCHEMA = ("seq_no bigint, shard_id string, partition_key string, "
                   "arrival_ts timestamp, payload binary")

# Archived event lines: one JSON event (or array of events) per line.
BACKFILL_SCHEMA = "file_name string, line_no bigint, line string"

# Tenant configuration: extra aggregates per tenant over Metadata fields.
TENANTS_SCHEMA = ("projectId bigint, projectName string, dimensions array<string>, "
                  "metrics array<struct<fieldName: string, fieldType: string, "
                  "aggregationType: string>>")

# IPv4 range table: inclusive [ip_lo, ip_hi] address ranges with a point.
IP_RANGES_SCHEMA = ("ip_lo bigint, ip_hi bigint, latitude double, longitude double, "
                    "accuracy_km int")

# Shared flat event table: one row per event, wall-clock timestamps.
EVENTS_SCHEMA = ("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
                 "value double, props string")

SCHEMAS = {
    "payloads": PAYLOADS_SCHEMA,
    "backfill_lines": BACKFILL_SCHEMA,
    "tenants": TENANTS_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_lines")


def tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenants")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
