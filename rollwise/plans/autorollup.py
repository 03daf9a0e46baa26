"""Schema-driven rollups: every tenant grouped by its own dimensions and measures.

The located events are written once, partitioned by tenant, to the shared work folder.
All tenants' schemas are inferred from that table in one aggregate, and all their rollups
come from a second one. The result is read in long form, or written as one wide table per
tenant.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.timeparse import utc_date
from rollwise.operators import autorollup as A
from rollwise.operators import feed
from rollwise.operators.geo import locate
from rollwise.operators.schema import infer_types, with_roles
from rollwise.operators.tenants import configured_only, valid_metrics
from rollwise.operators.sinks import write_partitioned
from rollwise.session import cut_lineage, fresh_dir
from rollwise.sources import tables

STORED_EVENTS_SCHEMA = "bucket timestamp, geohash string, ev variant, tenant_id bigint"


def store_by_tenant(spark: SparkSession, events: DataFrame, name: str) -> DataFrame:
    """Write (tenant_id, bucket, geohash, ev) partitioned by tenant; return the stored table."""
    path = f"{fresh_dir(spark, name)}/events"
    write_partitioned(events.select("bucket", "geohash", "ev", "tenant_id"), path, ["tenant_id"])
    return spark.read.schema(STORED_EVENTS_SCHEMA).option("basePath", path).parquet(path)


def tenant_schemas(stored: DataFrame, tenants: DataFrame,
                   keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """(keys..., column_name, path, data_type, role) for every group of ``keys`` in ``stored``."""
    return with_roles(infer_types(stored, list(keys)), tenants)


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = feed.located_record_events(tables.payloads(spark, data_dir),
                                    tables.ip_ranges(spark, data_dir),
                                    ("tenant_id", "event_time", "bucket"), with_ev=True)
    ev = ev.filter(F.col("event_time").isNotNull())
    return configured_only(ev, tables.tenants(spark, data_dir))


def packed_tenants(spark: SparkSession, events: DataFrame, tenants: DataFrame,
                   name: str) -> tuple[DataFrame, DataFrame]:
    """Every tenant's events rolled up by its own inferred schema: (packed rows, plans).

    The located events are written once (partitioned by tenant) and read twice: once to
    infer each tenant's schema and roles, once to aggregate.
    """
    stored = store_by_tenant(spark, events, name)
    schema = tenant_schemas(stored, tenants, ("tenant_id",))
    plans = cut_lineage(A.rollup_plans(schema, valid_metrics(tenants), ["tenant_id"]))
    return A.packed_rollup(stored, plans, ["tenant_id"]), plans


def schema_driven_rollup(spark: SparkSession, events: DataFrame, tenants: DataFrame, name: str) -> DataFrame:
    """Long form: one row per tenant, bucket, Geohash, dimension values and statistic."""
    packed, plans = packed_tenants(spark, events, tenants, name)
    return A.long_form(packed, plans, ["tenant_id"])


def write_destinations(spark: SparkSession, packed: DataFrame, plans: DataFrame, path: str,
                       prefix: str = "rollup", side_by_side: int = 8) -> DataFrame:
    """Write one wide table per tenant to ``<path>/<prefix>-<tenant>``; return one line per table.

    The packed rows are stored once by tenant. Each tenant's table is then a projection of
    its own partition, without a shuffle, and several are written at the same time. Only
    plans and column names reach the driver. Writing again replaces the tables.
    """
    rows = f"{path}/packed"
    write_partitioned(packed, rows, ["tenant_id"])
    stored = spark.read.schema(packed.schema).parquet(rows)
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform("dims", lambda d: d["name"])))))
    lines = cut_lineage(stored.groupBy("tenant_id").agg(
        names.alias("dimensions"), F.count(F.lit(1)).alias("rollup_rows"), F.sum("event_count").alias("events"))
        .withColumn("destination", F.concat(F.lit(f"{prefix}-"), F.col("tenant_id").cast("string"))))

    def write(line: Row) -> None:
        own = stored.filter(F.col("tenant_id") == line["tenant_id"])
        wide = A.wide_form(own, line, line["dimensions"])
        wide.write.mode("overwrite").parquet(f"{path}/{line['destination']}")
    with ThreadPoolExecutor(side_by_side) as pool:
        list(pool.map(write, lines.join(plans, "tenant_id").collect()))
    return lines


def auto_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-driven five-minute rollup of every configured tenant.

    Groups are tenant, bucket, Geohash and the values of every dimension
    column of the tenant's schema; each group has one row per statistic:
    ``event_count``, the identity distinct-count estimates, min/max/avg/sum/
    count of each measure, and each configured metric.
    """
    tenants = tables.tenants(spark, data_dir)
    return schema_driven_rollup(spark, _stream_events(spark, data_dir), tenants, "auto-rollup")


def tenant_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tenant's rollup as its own wide table and list the tables.

    One line per tenant present: its destination, the dimension, measure and metric columns
    of its rollup, its number of rollup groups and events. Tenants without events do not appear.
    """
    tenants = tables.tenants(spark, data_dir)
    packed, plans = packed_tenants(spark, _stream_events(spark, data_dir), tenants, "tenant-fanout")
    lines = write_destinations(spark, packed, plans, fresh_dir(spark, "tenant-rollups"))

    def names(slots: Column, kind: str) -> Column:
        return F.array_sort(F.transform(F.filter(slots, lambda s: s["kind"] == kind), lambda s: s["name"]))
    return lines.join(plans, "tenant_id").select(
        "tenant_id", "destination", "dimensions", names(F.col("numbers"), "measure").alias("measures"),
        names(F.concat("numbers", "distincts"), "metric").alias("metrics"), "rollup_rows", "events")


def file_backfill_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema-driven rollup over archive lines of the days the stream did not cover.

    The stream covers a day if it accepted records on it. Late events that mention an
    earlier day do not make it covered, as the stream holds only a part of that day.
    """
    tenants = tables.tenants(spark, data_dir)
    accepted = tables.payloads(spark, data_dir).select(utc_date(F.col("arrival_ts")).alias("day")).distinct()
    lines = uncovered_line_events(tables.backfill_lines(spark, data_dir), accepted)
    lines = locate(lines, tables.ip_ranges(spark, data_dir), key_cols=tuple(feed.LINE_KEY))
    return schema_driven_rollup(spark, configured_only(lines, tenants), tenants, "file-backfill-rollup")


def uncovered_line_events(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Timed archive events of the UTC days that are not in ``accepted`` (one column, day)."""
    ev = feed.line_events(lines, ("tenant_id", "event_time", "bucket", *feed.GEO_INPUTS), with_ev=True)
    ev = ev.filter(F.col("event_time").isNotNull()).withColumn("day", utc_date(F.col("event_time")))
    return ev.join(accepted, "day", "left_anti")
