"""Metadata jobs: member typing, key types, numeric statistics and configured metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.metadata import explode_metadata, field_value, raw_text
from rollwise.functions import jsonvals as J
from rollwise.operators.rollup import METRIC_RSD
from rollwise.operators.tenants import configured_only, metric_config, valid_metrics
from rollwise.operators.joins import broadcast_if_bounded, counted_rows
from rollwise.sources import tables


def metadata_typing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and Metadata member: key, original text and numeric value."""
    ev = feed.record_events(tables.payloads(spark, data_dir), with_ev=True, dedup=False, exact_numbers=True)
    m = explode_metadata(ev).select("shard_id", "seq_no", "idx", "key", "raw_text", "number")
    return feed.drop_copies(m, [*feed.EVENT_KEY, "key"])


def _metadata_rows(spark: SparkSession, data_dir: str, fields: tuple[str, ...]) -> DataFrame:
    """Metadata members of configured tenants' distinct-record events."""
    ev = feed.record_events(tables.payloads(spark, data_dir), fields, with_ev=True, dedup=False)
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    m = explode_metadata(ev).select(*feed.EVENT_KEY, "arrival_ts", *fields, "key", "present",
                                    "number")
    return feed.drop_copies(m, [*feed.EVENT_KEY, "key"])


def metadata_key_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, arrival day and key: value counts and the decided type."""
    m = _metadata_rows(spark, data_dir, ("tenant_id",))
    m = m.withColumn("day", utc_date(F.col("arrival_ts")))
    out = m.groupBy("tenant_id", "day", "key").agg(
        F.count_if(F.col("present")).alias("values"),
        F.count_if(F.col("present") & F.col("number").isNotNull()).alias("numeric_values"))
    dtype = F.when((F.col("values") > 0) & (F.col("numeric_values") == F.col("values")),
                   "double").otherwise("string")
    return out.withColumn("data_type", dtype)


def metadata_measure_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute statistics of each numeric Metadata key per configured tenant.

    A key is numeric if all its values are, those of untimed events included. That is
    decided from the statistics per bucket, so the payloads are decoded once and a hot
    key is combined before the shuffle.
    """
    m = _metadata_rows(spark, data_dir, ("tenant_id", "event_time", "bucket")).filter("present")
    stats = m.groupBy("tenant_id", "bucket", "key").agg(
        F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.avg("number").alias("avg_value"), F.sum("number").alias("sum_value"),
        F.count("number").alias("count_value"), F.count(F.lit(1)).alias("_values"))
    all_numeric = F.bool_and(F.col("count_value") == F.col("_values")).over(Window.partitionBy("tenant_id", "key"))
    return (stats.withColumn("_numeric", all_numeric).filter(F.col("_numeric") & F.col("bucket").isNotNull())
            .drop("_numeric", "_values"))


def _configured(spark: SparkSession, data_dir: str, exact: bool,
                rsd: float = METRIC_RSD) -> DataFrame:
    p = tables.payloads(spark, data_dir)
    tenants = tables.tenants(spark, data_dir)
    ev = feed.record_events(p, ("tenant_id", "event_time", "bucket"), with_ev=True, dedup=False)
    ev = ev.filter(F.col("event_time").isNotNull())
    metrics = valid_metrics(tenants)
    metrics = broadcast_if_bounded(metrics, counted_rows(metrics))
    # One row per event and metric of its tenant; the metric list is config-sized.
    em = ev.join(metrics, "tenant_id")
    v = field_value(F.col("ev"), F.col("field_name"))
    em = em.select(*feed.EVENT_KEY, "tenant_id", "bucket", "position", "field_name", "function",
                   J.as_number_or_numeric_text(v).alias("num"),
                   raw_text(v).alias("text"))
    em = feed.drop_copies(em, [*feed.EVENT_KEY, "position"])
    distinct = (F.count_distinct("text") if exact
                else F.approx_count_distinct("text", rsd))
    out = em.groupBy("tenant_id", "bucket", "position", "field_name", "function").agg(
        F.min("num").alias("min"), F.max("num").alias("max"), F.avg("num").alias("avg"),
        F.sum("num").alias("sum"), F.count("text").alias("count"),
        distinct.alias("approx_count_distinct"))
    fn = F.col("function")
    value = (F.when(fn == "min", F.col("min")).when(fn == "max", F.col("max"))
             .when(fn == "avg", F.col("avg")).when(fn == "sum", F.col("sum"))
             .when(fn == "count", F.col("count").cast("double"))
             .when(fn == "approx_count_distinct", F.col("approx_count_distinct").cast("double")))
    return out.select("tenant_id", "bucket", F.col("position").cast("int"), "field_name",
                      "function", value.alias("value"))


def configured_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's configured aggregate of its Metadata field per five-minute bucket.

    Distinct counts are exact here; see configured_metrics_approx_job.
    """
    return _configured(spark, data_dir, exact=True)


def configured_metrics_approx_job(spark: SparkSession, data_dir: str,
                                  rsd: float = METRIC_RSD) -> DataFrame:
    """Configured aggregates with distinct counts estimated (HLL++ at ``rsd``)."""
    return _configured(spark, data_dir, exact=False, rsd=rsd)


def tenant_metric_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per configured metric, flagging entries the rollup cannot apply."""
    return metric_config(tables.tenants(spark, data_dir))


# DuckDB statement of the metric configuration check, used to test the job.
TENANT_METRIC_CONFIG_SQL = """
WITH m AS (
  SELECT projectId AS tenant_id, generate_subscripts(metrics, 1) AS i, metrics FROM tenants
)
SELECT tenant_id,
       CAST(i - 1 AS INTEGER) AS position,
       metrics[i].fieldName AS field_name,
       metrics[i].fieldType AS field_type,
       metrics[i].aggregationType AS function,
       CASE WHEN metrics[i].aggregationType IS NULL
              OR metrics[i].aggregationType NOT IN
                 ('min', 'max', 'avg', 'sum', 'count', 'approx_count_distinct')
            THEN 'unknown_function'
            WHEN metrics[i].fieldName IS NULL OR trim(metrics[i].fieldName) = ''
            THEN 'empty_field' END AS problem,
       problem IS NULL AS valid
FROM m
"""
