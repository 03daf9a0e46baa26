"""Tenant configuration: allow-list, single-tenant filter and configured metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.operators.joins import broadcast_if_bounded, counted_rows

# Aggregate functions a tenant may configure for a Metadata field.
METRIC_FUNCTIONS = ("min", "max", "avg", "sum", "count", "approx_count_distinct")


def metric_config(tenants: DataFrame) -> DataFrame:
    """One row per configured metric, with the reason it cannot be applied.

    problem: 'unknown_function' unless aggregationType is exactly one of
    METRIC_FUNCTIONS (case matters); 'empty_field' when fieldName is NULL or
    blank; else NULL. Validating here, when the configuration is loaded, keeps
    a bad entry from failing a running stream.
    """
    m = tenants.select(F.col("projectId").alias("tenant_id"),
                       F.posexplode("metrics").alias("position", "metric"))
    fn = F.col("metric.aggregationType")
    field = F.col("metric.fieldName")
    problem = (F.when(fn.isNull() | ~fn.isin(*METRIC_FUNCTIONS), "unknown_function")
               .when(field.isNull() | (F.trim(field) == ""), "empty_field"))
    return m.select(
        "tenant_id", F.col("position").cast("int").alias("position"),
        field.alias("field_name"), F.col("metric.fieldType").alias("field_type"),
        fn.alias("function"), problem.alias("problem"),
        problem.isNull().alias("valid"))


def tenant_ids(tenants: DataFrame) -> DataFrame:
    return tenants.select(F.col("projectId").alias("tenant_id")).distinct()


def configured_only(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep events whose tenant_id is a configured tenant (left semi join).

    The tenant table is configuration-sized; it is counted and broadcast only
    under the broadcast limit, so the event side never shuffles for this.
    """
    ids = broadcast_if_bounded(tenant_ids(tenants), counted_rows(tenants))
    return events.join(ids, "tenant_id", "left_semi")


def unconfigured_only(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Events whose tenant_id is NULL or not configured (left anti join)."""
    ids = broadcast_if_bounded(tenant_ids(tenants), counted_rows(tenants))
    return events.join(ids, "tenant_id", "left_anti")


def valid_metrics(tenants: DataFrame) -> DataFrame:
    """Applicable metrics: tenant_id, position, field_name, function."""
    return (metric_config(tenants).filter("valid")
            .select("tenant_id", "position", "field_name", "function"))
