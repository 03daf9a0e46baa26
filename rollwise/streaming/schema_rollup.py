"""The whole streaming job: per-tenant rollups whose columns follow a daily pinned schema.

A tenant's schema of a day is that of its first interval (a minute by default) with
an event, and holds until midnight UTC: columns that appear later wait for the next
day, and a column never switches between dimension and measure within a day.

What is stored in ``pins/`` are the kinds of values seen at each path in that first
interval. They combine by bitwise or, so it does not matter how the interval is
spread over micro-batches, whether a batch is replayed or the job restarted.

Per batch there is one pin write and one rollup aggregation for all tenant-days (see
autorollup.packed_rollup), written under
``rollup/destination=<prefix>-<tenant>-<yyyyMMdd>/batch_id=<n>`` with dynamic
partition overwrite, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.functions.timeparse import floor_time, utc_date
from rollwise.operators import autorollup as A
from rollwise.operators import feed
from rollwise.operators.schema import column_types, merged_kinds, path_kinds, with_geohash, with_roles
from rollwise.operators.sinks import write_partitioned
from rollwise.operators.tenants import configured_only, valid_metrics
from rollwise.session import cut_lineage
from rollwise.streaming.jobs import checkpoint_of
from rollwise.streaming.source import each_new_record, payload_stream, start

PIN_INTERVAL_SECONDS = 60
PIN_SCHEMA = ("path array<string>, depth int, kinds int, pinned_at timestamp, "
              "tenant_id bigint, day date, batch_id bigint")
KEYS = ["tenant_id", "day"]


def _stored_kinds(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/pins"
    try:
        return spark.read.schema(PIN_SCHEMA).option("basePath", path).parquet(path)
    except AnalysisException:  # nothing is pinned yet
        return spark.createDataFrame([], PIN_SCHEMA)


def _pin(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Kinds of values that a batch adds to the pinning intervals of its tenant-days."""
    seen = events.groupBy(*KEYS).agg(F.min("interval").alias("seen"))
    known = stored.groupBy(*KEYS).agg(F.min("pinned_at").alias("known"))
    first = seen.join(known, KEYS, "left").select(*KEYS, F.coalesce("known", "seen").alias("interval"))
    keys = [*KEYS, "interval"]
    return path_kinds(events.join(first, keys, "left_semi"), keys).withColumnRenamed("interval", "pinned_at")


def schema_pinned_rollup(spark: SparkSession, source: str | DataFrame, tenants: DataFrame,
                         ranges: DataFrame, out_dir: str, prefix: str = "rollup",
                         max_files_per_trigger: int = 1,
                         trigger: dict | None = None,
                         output: dict | None = None,
                         pin_seconds: int = PIN_INTERVAL_SECONDS) -> StreamingQuery:
    """Start the per-tenant, schema-pinned five-minute rollup stream."""
    s = payload_stream(spark, source, max_files_per_trigger)
    metrics = valid_metrics(tenants)

    def each(batch: DataFrame, batch_id: int) -> None:
        ev = feed.located_record_events(batch, ranges, ("tenant_id", "event_time", "bucket"), with_ev=True)
        ev = (configured_only(ev, tenants).withColumn("day", utc_date(F.col("arrival_ts")))
              .withColumn("interval", floor_time(F.col("arrival_ts"), pin_seconds))).persist()
        try:
            if ev.isEmpty():
                return
            new = _pin(ev, _stored_kinds(spark, out_dir)).withColumn("batch_id", F.lit(batch_id).cast("long"))
            # The result depends on the table it is added to, so it is complete before the write.
            write_partitioned(cut_lineage(new), f"{out_dir}/pins", [*KEYS, "batch_id"])
            present = ev.select(*KEYS).distinct()
            pinned = pinned_columns(_stored_kinds(spark, out_dir).join(present, KEYS, "left_semi"), tenants)
            plans = cut_lineage(A.rollup_plans(pinned, metrics, KEYS))
            timed = ev.filter(F.col("event_time").isNotNull())
            roll = A.long_form(A.packed_rollup(timed, plans, KEYS), plans, KEYS)
            dest = F.concat(F.lit(prefix + "-"), F.col("tenant_id").cast("string"), F.lit("-"),
                            F.date_format("day", "yyyyMMdd"))
            roll = (roll.withColumn("destination", dest)
                    .withColumn("batch_id", F.lit(batch_id).cast("long")))
            write_partitioned(roll, f"{out_dir}/rollup", ["destination", "batch_id"], **(output or {}))
        finally:
            ev.unpersist()

    return start(s.writeStream.foreachBatch(each_new_record(spark, out_dir, each)), checkpoint_of(out_dir), trigger)


def pinned_columns(stored: DataFrame, tenants: DataFrame) -> DataFrame:
    """tenant_id, day, pinned_at, column_name, data_type and role from stored kinds of values."""
    keys = [*KEYS, "pinned_at"]
    return with_roles(with_geohash(column_types(merged_kinds(stored, keys), keys), keys), tenants)


def read_pins(spark: SparkSession, out_dir: str, tenants: DataFrame) -> DataFrame:
    """The pinned schemas: one row per tenant, day and column."""
    pins = pinned_columns(_stored_kinds(spark, out_dir), tenants)
    return pins.select("tenant_id", "day", "column_name", "data_type", "role", "pinned_at")


ROLLUP_SCHEMA = ("tenant_id bigint, day date, bucket timestamp, Geohash string, "
                 "dimensions map<string,string>, kind string, statistic string, min double, "
                 "max double, avg double, sum double, count bigint, value double, "
                 "destination string, batch_id bigint")


def read_rollups(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every stored rollup row (long form), with its destination and batch id."""
    path = f"{out_dir}/rollup"
    return spark.read.schema(ROLLUP_SCHEMA).option("basePath", path).format(fmt).load(path)
