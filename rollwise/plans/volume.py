"""Incoming event volume compared with what is usual, to notice outages and surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.functions.timeparse import ONE_HOUR, floor_time
from rollwise.operators import feed
from rollwise.operators.tenants import configured_only
from rollwise.sources import tables


def hourly_volume(arrivals: DataFrame, first_hour, last_hour) -> DataFrame:
    """Every tenant's events in every hour of a period, beside the usual number at that hour of day.

    ``arrivals`` has ``tenant_id``, ``hour`` and ``events`` for hours with events. The
    usual number is the median over the other days, hours without events included; it is
    NULL where the period has no other day. Groups hold one value per day.
    """
    step = F.expr("interval 1 hour")
    every = arrivals.select("tenant_id").distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour), step)))
    full = (every.join(arrivals, ["tenant_id", "hour"], "left")
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("long"))
            .withColumn("clock", F.pmod(F.unix_seconds("hour"), F.lit(86_400))))
    same_clock = full.groupBy("tenant_id", "clock").agg(F.array_sort(F.collect_list("events")).alias("days"))
    own = F.array_position("days", F.col("events")).cast("int")
    others = F.concat(F.slice("days", F.lit(1), own - 1), F.slice("days", own + 1, F.size("days")))
    n = F.size("others")
    middle = (F.get("others", F.floor((n - 1) / 2).cast("int")) + F.get("others", F.floor(n / 2).cast("int"))) / 2
    return (full.join(same_clock, ["tenant_id", "clock"]).withColumn("others", others)
            .select("tenant_id", "hour", "events", F.when(n > 0, middle).alias("usual_events"),
                    F.sum("events").over(Window.partitionBy("hour")).alias("stream_events")))


def hourly_volume_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured tenant and UTC hour of arrival: events, the usual number, and the whole stream's.

    Events without a valid time count too. The period spans all records' arrivals.
    """
    payloads = tables.payloads(spark, data_dir)
    hour = floor_time(F.col("arrival_ts"), ONE_HOUR)
    first, last = payloads.agg(F.min(hour), F.max(hour)).first()
    ev = configured_only(feed.record_events(payloads, ("tenant_id",)), tables.tenants(spark, data_dir))
    arrivals = ev.groupBy("tenant_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    return hourly_volume(arrivals, first, last)
