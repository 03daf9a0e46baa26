"""How people use the tenants' apps: visits, returning users and purchase funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.functions import jsonvals as J
from rollwise.functions.timeparse import utc_date
from rollwise.operators import feed
from rollwise.operators.events import IDENTITY_FIELD
from rollwise.operators.tenants import configured_only
from rollwise.sources import tables

SESSION_GAP_SECONDS = 1800
FUNNEL_STEPS = ("view", "click", "purchase")


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per tenant and installation, split where more than ``gap_seconds`` pass.

    Events of the same second and target are summed before the ordering step, so an
    installation sending very many events brings at most a row per second and target.
    """
    visitor = ["tenant_id", "installation_id"]
    moments = events.groupBy(*visitor, "event_time", "target_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    in_order = Window.partitionBy(*visitor).orderBy("event_time")
    second = F.unix_seconds("event_time")
    pause = second - F.lag(second).over(in_order)
    moments = moments.withColumn("opens", F.when(pause.isNull() | (pause > gap_seconds), F.col("event_time")))
    moments = moments.withColumn("session_start", F.max("opens").over(in_order))
    return moments.groupBy(*visitor, "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.sum("n").alias("events"),
        F.count_distinct("target_id").alias("targets"),
        F.when(F.min("low") == F.max("high"), F.min("low")).alias("user_id"))


def user_sessions_job(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of every app installation, with length, activity and the user if there is just one."""
    def wanted(ev: DataFrame) -> DataFrame:
        ev = ev.withColumn("installation_id", J.as_string(J.member(F.col("ev"), IDENTITY_FIELD, "InstallationId")))
        return ev.filter(F.col("event_time").isNotNull() & F.col("installation_id").isNotNull()).drop("ev")
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id", "event_time", "target_id", "user_id"),
                            with_ev=True, where=wanted, arrival=False)
    return sessions(configured_only(ev, tables.tenants(spark, data_dir)), gap_seconds)


def retention(events: DataFrame) -> DataFrame:
    """Users of each first day of use that were active again, by days passed since."""
    days = events.select("tenant_id", "user_id", utc_date(F.col("event_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("tenant_id", "user_id"))
    days = days.withColumn("cohort_day", first)
    active = days.groupBy("tenant_id", "cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users"))
    everyone = F.max(F.when(F.col("days_after") == 0, F.col("users")))
    return active.withColumn("cohort_users", everyone.over(Window.partitionBy("tenant_id", "cohort_day")))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning users per tenant and day of first use, over stream and archive together.

    Each user counts once a day, so neither redelivered records nor events held by both
    sources need to be matched.
    """
    fields = ("tenant_id", "event_time", "user_id")
    stream = feed.record_events(tables.payloads(spark, data_dir), fields, dedup=False)
    archive = feed.line_events(tables.backfill_lines(spark, data_dir), fields)
    both = stream.select(*fields).unionByName(archive.select(*fields))
    both = both.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return retention(configured_only(both, tables.tenants(spark, data_dir)))


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Users per tenant and target that took the first n steps in order, for every n.

    A user's earliest time for a step is the first event of that type not before their
    earliest time for the step before it; all steps share one shuffle and one sort.
    """
    kind = F.lower(F.regexp_replace("event_type", r"^\s+|\s+\z", ""))
    person = ["tenant_id", "target_id", "user_id"]
    taken = events.select(*person, "event_time", kind.alias("kind")).filter(F.col("kind").isin(*steps)).distinct()
    reached = []
    for n, step in enumerate(steps):
        fits = F.col("kind") == step
        if reached:
            fits &= F.col("event_time") >= F.col(reached[-1])
        reached.append(f"reached_{n}")
        taken = taken.withColumn(reached[-1], F.min(F.when(fits, F.col("event_time"))).over(Window.partitionBy(*person)))
    users = taken.select(*person, *reached).distinct().groupBy("tenant_id", "target_id").agg(
        *[F.count(c).alias(c) for c in reached])
    rows = F.array(*[F.struct(F.lit(n + 1).alias("step"), F.lit(step).alias("event_type"), F.col(c).alias("users"))
                     for n, (step, c) in enumerate(zip(steps, reached))])
    return users.filter(F.col(reached[0]) > 0).select(
        "tenant_id", F.col("target_id").alias("target"), F.inline(rows))


def target_funnel_job(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per tenant and content target: users who viewed it, then clicked it, then purchased it."""
    ev = feed.record_events(tables.payloads(spark, data_dir),
                            ("tenant_id", "event_time", "event_type", "target_id", "user_id"), dedup=False)
    ev = ev.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("target_id").isNotNull())
    return funnel(configured_only(ev, tables.tenants(spark, data_dir)), steps)
