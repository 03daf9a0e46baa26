"""Stored audience summaries, hourly volumes and the error of all distinct-count estimates."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import model as M
import pytest
from pyspark.sql import functions as F

from rollwise.plans import autorollup, metadata, rollups, volume
from rollwise.sources import tables
from rollwise.streaming import audience, jobs


def land(spark, data_dir, folder, halves):
    """The payload table as stream files, in two halves by arrival."""
    p = tables.payloads(spark, data_dir)
    cut = F.timestamp_seconds(F.lit(1_773_000_000))
    for late in halves:
        p.filter((F.col("arrival_ts") >= cut) == F.lit(late)).repartition(2).write.mode("append").parquet(folder)


def timed_events(data_dir):
    known = M.configured(data_dir)
    for _, _, ev in M.events(data_dir):
        at = M.parse_time(ev.get("EventDate"))
        if M.tenant_of(ev) in known and at:
            yield M.tenant_of(ev), at, M.user_of(ev), M.text_of(ev.get("TargetId"))


def close(estimate, exact, share=0.25):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= share * exact + 2


def test_audience_of_every_period_comes_from_stored_summaries(spark, small_dir, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for late in (False, True):  # the second run resumes after a stop
        land(spark, small_dir, src, [late])
        audience.audience_summaries(spark, src, tables.tenants(spark, small_dir), out).awaitTermination()
    events, users, targets = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for tenant, at, user, target in timed_events(small_dir):
        day = at.replace(hour=0, minute=0, second=0)
        for period, begin in (("hour", at.replace(minute=0, second=0)), ("day", day),
                              ("week", day - dt.timedelta(days=day.weekday()))):
            key = (tenant, period, begin.replace(tzinfo=None))
            events[key] += 1
            users[key] |= {user} - {None}
            targets[key] |= {target} - {None}
    rows = {(r.tenant_id, r.period, r.period_start): r for r in audience.read_audience(spark, out).collect()}
    assert {key: r.events for key, r in rows.items()} == events
    assert all(close(r.users, len(users[key])) and close(r.targets, len(targets[key])) for key, r in rows.items())
    errors = [r.users / len(users[key]) - 1 for key, r in rows.items() if len(users[key]) >= 100]
    assert math.sqrt(sum(e * e for e in errors) / max(1, len(errors))) <= 0.1


def test_merged_micro_batches_estimate_users_and_targets(spark, small_dir, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, small_dir, src, [False, True])
    jobs.microbatch_rollup(spark, src, tables.tenants(spark, small_dir), tables.ip_ranges(spark, small_dir), out,
                           rsd=0.05).awaitTermination()
    keys = ["tenant_id", "bucket", "event_type", "geohash"]
    exact = {tuple(r[k] for k in keys): r for r in rollups.core_rollup_job(spark, small_dir).collect()}
    merged = {tuple(r[k] for k in keys): r for r in jobs.read_merged_rollup(spark, out).collect()}
    assert merged.keys() == exact.keys()
    assert all(close(r.distinct_users_estimate, exact[k].distinct_users)
               and close(r.distinct_targets_estimate, exact[k].distinct_targets) for k, r in merged.items())


def test_hourly_volumes_equal_the_model(spark, data_dir):
    known, counts, hours = M.configured(data_dir), collections.Counter(), set()
    floor = lambda ts: ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
    for r in M.read(data_dir, "payloads"):
        hours.add(floor(r["arrival_ts"]))
    for r, _, ev in M.events(data_dir):
        if M.tenant_of(ev) in known:
            counts[M.tenant_of(ev), floor(r["arrival_ts"])] += 1
    span = [min(hours) + dt.timedelta(hours=i) for i in range(int((max(hours) - min(hours)).total_seconds() // 3600) + 1)]
    present = {tenant for tenant, _ in counts}
    want = {}
    for tenant in present:
        for hour in span:
            others = [counts[tenant, h] for h in span if h.hour == hour.hour and h != hour]
            want[tenant, hour] = (counts[tenant, hour], statistics.median(others) if others else None,
                                  sum(counts[t, hour] for t in present))
    rows = volume.hourly_volume_check_job(spark, data_dir).collect()
    assert {(r.tenant_id, r.hour): (r.events, r.usual_events, r.stream_events) for r in rows} == want


@pytest.mark.parametrize("exact, rough, keys, columns, share", [
    (rollups.core_rollup_job, rollups.core_rollup_approx_job, ["tenant_id", "bucket", "event_type", "geohash"],
     ["distinct_users", "distinct_targets"], 2.0),
    (rollups.identity_distinct_exact_job, rollups.identity_distinct_job, ["tenant_id", "bucket"], ["users", "targets"], 2.0),
    (rollups.events_bucket_rollup_job, rollups.events_bucket_rollup_approx_job, ["bucket", "event_type"], ["distinct_users"], 2.0),
    (metadata.configured_metrics_job, metadata.configured_metrics_approx_job, ["tenant_id", "bucket", "metric"], ["value"], 0.25)])
def test_estimates_stay_within_their_error(spark, small_dir, exact, rough, keys, columns, share):
    want = exact(spark, small_dir)
    keys = [k for k in keys if k in want.columns] + [c for c in ("field_name", "function", "position") if c in want.columns]
    want = {tuple(r[k] for k in keys): r for r in want.collect()}
    got = {tuple(r[k] for k in keys): r for r in rough(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        for c in columns:
            assert r[c] == want[key][c] or close(r[c], want[key][c], share)


def test_every_tenant_with_events_has_its_own_rollup(spark, small_dir):
    events = collections.Counter(tenant for tenant, *_ in timed_events(small_dir))
    rows = {r.tenant_id: r for r in autorollup.tenant_fanout_job(spark, small_dir).collect()}
    assert {tenant: r.events for tenant, r in rows.items()} == events
    assert all("EventType" in r.dimensions and 0 < r.rollup_rows <= r.events for r in rows.values())
    valued = {M.tenant_of(ev) for _, _, ev in M.events(small_dir) if M.value_of(ev) is not None and M.parse_time(ev.get("EventDate"))}
    assert {tenant for tenant, r in rows.items() if "Value" in r.measures} == valued & events.keys()
