"""Schema-driven rollup on a hand-made tenant: measures, dimensions, ids and metrics.

The events are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from rollwise.operators import feed
from rollwise.operators.autorollup import packed_rollup, rollup_plans
from rollwise.operators.tenants import configured_only
from rollwise.plans.autorollup import packed_tenants, schema_driven_rollup, write_destinations
from rollwise.session import cut_lineage

SPOT = {"Latitude": 57.64911, "Longitude": 10.40744}


def event(time, kind, user, target=None, duration=None, device=None, located=True):
    e = {"ProjectId": 101, "EventDate": f"2024-01-01T{time}", "EventType": kind,
         "Identity": {"UserId": user, "InstallationId": f"i{user}"}}
    if target is not None:
        e["TargetId"] = target
    if located:
        e["Geolocation"] = SPOT
    meta = {}
    if duration is not None:
        meta["Duration"] = duration
    if device is not None:
        meta["DeviceId"] = device
    e["Metadata"] = meta
    return e


def test_golden_rollup(spark):
    events = [event("09:00:00", "view", 1, "a", "10", "d1"),
              event("09:04:59", "view", 2, "a", "30", "d2"),
              event("09:02:00", "view", 1, "a", None, "d1"),
              event("09:05:00", "view", 1, "b", "5", "d1"),
              event("09:01:00", "click", 3, None, None, "d3", located=False)]
    body = bytearray(json.dumps({"data": events}).encode("utf-8"))
    payloads = spark.createDataFrame(
        [(1, "shardId-000000000000", "inst", dt.datetime(2024, 1, 1, 9, 10), body)],
        "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, "
        "payload binary")
    tenants = spark.createDataFrame(
        [(101, "t", [], [("DeviceId", "", "approx_count_distinct")])],
        "projectId bigint, projectName string, dimensions array<string>, "
        "metrics array<struct<fieldName: string, fieldType: string, aggregationType: string>>")
    ranges = spark.createDataFrame(
        [], "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    ev = feed.located_record_events(payloads, ranges, ("tenant_id", "event_time", "bucket"),
                                    with_ev=True)
    ev = configured_only(ev, tenants)
    rows = schema_driven_rollup(spark, ev, tenants, "golden").collect()
    got = {}
    for r in rows:
        key = (r.bucket.strftime("%H:%M"), r.dimensions.get("EventType"), r.Geohash, r.statistic)
        got[key] = r.value if r.kind != "measure" else (r["min"], r["max"], r["avg"], r["sum"], r["count"])
    assert got[("09:00", "view", "u4pruy", "Metadata_Duration")] == (10.0, 30.0, 20.0, 40.0, 2)
    assert got[("09:05", "view", "u4pruy", "Metadata_Duration")] == (5.0, 5.0, 5.0, 5.0, 1)
    assert got[("09:00", "view", "u4pruy", "event_count")] == 3
    assert got[("09:00", "view", "u4pruy", "Identity_UserId")] == 2
    assert got[("09:00", "view", "u4pruy", "TargetId")] == 1
    assert got[("09:00", "view", "u4pruy", "Metadata_DeviceId_approx_count_distinct")] == 2
    assert got[("09:00", "click", None, "event_count")] == 1
    assert got[("09:00", "click", None, "TargetId")] == 0
    assert ("09:00", "click", None, "Metadata_Duration") not in got
    dims = {k for r in rows for k in r.dimensions}
    assert dims == {"EventType"}


def test_paths_with_one_column_name_both_stay(spark):
    both = {**event("09:00:00", "view", 1), "Context": {"Os": "ios"}, "Context_Os": "android"}
    one = {**event("09:00:00", "view", 2), "Context": {"Os": "ios"}}
    payloads = spark.createDataFrame(
        [(1, "s", "inst", dt.datetime(2024, 1, 1, 9, 10), bytearray(json.dumps([both, one]).encode("utf-8")))],
        "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, payload binary")
    tenants = spark.createDataFrame([(101, "t", [], [])], "projectId bigint, projectName string, dimensions array<string>, "
                                    "metrics array<struct<fieldName: string, fieldType: string, aggregationType: string>>")
    ranges = spark.createDataFrame([], "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    ev = feed.located_record_events(payloads, ranges, ("tenant_id", "event_time", "bucket"), with_ev=True)
    rows = schema_driven_rollup(spark, configured_only(ev, tenants), tenants, "collision").filter("kind = 'count'").collect()
    systems = [{k: v for k, v in r.dimensions.items() if k.startswith("Context")} for r in rows]
    assert sorted(systems, key=len) == [{"Context_Os": "ios"},
                                        {"Context_Os (Context.Os)": "ios", "Context_Os (Context_Os)": "android"}]


def _one_record(spark, events):
    body = bytearray(json.dumps(events).encode("utf-8"))
    payloads = spark.createDataFrame(
        [(1, "s", "inst", dt.datetime(2024, 1, 1, 9, 10), body)],
        "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, payload binary")
    ranges = spark.createDataFrame([], "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    return feed.located_record_events(payloads, ranges, ("tenant_id", "event_time", "bucket"), with_ev=True)


def _tenants(spark, metrics):
    return spark.createDataFrame([(t, "t", [], m) for t, m in metrics.items()], "projectId bigint, projectName string, "
                                 "dimensions array<string>, metrics array<struct<fieldName: string, fieldType: string, aggregationType: string>>")


def test_each_destination_has_a_column_per_dimension_and_aggregate(spark, tmp_path):
    shop = [event("09:00:00", "view", 1, "a", "10", "d1") | {"Paid": True, "Value": 1.5},
            event("09:01:00", "view", 2, "a", "x", "d2") | {"Paid": True, "Value": 2}]
    other = {"ProjectId": 102, "EventDate": "2024-01-01T09:00:00", "Plan": "pro", "plan": "free", "Seats": 3}
    tenants = _tenants(spark, {101: [("DeviceId", "", "approx_count_distinct"), ("Duration", "", "avg"),
                                     ("Duration", "", "count"), ("Duration", "", "avg")], 102: []})
    events = configured_only(_one_record(spark, [*shop, other]), tenants)
    packed, plans = packed_tenants(spark, events, tenants, "wide")
    lines = write_destinations(spark, packed, plans, str(tmp_path), prefix="out")
    assert {(r.tenant_id, r.destination, r.rollup_rows, r.events) for r in lines.collect()} == {
        (101, "out-101", 1, 2), (102, "out-102", 1, 1)}
    nine = dt.datetime(2024, 1, 1, 9)
    assert [r.asDict() for r in spark.read.parquet(str(tmp_path / "out-101")).collect()] == [{
        "bucket": nine, "Geohash": "u4pruy", "EventType": "view", "Paid": True, "event_count": 2,
        "Identity_UserId_approx_count_distinct": 2, "TargetId_approx_count_distinct": 1,
        "Value_min": 1.5, "Value_max": 2.0, "Value_avg": 1.75, "Value_sum": 3.5, "Value_count": 2,
        "Metadata_Duration_avg": 10.0, "Metadata_Duration_count": 2.0, "Metadata_DeviceId_approx_count_distinct": 2}]
    assert [r.asDict() for r in spark.read.parquet(str(tmp_path / "out-102")).collect()] == [{
        "bucket": nine, "Geohash": None, "Plan": "pro", "plan_2": "free", "event_count": 1,
        "Identity_UserId_approx_count_distinct": 0, "TargetId_approx_count_distinct": 0,
        "Seats_min": 3.0, "Seats_max": 3.0, "Seats_avg": 3.0, "Seats_sum": 3.0, "Seats_count": 1}]


def test_an_event_enters_the_aggregate_as_one_row(spark):
    tenants = _tenants(spark, {101: [("Duration", "", "sum")]})
    events = configured_only(_one_record(spark, [event("09:00:00", "view", 1, "a", "10", "d1")]), tenants)
    packed, _ = packed_tenants(spark, events, tenants, "plan")
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Generate" not in plan and "Expand" not in plan


def test_measures_are_read_once_per_event(spark):
    events = spark.sql("""select 101L as tenant_id, timestamp'2024-01-01 09:00:00' as bucket, 'u4pruy' as geohash,
                       parse_json('{"Metadata": {"Duration": "10"}}') as ev""")
    schema = spark.createDataFrame([(101, "Metadata_Duration", "measure", "double")],
                                   "tenant_id bigint, column_name string, role string, data_type string")
    metrics = spark.createDataFrame([], "tenant_id bigint, field_name string, function string")
    packed = packed_rollup(events, cut_lineage(rollup_plans(schema, metrics, ["tenant_id"])), ["tenant_id"])
    assert [tuple(n) for n in packed.first()["numbers"]] == [(10.0, 10.0, 10.0, 1)]
    # The name is tested where a value is read, so each further mention is a further reading.
    assert packed._jdf.queryExecution().analyzed().toString().count("Metadata_") == 1
