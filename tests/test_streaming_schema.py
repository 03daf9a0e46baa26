"""Schema pins over days and restarts, and streams with other file formats. All payloads are made up."""

from __future__ import annotations

import datetime as dt

from test_streaming import ev, land, tables

from rollwise.operators.sinks import read_partitioned
from rollwise.plans.sinks import EVENTS_TABLE_SCHEMA
from rollwise.streaming import jobs, schema_rollup
from rollwise.streaming.source import payload_stream


def test_a_schema_is_pinned_until_midnight_and_survives_a_restart(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tenants, ranges = tables(spark)
    morning, next_day = dt.datetime(2024, 1, 1, 9, 30), dt.datetime(2024, 1, 2, 9, 30)
    steps = [(1, morning, ev(1)), (2, morning + dt.timedelta(hours=1), ev(2) | {"Added": 5}),
             (3, next_day, ev(3) | {"Added": 5})]
    for seq, arrival, event in steps:
        land(spark, src, seq, arrival, [event])
        schema_rollup.schema_pinned_rollup(spark, src, tenants, ranges, out).awaitTermination()
    pins = schema_rollup.read_pins(spark, out, tenants).collect()
    assert {p.day.day for p in pins if p.column_name == "Added"} == {2}
    assert {(p.day.day, p.data_type, p.role) for p in pins if p.column_name == "Value"} == {
        (1, "double", "measure"), (2, "double", "measure")}
    rolled = schema_rollup.read_rollups(spark, out).collect()
    assert {r.day.day for r in rolled if r.statistic == "Added"} == {2}
    assert sum(r.value for r in rolled if r.kind == "count") == 3


def test_a_pin_does_not_depend_on_how_its_interval_is_split(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tenants, ranges = tables(spark)
    first = dt.datetime(2024, 1, 1, 9, 30)
    steps = [(0, {"Value": 1, "Code": None}), (20, {"Value": 1.5, "Code": [[7]]}), (59, {"Untimed": True, "EventDate": None}),
             (60, {"Value": "text", "Late": 1})]
    for seconds, more in steps:
        land(spark, src, seconds, first + dt.timedelta(seconds=seconds), [ev(1) | more])
        schema_rollup.schema_pinned_rollup(spark, src, tenants, ranges, out).awaitTermination()
    pins = schema_rollup.read_pins(spark, out, tenants).collect()
    types = {p.column_name: p.data_type for p in pins}
    assert len(pins) == len(types) and {p.pinned_at for p in pins} == {first}
    assert (types["Value"], types["Code"], types["Untimed"]) == ("double", "array<array<bigint>>", "boolean")
    assert "Late" not in types and types["Geohash"] == "string"


def test_ingest_reads_and_writes_other_formats(spark, tmp_path):
    src, orc, out = str(tmp_path / "in"), str(tmp_path / "orc"), str(tmp_path / "out")
    land(spark, src, 1, dt.datetime(2024, 1, 1, 9, 30), [ev(1), ev(2) | {"TargetId": 42.0}])
    spark.read.parquet(src).write.orc(orc)
    stream = payload_stream(spark, orc, fmt="orc")
    jobs.event_ingest(spark, stream, tables(spark)[1], out,
                      output={"fmt": "orc", "files_per_partition": 1}).awaitTermination()
    stored = read_partitioned(spark, f"{out}/events", EVENTS_TABLE_SCHEMA, "orc").collect()
    assert sorted((r.idx, r.target_id) for r in stored) == [(0, None), (1, "42.0")]
