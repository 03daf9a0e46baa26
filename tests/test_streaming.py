"""Stream replays with one landed file per micro-batch. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from rollwise.streaming import jobs, source
from rollwise.operators.sinks import read_partitioned

SCHEMA = ("seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, "
          "payload binary")


def land(spark, folder, seq, arrival, events):
    body = json.dumps({"data": events}).encode("utf-8")
    rows = [(seq, "shardId-000000000000", "inst-test", arrival, bytearray(body))]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ev(minute):
    return {"ProjectId": 101, "EventType": "view", "Value": 1.0,
            "EventDate": f"2024-01-01T09:{minute:02d}:00", "Identity": {"UserId": 1}}


def tables(spark):
    tenants = spark.createDataFrame(
        [(101, "t", [], [])],
        "projectId bigint, projectName string, dimensions array<string>, "
        "metrics array<struct<fieldName: string, fieldType: string, aggregationType: string>>")
    ranges = spark.createDataFrame(
        [], "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    return tenants, ranges


def test_late_event_adds_partial_row_and_restart_resumes(spark):
    base = tempfile.mkdtemp(prefix="rollwise-stream-")
    src, out = os.path.join(base, "src"), os.path.join(base, "out")
    tenants, ranges = tables(spark)
    t = dt.datetime(2024, 1, 1, 9, 30)
    land(spark, src, 1, t, [ev(1), ev(20)])
    land(spark, src, 2, t + dt.timedelta(minutes=1), [ev(21)])
    q = jobs.microbatch_rollup(spark, src, tenants, ranges, out)
    q.awaitTermination()
    # Restart: a late event and a redelivered copy of record 2 arrive.
    land(spark, src, 3, t + dt.timedelta(minutes=2), [ev(2)])
    land(spark, src, 2, t + dt.timedelta(minutes=1), [ev(21)])
    q = jobs.microbatch_rollup(spark, src, tenants, ranges, out)
    q.awaitTermination()
    partial = read_partitioned(spark, f"{out}/rollup", jobs.PARTIAL_SCHEMA)
    at_nine = partial.filter(F.col("bucket") == F.lit(dt.datetime(2024, 1, 1, 9, 0)))
    assert sorted(r.event_count for r in at_nine.collect()) == [1, 1]
    merged = {r.bucket.minute: (r.event_count, r.partial_rows)
              for r in jobs.read_merged_rollup(spark, out).collect()}
    assert merged == {0: (2, 2), 20: (2, 2)}


def test_watermarked_rollup_writes_one_final_row(spark):
    base = tempfile.mkdtemp(prefix="rollwise-watermark-")
    src, out = os.path.join(base, "src"), os.path.join(base, "out")
    tenants, ranges = tables(spark)
    t = dt.datetime(2024, 1, 1, 9, 30)
    land(spark, src, 1, t, [ev(1), ev(20)])
    land(spark, src, 2, t + dt.timedelta(minutes=1), [ev(21)])
    land(spark, src, 3, t + dt.timedelta(minutes=2), [ev(2)])
    q = jobs.watermarked_rollup(spark, src, tenants, ranges, out)
    q.awaitTermination()
    rows = {r.bucket.minute: r.event_count for r in spark.read.parquet(f"{out}/rollup").collect()}
    # 09:00 closed once the watermark passed 09:05; the 09:02 event came too late.
    assert rows.get(0) == 1
    # 09:20 is still open (watermark 09:16), so nothing is written for it yet.
    assert 20 not in rows


def test_records_of_a_lagging_shard_count_once(spark, tmp_path):
    from datetime import datetime

    from rollwise.sources.tables import PAYLOADS_SCHEMA
    from rollwise.streaming.source import distinct_records, payload_stream, start

    def land(shard, minute, hour=10):
        row = (hour * 60 + minute, shard, "app", datetime(2026, 3, 2, hour, minute), bytearray(b"[]"))
        spark.createDataFrame([row], PAYLOADS_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        stream = distinct_records(payload_stream(spark, str(tmp_path / "in")))
        start(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "cp")).awaitTermination()

    for shard, minute, hour in (("a", 0, 10), ("a", 1, 10), ("b", 50, 9), ("a", 0, 10)):
        land(shard, minute, hour)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_records_of_any_age_count_once(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tenants, ranges = tables(spark)
    now, old = dt.datetime(2024, 1, 10, 9, 30), dt.datetime(2024, 1, 2, 9, 30)
    for steps in ([(1, now, 1)], [(2, old, 2), (1, now, 1), (2, old, 2)], [(2, old, 2), (3, old, 3)]):
        for seq, arrival, minute in steps:
            land(spark, src, seq, arrival, [ev(minute)])
        jobs.microbatch_rollup(spark, src, tenants, ranges, out, max_files_per_trigger=4).awaitTermination()
    assert [(r.event_count, r.partial_rows) for r in jobs.read_merged_rollup(spark, out).collect()] == [(3, 3)]


def test_a_replayed_batch_finds_its_records_new(spark, tmp_path):
    index = str(tmp_path / "seen")
    rows = [("a", 1, dt.datetime(2024, 1, 10, 9)), ("a", 2, None), (None, None, None)]
    batch = spark.createDataFrame(rows, "shard_id string, seq_no bigint, arrival_ts timestamp")
    assert [source.unseen_records(spark, batch, n, index).count() for n in (0, 0, 1, 0)] == [3, 3, 0, 3]


def test_one_large_file_is_read_in_capped_micro_batches(spark, tmp_path):
    src, cut, out = str(tmp_path / "in"), str(tmp_path / "cut"), str(tmp_path / "out")
    rows = [(n, "s", "inst", dt.datetime(2024, 1, 1), bytearray(b"[]")) for n in range(25)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(src)
    source.split_files(spark, src, cut, max_records=10).awaitTermination()
    query = jobs.payload_intake(spark, f"{cut}/records", out, max_files_per_trigger=1)
    query.awaitTermination()
    assert sorted(p["numInputRows"] for p in query.recentProgress if p["numInputRows"]) == [5, 10, 10]
    assert sorted(r.seq_no for r in spark.read.parquet(f"{out}/records").collect()) == list(range(25))


def test_watermarked_rollup_keeps_no_events_of_other_tenants(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, src, 1, dt.datetime(2024, 1, 1, 9, 30), [ev(1), {**ev(1), "ProjectId": 999}])
    query = jobs.watermarked_rollup(spark, src, *tables(spark), out)
    query.awaitTermination()
    stored = [s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"] if s["operatorName"] == "dedupe"]
    assert max(stored) == 1
