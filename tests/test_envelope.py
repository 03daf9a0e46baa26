"""Payload decoding on hand-made records: envelopes, elements, rejects and event fields.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollwise.operators import envelope
from rollwise.operators import feed
from rollwise.plans.ingest import rejects

ARRIVAL = dt.datetime(2026, 3, 2, 10, 0, 0)


def payloads(spark, bodies):
    rows = [(i, "shardId-000000000000", "inst-test", ARRIVAL,
             bytearray(b if isinstance(b, bytes) else b.encode("utf-8")))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq_no bigint, shard_id string, partition_key string, "
                                       "arrival_ts timestamp, payload binary")


def test_envelope_status(spark):
    bodies = ['{"data":[{"a":1},{"a":2}]}', '[{"a":3}]', "[]", '{"a":4}', '{"data":{"a":5}}',
              '{"data":null}', "{bad", b"\xc3\x28", '[1,{"a":7}]', "", "  \n [ {\"a\": 1} ]\n",
              '[{"a":1,"a":2},{"b":{"c":1,"c":2}},{"ok":true}]', "7", "null"]
    got = {r.seq_no: (r.status, r.body_from, r.n_elements)
           for r in feed.decoded_records(payloads(spark, bodies)).collect()}
    assert got == {
        0: ("ok", "data", 2), 1: ("ok", "root", 1), 2: ("ok", "root", 0),
        3: ("not_array", None, None), 4: ("not_array", None, None),
        5: ("not_array", None, None), 6: ("bad_json", None, None),
        7: ("bad_utf8", None, None), 8: ("ok", "root", 2), 9: ("bad_json", None, None),
        10: ("ok", "root", 1), 11: ("ok", "root", 3), 12: ("not_array", None, None),
        13: ("not_array", None, None)}


def test_elements_and_rejects(spark):
    bodies = ['[1,{"a":7},"s",null,[1],true]',
              '[{"a":1,"a":2},{"b":{"c":1,"c":2}},{"ok":true}]', '{"a":4}']
    p = payloads(spark, bodies)
    el = {(r.seq_no, r.idx): (r.kind, r.is_event)
          for r in feed.record_elements(p).collect()}
    assert el == {(0, 0): ("number", False), (0, 1): ("object", True),
                  (0, 2): ("string", False), (0, 3): ("null", False),
                  (0, 4): ("array", False), (0, 5): ("boolean", False),
                  (1, 0): ("object", False), (1, 1): ("object", False),
                  (1, 2): ("object", True)}
    rej = {(r.seq_no, r.idx): r.reason for r in rejects(p).collect()}
    assert rej == {(0, 0): "not_object", (0, 2): "not_object", (0, 3): "not_object",
                   (0, 4): "not_object", (0, 5): "not_object",
                   (1, 0): "duplicate_key", (1, 1): "duplicate_key", (2, None): "not_array"}


def test_copies_of_a_record_count_once(spark):
    body = '{"data":[{"ProjectId":1,"EventDate":"2026-03-02T09:00:00"}]}'
    p = payloads(spark, [body, body])
    p = p.withColumn("seq_no", F.lit(5).cast("long"))  # the same record delivered twice
    assert feed.record_events(p, ("tenant_id",)).count() == 1


def test_event_fields_follow_json_types(spark):
    body = ('[{"ProjectId":101,"EventType":"view","TargetId":42,"Identity":{"UserId":7},'
            '"Value":2.5,"EventDate":"2026-03-02T09:04:59Z"},'
            '{"ProjectId":"101","Value":"3","TargetId":"42","Identity":{"UserId":"7"}},'
            '{"ProjectId":101.0,"EventType":null,"Value":3},'
            '{"ProjectId":12345678901234567890123,"EventDate":1503368699}]')
    ev = feed.record_events(payloads(spark, [body]),
                            ("tenant_id", "event_type", "target_id", "user_id", "value",
                             "event_time", "bucket"))
    got = {r.idx: r for r in ev.collect()}
    assert (got[0].tenant_id, got[0].event_type, got[0].target_id, got[0].user_id,
            got[0].value) == (101, "view", "42", 7, 2.5)
    assert got[0].bucket == dt.datetime(2026, 3, 2, 9, 0)
    assert (got[1].tenant_id, got[1].target_id, got[1].user_id, got[1].value) == \
        (None, "42", None, None)
    assert (got[2].tenant_id, got[2].event_type, got[2].value) == (None, None, 3.0)
    assert (got[3].tenant_id, got[3].event_time) == (None, None)


def test_each_step_of_decoding_is_planned_once(spark):
    records = spark.createDataFrame([(bytearray(b"[]"),)], "payload binary")
    plan = envelope.decode_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 6
