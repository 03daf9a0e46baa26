"""Numbers keep the text they were sent with, wherever they stand. All events are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from rollwise.functions import jsonvals as J
from rollwise.functions.jsontext import mark_numbers, scalar_json
from rollwise.operators.feed import record_events
from rollwise.plans.history import event_history
from rollwise.sources.tables import PAYLOADS_SCHEMA


def payloads(spark, *events):
    rows = [(i, "shard", "app", dt.datetime(2026, 3, 2, 10, i), bytearray(f"[{e}]".encode())) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def test_values_print_as_sent_and_read_as_numbers(spark):
    values = ["7", "7.0", "1.50", "-1e3", "2E+05", "1.05", "0.0", '["a",7.0]', '[7,7.0,{"x":1.50}]', '"1.50"', '"a 1.50, b"',
              r'"say \"7.0\" \\\\"', "12345678901234567890", "null", "true", "0.5"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    v = F.variant_get(F.try_parse_json(mark_numbers(F.concat(F.lit('{"v":'), "t", F.lit("}")))), "$.v", "variant")
    rows = df.select("i", scalar_json(v).alias("text"), J.as_number(v).alias("number")).orderBy("i").collect()
    assert [json.loads(r.text) for r in rows] == [json.loads(value) for value in values]
    assert [r.text for r in rows if r.i != 11] == [value for value in values if "say" not in value]
    assert [r.number for r in rows[:7]] == [7.0, 7.0, 1.5, -1000.0, 200000.0, 1.05, 0.0]
    assert [r.number for r in rows[7:12]] == [None] * 5


def test_history_keeps_events_that_differ_in_number_text_only(spark):
    events = ['{"a":["x",7]}', '{"a":["x",7.0]}', '{"a":[7,7.0]}', '{"a":[7.0,7]}', '{"b":1.50}', '{"b":1.5}', '{"b": 1.50}',
              '{"b":1e3,"c":"x"}', '{"c":"x","b":1000.0}']
    lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    rows = event_history(payloads(spark, *events), lines).collect()
    assert sorted(r.copies for r in rows) == [1] * 7 + [2]
    assert {r.event_json for r in rows} >= {'{"a":["x",7.0]}', '{"b":1.50}', '{"b":1.5}'}
