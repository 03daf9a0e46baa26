"""Input that looks right at first sight: text after a value, newlines after a match."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rollwise.functions.ipv4 import ipv4_number
from rollwise.functions.timeparse import parse_event_time
from rollwise.operators.envelope import decode_text


def test_text_after_the_json_value_is_refused(spark):
    # Made-up bodies, most of them damaged on purpose.
    bodies = {'{"data":[{"a":1}]}{"data":[{"b":2}]}': "bad_json", '[{"a":1}] x': "bad_json", '[{"a":1}],[]': "bad_json",
              '[{"a":1}]] [[': "bad_json", '{"a":1}}': "bad_json", '[{"a":1,"a":2}][{"b":1}]': "bad_json",
              '[{"a":1,"a":2},{"b":1}]': "ok", ' [{"a":"x] y"}] \n': "ok", '{"data":[{"a":1}]}': "ok", '{"a":1}': "not_array",
              "": "bad_json"}
    rows = decode_text(spark.createDataFrame([(b,) for b in bodies], "text string")).collect()
    assert {r.text: r.status for r in rows} == bodies


def test_strings_stay_strings_beside_a_repeated_key(spark):
    # Made-up elements; the first one makes every body take the lenient path.
    elements = [r'{"a":1,"a":2}', r'"{\"ProjectId\":20417}"', '"42"', '"true"', '"{zz"', '"[1]"', '""', "42", "-1.5e3",
                "true", "null", r'{"k\"~\\":"say \"hi\" ~\\","n":[{"~":"~"}]}', "[1]"]
    kinds = ["object", *["string"] * 6, "number", "number", "boolean", "null", "object", "array"]
    body = "[" + ",".join(elements) + "]"
    for text in (body, f'{{"data":{body}}}'):
        row = decode_text(spark.createDataFrame([(text,)], "text string")).selectExpr(
            "status", "elements.kind AS kinds", "elements.is_event AS events", "to_json(elements[11].ev) AS ev").first()
        assert row.status == "ok" and row.kinds == kinds
        assert [i for i, is_event in enumerate(row.events) if is_event] == [11]
        assert json.loads(row.ev) == json.loads(elements[11])
    text = r'{"data":"[{\"a\":1}]","b":1,"b":2}'
    assert decode_text(spark.createDataFrame([(text,)], "text string")).first().status == "not_array"


def test_newline_after_a_match_is_refused(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2026-03-02T09:00:00+08:00\n")), parse_event_time(F.lit("2026-03-02T09:00:00\n")),
        ipv4_number(F.lit("10.1.2.3\n"))).first()
    assert list(row) == [None, None, None]
