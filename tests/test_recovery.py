"""Whole objects are found in damaged JSON, wherever it breaks."""

from __future__ import annotations

import json

import pytest

from rollwise.functions.jsonprefix import body_objects
from rollwise.plans.ingest import rejects
from rollwise.plans.recovery import refused_as_a_whole
from rollwise.sources.tables import PAYLOADS_SCHEMA

# Event bodies made up for the test.
EVENTS = [{"a": 1, "s": 'x"]}\\'}, 7, {"b": {"c": [{}, -1.5e3]}}, [{"no": 1}], {}]


@pytest.mark.parametrize("wrap", [lambda b: b, lambda b: '{"v": {"data": 1}, "data": ' + b + ', "z": 0}'])
def test_truncated_anywhere(wrap):
    text = wrap(json.dumps(EVENTS))
    ends, at = [], text.index("[")
    for idx, value in enumerate(EVENTS):
        part = json.dumps(value)
        at = text.index(part, at) + len(part)
        if isinstance(value, dict):
            ends.append((at, (idx, False, part)))
    for cut in range(len(text) + 1):
        assert body_objects(text[:cut]) == [found for end, found in ends if end <= cut], cut
        assert body_objects(text[:cut] + "\x01{}]") == [found for end, found in ends if end <= cut], cut


@pytest.mark.parametrize("text,found", [
    ("", []), ("12", []), ("[01,{}]", []), ("[{},]", [(0, False, "{}")]),
    ('{"data":{"a":1}}x', [(0, True, '{"a":1}')]),
    ('{"data":null,"a":1}', [(0, True, '{"data":null,"a":1}')]),
    ('{"data":5,"a":1}', []), ('{"d\\u0061ta":[{}', [(0, False, "{}")]),
    ("[{}][{}]", [(0, False, "{}")]),
])
def test_odd_bodies(text, found):
    assert body_objects(text) == found


def test_only_refused_records_are_decoded_again(spark):
    # Payloads made up for the test: a sound one, a truncated one, one with a refused element.
    payloads = spark.createDataFrame(
        [(n, shard, "k", None, body) for n, (shard, body) in enumerate([
            ("a", b'[{"ProjectId": 1}]'), (None, b'[{"ProjectId": 1}, {"Pro'), ("a", b"[7]")])], PAYLOADS_SCHEMA)
    again = refused_as_a_whole(payloads, rejects(payloads))
    assert [r.seq_no for r in again.collect()] == [1]
