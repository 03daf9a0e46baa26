"""Unusual event shapes and archive days. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from rollwise.plans.autorollup import uncovered_line_events


def test_a_day_is_covered_only_if_the_stream_accepted_records(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    lines = spark.createDataFrame(
        [("f", n, json.dumps({"ProjectId": 1, "EventDate": f"{day}T23:59:59"})) for n, day in enumerate(days)],
        "file_name string, line_no bigint, line string")
    accepted = spark.createDataFrame([(dt.date(2024, 1, 2),)], "day date")
    assert {r.line_no for r in uncovered_line_events(lines, accepted).collect()} == {0, 2}
