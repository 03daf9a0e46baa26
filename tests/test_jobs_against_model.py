"""Whole jobs on the small and odd tables, checked against the brute-force model."""

from __future__ import annotations

import collections
import math

import pytest

import expected as X
import model as M
from rollwise.plans import ( rollups,
                            )

K = ["shard_id", "seq_no", "idx"]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, keys, values, want, convert=None):
    rows = df.collect()
    got = {tuple(r[c] for c in keys): tuple(r[c] for c in values) for r in rows}
    assert len(got) == len(rows), "duplicate keys in the job's output"
    if convert:
        got = {k: convert(v) for k, v in got.items()}
    bad = [(k, got.get(k), want.get(k)) for k in set(got) | set(want)
           if not close(got.get(k), want.get(k))]
    assert not bad, bad[:5]


def test_core_rollup_matches_model(spark, data_dir):
    ranges, conf = M.Ranges(data_dir), M.configured(data_dir)
    groups = collections.defaultdict(list)
    for r, i, ev in M.events(data_dir):
        t, tm = M.tenant_of(ev), M.parse_time(ev.get("EventDate"))
        if t in conf and tm is not None:
            key = (t, M.floor_to(tm, 300).replace(tzinfo=None), M.text_of(ev.get("EventType")),
                   M.locate(ev, ranges)[3])
            groups[key].append(ev)
    want = {}
    for k, evs in groups.items():
        vals = [M.value_of(e) for e in evs if M.value_of(e) is not None]
        users = {M.user_of(e) for e in evs} - {None}
        targets = {M.text_of(e.get("TargetId")) for e in evs} - {None}
        want[k] = (len(evs), min(vals) if vals else None, max(vals) if vals else None,
                   len(vals), len(users), len(targets))
    compare(rollups.core_rollup_job(spark, data_dir), ["tenant_id", "bucket", "event_type",
                                                       "geohash"],
            ["event_count", "value_min", "value_max", "value_count", "distinct_users",
             "distinct_targets"], want)
