"""Physical plans, range lookups on hand-made ranges, sinks and partial merges."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from rollwise.operators.events import with_fields
from rollwise.operators.geo import ip_lookup, range_problems
from rollwise.operators.rollup import merge_partials, partial_rollup
from rollwise.plans import rollups, sinks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_rollup_plan_has_no_nested_loop_or_python(spark, small_dir):
    text = plan_text(rollups.core_rollup_job(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "BroadcastHashJoin" in text


def test_event_members_are_looked_up_once(spark):
    # A made-up event.
    ev = spark.createDataFrame([('{"EventDate": "2026-03-02T10:00:00Z"}',)], "text string").selectExpr(
        "parse_json(text) AS ev")
    plan = with_fields(ev, "event_time").select("event_time")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EventDate") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(rollups.identity_distinct_exact_job(spark, small_dir))
    assert "payload" in text and "partition_key" not in text


def test_range_lookup_bounds_and_spanning_ranges(spark):
    # Made-up ranges: one spanning three /16 blocks, one single address, a gap.
    ranges = spark.createDataFrame(
        [(167772160, 167968767, 1.0, 2.0, 5), (167968768, 167968768, 3.0, 4.0, None),
         (167969000, 167969100, None, None, None)],
        "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    ev = spark.createDataFrame(
        [(1, 167772160), (2, 167968767), (3, 167900000), (4, 167968768), (5, 167968769),
         (6, None), (7, 167969050)], "idx int, ip_num bigint")
    got = {r.idx: (r.ip_lo, r.ip_latitude)
           for r in ip_lookup(ev, ranges, "ip_num", ("idx",)).collect()}
    assert got == {1: (167772160, 1.0), 2: (167772160, 1.0), 3: (167772160, 1.0),
                   4: (167968768, 3.0), 5: (None, None), 6: (None, None),
                   7: (167969000, None)}


def test_range_problems(spark):
    # Made-up ranges with every kind of problem.
    ranges = spark.createDataFrame(
        [(10, 5, 1.0, 1.0, None), (100, 200, 1.0, None, None), (150, 300, 95.0, 1.0, None),
         (-1, 4, 0.0, 0.0, None), (400, 500, 0.0, 0.0, None)],
        "ip_lo bigint, ip_hi bigint, latitude double, longitude double, accuracy_km int")
    got = sorted(tuple(r) for r in range_problems(ranges).collect())
    assert got == [(-1, 4, "out_of_space"), (10, 5, "inverted"), (100, 200, "half_point"),
                   (100, 200, "overlap"), (150, 300, "bad_point"), (150, 300, "overlap")]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_safe_sink_keeps_one_copy(spark, small_dir):
    stored = sinks.replay_safe_rollup_sink_job(spark, small_dir)
    direct = sinks.rollup_by_arrival_day(spark, small_dir)
    assert stored.count() == direct.count()
    assert _sorted(stored.select("tenant_id", "arrival_day", "bucket", "event_type", "geohash",
                                 "event_count")) == \
        _sorted(direct.select("tenant_id", "arrival_day", "bucket", "event_type", "geohash",
                              "event_count"))


def test_upsert_equals_rollup_of_everything(spark, small_dir):
    merged = sinks.rollup_upsert_job(spark, small_dir)
    whole = rollups.core_rollup_job(spark, small_dir)
    cols = ["tenant_id", "bucket", "event_type", "geohash", "event_count", "value_count"]
    assert _sorted(merged.select(*cols)) == _sorted(whole.select(*cols))


def test_partial_rows_merge_to_whole(spark):
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    rows = [(1, t0, "view", 1.0, 0), (1, t0, "view", 5.0, 1), (1, t0, "view", None, 1),
            (1, t0, "click", 2.0, 2), (2, t0, None, 3.0, 0)]
    df = spark.createDataFrame(rows, "tenant_id long, bucket timestamp, event_type string, "
                                     "value double, batch int")
    keys = ["tenant_id", "bucket", "event_type"]
    merged = merge_partials(partial_rollup(df, [*keys, "batch"]), keys, count_rows_as=None)
    whole = partial_rollup(df, keys).select(*merged.columns)
    assert _sorted(merged) == _sorted(whole)


def test_range_lookup_without_broadcast_gives_same_rows(spark, small_dir, monkeypatch):
    from rollwise.operators import geo, joins
    from rollwise.plans import ingest
    want = _sorted(ingest.ip_geolocate_job(spark, small_dir))
    monkeypatch.setattr(geo, "broadcast_if_bounded",
                        lambda df, bound: joins.broadcast_if_bounded(df, bound, max_rows=0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = ingest.ip_geolocate_job(spark, small_dir)
        text = plan_text(df)
        got = _sorted(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text and "NestedLoopJoin" not in text
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["view", "click", None]),
                          st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                          st.integers(0, 4)), min_size=1, max_size=30))
def test_partial_merge_property(spark, rows):
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    df = spark.createDataFrame([(t, t0, e, v, b) for t, e, v, b in rows],
                               "tenant_id long, bucket timestamp, event_type string, "
                               "value double, batch int")
    keys = ["tenant_id", "bucket", "event_type"]
    merged = {tuple(r[k] for k in keys): r for r in
              merge_partials(partial_rollup(df, [*keys, "batch"]), keys, count_rows_as=None)
              .collect()}
    whole = {tuple(r[k] for k in keys): r for r in partial_rollup(df, keys).collect()}
    assert set(merged) == set(whole)
    for k, w in whole.items():
        m = merged[k]
        assert (m.event_count, m.value_min, m.value_max, m.value_count) == \
            (w.event_count, w.value_min, w.value_max, w.value_count)
        if w.value_sum is None:
            assert m.value_sum is None
        else:
            assert abs(m.value_sum - w.value_sum) <= 1e-6 * max(1.0, abs(w.value_sum))
