"""Expected rows of the jobs, computed one event at a time with the Python model."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import model as M

FIVE_MIN = 300


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def _key(r, idx):
    return (r["shard_id"], r["seq_no"], idx)


def _timed(d):
    """(record, idx, ev, tenant, event_time) for configured tenants with a time."""
    conf = M.configured(d)
    for r, idx, ev in M.events(d):
        t = M.tenant_of(ev)
        tm = M.parse_time(ev.get("EventDate"))
        if t in conf and tm is not None:
            yield r, idx, ev, t, tm


def payload_rejects(d):
    out = {}
    for r in M.records(d):
        st, _, elems = M.decode_record(r["payload"])
        if st != "ok":
            out[(r["shard_id"], r["seq_no"], None)] = (st, _naive(r["arrival_ts"]))
    for r, idx, kind, ev in M.record_elements(d):
        if ev is None:
            reason = "duplicate_key" if kind == "object" else "not_object"
            out[_key(r, idx)] = (reason, _naive(r["arrival_ts"]))
    return out


def tenant_filter(d, tenant=20417):
    return {_key(r, i): (M.text_of(ev.get("EventType")) if "EventType" in ev else None,)
            for r, i, ev in M.events(d) if M.tenant_of(ev) == tenant}


def tenant_allowlist(d):
    conf = M.configured(d)
    return {_key(r, i): (M.tenant_of(ev),) for r, i, ev in M.events(d)
            if M.tenant_of(ev) in conf}


def _json_text(v):
    if isinstance(v, M.Num):
        return v.text if not v.big else v.text
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def unconfigured_tenant_events(d):
    conf = M.configured(d)
    groups = collections.defaultdict(list)
    for r, i, ev in M.events(d):
        if M.tenant_of(ev) in conf:
            continue
        key = _json_text(ev["ProjectId"]) if "ProjectId" in ev else None
        groups[key].append(r)
    return {(k,): (len(rs), len({(r["shard_id"], r["seq_no"]) for r in rs}),
                   _naive(min(r["arrival_ts"] for r in rs)), _naive(max(r["arrival_ts"] for r in rs)))
            for k, rs in groups.items()}


def geo_enrich(d):
    ranges = M.Ranges(d)
    out = {}
    for r, i, ev in M.events(d):
        src, la, lo, gh, _ = M.locate(ev, ranges)
        out[_key(r, i)] = (src, la, lo, [lo, la] if src != "none" else None, gh)
    return out


def ip_geolocate(d):
    ranges = M.Ranges(d)
    out = {}
    for r, i, ev in M.events(d):
        ip = ev.get("IPAddress")
        if not isinstance(ip, str):
            continue
        n = M.ip_number(ip)
        row = ranges.find(n) if n is not None else None
        out[_key(r, i)] = (n, row["ip_lo"] if row else None, row["latitude"] if row else None,
                           row["longitude"] if row else None)
    return out


def location_source_report(d):
    ranges = M.Ranges(d)
    c = collections.Counter()
    for r, i, ev in M.events(d):
        src, _, _, _, row = M.locate(ev, ranges)
        if src in ("coordinates", "ip"):
            outcome = src
        else:
            ip = ev.get("IPAddress")
            n = M.ip_number(ip)
            if n is not None and row is not None:
                outcome = "ip_no_point"
            elif n is not None:
                outcome = "ip_no_range"
            elif "IPAddress" in ev and ip is not None:
                outcome = "ip_invalid"
            else:
                outcome = "none"
        c[(M.tenant_of(ev), M.utc_day(r["arrival_ts"]), outcome)] += 1
    return {k: (v,) for k, v in c.items()}


def late_event_report(d):
    conf = M.configured(d)
    acc = {}
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t not in conf:
            continue
        key = (t, M.utc_day(r["arrival_ts"]))
        a = acc.setdefault(key, [0, 0, 0, None])
        a[0] += 1
        tm = M.parse_time(ev.get("EventDate"))
        if tm is None:
            a[1] += 1
            continue
        b = M.floor_to(tm, FIVE_MIN)
        arrival = r["arrival_ts"]
        if (arrival - b).total_seconds() >= 600:
            a[2] += 1
        lag = int((arrival - tm).total_seconds())
        a[3] = lag if a[3] is None else max(a[3], lag)
    return {k: tuple(v) for k, v in acc.items()}


def metadata_typing(d):
    out = {}
    for r, i, ev in M.events(d):
        m = ev.get("Metadata")
        if not isinstance(m, dict):
            continue
        for k, v in m.items():
            if v is None:
                raw = None
            elif isinstance(v, str):
                raw = v
            else:
                raw = _json_text(v)
            if isinstance(v, str):
                num = float(v) if M.NUMERIC.match(v) else None
            elif M.is_json_number(v):
                num = float(v)
            else:
                num = None
            out[(*_key(r, i), k)] = (raw, num)
    return out


def _num_or_text(v):
    if isinstance(v, str):
        return float(v) if M.NUMERIC.match(v) else None
    if M.is_json_number(v):
        return float(v)
    return None


def metadata_key_types(d):
    conf = M.configured(d)
    acc = collections.defaultdict(lambda: [0, 0])
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        m = ev.get("Metadata")
        if t not in conf or not isinstance(m, dict):
            continue
        for k, v in m.items():
            a = acc[(t, M.utc_day(r["arrival_ts"]), k)]
            if v is not None:
                a[0] += 1
                if _num_or_text(v) is not None:
                    a[1] += 1
    return {k: (v[0], v[1], "double" if v[0] > 0 and v[0] == v[1] else "string")
            for k, v in acc.items()}


def identity_distinct_exact(d):
    acc = collections.defaultdict(lambda: [0, set(), set()])
    for r, i, ev, t, tm in _timed(d):
        a = acc[(t, _naive(M.floor_to(tm, FIVE_MIN)))]
        a[0] += 1
        if M.user_of(ev) is not None:
            a[1].add(M.user_of(ev))
        tg = M.text_of(ev.get("TargetId"))
        if tg is not None:
            a[2].add(tg)
    return {k: (v[0], len(v[1]), len(v[2])) for k, v in acc.items()}


def tenant_daily_summary(d):
    ranges = M.Ranges(d)
    acc = collections.defaultdict(lambda: [0, set(), 0, 0, set()])
    for r, i, ev, t, tm in _timed(d):
        a = acc[(t, M.utc_day(tm))]
        a[0] += 1
        if M.user_of(ev) is not None:
            a[1].add(M.user_of(ev))
        if M.locate(ev, ranges)[3] is not None:
            a[2] += 1
        if M.value_of(ev) is not None:
            a[3] += 1
        et = M.text_of(ev.get("EventType"))
        if et is not None:
            a[4].add(et)
    return {k: (v[0], len(v[1]), v[2], v[3], len(v[4])) for k, v in acc.items()}


def target_reach(d):
    acc = collections.defaultdict(lambda: [0, set()])
    for r, i, ev, t, tm in _timed(d):
        tg = M.text_of(ev.get("TargetId"))
        if tg is None:
            continue
        a = acc[(t, M.utc_day(tm), tg)]
        a[0] += 1
        if M.user_of(ev) is not None:
            a[1].add(M.user_of(ev))
    return {k: (v[0], len(v[1])) for k, v in acc.items()}


def configured_metrics(d):
    metrics = collections.defaultdict(list)
    for t in M.read(d, "tenants"):
        for pos, m in enumerate(t["metrics"] or []):
            known = m["aggregationType"] in ("min", "max", "avg", "sum", "count", "approx_count_distinct")
            if (m["fieldName"] or "").strip() and known:
                metrics[t["projectId"]].append((pos, m["fieldName"], m["aggregationType"]))
    vals = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        b = _naive(M.floor_to(tm, FIVE_MIN))
        meta = ev.get("Metadata") if isinstance(ev.get("Metadata"), dict) else {}
        for pos, field, fn in metrics.get(t, []):
            keys = sorted(k for k in meta if k.lower() == field.lower())
            vals[(t, b, pos, field, fn)].append(meta[keys[0]] if keys else None)
    out = {}
    for (t, b, pos, field, fn), vs in vals.items():
        nums = [x for x in (_num_or_text(v) for v in vs if v is not None) if x is not None]
        present = [v for v in vs if v is not None]
        if fn == "count":
            value = float(len(present))
        elif fn == "approx_count_distinct":
            value = float(len({v if isinstance(v, str) else _json_text(v) for v in present}))
        elif not nums:
            value = None
        else:
            value = {"min": min, "max": max, "sum": sum,
                     "avg": lambda x: sum(x) / len(x)}[fn](nums)
        out[(t, b, pos)] = (field, fn, value)
    return out


def duplicate_event_report(d):
    conf = M.configured(d)
    acc = collections.defaultdict(list)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t in conf:
            acc[(t, M.utc_day(r["arrival_ts"]))].append(_canon(ev))
    return {k: (len(v), len(set(v)), len(v) - len(set(v))) for k, v in acc.items()}


def _canon(v):
    if isinstance(v, dict):
        return ("o", tuple(sorted((k, _canon(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("a", tuple(_canon(x) for x in v))
    if isinstance(v, M.Num):
        return ("n", v.text)
    if isinstance(v, bool) or v is None:
        return ("c", v)
    if isinstance(v, int):
        return ("n", str(v))
    return ("s", v)


def _leaves(v, path=()):
    if isinstance(v, dict):
        for k, x in v.items():
            yield from _leaves(x, (*path, k))
    else:
        yield path, v


def drop_noise_fields(d):
    dropped = {"geolocation", "ipaddress", "processordate", "processorlatency", "timestamp",
               "identity_installationid", "identity_applicationid"}
    out = {}
    for r, i, ev in M.events(d):
        names = {"_".join(p) for p, _ in _leaves(ev)}
        kept = sorted(n for n in names if n.lower() not in dropped
                      and not n.lower().startswith("geolocation_"))
        out[_key(r, i)] = (kept,)
    return out


def flatten_names(d):
    """(key, column_name) pairs of flatten_event_fields (values are checked separately)."""
    out = set()
    for r, i, ev in M.events(d):
        names = ["_".join(p) for p, _ in _leaves(ev)]
        if len(names) != len(set(names)):
            continue
        out.update((*_key(r, i), n) for n in names)
    return out


def event_time_parse(d):
    out = {}
    for r, i, ev in M.events(d):
        ed = ev.get("EventDate")
        ed = ed if isinstance(ed, str) else None
        out[_key(r, i)] = (ed, _naive(M.parse_time(ed)))
    return out


def measure_stats(d):
    skip = {"ProjectId", "Identity_UserId", "Identity_ApplicationId", "TargetId",
            "ProcessorLatency", "Timestamp"}
    acc = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        b = _naive(M.floor_to(tm, FIVE_MIN))
        for p, v in _leaves(ev):
            name = "_".join(p)
            if p[0] == "Metadata" or name in skip or name.startswith("Geolocation_"):
                continue
            if M.is_json_number(v) and not getattr(v, "big", False):
                acc[(t, b, name)].append(float(v))
    return {k: (min(v), max(v), len(v)) for k, v in acc.items()}


def _group_rollup(d, keyf):
    ranges = M.Ranges(d)
    acc = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        acc[keyf(ev, t, tm, M.locate(ev, ranges)[3])].append(ev)
    out = {}
    for k, evs in acc.items():
        vals = [M.value_of(e) for e in evs if M.value_of(e) is not None]
        users = {M.user_of(e) for e in evs} - {None}
        out[k] = (len(evs), min(vals) if vals else None, max(vals) if vals else None,
                  len(vals), len(users))
    return out


def daily_core_rollup(d):
    return _group_rollup(d, lambda ev, t, tm, gh: (t, M.utc_day(tm),
                                                   M.text_of(ev.get("EventType")), gh))


def hourly_rollup_compaction(d):
    return _group_rollup(d, lambda ev, t, tm, gh: (t, _naive(M.floor_to(tm, 3600)),
                                                   M.text_of(ev.get("EventType")), gh))


def geohash_prefix_rollup(d, length=4):
    ranges = M.Ranges(d)
    acc = collections.defaultdict(lambda: [0, set()])
    for r, i, ev, t, tm in _timed(d):
        gh = M.locate(ev, ranges)[3]
        if gh is None:
            continue
        a = acc[(t, M.utc_day(tm), gh[:length])]
        a[0] += 1
        if M.user_of(ev) is not None:
            a[1].add(M.user_of(ev))
    return {k: (v[0], len(v[1])) for k, v in acc.items()}


def geohash_daily_heatmap(d):
    ranges = M.Ranges(d)
    acc = collections.defaultdict(lambda: [0, set(), set()])
    for r, i, ev, t, tm in _timed(d):
        gh = M.locate(ev, ranges)[3]
        if gh is None:
            continue
        a = acc[(M.utc_day(tm), gh)]
        a[0] += 1
        if M.user_of(ev) is not None:
            a[1].add(M.user_of(ev))
        a[2].add(t)
    return {k: (v[0], len(v[1]), len(v[2])) for k, v in acc.items()}


def tumbling_bucket(d):
    out = {}
    for r, i, ev in M.events(d):
        tm = M.parse_time(ev.get("EventDate"))
        if tm is not None:
            b = M.floor_to(tm, FIVE_MIN)
            out[_key(r, i)] = (_naive(b), _naive(b) + dt.timedelta(minutes=5))
    return out


def geohash_cells(d):
    out = {}
    for r, i, ev in M.events(d):
        c = M.coordinates(ev)
        if c:
            out[_key(r, i)] = (c[0], c[1], M.geohash(*c))
    return out


def rejects_by_reason_report(d):
    acc = collections.defaultdict(lambda: [0, set()])
    for (shard, seq, idx), (reason, arrival) in payload_rejects(d).items():
        a = acc[(arrival.date(), reason)]
        a[0] += 1
        a[1].add((shard, seq))
    return {k: (v[0], len(v[1])) for k, v in acc.items()}


def destination_naming(d):
    conf = M.configured(d)
    c = collections.Counter()
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t in conf:
            c[(t, M.utc_day(r["arrival_ts"]))] += 1
    return {k: (f"rollup-{k[0]}-{k[1].strftime('%Y%m%d')}/event", v) for k, v in c.items()}


def pinned_schema_read(d):
    signed = re.compile(r"^[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")
    out = {}
    for r, i, ev in M.events(d):
        meta = ev.get("Metadata") if isinstance(ev.get("Metadata"), dict) else {}
        dur = meta.get("Duration")
        if isinstance(dur, str):
            dur = float(dur) if signed.match(dur) else None
        elif M.is_json_number(dur):
            dur = float(dur)
        else:
            dur = None
        out[_key(r, i)] = (M.tenant_of(ev), M.text_of(ev.get("EventDate")),
                           M.text_of(ev.get("EventType")), M.text_of(ev.get("TargetId")),
                           M.user_of(ev), M.value_of(ev), dur)
    return out


def metadata_measure_stats(d):
    conf = M.configured(d)
    numeric = collections.defaultdict(lambda: True)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        meta = ev.get("Metadata")
        if t in conf and isinstance(meta, dict):
            for k, v in meta.items():
                if v is not None and _num_or_text(v) is None:
                    numeric[(t, k)] = False
    acc = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        meta = ev.get("Metadata")
        if isinstance(meta, dict):
            for k, v in meta.items():
                if v is not None and numeric[(t, k)]:
                    acc[(t, _naive(M.floor_to(tm, FIVE_MIN)), k)].append(_num_or_text(v))
    return {k: (min(v), max(v), len(v)) for k, v in acc.items()}


def _tag(v, meta):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, M.Num):
        return "big" if v.big else "frac"
    if isinstance(v, int):
        return "int"
    if isinstance(v, str):
        return "frac" if meta and M.NUMERIC.match(v) else "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _type_of(tags):
    tags = [t for t in tags if t is not None]
    if not tags:
        return "string"
    s = set(tags)
    if s == {"bool"}:
        return "boolean"
    if s == {"int"}:
        return "bigint"
    if s <= {"int", "big"}:
        return "decimal(38,0)"
    if s <= {"int", "big", "frac"}:
        return "double"
    return "string"


def _all_nodes(v, path=()):
    """Every member value, objects included, with its path."""
    if path:
        yield path, v
    if isinstance(v, dict):
        for k, x in v.items():
            yield from _all_nodes(x, (*path, k))


def _full_type(values):
    present = [v for v in values if v is not None]
    if present and all(isinstance(v, list) for v in present):
        return f"array<{_full_type([e for v in present for e in v])}>"
    return _type_of(["string" if isinstance(v, (list, dict)) else _tag(v, False) for v in present])


def schema_of(events):
    """{column name: type} of some events."""
    values = collections.defaultdict(list)
    for ev in events:
        for p, v in _all_nodes(ev):
            values[p].append(v)
    mixed = {p for p, vs in values.items() if any(isinstance(v, dict) for v in vs)
             and any(v is not None and not isinstance(v, dict) for v in vs)}
    columns = collections.defaultdict(list)
    for p, vs in values.items():
        if any(p[:n] in mixed for n in range(1, len(p))):
            continue
        if any(isinstance(v, dict) for v in vs) and p not in mixed:
            continue
        # Numeric text under Metadata stands for a number.
        columns["_".join(p)] += [M.loads("0.5") if p[0] == "Metadata" and isinstance(v, str) and M.NUMERIC.match(v)
                                 else v for v in vs]
    return {name: _full_type(vs) for name, vs in columns.items()}


def tenant_schema_inference(d):
    conf = M.configured(d)
    groups = collections.defaultdict(list)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t in conf:
            groups[(t, M.utc_day(r["arrival_ts"]))].append(ev)
    return {(*g, name): (kind,) for g, evs in groups.items() for name, kind in schema_of(evs).items()}


def daily_schema_pins(d, seconds=60):
    conf, fields = M.configured(d), _metric_fields(d)
    groups = collections.defaultdict(list)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t in conf:
            groups[(t, M.utc_day(r["arrival_ts"]))].append((M.floor_to(r["arrival_ts"], seconds), ev))
    out = {}
    for (t, day), evs in groups.items():
        first = min(at for at, _ in evs)
        schema = schema_of([ev for at, ev in evs if at == first])
        for name, kind in schema.items():
            out[(t, day, name)] = (kind, _role(name, kind, fields[t]), _naive(first))
        out[(t, day, "Geohash")] = ("string", "dimension", _naive(first))
    return out


def field_collision_check(d):
    conf = M.configured(d)
    paths = collections.defaultdict(set)
    carriers = collections.defaultdict(set)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t not in conf:
            continue
        for p, _ in _leaves(ev):
            paths[(t, "_".join(p))].add(".".join(p))
    out = {}
    for k, ps in paths.items():
        if len(ps) >= 2:
            out[k] = (sorted(ps),)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        for p, _ in _leaves(ev):
            k = (t, "_".join(p))
            if k in out:
                carriers[k].add(_key(r, i))
    return {k: (v[0], len(carriers[k])) for k, v in out.items()}


def _line_events(d):
    out = []
    for row in M.read(d, "backfill_lines"):
        text = row["line"]
        if not text.strip():
            continue
        try:
            root = M.loads(text)
        except (ValueError, RecursionError):
            continue
        items = [(0, root)] if isinstance(root, dict) else (
            list(enumerate(root)) if isinstance(root, list) else [])
        for idx, e in items:
            if not isinstance(e, dict):
                continue
            raw = json_pairs(text, isinstance(root, dict), idx)
            if M._has_dup(raw):
                continue
            out.append((row, idx, e))
    return out


def json_pairs(text, is_obj, idx):
    dec = json.JSONDecoder(object_pairs_hook=lambda p: p)
    root, _ = dec.raw_decode(text.lstrip())
    return root if is_obj else root[idx]


def union_event_feeds(d):
    out = {}
    for r, i, ev in M.events(d):
        out[("stream", f"{r['shard_id']}/{r['seq_no']}", i)] = (M.tenant_of(ev),)
    for row, i, ev in _line_events(d):
        out[("backfill", f"{row['file_name']}:{row['line_no']}", i)] = (M.tenant_of(ev),)
    return out


def backfill_stream_reconcile(d):
    conf = M.configured(d)
    acc = collections.defaultdict(lambda: [0, 0])
    for r, i, ev, t, tm in _timed(d):
        acc[(t, M.utc_day(tm))][0] += 1
    for row, i, ev in _line_events(d):
        t, tm = M.tenant_of(ev), M.parse_time(ev.get("EventDate"))
        if t in conf and tm is not None:
            acc[(t, M.utc_day(tm))][1] += 1
    return {k: (v[0], v[1], v[0] > 0 and v[1] > 0) for k, v in acc.items()}


def backfill_ingest(d):
    ranges = M.Ranges(d)
    out = {}
    for row, i, ev in _line_events(d):
        tm = M.parse_time(ev.get("EventDate"))
        out[(row["file_name"], row["line_no"], i)] = (
            M.tenant_of(ev), _naive(tm), M.text_of(ev.get("EventType")),
            M.text_of(ev.get("TargetId")), M.user_of(ev), M.locate(ev, ranges)[3],
            M.utc_day(tm) if tm else None)
    return out


def shard_health_report(d):
    rows = M.read(d, "payloads")
    copies = collections.Counter((r["shard_id"], r["seq_no"]) for r in rows)
    acc = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    elems = collections.defaultdict(lambda: [0, 0])
    for r, idx, kind, ev in M.record_elements(d):
        elems[(r["shard_id"], r["seq_no"])][0 if ev is not None else 1] += 1
    for r in M.records(d):
        k = (r["shard_id"], r["seq_no"])
        st, _, _ = M.decode_record(r["payload"])
        a = acc[(r["shard_id"], M.utc_day(r["arrival_ts"]))]
        a[0] += 1
        a[1] += copies[k] - 1
        a[2] += len(bytes(r["payload"]))
        if st == "ok":
            a[3] += elems[k][0]
            a[4] += elems[k][1]
        else:
            a[4] += 1
    return {k: tuple(v) for k, v in acc.items()}


def event_type_variants(d):
    conf = M.configured(d)
    acc = collections.defaultdict(collections.Counter)
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        et = M.text_of(ev.get("EventType"))
        if t in conf and et is not None:
            acc[(t, et.strip().lower())][et] += 1
    return {k: (sorted(c), len(c), sum(c.values())) for k, c in acc.items()}


def _compact(v):
    if isinstance(v, M.Num):
        return v.text
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x)
                              for k, x in v.items()) + "}"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def flatten_event_fields(d):
    out = {}
    for r, i, ev in M.events(d):
        pairs = list(_leaves(ev))
        names = ["_".join(p) for p, _ in pairs]
        if len(names) != len(set(names)):
            continue
        for p, v in pairs:
            out[(*_key(r, i), "_".join(p))] = (_compact(v),)
    return out


DROPPED = {"geolocation", "ipaddress", "processordate", "processorlatency", "timestamp",
           "identity_installationid", "identity_applicationid"}


def _metric_fields(d):
    out = collections.defaultdict(set)
    for t in M.read(d, "tenants"):
        for m in t["metrics"] or []:
            if (m["fieldName"] or "").strip():
                out[t["projectId"]].add(m["fieldName"].lower())
    return out


def _role(name, dtype, fields):
    low = name.lower()
    if low in DROPPED or low.startswith("geolocation_"):
        return "dropped"
    if low == "projectid":
        return "tenant"
    if low == "eventdate":
        return "bucket"
    if low in ("identity_userid", "targetid"):
        return "distinct"
    if low.startswith("metadata_") and low[len("metadata_"):] in fields:
        return "metric"
    if dtype in ("bigint", "double"):
        return "measure"
    return "dimension"


def column_roles(d):
    fields = _metric_fields(d)
    schema = tenant_schema_inference(d)
    out = {}
    for (t, day, name), (dtype,) in schema.items():
        if name != "Geohash":
            out[(t, day, name)] = (dtype, _role(name, dtype, fields[t]))
    for t, day in {(t, day) for t, day, _ in schema}:
        out[(t, day, "Geohash")] = ("string", "dimension")
    return out


def schema_drift_report(d):
    schema = tenant_schema_inference(d)
    days = collections.defaultdict(set)
    cols = collections.defaultdict(dict)
    for (t, day, name), (dtype,) in schema.items():
        days[t].add(day)
        cols[(t, day)][name] = dtype
    out = {}
    for t, ds in days.items():
        ds = sorted(ds)
        for prev, cur in zip(ds, ds[1:]):
            a, b = cols[(t, prev)], cols[(t, cur)]
            for n in set(a) | set(b):
                if n not in a:
                    out[(t, cur, n)] = ("added", None, b[n])
                elif n not in b:
                    out[(t, cur, n)] = ("removed", a[n], None)
                elif a[n] != b[n]:
                    out[(t, cur, n)] = ("retyped", a[n], b[n])
    return out


def dimension_cardinality(d):
    conf = M.configured(d)
    roles = column_roles(d)
    values = collections.defaultdict(set)
    present = collections.Counter()
    totals = collections.Counter()
    for r, i, ev in M.events(d):
        t = M.tenant_of(ev)
        if t not in conf:
            continue
        day = M.utc_day(r["arrival_ts"])
        totals[(t, day)] += 1
        seen = set()
        for p, v in _leaves(ev):
            name = "_".join(p)
            if v is None:
                continue
            values[(t, day, name)].add(_compact(v))
            if name not in seen:
                present[(t, day, name)] += 1
                seen.add(name)
    return {(t, day, n): (len(values[(t, day, n)]), totals[(t, day)] - present[(t, day, n)])
            for (t, day, n), (_, role) in roles.items()
            if role == "dimension" and n != "Geohash"}


def backfill_core_rollup(d):
    ranges, conf = M.Ranges(d), M.configured(d)
    acc = collections.defaultdict(list)
    for row, i, ev in _line_events(d):
        t, tm = M.tenant_of(ev), M.parse_time(ev.get("EventDate"))
        if t in conf and tm is not None:
            acc[(t, _naive(M.floor_to(tm, FIVE_MIN)), M.text_of(ev.get("EventType")),
                 M.locate(ev, ranges)[3])].append(ev)
    out = {}
    for k, evs in acc.items():
        vals = [M.value_of(e) for e in evs if M.value_of(e) is not None]
        out[k] = (len(evs), len(vals), len({M.user_of(e) for e in evs} - {None}),
                  len({M.text_of(e.get("TargetId")) for e in evs} - {None}))
    return out


def partial_bucket_merge(d):
    ranges = M.Ranges(d)
    acc = collections.defaultdict(lambda: [0, set()])
    for r, i, ev, t, tm in _timed(d):
        k = (t, _naive(M.floor_to(tm, FIVE_MIN)), M.text_of(ev.get("EventType")),
             M.locate(ev, ranges)[3])
        acc[k][0] += 1
        acc[k][1].add(M.floor_to(r["arrival_ts"], 60))
    return {k: (v[0], len(v[1])) for k, v in acc.items()}


def user_sessions(d, gap=1800):
    visits = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        ident = ev.get("Identity")
        inst = ident.get("InstallationId") if isinstance(ident, dict) else None
        if isinstance(inst, str):
            visits[(t, inst)].append((tm, M.text_of(ev.get("TargetId")), M.user_of(ev)))
    out = {}
    for key, evs in visits.items():
        evs.sort(key=lambda e: e[0])
        groups = []
        for e in evs:
            if not groups or (e[0] - groups[-1][-1][0]).total_seconds() > gap:
                groups.append([])
            groups[-1].append(e)
        for g in groups:
            users = {u for _, _, u in g} - {None}
            out[(*key, _naive(g[0][0]))] = (_naive(g[-1][0]), len(g), len({x for _, x, _ in g} - {None}),
                                            users.pop() if len(users) == 1 else None)
    return out


def user_retention(d):
    conf, days = M.configured(d), collections.defaultdict(set)
    for _, _, ev in M.events(d) + _line_events(d):
        t, tm, u = M.tenant_of(ev), M.parse_time(ev.get("EventDate")), M.user_of(ev)
        if t in conf and tm is not None and u is not None:
            days[(t, u)].add(M.utc_day(tm))
    cells, sizes = collections.Counter(), collections.Counter()
    for (t, _), active in days.items():
        sizes[(t, min(active))] += 1
        cells.update((t, min(active), (day - min(active)).days) for day in active)
    return {k: (n, sizes[k[:2]]) for k, n in cells.items()}


def target_funnel(d, steps=("view", "click", "purchase")):
    people = collections.defaultdict(list)
    for r, i, ev, t, tm in _timed(d):
        target, u, kind = M.text_of(ev.get("TargetId")), M.user_of(ev), M.text_of(ev.get("EventType"))
        if target is not None and u is not None and kind is not None:
            people[(t, target, u)].append((tm, kind.strip().lower()))
    out = {}
    for (t, target, _), evs in people.items():
        since = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        for n, step in enumerate(steps):
            times = [tm for tm, kind in evs if kind == step and tm >= since]
            if not times:
                break
            since = min(times)
            for m, s in enumerate(steps):
                out.setdefault((t, target, m + 1), [s, 0])
            out[(t, target, n + 1)][1] += 1
    return {k: tuple(v) for k, v in out.items()}


def complete_event_history(d):
    classes = collections.defaultdict(list)
    for r, i, ev in M.events(d):
        classes[_canon(ev)].append(((0, r["arrival_ts"], r["shard_id"], r["seq_no"], i),
                                    ("stream", f"{r['shard_id']}/{r['seq_no']}", i), ev))
    for row, i, ev in _line_events(d):
        classes[_canon(ev)].append(((1, None, row["file_name"], row["line_no"], i),
                                    ("backfill", f"{row['file_name']}:{row['line_no']}", i), ev))
    out = {}
    for members in classes.values():
        first = min(members, key=lambda m: (m[0][0], m[0][1] or 0, *m[0][2:]))
        out[first[1]] = (M.tenant_of(first[2]), _naive(M.parse_time(first[2].get("EventDate"))), len(members),
                         sum(m[0][0] == 0 for m in members))
    return out


def readable_objects(text):
    """(idx, pairs) of a damaged body's whole objects, value by value with the standard parser."""
    dec = json.JSONDecoder(object_pairs_hook=lambda p: ("pairs", p), parse_constant=M._bad_constant)

    def skip(at):
        return at + len(text[at:]) - len(text[at:].lstrip(" \t\r\n"))

    def elements(at):
        found, at = [], skip(at + 1)
        try:
            while True:
                value, at = dec.raw_decode(text, at)
                found.append(value)
                at = skip(at)
                if text[at:at + 1] != ",":
                    return found
                at = skip(at + 1)
        except ValueError:
            return found

    def objects(values):
        return [(i, v[1]) for i, v in enumerate(values) if isinstance(v, tuple)]

    at = skip(0)
    if text[at:at + 1] == "[":
        return objects(elements(at))
    if text[at:at + 1] != "{":
        return []
    start, at = at, skip(at + 1)
    try:
        while text[at:at + 1] == '"':
            name, at = dec.raw_decode(text, at)
            at = skip(at)
            if text[at:at + 1] != ":":
                return []
            at = skip(at + 1)
            if name == "data" and text[at:at + 1] == "[":
                return objects(elements(at))
            value, at = dec.raw_decode(text, at)
            if name == "data" and value is not None:
                named = isinstance(value, tuple) and "ProjectId" in dict(value[1])
                return [(0, value[1])] if named else []
            at = skip(at)
            if text[at:at + 1] == ",":
                at = skip(at + 1)
        root = dec.raw_decode(text, start)[0][1]
    except ValueError:
        return []
    return [(0, root)] if "ProjectId" in dict(root) else []


def _repeats_key(v):
    if isinstance(v, tuple):
        names = [k for k, _ in v[1]]
        return len(names) != len(set(names)) or any(_repeats_key(x) for _, x in v[1])
    return isinstance(v, list) and any(_repeats_key(x) for x in v)


def recover_rejected_events(d):
    out = {}
    for r in M.records(d):
        status = M.decode_record(r["payload"])[0]
        if status == "ok":
            continue
        for idx, pairs in readable_objects(bytes(r["payload"]).decode("utf-8", errors="replace")):
            if not _repeats_key(("pairs", pairs)):
                ev = dict(pairs)
                out[_key(r, idx)] = (status, M.tenant_of(ev), _naive(M.parse_time(ev.get("EventDate"))),
                                     _naive(r["arrival_ts"]))
    return out
