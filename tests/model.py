"""Brute-force Python model of the event semantics, for checking the Spark jobs.

Reads the small test tables with pyarrow and re-derives every event with the
standard library's JSON parser, one record at a time. It is deliberately naive
and shares no code with the library.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?\Z",
                 re.ASCII)
IPV4 = re.compile(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\Z", re.ASCII)
NUMERIC = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\Z", re.ASCII)
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
UTC = dt.timezone.utc


class DuplicateKey(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey()
    return dict(pairs)


class Num(float):
    """A JSON number remembering its text and whether it was an integer."""


def _parse_int(text):
    n = int(text)
    if -(2 ** 63) <= n < 2 ** 63:
        return n
    v = Num(float(text))
    v.text, v.big = text, True
    return v


def _parse_float(text):
    v = Num(float(text))
    v.text, v.big = text, False
    return v


def loads(text, dups_ok=True):
    kw = dict(parse_int=_parse_int, parse_float=_parse_float, parse_constant=_bad_constant)
    if not dups_ok:
        kw["object_pairs_hook"] = _no_dups
    return json.loads(text, **kw)


def _bad_constant(name):
    raise ValueError(name)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_json_number(v):
    return not isinstance(v, bool) and (isinstance(v, (int, float)))


def decode_record(payload):
    """(status, body_from, elements) where elements are (kind, event-or-None)."""
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    try:
        root = loads(text)
    except (ValueError, RecursionError):
        return "bad_json", None, None
    if isinstance(root, dict) and root.get("data") is not None:
        body, body_from = root["data"], "data"
    else:
        body, body_from = root, "root"
    if not isinstance(body, list):
        return "not_array", None, None
    return "ok", body_from, [_element(e) for e in body]


def kind_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def _element(e):
    kind = kind_of(e)
    return kind, (e if kind == "object" else None)


def records(data_dir):
    """Distinct records (first copy of each (shard_id, seq_no))."""
    seen = {}
    for r in read(data_dir, "payloads"):
        key = (r["shard_id"], r["seq_no"])
        if key not in seen:
            seen[key] = r
    return list(seen.values())


def record_elements(data_dir):
    """[(record, idx, kind, event-or-None)] for ok records, with duplicate keys checked."""
    out = []
    for r in records(data_dir):
        status, body_from, elems = decode_record(r["payload"])
        if status != "ok":
            continue
        text = bytes(r["payload"]).decode("utf-8")
        strict_ok = True
        try:
            loads(text, dups_ok=False)
        except DuplicateKey:
            strict_ok = False
        for idx, (kind, ev) in enumerate(elems):
            if kind == "object" and not strict_ok:
                # Check this element alone.
                if _has_dup(ev_text_of(text, body_from, idx)):
                    ev = None
            out.append((r, idx, kind, ev))
    return out


def ev_text_of(text, body_from, idx):
    """Raw JSON text of element idx of the body (scanning the text)."""
    dec = json.JSONDecoder(object_pairs_hook=lambda p: p)
    root, _ = dec.raw_decode(text.lstrip())
    body = dict(root)["data"] if body_from == "data" else root
    return body[idx]


def _has_dup(pairs_tree):
    if isinstance(pairs_tree, list) and pairs_tree and all(
            isinstance(p, tuple) and len(p) == 2 for p in pairs_tree):
        keys = [k for k, _ in pairs_tree]
        if len(keys) != len(set(keys)):
            return True
        return any(_has_dup(v) for _, v in pairs_tree)
    if isinstance(pairs_tree, list):
        return any(_has_dup(v) for v in pairs_tree)
    return False


def events(data_dir):
    return [(r, idx, ev) for r, idx, kind, ev in record_elements(data_dir) if ev is not None]


def tenant_of(ev):
    v = ev.get("ProjectId")
    return v if is_int(v) else None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        base = dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)
    except ValueError:
        return None
    zone = m.group(8)
    off = 0
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        off = (oh * 3600 + om * 60) * (-1 if zone[0] == "-" else 1)
    return base - dt.timedelta(seconds=off)


def floor_to(ts, seconds):
    epoch = calendar.timegm(ts.utctimetuple())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, UTC)


def text_of(v):
    if isinstance(v, str):
        return v
    if is_json_number(v):
        if isinstance(v, Num):
            return v.text
        return str(v)
    return None


def user_of(ev):
    ident = ev.get("Identity")
    if isinstance(ident, dict) and is_int(ident.get("UserId")):
        return ident["UserId"]
    return None


def value_of(ev):
    v = ev.get("Value")
    return float(v) if is_json_number(v) else None


def geohash(lat, lon, precision=6):
    lo, hi = [-90.0, 90.0], [-180.0, 180.0]
    bits, even = [], True
    while len(bits) < 5 * precision:
        rng, x = (hi, lon) if even else (lo, lat)
        mid = (rng[0] + rng[1]) / 2
        if x >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)]
                   for i in range(0, 5 * precision, 5))


def coordinates(ev):
    g = ev.get("Geolocation")
    if not isinstance(g, dict):
        return None
    la, lo = g.get("Latitude"), g.get("Longitude")
    if is_json_number(la) and is_json_number(lo) and -90 <= la <= 90 and -180 <= lo <= 180:
        return float(la), float(lo)
    return None


def ip_number(text):
    if not isinstance(text, str):
        return None
    m = IPV4.match(text)
    if not m:
        return None
    octets = [int(g) for g in m.groups()]
    if any(o > 255 for o in octets):
        return None
    return (octets[0] << 24) + (octets[1] << 16) + (octets[2] << 8) + octets[3]


class Ranges:
    def __init__(self, data_dir):
        rows = [r for r in read(data_dir, "ip_ranges")
                if r["ip_lo"] is not None and r["ip_hi"] is not None]
        self.rows = sorted(rows, key=lambda r: r["ip_lo"])

    def find(self, n):
        for r in self.rows:
            if r["ip_lo"] <= n <= r["ip_hi"]:
                return r
        return None


def locate(ev, ranges):
    """(source, lat, lon, geohash, range_row)."""
    c = coordinates(ev)
    if c:
        return "coordinates", c[0], c[1], geohash(*c), None
    n = ip_number(ev.get("IPAddress"))
    if n is not None:
        r = ranges.find(n)
        if r and r["latitude"] is not None and r["longitude"] is not None:
            return "ip", r["latitude"], r["longitude"], geohash(r["latitude"], r["longitude"]), r
        return "none", None, None, None, r
    return "none", None, None, None, None


def configured(data_dir):
    return {t["projectId"] for t in read(data_dir, "tenants")}


def utc_day(ts):
    return ts.astimezone(UTC).date()


def nan_safe(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x
