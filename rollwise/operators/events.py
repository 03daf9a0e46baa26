"""Typed event columns read from the event variant.

Field names default to those the event producers send; every job takes the
decoded events (one row per event, variant column ``ev``) and adds only the
columns it needs, so Catalyst prunes the rest before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions import jsonvals as J
from rollwise.functions.geohash import valid_coordinates
from rollwise.functions.ipv4 import ipv4_number
from rollwise.functions.timeparse import bucket_start, parse_event_time, utc_date


# The fields the rollup knows by name.
TENANT_FIELD = "ProjectId"
TIME_FIELD = "EventDate"
TYPE_FIELD = "EventType"
TARGET_FIELD = "TargetId"
IDENTITY_FIELD = "Identity"
USER_FIELD = "UserId"
VALUE_FIELD = "Value"
GEO_FIELD = "Geolocation"
IP_FIELD = "IPAddress"
METADATA_FIELD = "Metadata"


def _is_present(m: Column) -> Column:
    """True when a member is there and not JSON null (any type)."""
    return m.isNotNull() & ~F.is_variant_null(m)


# Where each typed field is found and how it is read. A tenant id is a JSON integer.
READERS = {
    "tenant_id": ((TENANT_FIELD,), J.as_integer),
    "event_date": ((TIME_FIELD,), J.as_string),
    "event_type": ((TYPE_FIELD,), J.as_text),
    "target_id": ((TARGET_FIELD,), J.as_text),
    "user_id": ((IDENTITY_FIELD, USER_FIELD), J.as_integer),
    "value": ((VALUE_FIELD,), J.as_number),
    "latitude": ((GEO_FIELD, "Latitude"), J.as_number),
    "longitude": ((GEO_FIELD, "Longitude"), J.as_number),
    "ip_text": ((IP_FIELD,), J.as_string),
    "ip_present": ((IP_FIELD,), _is_present),
}


def with_fields(events: DataFrame, *names: str) -> DataFrame:
    """Add named typed columns to a decoded event frame.

    Known names: tenant_id, event_date, event_time, bucket, event_type,
    target_id, user_id, value, latitude, longitude, has_coordinates, ip_text,
    ip_num, event_day. Each member is looked up once per event, in a column of its own,
    as typed values mention it several times.
    """
    derived = {
        "event_time": lambda: parse_event_time(F.col("event_date")),
        "bucket": lambda: bucket_start(F.col("event_time")),
        "event_day": lambda: utc_date(F.col("event_time")),
        "has_coordinates": lambda: valid_coordinates(F.col("latitude"), F.col("longitude")),
        "ip_num": lambda: ipv4_number(F.col("ip_text")),
    }
    needs = {"event_time": ["event_date"], "bucket": ["event_date", "event_time"],
             "event_day": ["event_date", "event_time"],
             "has_coordinates": ["latitude", "longitude"], "ip_num": ["ip_text"]}
    wanted = list(dict.fromkeys(n for name in names for n in (*needs.get(name, []), name)))
    unknown = [name for name in wanted if name not in READERS and name not in derived]
    if unknown:
        raise KeyError(f"unknown event field {unknown[0]!r}")
    wanted = [name for name in wanted if name not in events.columns]
    read = [name for name in wanted if name in READERS]
    members = {name: f"_{name}" for name in read}
    out = events.select("*", *[J.member(F.col("ev"), *READERS[name][0]).alias(members[name]) for name in read])
    out = out.select(*events.columns, *[READERS[name][1](F.col(members[name])).alias(name) for name in read])
    for name in wanted:
        if name in derived:
            out = out.withColumn(name, derived[name]())
    return out
