"""Event feeds: decoded, de-duplicated events from stream records or archive lines.

A record the stream delivered twice appears as two identical rows with the
same (shard_id, seq_no). Rather than shuffling whole payloads to drop copies,
each feed decodes first, keeps only the columns the job asked for, and drops
copies on the (shard_id, seq_no, idx) event key: the shuffle carries a few
narrow columns instead of the raw bytes, and copies decode to identical rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.jsontext import mark_numbers
from rollwise.operators.envelope import decode_records, decode_text, events_of, explode_elements
from rollwise.operators.events import with_fields
from rollwise.operators.geo import locate

RECORD_KEY = ["shard_id", "seq_no"]
EVENT_KEY = ["shard_id", "seq_no", "idx"]
LINE_KEY = ["file_name", "line_no", "idx"]

GEO_INPUTS = ("latitude", "longitude", "ip_num")


def spread_for_decode(df: DataFrame) -> DataFrame:
    """Spread a coarse batch input over the available cores before JSON decoding.

    Decoding is CPU-bound. A scan already split into at least as many
    partitions as the session's default parallelism (any large input) is left
    alone, so no shuffle is added at scale; a file that reads as a single
    split (one row group) is spread round-robin first.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def record_events(payloads: DataFrame, fields: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                  with_ev: bool = False, dedup: bool = True,
                  where: Callable[[DataFrame], DataFrame] | None = None,
                  arrival: bool = True, spread: bool = True, exact_numbers: bool = False) -> DataFrame:
    """One row per event of each distinct record.

    Columns: shard_id, seq_no, idx, arrival_ts (unless ``arrival`` is false),
    then ``keep`` record columns, the requested ``fields`` (see
    events.with_fields) and optionally ``ev``. ``where`` filters events before
    copies are dropped, so rows a job does not want never reach the shuffle.
    Records that come out of a shuffle need no further ``spread``. With
    ``exact_numbers`` the text of numbers is kept as sent.
    """
    recs = payloads.select("shard_id", "seq_no", "arrival_ts", "payload", *keep)
    recs = spread_for_decode(recs) if spread else recs
    ev = with_fields(events_of(decode_records(recs, exact_numbers)), *fields)
    cols = [*EVENT_KEY, *(["arrival_ts"] if arrival else []), *keep, *_expand(fields),
            *(["ev"] if with_ev else [])]
    ev = ev.select(*dict.fromkeys(cols))
    if where is not None:
        ev = where(ev)
    return drop_copies(ev, EVENT_KEY) if dedup else ev


def record_elements(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per array element of each distinct record: idx, kind, is_event, ev."""
    recs = spread_for_decode(payloads.select("shard_id", "seq_no", "arrival_ts", "payload"))
    el = explode_elements(decode_records(recs)).select(
        *EVENT_KEY, "arrival_ts", "kind", "is_event", "ev")
    return drop_copies(el, EVENT_KEY) if dedup else el


def decoded_records(payloads: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per distinct record with its decode status (no element rows)."""
    recs = spread_for_decode(payloads.select("shard_id", "seq_no", "arrival_ts", "payload"))
    dec = decode_records(recs).select(
        "shard_id", "seq_no", "arrival_ts", "status", "body_from",
        F.size("elements").alias("n_elements"))
    dec = dec.withColumn("n_elements", F.when(F.col("status") == "ok", F.col("n_elements")))
    return drop_copies(dec, RECORD_KEY) if dedup else dec


def located(events: DataFrame, ranges: DataFrame, precision: int = 6) -> DataFrame:
    """Add geo_source, point and geohash to a feed that has GEO_INPUTS."""
    return locate(events, ranges, precision)


def located_record_events(payloads: DataFrame, ranges: DataFrame,
                          fields: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                          with_ev: bool = False,
                          where: Callable[[DataFrame], DataFrame] | None = None,
                          arrival: bool = True) -> DataFrame:
    """record_events plus location; the lookup runs after copies are dropped."""
    ev = record_events(payloads, (*fields, *GEO_INPUTS), keep, with_ev, where=where,
                       arrival=arrival)
    return located(ev, ranges)


def line_elements(lines: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Decode archive lines: one row per line with status, body_from, elements.

    Lines empty after trimming white space are skipped. An object line is one
    element at idx 0; an array line gives its elements.
    """
    kept = spread_for_decode(lines).filter(
        F.regexp_replace(F.col("line"), r"[ \t\r\n]+", "") != "")
    text = mark_numbers(F.col("line")) if exact_numbers else F.col("line")
    return decode_text(kept.withColumn("text", text), "text", unwrap_data=False)


def line_events(lines: DataFrame, fields: tuple[str, ...] = (), with_ev: bool = False,
                exact_numbers: bool = False) -> DataFrame:
    """One row per event of the archive lines (repeated lines stay separate)."""
    ev = with_fields(events_of(line_elements(lines, exact_numbers)), *fields)
    cols = [*LINE_KEY, *_expand(fields), *(["ev"] if with_ev else [])]
    return ev.select(*dict.fromkeys(cols))


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Drop rows decoded from repeated copies of a record.

    Copies of a record decode to identical rows, so a whole-row ``distinct``
    removes them; it plans as a hash aggregate keyed on the row (with a
    map-side partial step), unlike ``dropDuplicates(key)`` whose ``first()``
    buffers force a sort-based aggregate. A variant column cannot be a
    grouping key, so frames carrying one fall back to ``dropDuplicates``.
    """
    if any(f.dataType.typeName() == "variant" for f in df.schema.fields):
        return df.dropDuplicates(key)
    return df.distinct()


def _expand(fields: tuple[str, ...]) -> list[str]:
    return list(dict.fromkeys(fields))
