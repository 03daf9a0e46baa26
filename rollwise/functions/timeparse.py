"""Event-time parsing and epoch-aligned time buckets, independent of the session zone.

Event times arrive as ISO-8601 text. Only ``yyyy-MM-ddTHH:mm:ss`` on a 24-hour
clock with a valid calendar date is accepted, optionally followed by a
fraction of a second (dropped, not rounded) and a zone: ``Z`` or ``+HH:MM`` /
``-HH:MM``. Text without a zone is UTC. Anything else (space separators,
epoch numbers, empty text, impossible dates) gives NULL.

All arithmetic is on epoch seconds, so results never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, optional fraction, optional zone.
ISO_EVENT_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                  r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
ZONE_OFFSET = r"[+-][0-9]{2}:[0-9]{2}\z"

FIVE_MINUTES = 300
ONE_HOUR = 3600
ONE_DAY = 86400


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_event_time(text: Column) -> Column:
    """Whole-second UTC timestamp for accepted ISO-8601 text, else NULL."""
    sec = _int(text, 18, 2)
    local = F.try_make_timestamp(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
        _int(text, 12, 2), _int(text, 15, 2), sec, F.lit("UTC"))
    zone = F.substring(text, -6, 6)
    has_offset = text.rlike(ZONE_OFFSET)
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(has_offset, sign * (off_h * 3600 + off_m * 60)).otherwise(F.lit(0))
    ok = (text.rlike(ISO_EVENT_TIME) & (sec < 60)
          & (~has_offset | ((off_h < 24) & (off_m < 60))))
    return F.when(ok, F.timestamp_seconds(F.unix_seconds(local) - offset))


def floor_time(ts: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``width_seconds`` holding ``ts``."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width_seconds)))


def bucket_start(ts: Column, width_seconds: int = FIVE_MINUTES) -> Column:
    return floor_time(ts, width_seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / ONE_DAY).cast("int"))


def floor_wall_clock(ts_ntz: Column, width_seconds: int = FIVE_MINUTES) -> Column:
    """Floor a zone-less (wall-clock) timestamp to a multiple of the width.

    The value is treated as if it were UTC, floored on epoch seconds and
    turned back into a zone-less timestamp, so no zone conversion happens.
    """
    micros = _ntz_epoch_micros(ts_ntz)
    width = width_seconds * 1_000_000
    floored = micros - F.pmod(micros, F.lit(width))
    return _epoch_micros_to_ntz(floored)


def _ntz_epoch_micros(ts_ntz: Column) -> Column:
    # Microseconds between 1970-01-01 00:00:00 and the wall-clock value.
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts_ntz)


def _epoch_micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros,
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
