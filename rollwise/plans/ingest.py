"""Record- and event-level jobs: de-duplication, envelope decoding, rejects,
event time, tenants and location.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.geohash import valid_coordinates, with_geohash
from rollwise.functions.jsontext import scalar_json, sent_json
from rollwise.functions.jsonvals import member
from rollwise.functions.timeparse import FIVE_MINUTES, bucket_start, utc_date
from rollwise.operators import feed
from rollwise.operators.envelope import decode_records
from rollwise.operators.events import TENANT_FIELD
from rollwise.operators.geo import ip_lookup, range_problems
from rollwise.operators.tenants import configured_only, unconfigured_only
from rollwise.sources import tables


# --- records -----------------------------------------------------------------

def record_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (shard_id, seq_no) with the number of copies delivered.

    Copies are identical rows, so arrival_ts and the payload length are taken
    with min() (a hash aggregate with a map-side partial step).
    """
    p = tables.payloads(spark, data_dir)
    return p.groupBy("shard_id", "seq_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival_ts").alias("arrival_ts"),
        F.min(F.octet_length("payload")).cast("int").alias("payload_bytes"))


def unwrap_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status of every distinct record: ok, bad_utf8, bad_json or not_array."""
    dec = feed.decoded_records(tables.payloads(spark, data_dir))
    return dec.select("shard_id", "seq_no", "status", "body_from",
                      F.col("n_elements").cast("int"))


def explode_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every array body, with its JSON kind and usability."""
    el = feed.record_elements(tables.payloads(spark, data_dir), dedup=False)
    return feed.drop_copies(el.select("shard_id", "seq_no", "idx", "kind", "is_event"),
                            feed.EVENT_KEY)


def rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine rows: whole records (idx NULL) and array elements, one reason each.

    Record reasons: bad_utf8, bad_json, not_array. Element reasons: not_object,
    duplicate_key (an object repeating a key at any depth). Both come from one
    decoding pass: each record carries an array of its rejects, then explodes.
    """
    recs = feed.spread_for_decode(payloads.select("shard_id", "seq_no", "arrival_ts", "payload"))
    dec = decode_records(recs)
    reject_type = "array<struct<idx: int, reason: string>>"
    bad_elements = F.filter(
        F.transform(F.col("elements"), lambda x, i: F.struct(
            i.cast("int").alias("idx"),
            F.when(x["is_event"], F.lit(None).cast("string"))
            .when(x["kind"] == "object", "duplicate_key")
            .otherwise("not_object").alias("reason"))),
        lambda r: r["reason"].isNotNull())
    whole = F.array(F.struct(F.lit(None).cast("int").alias("idx"),
                             F.col("status").alias("reason")))
    per_record = F.when(F.col("status") == "ok", bad_elements).otherwise(whole).cast(reject_type)
    out = (dec.select("shard_id", "seq_no", "arrival_ts",
                      F.explode_outer(per_record).alias("r"))
           .filter(F.col("r").isNotNull())
           .select("shard_id", "seq_no", F.col("r.idx").alias("idx"),
                   F.col("r.reason").alias("reason"), "arrival_ts"))
    return feed.drop_copies(out, feed.EVENT_KEY)


def payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and elements that cannot become events, each with one reason."""
    return rejects(tables.payloads(spark, data_dir))


def rejects_by_reason_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reject counts per reason, with the number of distinct records involved."""
    r = rejects(tables.payloads(spark, data_dir)).withColumn("day", utc_date(F.col("arrival_ts")))
    return r.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("shard_id", "seq_no").alias("records"))


# --- event time ----------------------------------------------------------------

def event_time_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """EventDate text and its parsed whole-second UTC time, per event."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("event_date", "event_time"))
    return ev.select("shard_id", "seq_no", "idx", "event_date", "event_time")


def tumbling_bucket_job(spark: SparkSession, data_dir: str,
                        width_seconds: int = FIVE_MINUTES) -> DataFrame:
    """Epoch-aligned tumbling window of each timed event."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("event_time",))
    ev = ev.filter(F.col("event_time").isNotNull())
    start = bucket_start(F.col("event_time"), width_seconds)
    return ev.select("shard_id", "seq_no", "idx", start.alias("bucket_start"),
                     F.timestamp_seconds(F.unix_seconds(start) + width_seconds).alias("bucket_end"))


# --- tenants -------------------------------------------------------------------

def tenant_filter_job(spark: SparkSession, data_dir: str, tenant: int = 20417) -> DataFrame:
    """Events of one tenant, whose ProjectId is that JSON integer."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id", "event_type"))
    return ev.filter(F.col("tenant_id") == F.lit(tenant)).select(
        "shard_id", "seq_no", "idx", "event_type")


def tenant_allowlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose tenant appears in the tenant configuration."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id",))
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    return ev.select("shard_id", "seq_no", "idx", "tenant_id")


def unconfigured_tenant_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events no configured tenant receives, grouped by the ProjectId they carried."""
    p = tables.payloads(spark, data_dir)
    ev = feed.record_events(p, ("tenant_id",), with_ev=True, dedup=False)
    ev = ev.withColumn("project_id_json", scalar_json(member(F.col("ev"), TENANT_FIELD)))
    ev = feed.drop_copies(ev.drop("ev"), feed.EVENT_KEY)
    ev = unconfigured_only(ev, tables.tenants(spark, data_dir))
    return ev.groupBy("project_id_json").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("shard_id", "seq_no").alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))


def destination_naming_job(spark: SparkSession, data_dir: str, prefix: str = "rollup",
                           doc_type: str = "event") -> DataFrame:
    """Output destination per configured tenant and processing (arrival) day, with event counts."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id",))
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    ev = ev.withColumn("day", utc_date(F.col("arrival_ts")))
    out = ev.groupBy("tenant_id", "day").agg(F.count(F.lit(1)).alias("events"))
    return out.select("tenant_id", "day", destination(prefix, doc_type).alias("destination"),
                      "events")


def destination(prefix: str = "rollup", doc_type: str = "event") -> Column:
    """``<prefix>-<tenant>-<yyyyMMdd>/<type>`` from columns tenant_id and day."""
    return F.concat(F.lit(prefix + "-"), F.col("tenant_id").cast("string"), F.lit("-"),
                    F.date_format("day", "yyyyMMdd"), F.lit("/" + doc_type))


# --- location ------------------------------------------------------------------

def geohash_cells_job(spark: SparkSession, data_dir: str, precision: int = 6) -> DataFrame:
    """Geohash cell of every event whose Geolocation holds usable coordinates."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("latitude", "longitude"))
    ev = ev.filter(valid_coordinates(F.col("latitude"), F.col("longitude")))
    ev = with_geohash(ev, "latitude", "longitude", "geohash", precision)
    return ev.select("shard_id", "seq_no", "idx", "latitude", "longitude", "geohash")


def ip_geolocate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range lookup of every event whose IPAddress is a JSON string; misses kept."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("ip_text", "ip_num"))
    ev = ev.filter(F.col("ip_text").isNotNull())
    out = ip_lookup(ev, tables.ip_ranges(spark, data_dir), "ip_num")
    return out.select("shard_id", "seq_no", "idx", "ip_num", "ip_lo",
                      F.col("ip_latitude").alias("latitude"),
                      F.col("ip_longitude").alias("longitude"))


def geo_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point and geohash of every event: from coordinates, else from its IP range."""
    ev = feed.located_record_events(tables.payloads(spark, data_dir),
                                    tables.ip_ranges(spark, data_dir))
    geo_point = F.when(F.col("geo_source") != "none",
                       F.array(F.col("geo_longitude"), F.col("geo_latitude")))
    return ev.select("shard_id", "seq_no", "idx", "geo_source",
                     F.col("geo_latitude").alias("latitude"),
                     F.col("geo_longitude").alias("longitude"),
                     geo_point.alias("geo_point"), "geohash")


def ip_range_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the IP range table: inverted, out_of_space, overlap, half_point, bad_point."""
    return range_problems(tables.ip_ranges(spark, data_dir))


def location_source_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How events were located per tenant and arrival day, and why the rest were not."""
    ev = feed.located_record_events(tables.payloads(spark, data_dir),
                                    tables.ip_ranges(spark, data_dir),
                                    ("tenant_id", "ip_text", "ip_present"))
    outcome = (F.when(F.col("has_coordinates"), "coordinates")
               .when(F.col("geo_source") == "ip", "ip")
               .when(F.col("ip_lo").isNotNull(), "ip_no_point")
               .when(F.col("ip_num").isNotNull(), "ip_no_range")
               .when(F.col("ip_present"), "ip_invalid")
               .otherwise("none"))
    ev = ev.withColumn("day", utc_date(F.col("arrival_ts"))).withColumn("outcome", outcome)
    return ev.groupBy("tenant_id", "day", "outcome").agg(F.count(F.lit(1)).alias("events"))


def late_event_report_job(spark: SparkSession, data_dir: str,
                          lateness_seconds: int = FIVE_MINUTES) -> DataFrame:
    """Per tenant and arrival day: events, untimed, late beyond bucket end + lateness, max lag."""
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id", "event_time", "bucket"))
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    deadline = F.unix_seconds(F.col("bucket")) + FIVE_MINUTES + lateness_seconds
    arrival_micros = F.unix_micros(F.col("arrival_ts"))
    late = F.col("event_time").isNotNull() & (arrival_micros >= deadline * 1_000_000)
    lag_micros = arrival_micros - F.unix_micros(F.col("event_time"))
    # Whole seconds with the fraction dropped (towards zero).
    lag = F.when(lag_micros >= 0, F.floor(lag_micros / 1_000_000)).otherwise(
        F.ceil(lag_micros / 1_000_000)).cast("long")
    ev = ev.withColumn("day", utc_date(F.col("arrival_ts")))
    return ev.groupBy("tenant_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_time").isNull()).alias("untimed"),
        F.count_if(late).alias("late"),
        F.max(lag).alias("max_lag_seconds"))


def duplicate_event_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events repeating an identical event, per configured tenant and arrival day.

    Two events are identical when their parsed JSON is equal: member order and
    white space do not matter, strings compare after unescaping, and numbers by
    the text they were sent with, which keeps 7 apart from 7.0.
    """
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id",), with_ev=True,
                            dedup=False, exact_numbers=True)
    ev = ev.select(*feed.EVENT_KEY, "arrival_ts", "tenant_id", F.sha2(sent_json(F.col("ev")), 256).alias("content"))
    ev = feed.drop_copies(ev, feed.EVENT_KEY)
    ev = configured_only(ev, tables.tenants(spark, data_dir))
    ev = ev.withColumn("day", utc_date(F.col("arrival_ts")))
    out = ev.groupBy("tenant_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("content").alias("distinct_events"))
    return out.withColumn("duplicates", F.col("events") - F.col("distinct_events"))


# DuckDB statement of record de-duplication, used to test the job.
RECORD_DEDUP_SQL = """
SELECT shard_id, seq_no,
       count(*) AS copies,
       min(arrival_ts) AS arrival_ts,
       CAST(min(octet_length(payload)) AS INTEGER) AS payload_bytes
FROM payloads
GROUP BY shard_id, seq_no
"""

# DuckDB statement of the IP range table checks, used to test the job.
IP_RANGE_VALIDATION_SQL = """
WITH problems AS (
  SELECT ip_lo, ip_hi, 'inverted' AS problem FROM ip_ranges WHERE ip_lo > ip_hi
  UNION ALL
  SELECT ip_lo, ip_hi, 'out_of_space' FROM ip_ranges
  WHERE ip_lo IS NULL OR ip_hi IS NULL OR ip_lo < 0 OR ip_hi < 0
     OR ip_lo > 4294967295 OR ip_hi > 4294967295
  UNION ALL
  SELECT ip_lo, ip_hi, 'half_point' FROM ip_ranges
  WHERE (latitude IS NULL) <> (longitude IS NULL)
  UNION ALL
  SELECT ip_lo, ip_hi, 'bad_point' FROM ip_ranges
  WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
  UNION ALL
  SELECT DISTINCT a.ip_lo, a.ip_hi, 'overlap' FROM ip_ranges a JOIN ip_ranges b
    ON a.ip_lo <> b.ip_lo AND a.ip_lo <= b.ip_hi AND b.ip_lo <= a.ip_hi
  WHERE a.ip_lo <= a.ip_hi AND b.ip_lo <= b.ip_hi
)
SELECT * FROM problems
"""


def shard_health_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard and UTC arrival day: records, redelivered copies, bytes, events and rejects.

    Shows where a stream shard redelivers after restarts, carries bad payloads
    or runs hot. One decoding pass: each record's usable events and rejects are
    counted from its decoded elements, then copies collapse per record.
    """
    recs = feed.spread_for_decode(
        tables.payloads(spark, data_dir).select("shard_id", "seq_no", "arrival_ts", "payload"))
    dec = decode_records(recs)
    usable = F.size(F.filter("elements", lambda x: x["is_event"]))
    bad = F.size(F.filter("elements", lambda x: ~x["is_event"]))
    per_copy = dec.select(
        "shard_id", "seq_no", utc_date(F.col("arrival_ts")).alias("day"),
        F.octet_length("payload").alias("bytes"),
        F.when(F.col("status") == "ok", usable).otherwise(0).alias("events"),
        F.when(F.col("status") == "ok", bad).otherwise(1).alias("rejects"))
    per_record = per_copy.groupBy("shard_id", "seq_no", "day", "bytes", "events", "rejects").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("shard_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("events").cast("long").alias("events"),
        F.sum("rejects").cast("long").alias("rejects"))


def event_type_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types that differ only by case or surrounding white space, per tenant.

    One row per configured tenant and normalized type (trimmed, lower case):
    the distinct spellings sent, their number and the events carrying them. A
    row with more than one spelling is a type the rollup counts in separate
    groups.
    """
    ev = feed.record_events(tables.payloads(spark, data_dir), ("tenant_id", "event_type"))
    ev = configured_only(ev.filter(F.col("event_type").isNotNull()),
                         tables.tenants(spark, data_dir))
    ev = ev.withColumn("normalized",
                       F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", "")))
    spellings = ev.groupBy("tenant_id", "normalized", "event_type").agg(
        F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("tenant_id", "normalized").agg(
        F.array_sort(F.collect_list("event_type")).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast("long").alias("events"))
