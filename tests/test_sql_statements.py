"""Jobs that SQL can state exactly, compared with their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from rollwise.plans import ingest, metadata, rollups

CASES = {
    "events_bucket_rollup": (rollups.events_bucket_rollup_job, rollups.EVENTS_BUCKET_ROLLUP_SQL),
    "record_dedup": (ingest.record_dedup_job, ingest.RECORD_DEDUP_SQL),
    "ip_range_validation": (ingest.ip_range_validation_job, ingest.IP_RANGE_VALIDATION_SQL),
    "tenant_metric_config": (metadata.tenant_metric_config_job,
                             metadata.TENANT_METRIC_CONFIG_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("payloads", "backfill_lines", "tenants", "ip_ranges", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    got = job(spark, data_dir).select(*cols).collect()
    assert _sorted(got) == _sorted(want)


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
