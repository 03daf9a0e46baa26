"""rollwise: multi-tenant JSON event streams rolled up into time-series buckets on Spark.

Raw payload records (JSON envelopes of analytics events from many tenants) are
decoded, located (coordinates or an IP range table, then a geohash cell),
typed and aggregated per tenant into five-minute rollups whose dimensions and
measures follow each tenant's inferred daily schema. Every step is a
DataFrame -> DataFrame function built from Spark SQL expressions, shared by
batch jobs and Structured Streaming.

Packages:
  sources    table and stream readers with declared schemas
  functions  column expressions (JSON typing, time parsing, geohash, IPv4)
  operators  DataFrame operators (decode, geo join, schema, rollups, sinks)
  plans      named jobs over a data directory, one function per job
  streaming  Structured Streaming jobs (micro-batch rollup, watermarks, state)
"""

__version__ = "0.1.0"
