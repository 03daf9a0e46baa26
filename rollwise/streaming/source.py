"""Stream sources and the shared record de-duplication of streaming jobs.

Copies of a record are dropped in one of two ways. Jobs that handle each micro-batch on
its own look record keys up in a stored index (``each_new_record``): no record is ever too
old. Jobs with running aggregates keep the keys in the state store (``distinct_records``),
which has to forget them after a while.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollwise.functions.timeparse import utc_date
from rollwise.operators.joins import broadcast_if_bounded, counted_rows
from rollwise.operators.sinks import write_partitioned
from rollwise.session import cut_lineage
from rollwise.sources.tables import PAYLOADS_SCHEMA

# How long the stream service keeps records. A shard can lag behind the others by
# this much and no more, so an older record can only be a copy of one already read.
# ``distinct_records`` remembers keys for as long. Set it to the retention of your stream.
STREAM_RETENTION = "7 days"

RECORD = ["shard_id", "seq_no", "arrival_ts"]
INDEX_SCHEMA = "shard_id string, seq_no bigint, arrival_ts timestamp, batch_id bigint"


def payload_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int = 1,
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Payload records as a stream with the declared payload schema.

    The default source is a folder of parquet files landed by the stream's
    delivery service; ``max_files_per_trigger`` caps each micro-batch. Any
    other source format that yields the payload columns can be named in
    ``fmt`` with its ``options``. A stream that is already open is returned as it
    is, so every job takes either a folder or the result of this function.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(PAYLOADS_SCHEMA).format(fmt)
    if fmt in ("parquet", "json", "csv", "orc", "text"):
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source)


def split_files(spark: SparkSession, source: str | DataFrame, folder: str, max_records: int,
                trigger: dict | None = None) -> StreamingQuery:
    """Land the records again in files of at most ``max_records``.

    A file stream can only cap files per trigger, and one landed file may hold any number
    of records. Reading ``<folder>/records`` with ``max_files_per_trigger=n`` takes at most
    ``n * max_records`` of them per micro-batch. The split is a plain copy without shuffle
    or state, committed exactly once, so a large file is no burden for it.
    """
    stream = payload_stream(spark, source, max_files_per_trigger=1000)
    writer = (stream.writeStream.format("parquet").option("path", f"{folder}/records")
              .option("maxRecordsPerFile", max_records))
    return start(writer, f"{folder}/checkpoint", trigger)


def unseen_records(spark: SparkSession, batch: DataFrame, batch_id: int, index: str) -> DataFrame:
    """The records of a micro-batch that no earlier one held, whatever their age.

    ``index`` stores the keys of all records by arrival day and batch. Only the days that the
    batch touches are read, and of those only files around its arrival times. A replayed
    batch does not find its own keys. Copies within the batch stay: they decode to identical
    rows, which the event feeds drop.
    """
    day = F.coalesce(utc_date(F.col("arrival_ts")).cast("string"), F.lit("none"))
    keys = batch.select(*RECORD).distinct().withColumn("arrival_day", day)
    spans = keys.groupBy("arrival_day").agg(F.min(F.unix_micros("arrival_ts")).alias("first"),
                                            F.max(F.unix_micros("arrival_ts")).alias("last")).collect()
    earlier = []
    for span in spans:
        path = f"{index}/arrival_day={span['arrival_day']}"
        try:
            stored = spark.read.schema(INDEX_SCHEMA).option("basePath", path).parquet(path)
        except AnalysisException:  # the first records of that day
            continue
        if span["first"] is not None:
            stored = stored.filter(F.col("arrival_ts").between(F.timestamp_micros(F.lit(span["first"])),
                                                               F.timestamp_micros(F.lit(span["last"]))))
        earlier.append(stored.filter(F.col("batch_id") < batch_id).select(*RECORD))
    again = None
    if earlier:
        stored = reduce(DataFrame.unionByName, earlier)
        again = cut_lineage(keys.select(*RECORD).join(stored, _same_record(keys, stored), "left_semi"))
    write_partitioned(keys.withColumn("batch_id", F.lit(batch_id)), index, ["arrival_day", "batch_id"])
    repeated = 0 if again is None else counted_rows(again)
    if not repeated:
        return batch
    return batch.join(broadcast_if_bounded(again, repeated), _same_record(batch, again), "left_anti")


def _same_record(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in RECORD]


def each_new_record(spark: SparkSession, out_dir: str,
                    handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that gives ``handle`` the unseen records of every micro-batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                handle(unseen_records(spark, batch, batch_id, f"{out_dir}/seen"), batch_id)
        finally:
            batch.unpersist()
    return each


def distinct_records(stream: DataFrame, retention: str = STREAM_RETENTION) -> DataFrame:
    """Drop records delivered more than once (same shard_id and seq_no).

    Copies are identical rows, arrival time included, so arrival_ts joins the
    key and bounds the state: once the watermark passes a record's arrival
    time its key is forgotten, and any later copy is dropped as late.
    """
    return (stream.withWatermark("arrival_ts", retention)
            .dropDuplicates(["shard_id", "seq_no", "arrival_ts"]))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``trigger`` defaults to availableNow.

    availableNow processes what has arrived in capped micro-batches and stops;
    a long-running deployment passes ``{"processingTime": "60 seconds"}``.
    """
    trig = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
