"""Sinks: partitioned writes that stay correct when a batch is written again.

Rollup output is stored by tenant and day. A replayed batch must replace what
it wrote before rather than add a copy, so writes use dynamic partition
overwrite: only the partitions present in the written DataFrame are replaced.
Keying a partition by batch id (or by the batch's own tenant and day) makes a
re-run land on exactly the files it wrote the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rollwise.session import cut_lineage


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "overwrite", files_per_partition: int | None = None,
                      fmt: str = "parquet") -> None:
    """Write files of format ``fmt`` partitioned by ``partition_cols``, replacing only those partitions.

    ``files_per_partition`` spreads each partition over that many files (a
    shuffle on the partition columns plus a hash slot); by default a
    ``rebalance`` on the partition columns lets adaptive execution choose.
    """
    if files_per_partition:
        # A deterministic slot (a hash of the row) so a retried task sends
        # every row to the same file as before.
        slot = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
        out = df.repartition(*[F.col(c) for c in partition_cols], slot)
    else:
        # Let adaptive execution size the output: small tenant-days share a
        # task (few files), a hot tenant-day is split over several tasks.
        out = df.hint("rebalance", *partition_cols)
    (out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt).save(path))


def read_partitioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with its declared schema."""
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(path)


def touched_rows(spark: SparkSession, table_path: str, updates: DataFrame, partition_cols: list[str],
                 schema: str) -> DataFrame | None:
    """Stored rows of the partitions that ``updates`` falls into; None if there is no table yet.

    The values of each partition column prune the folders to read, one list per
    column; a semi join then keeps exactly the touched combinations.
    """
    try:
        stored = read_partitioned(spark, table_path, schema)
    except AnalysisException:
        return None
    touched = updates.select(*partition_cols).distinct()
    for c in partition_cols:
        values = [r[0] for r in touched.select(c).distinct().collect()]
        known = F.col(c).isin([v for v in values if v is not None])
        stored = stored.filter(known | F.col(c).isNull() if None in values else known)
    same = [stored[c].eqNullSafe(touched[c]) for c in partition_cols]
    return stored.join(touched, same, "left_semi")


def upsert_partitions(spark: SparkSession, table_path: str, updates: DataFrame,
                      partition_cols: list[str], schema: str, merge) -> None:
    """Merge ``updates`` into the table at ``table_path``.

    Only partitions the updates touch are read and rewritten: their stored rows are
    merged with the updates by ``merge(stored_and_updates) -> merged``, and the result
    replaces exactly those partitions. Stored rows in untouched partitions, and stored
    rows whose key the updates do not contain, stay as they were.
    """
    updates = cut_lineage(updates)
    stored = touched_rows(spark, table_path, updates, partition_cols, schema)
    combined = updates if stored is None else stored.unionByName(updates.select(*stored.columns))
    # The merge reads the partitions it is about to replace, so the result is
    # materialized before the overwrite.
    write_partitioned(cut_lineage(merge(combined)), table_path, partition_cols)


def replace_keys(spark: SparkSession, table_path: str, updates: DataFrame, keys: list[str],
                 partition_cols: list[str], schema: str) -> None:
    """Store ``updates`` so each of their keys holds the updated row.

    Used for running aggregates whose update rows carry the full current value
    (streaming update mode): stored rows of the touched partitions whose keys
    were updated are replaced, everything else is kept. Re-applying the same
    updates (a replayed batch) leaves the same table.
    """
    updates = cut_lineage(updates)
    stored = touched_rows(spark, table_path, updates, partition_cols, schema)
    combined = updates
    if stored is not None:
        kept = stored.join(updates.select(*keys), keys, "left_anti")
        combined = kept.unionByName(updates.select(*stored.columns))
    write_partitioned(cut_lineage(combined), table_path, partition_cols)
