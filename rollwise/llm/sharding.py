"""Shards that each mirror the corpus mixture, by stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked; the rank
divided by the source's size puts every source evenly over (0, 1). Sorting all
rows by that fraction interleaves the sources in proportion, and equal cuts of
the sorted order give shards whose row counts differ by at most one.

Global ranks come from counted buckets: rows are numbered inside small hash or
fraction buckets, and the running sum of bucket counts is added. No source is
ever sorted in one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.staging import staged

ROWS_PER_BUCKET = 5_000
MAX_BUCKETS = 65_536


def _running_start(counts: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Rows in earlier buckets of the same key, from a table of bucket counts."""
    before = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))


def interleave_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                      stratum_col: str = "source", text_col: str = "text",
                      seed: int = 17) -> DataFrame:
    """Assign every row to a shard and a gapless slot in it.

    Returns id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``stratum``, ``shard`` and ``slot``. Rows with a null source form a source
    of their own; a null text has no bytes. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("")).alias("s"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("h"))
    total = docs.count()
    buckets = max(1, min(MAX_BUCKETS, -(-total // ROWS_PER_BUCKET)))

    rows = rows.withColumn("b", F.pmod(F.shiftrightunsigned("h", 24), F.lit(buckets)))
    counts = rows.groupBy("s", "b").agg(F.count("*").alias("rows"))
    starts = _running_start(counts, ["s"], "b").select("s", "b", "start")
    sizes = rows.groupBy("s").agg(F.count("*").alias("n"))
    inside = Window.partitionBy("s", "b").orderBy("h", "id", "text_crc32", "size")
    ranked = (rows.withColumn("r", F.row_number().over(inside))
              .join(starts, ["s", "b"]).join(sizes, "s")
              .select("id", "stratum", "size", "text_crc32", "s", "h",
                      ((F.col("start") + F.col("r") - F.lit(0.5)) / F.col("n")).alias("f")))
    ranked = staged(ranked.withColumn("c", F.floor(F.col("f") * buckets)), "shard-ranks")

    order_counts = ranked.groupBy("c").agg(F.count("*").alias("rows"))
    order_starts = _running_start(order_counts, [], "c").select("c", "start")
    order = Window.partitionBy("c").orderBy("f", "s", "h", "id", "text_crc32", "size")
    position = F.col("start") + F.row_number().over(order) - 1
    first = f"(shard * {total} + {shards} - 1) div {shards}"
    return (ranked.join(order_starts, "c").withColumn("position", position)
            .withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "stratum", "shard",
                    F.expr(f"cast(position - {first} as long)").alias("slot")))
