"""Exact duplicate texts by progressive refinement.

Texts are told apart by the cheapest test that can do it: byte length first,
then a hash of the first bytes, then SHA-256 of the whole text. Each step reads
only the rows of groups that the step before left with two or more members, and
no step moves a text between machines: only lengths, hashes and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.operators.joins import broadcast_if_bounded

PREFIX_CHARS = 200


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("body"),
                       F.octet_length(text).alias("n_bytes"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of two or more rows with identical text.

    Returns ``text_sha256``, ``keep_id`` (largest id of the group) and
    ``group_size``. A null text equals an empty one. An empty table gives none.
    """
    rows = _keyed(docs, id_col, text_col)
    prefix = F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix_hash")

    lengths = (rows.groupBy("n_bytes").agg(F.count("*").alias("members"))
               .filter("members > 1").select("n_bytes"))
    prefixes = (rows.select("n_bytes", prefix).join(lengths, "n_bytes", "left_semi")
                .groupBy("n_bytes", "prefix_hash").agg(F.count("*").alias("members"))
                .filter("members > 1").select("n_bytes", "prefix_hash"))
    prefixes = prefixes.persist()
    survivors = prefixes.count()
    small = broadcast_if_bounded(prefixes, survivors)
    digest = F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")
    keyed = rows.select("id", "n_bytes", prefix, "body")
    if small is prefixes:
        # Too many groups to broadcast: hash in place first, so that the join
        # shuffles digests and not texts.
        hashed = (keyed.select("id", "n_bytes", "prefix_hash", digest)
                  .join(prefixes, ["n_bytes", "prefix_hash"], "left_semi"))
    else:
        hashed = keyed.join(small, ["n_bytes", "prefix_hash"], "left_semi").select("id", digest)
    return (hashed.groupBy("text_sha256")
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: which row of its group stays, and the group's size.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    The row with the largest id stays. Rows repeated with the same id count
    towards the group and are all marked alike.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    hashed = _keyed(docs, id_col, text_col).select(
        "id", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "id")
    return hashed.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("id") == keep, F.lit(True)).alias("kept"), "text_sha256")
