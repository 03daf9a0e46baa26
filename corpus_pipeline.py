"""Corpus cleaning from raw documents to encoded training text.

Each stage takes the documents that the stage before it kept, and is written to
shared storage before the next one starts, so a lost executor or a restart costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import bpe, decontaminate, exactdedup, langid, similarity
from rollwise.llm.queries import tokenizer_file
from rollwise.llm.staging import read_table, staged, workspace

# A document whose main language explains less of it than this is no usable text.
MIN_LANGUAGE_SHARE = 0.5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids`` (one column named ``gone``); null ids stay."""
    return docs.join(ids, docs["doc_id"] == ids["gone"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language: null, empty, without letters, or an even mixture."""
    found = langid.identify_languages(docs, langid.fit_models(docs))
    rejected = (F.col("lang_pred") == "und") | (F.col("score") < MIN_LANGUAGE_SHARE)
    return without(docs, found.filter(rejected).select(F.col("doc_id").alias("gone")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id; of rows repeated with one id, keep one."""
    marked = exactdedup.mark_duplicates(docs)
    kept = without(docs, marked.filter("not kept").select(F.col("doc_id").alias("gone")))
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("gone"))
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["gone"])
    again = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    single = kept.join(repeated, same, "left_anti")
    return single.unionByName(again)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their word 5-grams, keep the one with the smallest id."""
    groups = similarity.similar_components(docs, words_per_gram=5, percent=80)
    return without(docs, groups.filter("component_id != doc_id").select(F.col("doc_id").alias("gone")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select(F.col("doc_id").alias("gone")).distinct())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, with digests to check them by."""
    return bpe.encode_texts(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_copy),
    ("n-gram similarity join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as tidy:
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            tidy()
    return docs
