"""Ready-made corpus jobs: each takes a session and a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import (bpe, decontaminate, divergence, exactdedup, langid, minhash, pseudonyms, repeats, resample,
                          sharding, similarity, tokencount, urlfilter)
from rollwise.llm.staging import read_table

SHARDS = 40
TOKEN_BUDGET = 512
# (host, path prefix, decision)
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards that all have the corpus's source mixture."""
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.interleave_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), F.col("stratum").alias("source"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and how much of it fits into 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return tokencount.count_tokens(docs, tokenizer_file(), TOKEN_BUDGET)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of every document, from models fitted on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = langid.fit_models(docs.filter(~held_out))
    found = langid.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every crawled page, aliases included."""
    return urlfilter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    marked = exactdedup.mark_duplicates(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share 85 % of their word 4-grams."""
    return similarity.similar_components(read_table(spark, data_dir, "documents"), words_per_gram=4, percent=85)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms of the same format.

    PSEUDONYM_KEY holds the secret key. Without it each run draws its own, so equal values
    are linked within the run only.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language and the words that mark each source."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"), min_docs=30, top_words=50)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, linked at 80 % shared word 4-grams."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words_per_gram=4, percent=80)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents that is most like the benchmark, drawn by importance."""
    return resample.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
