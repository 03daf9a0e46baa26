"""Choose documents that look like a target text collection, by importance resampling.

A text's features are its words and pairs of neighbouring words, counted in a fixed
number of buckets by their CRC-32. A bucket that the target uses more than the corpus
has a gain above zero; a document's weight is the mean gain of its features. Keeping the
largest weights after adding Gumbel noise draws without replacement in proportion to them.

Texts are read by an Aho-Corasick automaton over the corpus's frequent words, each with
a space on both sides. A match gives the word's checksums and length, and the checksum of
two neighbours follows from theirs without reading them again. The dictionary has a fixed
largest size; words it lacks show as gaps between matches and are summed up on the spot,
so its size changes the speed and no result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.llm.bpe import most_used
from rollwise.llm.rawtext import text_slices, word_table
from rollwise.llm.staging import staged

WORD_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
DICTIONARY_WORDS = 50_000
FLUSH_WORDS = 300_000


class AppendedBytes:
    """CRC-32 of joined strings from the checksums of their parts."""

    def __init__(self):
        # Table k moves a checksum past 2**k zero bytes, for each of its four bytes.
        codes = np.arange(256, dtype=np.uint32)
        plain = zlib.crc32(b"\0")
        self.tables = [np.array([[zlib.crc32(b"\0", int(c) << 8 * place) ^ plain for c in codes] for place in range(4)],
                                np.uint32)]

    @staticmethod
    def _move(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])

    def join(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Checksums of first + second, where ``length`` is the second's size in bytes."""
        out = first.copy()
        for bit in range(int(length.max(initial=0)).bit_length()):
            if bit == len(self.tables):
                self.tables.append(self._move(self.tables[-1], self.tables[-1]))
            moved = length >> bit & 1 == 1
            out[moved] = self._move(self.tables[bit], out[moved])
        return out ^ second


def checksums(words: list[bytes]) -> np.ndarray:
    """Per word: its CRC-32, that of the word with a space behind it, and its length."""
    return np.array([(zlib.crc32(word), zlib.crc32(word + b" "), len(word)) for word in words], np.int64).reshape(-1, 3)


class WordDictionary:
    """Automaton over delimited words whose matches carry checksums and lengths."""

    def __init__(self, words: list[bytes]):
        import ahocorasick

        self.payload = checksums(words)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """End of each word of ``text``, and its checksums; ``text`` begins and ends with a space."""
        letters = np.frombuffer(text, np.uint8) != 32
        ends = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
        found = np.full(len(ends), -1)
        if len(self.automaton):
            matches = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            found[np.searchsorted(ends, matches[:, 0])] = matches[:, 1]
        out = np.zeros((len(ends), 3), np.int64)
        out[found >= 0] = self.payload[found[found >= 0]]
        gaps = np.flatnonzero(found < 0)
        if len(gaps):
            starts = np.flatnonzero(letters[1:] & ~letters[:-1])[gaps] + 1
            out[gaps] = checksums([text[a:b] for a, b in zip(starts.tolist(), ends[gaps].tolist())])
        return ends, out


def frequent_words(docs: DataFrame, limit: int, text_col: str = "text") -> list[bytes]:
    """The most used words of all texts, ``limit`` at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(WORD_LETTERS)
        uses: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [word for word, n in uses.items() if n > 1]
            found = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([uses[w] for w in words], pa.int64())],
                                               names=["word", "uses"])
            uses.clear()
            return found

        for _, texts in text_slices(batches, 0):
            for raw in texts:
                uses.update(raw.translate(table).split())
            if len(uses) > FLUSH_WORDS:
                yield flush()
        yield flush()

    parts = docs.select(text_col).mapInArrow(count, "word binary, uses long")
    words = staged(parts.groupBy("word").agg(F.sum("uses").alias("uses")), "word-uses")
    return most_used(words, limit).select("word").toArrow().column(0).to_pylist()


def feature_buckets(docs: DataFrame, dictionary, buckets: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's id and the buckets of its words and word pairs, in the text's order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, crc, words = word_table(WORD_LETTERS), AppendedBytes(), dictionary.value
        for rows, texts in text_slices(batches, 1):
            joined = b" " + b" ".join(texts).translate(table) + b" "
            ends, found = words.read(joined)
            last = np.cumsum([len(raw) + 1 for raw in texts])
            upto = np.searchsorted(ends, last, "right")  # words up to each text's end
            own, spaced, length = found.T
            features = np.full((len(ends), 2), -1, np.int64)
            features[:, 0] = own % buckets
            features[:-1, 1] = crc.join(spaced[:-1], own[1:], length[1:]) % buckets
            features[upto[upto > 0] - 1, 1] = -1  # a text's last word has no neighbour
            flat = features.ravel()
            sizes = np.diff(upto, prepend=0)
            offsets = np.concatenate([[0], np.cumsum(np.maximum(2 * sizes - 1, 0))])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                          pa.array(flat[flat >= 0], pa.int32()))], names=["id", "buckets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(scan, f"id {kind}, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "uses"])

    found = features.select("buckets").mapInArrow(count, "bucket int, uses long").groupBy("bucket").agg(F.sum("uses"))
    out = np.zeros(buckets, np.int64)
    for bucket, uses in found.collect():  # one row per bucket at most
        out[bucket] = uses
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_features`` and ``weight``, the floored mean gain of a row's features (0 without any)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                             names=["id", "n_features", "weight"])

    return features.select("id", "buckets").mapInArrow(
        weigh, f"id {features.schema['id'].dataType.simpleString()}, n_features long, weight long")


def rank_drawn(scored: DataFrame, percent: int) -> DataFrame:
    """Number the highest scores among the rows that ``may_win`` by falling score, then ``id``; others get null.

    Scores are whole numbers of a narrow range. Rows are counted per score and per
    block of scores first, so that each score's rows can be numbered by themselves.
    """
    levels = (scored.filter("may_win").groupBy("score").agg(F.count("*").alias("n"))
              .withColumn("block", F.floor(F.col("score") / 256)))
    before = lambda *keys: F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc("score"))) - F.col("n")
    blocks = levels.groupBy("block").agg(F.sum("n").alias("n"), F.max("score").alias("score"))
    drawn = (blocks.agg(F.sum("n")).first()[0] or 0) * percent // 100
    levels = levels.withColumn("within", before("block")).join(blocks.select("block", before().alias("above")), "block")
    place = F.row_number().over(Window.partitionBy("score", "may_win").orderBy("id"))
    rank = F.col("above") + F.col("within") + place
    return (scored.join(levels.select("score", "above", "within"), "score", "left")
            .withColumn("rank", F.when(F.col("may_win") & (rank <= drawn), rank)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
             seed: str = "7", id_col: str = "doc_id", text_col: str = "text",
             dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, by likeness to ``target``.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters. Returns every row's id, ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for rows not drawn. A null text has no words; rows with
    one id have the same noise, and each is drawn or left by itself. A null id counts
    as an empty one. ``target`` has its texts in a column of the same name.
    """
    spark: SparkSession = docs.sparkSession
    words = spark.sparkContext.broadcast(WordDictionary(frequent_words(docs, dictionary_words, text_col)))
    features = staged(feature_buckets(docs, words, buckets, id_col, text_col), "features")
    wanted = feature_buckets(target.select(F.lit(0).alias("id"), text_col), words, buckets, "id", text_col)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    enough = F.col("n_features") >= 2 * min_words - 1
    scored = staged(mean_gains(features, gains).select("id", "n_features", "weight", score.alias("score"),
                                                       enough.alias("may_win")), "scores")
    return rank_drawn(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
