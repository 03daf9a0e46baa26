"""BPE encoding and decoding through a table of distinct words.

Texts are split into words, the distinct words are counted over the whole corpus,
and the most frequent ones are encoded once each and decoded once each through a
join of their ids with the vocabulary's pieces. Texts then only look their words
up, in order. The table has a fixed largest size, so that it can be sent to every
executor; words outside it (a few percent of all, since word frequencies fall
steeply) are encoded by the task that meets them. No text and no id list is ever
shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tokencount import byte_alphabet
from rollwise.llm.words import segments, space_pieces

TABLE_WORDS = 200_000
FLUSH_WORDS = 500_000
# Of the words outside the table, a task remembers so many encodings.
OWN_WORDS = 200_000
TEXTS_AT_ONCE = 100


def load_tokenizer(path: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark tasks already use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary(path: str) -> tuple[list[tuple[int, bytes]], list[str]]:
    """(id, bytes) of every piece, and the special tokens, of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_alphabet()
    added = [(t["id"], t["content"].encode("utf-8")) for t in spec.get("added_tokens", [])]
    ids = dict(added)
    pieces = [(i, bytes(letters[c] for c in t)) for t, i in spec["model"]["vocab"].items() if i not in ids]
    return pieces + added, [t["content"] for t in spec.get("added_tokens", [])]


def text_words(text: str, special: list[str]) -> list[str]:
    """Pieces of a text that can be encoded one by one; joined they are the text."""
    out = []
    for i, part in enumerate(segments(text, special)):
        if i % 2:
            out.append(part)
        elif part:
            first, *rest = space_pieces(part)
            out.append(first)
            out += [" " + word for word in rest]
    return out


def repeated_words(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``word`` and ``uses`` of words met more than once, counted per task before the shuffle.

    A task leaves out words that it met a single time; they are no candidates for
    the table of frequent words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = vocabulary(tokenizer_json)[1]
        uses: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [word for word, n in uses.items() if n > 1]
            found = pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([uses[word] for word in words], pa.int64())],
                names=["word", "uses"])
            uses.clear()
            return found

        for batch in batches:
            for value in batch.column(0):
                if text := value.as_py():
                    uses.update(text_words(text, special))
                if len(uses) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    parts = docs.select(text_col).mapInArrow(count, "word string, uses long")
    return parts.groupBy("word").agg(F.sum("uses").alias("uses"))


def most_used(words: DataFrame, limit: int) -> DataFrame:
    """The words used at least so often that no more than ``limit`` of them are left.

    The bar comes from a histogram of use counts, so no task ever sorts all words.
    """
    coarse = F.floor(F.log2("uses") * 16).cast("int")
    left, bar = limit, None
    for row in words.groupBy(coarse.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        bar = row["level"]
    return words.filter(coarse >= bar) if bar is not None else words.limit(0)


def encode_words(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """``word`` with its ``ids``, each encoded once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            coded = tokenizer.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.ids for c in coded], pa.list_(pa.int32()))], names=["word", "ids"])

    return words.select("word").mapInArrow(encode, "word string, ids array<int>")


def decode_ids(coded: DataFrame, tokenizer_json: str, key: str, ids: str = "ids") -> DataFrame:
    """``key`` with the ``raw`` bytes of its id list, through a join of ids with pieces.

    ``key`` must be unique. Unknown ids give nothing; an empty list gives no bytes.
    """
    spark = coded.sparkSession
    pieces = spark.createDataFrame(
        [(i, bytearray(piece)) for i, piece in vocabulary(tokenizer_json)[0]], "id int, piece binary")
    placed = coded.select(key, F.posexplode_outer(ids).alias("pos", "id")).join(F.broadcast(pieces), "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("pos", "piece")))
    joined = F.aggregate(ordered, F.lit(b""), lambda raw, x: F.concat(raw, F.coalesce(x["piece"], F.lit(b""))))
    return placed.groupBy(key).agg(joined.alias("raw"))


class WordTable:
    """Words with their ids and bytes, sent to the tasks as columns and looked up there."""

    def __init__(self, columns: pa.Table):
        self.columns, self.known = columns, None

    def lookup(self) -> dict[str, tuple[str, bytes]]:
        if self.known is None:
            words, ids, raw = (column.to_pylist() for column in self.columns.columns)
            self.known, self.columns = dict(zip(words, zip(ids, raw))), None
        return self.known


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 table_words: int = TABLE_WORDS, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded text) and, if asked for, ``ids``.
    A null text counts as empty. The result equals the tokenizers library's
    ``encode(add_special_tokens=False)`` and ``decode(skip_special_tokens=False)``.
    """
    from rollwise.llm.staging import staged

    spark = docs.sparkSession
    words = staged(repeated_words(docs, tokenizer_json, text_col), "word-uses")
    coded = staged(encode_words(most_used(words, table_words), tokenizer_json), "word-ids")
    table = coded.join(decode_ids(coded, tokenizer_json, "word"), "word").select(
        "word", F.array_join("ids", ",").alias("ids"), "raw")
    known = spark.sparkContext.broadcast(WordTable(table.toArrow()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        vocab, special = vocabulary(tokenizer_json)
        piece_of, shared = dict(vocab), known.value.lookup()
        own: dict[str, tuple[str, bytes]] = {}
        # A few texts at a time, results included: their ids would otherwise outgrow the texts.
        for batch in (part.slice(at, TEXTS_AT_ONCE) for part in batches for at in range(0, len(part), TEXTS_AT_ONCE)):
            split = [text_words(value.as_py() or "", special) for value in batch.column(1)]
            if len(own) > OWN_WORDS:
                own.clear()
            rare = list({word for words in split for word in words if word not in shared and word not in own})
            for word, coded_word in zip(rare, tokenizer.encode_batch(rare, add_special_tokens=False)):
                own[word] = (",".join(map(str, coded_word.ids)),
                             b"".join(map(piece_of.__getitem__, coded_word.ids)))
            counts, id_hashes, text_hashes, id_lists = [], [], [], []
            for words in split:
                found = [shared.get(word) or own[word] for word in words]
                ids = ",".join([ids for ids, _ in found if ids])
                decoded = b"".join([raw for _, raw in found]).decode("utf-8", "replace").encode("utf-8")
                counts.append(ids.count(",") + 1 if ids else 0)
                id_hashes.append(hashlib.sha256(ids.encode()).hexdigest())
                text_hashes.append(hashlib.sha256(decoded).hexdigest())
                if with_ids:
                    id_lists.append(np.fromstring(ids, np.int32, sep=",") if ids else np.zeros(0, np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
                       pa.array(text_hashes, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(id_lists, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(encode, schema + ", ids array<int>" * with_ids)
