"""Find documents that hold benchmark passages, word for word or paraphrased.

Latent semantic retrieval in three steps. Benchmark passages become TF-IDF vectors,
weighted by document counts over the whole corpus, and a randomised SVD, computed in
parallel over the passages, gives a low-rank space of their topics. Windows of every
document are compared by cosine in that space with passages of about their length, or
with the parts of longer ones. What comes close is checked on the words themselves: the longest common subsequence has to cover most of
the passage, or half of it together with the words of its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Words in a window. Passages are compared with the shortest that holds them, longer ones in parts.
WINDOWS = (3, 6, 12, 24)
# Weight of a word by its uses in a window, as in passages.
USE_WEIGHTS = np.append(0, 1 + np.log(np.arange(1, WINDOWS[-1] + 1))).astype(np.float32)
MIN_COSINE = 0.45
# Share of its length that every passage keeps, at least, in the space of topics.
KEPT_LENGTH = 0.95
POWER_ROUNDS = 2
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_SHARE = 0.8, 0.55, 0.6
ANSWER_WORDS = 6
# Passages whose words are counted in one pass over the documents.
BLOCK_ITEMS = 20_000
# Parts of passages that share a space and a search pass. Unrelated parts need a dimension
# each, so this bounds the memory of a space; more parts take further passes.
SPACE_PARTS = 512
# ASCII letters and digits and all bytes of other letters stay, the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text without punctuation."""
    return (text or "").encode("utf-8", "replace").lower().translate(_WORD_BYTES).split()


def document_counts(docs: DataFrame, words: set[bytes], text_col: str) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and how many of them hold each of the given words."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, uses, rows = shared.value, Counter(), 0
        for batch in batches:
            rows += len(batch)
            for value in batch.column(0):
                uses.update(held.intersection(plain_words(value.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *uses], pa.binary()), pa.array([rows, *uses.values()], pa.int64())], names=["word", "docs"])

    found = (docs.select(text_col).mapInArrow(count, "word binary, docs long")
             .groupBy("word").agg(F.sum("docs").alias("docs")).toArrow().to_pydict())
    uses = {word if word is None else bytes(word): n for word, n in zip(found["word"], found["docs"])}
    return uses.pop(None, 0), uses


def topic_space(context: SparkContext, vectors: list[tuple[np.ndarray, np.ndarray]],
                n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Left singular vectors and singular values of the passages' TF-IDF matrix, by randomised SVD.

    The rank is the smallest at which every passage keeps ``KEPT_LENGTH`` of its length,
    so a copy of any of them stays close to it. Each task holds some of the words' columns
    and multiplies them with the current basis; the partial products are added in a tree.
    What travels are matrices of passages by rank, whatever the number of words.
    """
    owners = np.repeat(np.arange(len(vectors)), [len(at) for at, _ in vectors])
    words, values = (np.concatenate(parts) for parts in zip(*vectors))
    blocks = min(n_words, context.defaultParallelism)
    dealt = [(owners[mine], words[mine] // blocks, values[mine])
             for mine in (words % blocks == block for block in range(blocks))]
    columns = context.parallelize(dealt, blocks).cache()

    def gram_times(basis: np.ndarray) -> np.ndarray:
        sent = context.broadcast(basis)

        def partial(parts):
            total = np.zeros_like(sent.value)
            for owners, words, values in parts:
                held = np.zeros((len(total), -(-n_words // blocks)))
                held[owners, words] = values
                total += held @ (held.T @ sent.value)
            yield total

        product = columns.mapPartitions(partial).treeReduce(np.add)
        sent.destroy()
        return product

    basis = np.random.default_rng(11).standard_normal((len(vectors), min(len(vectors), n_words)))
    for _ in range(POWER_ROUNDS + 1):
        basis, _ = np.linalg.qr(gram_times(basis))
    squares, turn = np.linalg.eigh(basis.T @ gram_times(basis))
    columns.unpersist()
    order = np.argsort(-squares)
    order = order[squares[order] > 1e-9]
    left, sizes = basis @ turn[:, order], np.sqrt(squares[order])
    kept = np.cumsum((left * sizes) ** 2, axis=1).min(axis=0)
    rank = np.searchsorted(kept, KEPT_LENGTH ** 2) + 1
    return left[:, :rank], sizes[:rank]


class TopicSearch:
    """What each word of a text adds to its product with every passage part, per window width.

    Sent to the tasks as the parts' vectors and their products in the topic space; the
    table of words by parts is made there.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, sizes: np.ndarray,
                 weights: np.ndarray, owners: np.ndarray, widths: np.ndarray):
        places = left * sizes
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-12)
        self.vectors, self.products = vectors, ((left / sizes) @ places.T).astype(np.float32)
        self.weights, self.owners, self.widths = weights.astype(np.float32), owners, widths
        self.made = None

    def tables(self) -> list[tuple[int, list[int], np.ndarray]]:
        """(window width, item of each part, words by parts), for each width in use."""
        if self.made is None:
            adds = np.zeros((len(self.weights), len(self.vectors)), np.float32)
            for (at, values), products in zip(self.vectors, self.products):
                adds[at] += np.outer(values, products)
            adds *= self.weights[:, None]
            self.made = [(int(w), self.owners[self.widths == w].tolist(), np.ascontiguousarray(adds[:, self.widths == w]))
                         for w in np.unique(self.widths)]
        return self.made


def window_parts(words: list) -> list[list]:
    """A passage's words in equal parts that each fit into a window."""
    n = -(-len(words) // WINDOWS[-1])
    return [words[len(words) * i // n:len(words) * (i + 1) // n] for i in range(n)]


def part_vector(words: list[int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ids and unit-length TF-IDF weights of a part of a passage."""
    at, uses = np.unique(words, return_counts=True)
    values = weights[at] * (1 + np.log(uses))
    return at, values / np.linalg.norm(values)


def near_windows(at: np.ndarray, width: int, adds: np.ndarray, squares: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Start, part and cosine of the windows of a text that come close to a part of a passage.

    ``at`` holds word ids, ``len(adds)`` for words of no passage; those lie outside the
    space and do not count. ``adds`` is what each word adds to the product with each
    part, ``squares`` are the squared word weights.
    """
    unknown, step = len(adds), width // 3
    padded = np.append(at, np.full(width, unknown))
    held = np.lib.stride_tricks.sliding_window_view(padded, width)[:max(1, len(at) - width + step):step]
    near = np.flatnonzero((held < unknown).any(axis=1))
    for first in range(0, len(near), 32):
        rows = near[first:first + 32]
        words, local = np.unique(held[rows], return_inverse=True)
        cells = local.reshape(len(rows), width) + len(words) * np.arange(len(rows))[:, None]
        uses = np.bincount(cells.ravel(), minlength=len(rows) * len(words)).reshape(len(rows), -1)
        words = words[:np.searchsorted(words, unknown)]
        uses = USE_WEIGHTS[uses[:, :len(words)]]
        score = uses @ adds[words] / np.sqrt(uses ** 2 @ squares[words])[:, None]
        for row, part in zip(*np.nonzero(score >= MIN_COSINE)):
            yield int(rows[row]) * step, int(part), float(score[row, part])


def joined_places(windows: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Start, end and highest cosine of the places where windows stand close together, closest match first."""
    places: list[tuple[int, int, float]] = []
    for start, end, cosine in sorted(windows):
        if places and start - places[-1][0] <= WINDOWS[-1]:
            first, last, best = places[-1]
            places[-1] = first, max(last, end), max(best, cosine)
        else:
            places.append((start, end, cosine))
    return sorted(places, key=lambda place: -place[2])


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    everything = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & everything
    return len(a) - row.bit_count()


def _judge(item: list[int], answer: set[int], span: list[int]) -> tuple[float, float, bool]:
    """Common share of the item, share of its answer words present, and whether it leaked."""
    held = set(span)
    if sum(word in held for word in item) < PARAPHRASE_SHARE * len(item):
        return 0.0, 0.0, False
    share = common_subsequence(item, span) / len(item)
    if share < PARAPHRASE_SHARE:
        return share, 0.0, False
    answered = len(answer.intersection(span)) / len(answer)
    return share, answered, share >= COPY_SHARE or answered >= ANSWER_SHARE


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Documents with the benchmark items they hold.

    Returns one row per document and item: both ids, ``cosine`` of the closest
    window at the place found, ``common_share`` (of the item's words, in order) and ``answer_share``.
    Without ``answer_col`` an item's last words stand for its answer. Null or
    wordless texts and items match nothing; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body"), answer.alias("answer"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{item_col}` "
              f"{items.schema['item'].dataType.simpleString()}, cosine double, common_share double, answer_share double")
    found = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = [r for r in part.collect() if plain_words(r.body)]
        if rows:
            total, uses = document_counts(docs, {w for r in rows for w in plain_words(r.body)}, text_col)
            item_type = to_arrow_type(items.schema["item"].dataType)
            ends = np.cumsum([len(window_parts(plain_words(r.body))) for r in rows])
            groups = np.split(np.arange(len(rows)), np.flatnonzero(np.diff((ends - 1) // SPACE_PARTS)) + 1)
            found += [_search(docs.select(id_col, text_col), [rows[i] for i in group], total, uses, item_type, schema)
                      for group in groups]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def _search(docs: DataFrame, rows: list[Row], total: int, uses: dict[bytes, int], item_type: pa.DataType,
            schema: str) -> DataFrame:
    """Leaks of a few items; ``docs`` has an id and a text column, ``uses`` the documents per word."""
    context = docs.sparkSession.sparkContext
    words = sorted({w for r in rows for w in plain_words(r.body)})
    ids = {word: i for i, word in enumerate(words)}
    weights = np.log((total + 2) / (np.array([uses.get(w, 0) for w in words]) + 1))
    passages = [[ids[w] for w in plain_words(r.body)] for r in rows]
    parts = [(item, part) for item, passage in enumerate(passages) for part in window_parts(passage)]
    vectors = [part_vector(part, weights) for _, part in parts]
    widths = np.array([min(w for w in WINDOWS if w >= len(part)) for _, part in parts])
    owners = np.array([item for item, _ in parts])
    topics = TopicSearch(vectors, *topic_space(context, vectors, len(words)), weights, owners, widths)
    unknown = len(words)
    squares = (weights ** 2).astype(np.float32)
    answers = [({ids[w] for w in plain_words(r.answer) if w in ids} or set(p[-ANSWER_WORDS:]))
               for r, p in zip(rows, passages)]
    columns_out = StructType.fromDDL(schema).names
    shared = context.broadcast((ids, squares, topics, passages, answers, [r.item for r in rows]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, squares, topics, passages, answers, names = shared.value
        searches = topics.tables()
        for batch in batches:
            hits = []
            for row, value in enumerate(batch.column(1)):
                words = [ids.get(word, unknown) for word in plain_words(value.as_py())]
                if not words:
                    continue
                at = np.array(words)
                near: dict[int, list[tuple[int, int, float]]] = {}
                for width, owners, adds in searches:
                    for start, part, cosine in near_windows(at, width, adds, squares):
                        near.setdefault(owners[part], []).append((start, start + width, cosine))
                for item, windows in near.items():
                    passage = passages[item]
                    for start, end, cosine in joined_places(windows):
                        span = words[max(0, start - len(passage)):end + len(passage)]
                        share, answered, leaked = _judge(passage, answers[item], span)
                        if leaked:
                            hits.append((row, names[item], min(1.0, cosine), share, answered))
                            break
            rows, *columns = zip(*hits) if hits else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], item_type),
                 *(pa.array(c, pa.float64()) for c in columns[1:])],
                names=columns_out)

    return docs.mapInArrow(search, schema)
