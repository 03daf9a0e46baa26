"""Similarity join on word n-grams: documents linked by a high Jaccard overlap.

The search for partners is a T-occurrence problem: a document's partners are those
that occur at least T times in the inverted lists of its n-grams. DivideSkip solves
it by merging the short lists and probing the long ones by binary search, for the few
documents that the short lists leave.

Around that search, Spark deals out the work. Documents with equal n-gram sets become
one; a set's min-hash bands bring possible partners together (a linked pair shares no
band with a chance under one in ten million); blocks of such documents are searched
independently. Within a block each search removes what it finds, so a group of
thousands of near copies takes a few searches instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.components import connected_components
from rollwise.llm.staging import staged
from rollwise.operators.joins import broadcast_if_bounded

BANDS, BAND_SIZE = 24, 4
BLOCK_DOCS = 5_000
SLICE_TEXTS = 100
PROBE_COST = 0.01


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_sets(texts: list[str | None], words_per_gram: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit n-gram hashes of each text.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with
    fewer words than an n-gram is one n-gram; one without words has none.
    """
    split = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    flat = [word for words in split for word in words]
    hashes = pd.util.hash_array(np.array(flat + [None], dtype=object)[:-1], categorize=False) if flat else None
    out, at = [], 0
    for words in split:
        own = hashes[at:at + len(words)] if words else np.zeros(0, np.uint64)
        at += len(words)
        width = min(words_per_gram, len(words))
        if width:
            grams = np.full(len(own) - width + 1, width, np.uint64)
            for k in range(width):
                grams = _mix(grams + own[k:len(own) - width + 1 + k])
            own = np.unique(grams)
        out.append(own)
    return out


def _minhash(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    best = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 2048):
        best = np.minimum(best, (grams[at:at + 2048, None] * factors).min(axis=0))
    return best


def set_signatures(docs: DataFrame, words_per_gram: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, number of n-grams, a 128-bit digest of the set, and its min-hash bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(7).integers(0, 1 << 63, BANDS * BAND_SIZE, np.uint64) * 2 + 1
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                sizes, first, second, bands = [], [], [], []
                for grams in gram_sets(part.column(1).to_pylist(), words_per_gram):
                    sizes.append(len(grams))
                    first.append(int(grams.sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0)
                    second.append(int(_mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0)
                    keys = np.zeros(BANDS, np.uint64)
                    for column in _minhash(grams, factors).reshape(BAND_SIZE, BANDS):
                        keys = _mix(keys + column)
                    bands.append(_mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64) if len(grams) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                     pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "d1", "d2", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        sign, "id long, n_shingles long, d1 long, d2 long, bands array<long>")


class InvertedLists:
    """N-gram to the documents that hold it, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray], docs: np.ndarray):
        self.docs = docs
        self.sizes = np.array([len(sets[d]) for d in docs], np.int64)
        grams = np.concatenate([sets[d] for d in docs])
        owners = np.repeat(np.arange(len(docs)), self.sizes)
        self.grams, number = np.unique(grams, return_inverse=True)
        # One sorted array holds all lists: list number times width, plus owner.
        self.width = len(docs)
        self.entries = np.sort(number * self.width + owners)
        self.starts = np.searchsorted(self.entries, np.arange(len(self.grams) + 1) * self.width)

    def partners(self, grams: np.ndarray, percent: int) -> np.ndarray:
        """Documents whose Jaccard overlap with ``grams`` is at least ``percent``."""
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        lists = at[self.grams[at] == grams]
        needed = -(-percent * len(grams) // 100)
        if len(lists) < needed:
            return self.docs[:0]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        long = min(needed - 1, int(needed / (PROBE_COST * np.log2(lengths.max() + 1) + 1)))
        short, probed = lists[:len(lists) - long], lists[len(lists) - long:]
        merged = np.concatenate([self.entries[self.starts[k]:self.starts[k + 1]] for k in short]) % self.width
        shared = np.bincount(merged, minlength=self.width)
        found = np.flatnonzero((shared >= needed - long) & (100 * self.sizes >= percent * len(grams))
                               & (percent * self.sizes <= 100 * len(grams)))
        overlap = shared[found]
        for part in range(0, len(probed), 64):
            wanted = probed[part:part + 64, None] * self.width + found
            spot = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            overlap = overlap + (self.entries[spot] == wanted).sum(axis=0)
        return self.docs[found[100 * overlap >= percent * (self.sizes[found] + len(grams) - overlap)]]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first member of its connected component."""
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    index = InvertedLists(sets, left)
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], queue = start, [start]
        while queue:
            left = left[root[left] < 0]
            if not len(left):
                return root
            if 2 * len(left) < len(index.docs):
                index = InvertedLists(sets, left)
            found = index.partners(sets[queue.pop()], percent)
            found = found[root[found] < 0]
            root[found] = start
            queue += found.tolist()
    return root


def similar_components(docs: DataFrame, words_per_gram: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Connected components of documents linked by n-gram overlap.

    Two documents are linked when 100 * shared n-grams >= ``percent`` * all n-grams
    of both. Returns the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable. Ids are integers; rows with one id count as one document. A null or
    empty text, or one without words, has no n-grams and is linked with nothing.
    """
    signed = staged(set_signatures(docs, words_per_gram, id_col, text_col), "gram-signatures")
    digest = ["n_shingles", "d1", "d2"]
    classes = signed.filter("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("class_id"),
                                                                   F.first("bands").alias("bands"))
    classes = staged(classes, "gram-classes")

    keys = classes.select("class_id", F.explode("bands").alias("band"))
    shared = (keys.groupBy("band").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last"))
              .filter("first < last").select("band", "first"))
    near = keys.join(shared, "band").select("class_id", "first").distinct()
    blocks = connected_components(near, "class_id", "first")
    blocks = staged(blocks.withColumnRenamed("component", "block"), "gram-blocks")

    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("parts"))
    # A block too large for one task is searched as all pairs of its parts.
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (blocks.join(sizes, "block").select("node", "block", part.alias("part"), other.alias("other"))
             .select("node", "block", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))
    wanted = broadcast_if_bounded(dealt, dealt.count())
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("body"))

    def search(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = []
        for at in range(0, len(nodes), SLICE_TEXTS):
            sets += gram_sets(group.column("body").slice(at, SLICE_TEXTS).to_pylist(), words_per_gram)
        root = linked_groups(sets, percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(nodes[linked], pa.int64()), "b": pa.array(nodes[root[linked]], pa.int64())})

    links = texts.join(wanted, "node").groupBy("block", "a", "b").applyInArrow(search, "a long, b long")
    found = connected_components(links, "a", "b")
    return (signed.join(classes.select(*digest, "class_id"), digest, "left")
            .join(found, F.col("class_id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "class_id", "id").alias("component_id")))
