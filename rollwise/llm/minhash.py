"""Near-duplicate documents through one-permutation min-hash signatures.

A document's n-gram hashes are dealt into bins by their highest bits, and each bin keeps
its smallest hash: one pass gives the whole signature. An empty bin borrows from a filled
one that a hash function picks for the bin alone, so equal sets still agree and the share
of equal bins stays the Jaccard overlap. Bands of bins are the buckets that bring
candidates together.

Within a bucket only a star is compared: its first member with all others, on their full
n-gram sets. Copies join there, so a bucket of thousands of them never turns into all its
pairs. Buckets whose members still belong to several groups may hide further links; their
stragglers are looked up in inverted lists of all members, in parts of bounded size, so
that no link of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.components import connected_components
from rollwise.llm.similarity import SLICE_TEXTS, InvertedLists, gram_sets
from rollwise.llm.staging import staged
from rollwise.operators.joins import broadcast_if_bounded

# At an overlap of 80 % two sets share no band with a chance of 5 in ten million.
BANDS, BAND_BINS = 48, 6
PROBES = 64
# N-grams that a part of a straggler search holds, on average.
PART_GRAMS = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signature(grams: np.ndarray, bins: int) -> np.ndarray:
    """Smallest hash of each bin of the sorted ``grams``; empty bins copy a filled one."""
    dealt = ((grams >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(dealt, prepend=-1))
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[dealt[first]], filled[dealt[first]] = grams[first], True
    empty, tried = np.flatnonzero(~filled), 0
    while len(empty):
        attempts = np.arange(tried, tried + PROBES, dtype=np.uint64)[:, None] * np.uint64(bins) + empty.astype(np.uint64)
        lenders = (_mix(_mix(attempts + np.uint64(1))) % np.uint64(bins)).astype(np.int64)
        hit = filled[lenders]
        served = hit.any(axis=0)
        out[empty[served]] = out[lenders[hit.argmax(axis=0), np.arange(len(empty))][served]]
        empty, tried = empty[~served], tried + PROBES
    return out


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key per band; equal keys stand for equal bins."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature(grams, BANDS * BAND_BINS).reshape(BAND_BINS, BANDS):
        keys = _mix(keys + column)
    return keys.view(np.int64)


def set_bands(docs: DataFrame, words_per_gram: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, number of n-grams, a 128-bit digest of the set, and its band keys.

    A set too small to reach ``percent`` with any but an equal set has no bands.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                sets = gram_sets(part.column(1).to_pylist(), words_per_gram)
                digests = [[int(x.sum(dtype=np.uint64).view(np.int64)) for x in (grams, _mix(grams))] for grams in sets]
                bands = [band_keys(s) if len(s) * (100 - percent) >= percent else [] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array([a for a, _ in digests], pa.int64()),
                     pa.array([b for _, b in digests], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "d1", "d2", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        sign, "id long, n_shingles long, d1 long, d2 long, bands array<long>")


def full_sets(docs: DataFrame, words_per_gram: int) -> DataFrame:
    """``node`` and all its n-gram hashes, from ``node`` and ``body``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.slice(at, SLICE_TEXTS)
                sets = [s.view(np.int64) for s in gram_sets(part.column(1).to_pylist(), words_per_gram)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["node", "grams"])

    return docs.select("node", "body").mapInArrow(split, "node long, grams array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap by ``percent`` of their union."""
    first, second = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    shared, both = F.size(F.array_intersect("a_grams", "b_grams")), F.size("a_grams") + F.size("b_grams")
    return (pairs.join(first, "a").join(second, "b")
            .filter(shared * (100 + percent) >= both * percent).select("a", "b").distinct())


def straggler_links(members: DataFrame, sets: DataFrame, percent: int, part_grams: int) -> DataFrame:
    """Links between members of one block that are in different components.

    ``members`` has ``node``, ``block``, ``component`` and ``size``. A block with more
    than ``part_grams`` n-grams is searched as all pairs of its parts. In each, all but
    the members of the largest component are looked up.
    """
    sizes = members.groupBy("block").agg(F.ceil(F.sum("size") / part_grams).cast("int").alias("parts"))
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (members.join(sizes, "block").select("node", "block", "component", part.alias("part"), other.alias("other"))
             .select("node", "block", "component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))

    def search(group: pa.Table) -> pa.Table:
        nodes, components = group.column("node").to_numpy(), group.column("component").to_numpy()
        grams = [x.values.to_numpy() for x in group.column("grams")]
        index = InvertedLists(grams, np.arange(len(grams)))
        names, counts = np.unique(components, return_counts=True)
        a, b = [], []
        for straggler in np.flatnonzero(components != names[counts.argmax()]):
            found = index.partners(grams[straggler], percent)
            found = found[components[found] != components[straggler]]
            one_each = np.unique(components[found], return_index=True)[1]
            a += [nodes[straggler]] * len(one_each)
            b += nodes[found[one_each]].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.join(sets, "node").groupBy("block", "x", "y").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_gram: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", part_grams: int = PART_GRAMS) -> DataFrame:
    """Connected components of documents whose n-gram sets overlap.

    Two documents are linked when 100 * shared n-grams >= ``percent`` * all n-grams
    of both. Returns the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable) and ``kept``, true for that document. Ids are integers; rows with one
    id count as one document. A null or empty text, or one without words, has no
    n-grams and is linked with nothing.
    """
    signed = staged(set_bands(docs, words_per_gram, percent, id_col, text_col), "set-bands")
    digest = ["n_shingles", "d1", "d2"]
    classes = staged(signed.filter("n_shingles > 0").groupBy(*digest).agg(
        F.min("id").alias("node"), F.first("bands").alias("bands")), "set-classes")
    keys = classes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    centres = (keys.groupBy("band").agg(F.min(F.struct("node", "size")).alias("centre"), F.count("*").alias("n"))
               .filter("n > 1").select("band", "centre"))
    buckets = staged(keys.join(centres, "band"), "buckets")
    asked = buckets.select("node").distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("version"))
    asked_texts = texts.join(broadcast_if_bounded(asked, asked.count()), "node").dropDuplicates(["node", "version"])
    sets = staged(full_sets(asked_texts, words_per_gram), "full-sets")

    fits = F.least("size", "centre.size") * 100 >= F.greatest("size", "centre.size") * percent
    pairs = buckets.filter(fits & (F.col("node") != F.col("centre.node"))).select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = staged(confirmed(pairs.distinct(), sets, percent), "links")
    found = connected_components(links, "a", "b")

    placed = (buckets.filter(F.col("node") != F.col("centre.node")).join(found, "node", "left")
              .select("band", "node", "size", F.coalesce("component", "node").alias("component")))
    apart = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                       F.min("node").alias("first")).filter("x < y").select("band", "first")
    left = staged(placed.join(apart, "band").select("node", "first", "size", "component").distinct(), "stragglers")
    blocks = connected_components(left, "node", "first").withColumnRenamed("component", "block")
    members = left.select("node", "size", "component").distinct().join(blocks, "node")
    more = staged(straggler_links(members, sets, percent, part_grams), "links")
    found = connected_components(links.union(more), "a", "b")

    component = F.coalesce("component", "node", "id")
    return (signed.join(classes.select(*digest, "node"), digest, "left").join(found, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))
