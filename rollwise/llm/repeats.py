"""Remove passages that occur more than once anywhere in the corpus, byte for byte.

Repeats are found the way a suffix array would show them: as neighbours whose common
prefix is long enough. The order is built column-wise over many texts at once: each
round puts one more symbol in front of every text, re-sorts by that symbol, and
updates the common prefixes of neighbours from those of the round before.

A round per byte of the longest text would never end on a corpus, so only short
stretches take part. Every window of ``length`` bytes is filed under its anchor, the
smallest of its k-gram hashes; equal windows have equal anchors at equal places.
Consecutive windows with one anchor form a run. Runs that are equal as a whole are
settled by counting their hashes. Only runs that share an anchor but differ somewhere
go through the column-wise construction, aligned at the anchor, in fewer than
2 * ``length`` rounds however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.staging import staged

GRAM = 64
SEGMENT = 60_000
GROUP_ROWS = 20_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Splits texts into runs of windows that share an anchor."""

    def __init__(self, length: int):
        self.length, self.gram = length, min(GRAM, max(1, length // 4))
        self.width = length - self.gram + 1
        base = 0x5851F42D4C957F2D
        self.up = _powers(base, SEGMENT + length + 1)
        self.down = _powers(pow(base, -1, 1 << 64), SEGMENT + length + 1)
        self.symbols = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays (first window start, last window start, anchor place, anchor hash, run hash)."""
        for begin in range(0, len(text) - self.length + 1, SEGMENT):
            part = np.frombuffer(text[begin:begin + SEGMENT + self.length - 1], np.uint8)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.symbols[part] * self.up[:len(part)])])

            def hashes(first, last):
                mixed = (sums[last] - sums[first]) * self.down[first]
                mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
                return mixed ^ (mixed >> np.uint64(29))

            places = np.arange(len(part) - self.gram + 1)
            grams = hashes(places, places + self.gram)
            # The low bits hold the place, so that the last of equal hashes is the smallest.
            keys = (grams & ~np.uint64(0xFFFF)) | (np.uint64(0xFFFF) - places.astype(np.uint64))
            least = self._sliding_least(keys)
            anchor = 0xFFFF - (least & np.uint64(0xFFFF)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            last = np.append(first[1:], len(anchor)) - 1
            at = anchor[first]
            whole = hashes(first, last + self.length) + (at - first).astype(np.uint64)
            yield first + begin, last + begin, at + begin, grams[at], whole

    def _sliding_least(self, keys: np.ndarray) -> np.ndarray:
        """Least key of every ``width`` neighbours, from running minima in blocks."""
        n, w = len(keys), self.width
        padded = np.full(-(-n // w) * w, np.iinfo(np.uint64).max, np.uint64)
        padded[:n] = keys
        blocks = padded.reshape(-1, w)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(behind[:n - w + 1], ahead[w - 1:n])


def repeated_starts(groups: np.ndarray, texts: list[bytes], before: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each text also occur in another text of its group.

    ``groups`` is sorted; ``before`` is the number of bytes before each text's
    anchor, at which the texts of a group are aligned. Returns a matrix of text by
    place relative to the anchor, the last column being the anchor itself.
    """
    reach = length  # columns before the anchor, and from it on
    sizes = np.array([len(t) for t in texts])
    low = reach - before
    columns = np.zeros((2 * reach, len(texts)), np.uint8)
    for i, text in enumerate(texts):
        columns[low[i]:low[i] + len(text), i] = np.frombuffer(text, np.uint8)
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int32)
    repeated = np.zeros((len(texts), reach + 1), bool)
    for c in range(int((low + sizes).max()) - 1, int(low.min()) - 1, -1):
        here = (low[order] <= c) & (c < (low + sizes)[order])
        symbol = groups[order] * 257 + np.where(here, columns[c, order].astype(np.int64) + 1, 0)
        turn = np.argsort(symbol, kind="stable")
        order, symbol, here = order[turn], symbol[turn], here[turn]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & here[1:]) + 1
        longer = np.zeros_like(common)
        if len(same):
            # Between two texts with the same symbol in front, the common prefix is one
            # more than the least of all neighbours that stood between them before.
            between = np.stack([turn[same - 1] + 1, turn[same] + 1], axis=1).ravel()
            longer[same] = np.minimum.reduceat(common, between)[::2] + 1
        common = longer
        if c <= reach:
            found = np.maximum(common[:-1], common[1:]) >= length
            repeated[order[found], c] = True
    return repeated


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Ranges (k1, k2, first, last) of window starts that occur elsewhere too.

    ``docs`` has id, body (binary) and the never-null row keys k1 and k2.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            rows, parts = [], []
            for i, value in enumerate(batch.column(2)):
                for run in anchors.runs(value.as_py()):
                    rows.append(np.full(len(run[0]), i))
                    parts.append(run)
            if rows:
                first, last, at, anchor, whole = (np.concatenate(x) for x in zip(*parts))
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *(
                        pa.array(x.astype(np.int32)) for x in (first, last, at)),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["k1", "k2", "first", "last", "at", "anchor", "whole"])

    long_enough = docs.filter(F.length("body") >= length).select("k1", "k2", "body")
    runs = staged(long_enough.mapInArrow(
        find, "k1 long, k2 int, first int, last int, at int, anchor long, whole long"), "anchor-runs")
    where = F.struct("k1", "k2", "first", "last", "at")
    alike = runs.groupBy("anchor", "whole").agg(F.count("*").alias("equal"), F.min(where).alias("one"))
    shared = (alike.groupBy("anchor").agg(F.sum("equal").alias("all"), F.count("*").alias("kinds"))
              .filter("all > 1").select("anchor", "kinds"))
    alike = staged(alike.join(shared, "anchor"), "shared-runs")
    settled = runs.join(alike.filter("equal > 1").select("anchor", "whole"), ["anchor", "whole"])

    # One run of each kind is compared with the other kinds of its anchor.
    open_runs = alike.filter("kinds > 1").groupBy(F.col("one.k1").alias("k1"), F.col("one.k2").alias("k2")).agg(
        F.collect_list(F.struct("one.first", "one.last", "one.at", "anchor")).alias("runs"))
    stretch = F.substring("body", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + length)
    # The id is carried along so that this join and the one that cuts the texts read
    # the same columns: Spark then shuffles the texts once for both.
    stretches = (docs.join(open_runs, ["k1", "k2"]).select("k1", "k2", "id", "body", F.explode("runs").alias("run"))
                 .select("k1", "k2", "id", "run.first", "run.at", "run.anchor", stretch.alias("part"))
                 .repartition("anchor").sortWithinPartitions("anchor"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> pa.RecordBatch:
            anchor = table.column("anchor").to_numpy()
            groups = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
            first, at = table.column("first").to_numpy(), table.column("at").to_numpy()
            flags = repeated_starts(groups, table.column("part").to_pylist(), at - first, length)
            flat = np.zeros((len(flags), length + 2), bool)
            flat[:, :-1] = flags
            begin, end = _spans(flat.ravel())
            row, place = begin // (length + 2), begin % (length + 2)
            start = at[row] - length + place
            rows = pa.array(row)
            take = lambda name: table.column(name).combine_chunks().take(rows)
            return pa.RecordBatch.from_arrays(
                [take("k1"), take("k2"), pa.array(start.astype(np.int32)),
                 pa.array((start + end - begin - 1).astype(np.int32))], names=["k1", "k2", "first", "last"])

        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) >= GROUP_ROWS:
                table = pa.Table.from_batches(kept)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
                if cut:
                    yield settle(table.slice(0, cut))
                kept = table.slice(cut).to_batches()
        if sum(map(len, kept)):
            yield settle(pa.Table.from_batches(kept))

    compared = stretches.mapInArrow(compare, "k1 long, k2 int, first int, last int")
    return settled.select("k1", "k2", "first", "last").union(compared)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the bytes covered by a repeated string of ``length`` bytes.

    A string counts as repeated if it starts at any second place, in the same text or
    another; all its occurrences go. Returns the id, ``n_bytes``, ``spans`` (start and
    end of each removed stretch, in bytes) and ``kept`` (the remaining bytes). Null
    counts as empty; texts shorter than ``length`` stay whole.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), body).alias("k1"),
                       F.hash(body).alias("k2"), body.alias("body"))
    ranges = repeated_windows(rows, length).groupBy("k1", "k2").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for value, found in zip(batch.column(1), batch.column(2)):
                text, own = value.as_py(), []
                for r in found.as_py() or []:
                    if own and r["first"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], r["last"] + length)
                    else:
                        own.append({"start": r["first"], "end": r["last"] + length})
                edges = [0, *(x for s in own for x in (s["start"], s["end"])), len(text)]
                sizes.append(len(text))
                spans.append(own)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "spans", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(ranges, ["k1", "k2"], "left").select("id", "body", "ranges").mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
