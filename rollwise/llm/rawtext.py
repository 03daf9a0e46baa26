"""Whole texts as bytes inside a task, and their words as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def word_table(letters: bytes) -> bytes:
    """A translation for ``bytes.translate`` that leaves nothing but words and spaces.

    A-Z become lower case; ASCII bytes outside ``letters`` become spaces. Bytes of
    other characters stay, so every non-ASCII character belongs to a word.
    """
    table = bytearray(code if code > 127 or code in letters else 32 for code in range(256))
    for upper in range(65, 91):
        table[upper] = table[upper + 32]
    return bytes(table)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts as bytes (null: none), about ``limit`` bytes at a time, one text at least."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            yield rows, [raw or b"" for raw in rows.column(column).cast(pa.binary()).to_pylist()]
