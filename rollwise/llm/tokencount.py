"""Exact BPE token counts for every prefix of a text, without encoding it again.

For each distinct word a dynamic program goes through its prefixes. The encoding
of a prefix ends in exactly one token, namely the one that may follow the last
token of the shorter prefix before it; its count is that prefix's count plus one.
A document's count at any position is then a sum of stored word counts, so "how
many tokens" and "how much text fits into n tokens" need no further encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from rollwise.llm.words import SPLIT_PATTERN, segments, space_pieces

MAX_CACHED_WORDS = 1_000_000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounts(dict):
    """Word (without its leading space) to token counts of all its byte prefixes."""

    def __init__(self, tokenizer_json: str):
        import regex

        with open(tokenizer_json, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_alphabet()
        as_bytes = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        self.tokens = set(as_bytes.values())
        self.longest = max(map(len, self.tokens))
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes[a], as_bytes[b]): i for i, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.parts = {}
        for (a, b) in self.ranks:
            self.parts.setdefault(a + b, (a, b))
        self.edges: tuple[dict, dict] = ({}, {})
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.runs: dict[str, list[int]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """Pieces that touch a token's left (0) or right (1) end while it is being merged.

        Each comes with the merge ranks at which it appears and disappears.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, piece, ends = [], token, NEVER
            while True:
                parts = self.parts.get(piece)
                starts = self.ranks[parts] if parts else -1
                known.append((piece, starts, ends))
                if not parts:
                    break
                piece, ends = parts[side], starts
            self.edges[side][token] = known
        return known

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether the two tokens side by side are the encoding of their joined bytes.

        They are, unless two pieces meet at the border that would be merged
        before either is merged into its own token (leftmost first in a tie).
        """
        ranks = self.ranks
        for left, left_start, left_end in self.edge(last, 1):
            for right, right_start, right_end in self.edge(token, 0):
                rank = ranks.get((left, right), NEVER)
                if (rank < left_end and rank <= right_end and rank < NEVER
                        and left_start < right_end and right_start < left_end):
                    return False
        return True

    def prefixes(self, word: bytes) -> list[int]:
        """Token count of ``word[:i]`` at index i."""
        last, counts = [b""], [0]
        tokens, follows, longest = self.tokens, self.follows, self.longest
        for end in range(1, len(word) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = word[start:end]
                if token in tokens:
                    if start:
                        pair = last[start], token
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self.may_follow(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def counts_of(self, text: str) -> list[int]:
        """Counts of all byte prefixes of a text cut where tokens never cross."""
        out = [0]
        for run in self.find(text):
            known = self.runs.get(run)
            if known is None:
                known = self.prefixes(run.encode("utf-8"))
                if len(known) < 200:
                    known = bytes(known)
                    self.runs[run] = known
            base = out[-1]
            out += [base + n for n in known[1:]]
        return out

    def __missing__(self, piece: str) -> int:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
            self.runs.clear()
            self.follows.clear()
        total = self[piece] = self.counts_of(" " + piece)[-1]
        return total

    def total(self, text: str) -> int:
        """Token count of a whole text; special tokens in it count one each."""
        if not text:
            return 0
        out = 0
        for i, part in enumerate(segments(text, self.special)):
            if i % 2:
                out += 1
            elif part:
                first, *rest = space_pieces(part)
                out += self.counts_of(first)[-1] + sum(map(self.__getitem__, rest))
        return out

    def fitting_bytes(self, text: str, budget: int) -> int:
        """Bytes of the text up to where its count first exceeds ``budget`` for good.

        The cut lies between characters. Within the word that crosses the budget
        all prefixes are looked at: a longer one can have fewer tokens.
        """
        used = size = best = 0
        for i, part in enumerate(segments(text, self.special)):
            if i % 2:
                used, size = used + 1, size + len(part.encode("utf-8"))
                if used > budget:
                    return best
                best = size
                continue
            for k, word in enumerate(space_pieces(part)):
                piece = " " + word if k else word
                raw = piece.encode("utf-8")
                total = used + (self[word] if k else self.counts_of(word)[-1])
                if total > budget:
                    ends = [n for n, c in enumerate(self.counts_of(piece)) if used + c <= budget
                            and (n == len(raw) or raw[n] & 0xC0 != 0x80)]
                    return size + max(ends)
                used, size = total, size + len(raw)
                best = size
        return best


def count_tokens(docs: DataFrame, tokenizer_json: str, budget: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token count of every whole text, and how much of it fits into ``budget`` tokens.

    Returns the id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_bytes``
    (the whole text where it fits). A null text counts as empty.
    ``tokenizer_json`` is a byte-level BPE file that every executor can open.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PrefixCounts(tokenizer_json)
        for batch in batches:
            n_bytes, n_tokens, fits = [], [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                size, total = len(text.encode("utf-8")), counts.total(text)
                n_bytes.append(size)
                n_tokens.append(total)
                fits.append(size if total <= budget else counts.fitting_bytes(text, budget))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > budget for n in n_tokens], pa.bool_()), pa.array(fits, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit", "fit_bytes"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long")
