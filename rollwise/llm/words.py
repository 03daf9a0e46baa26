"""Splitting texts into pieces that a byte-level BPE tokenizer treats independently."""

from __future__ import annotations

import re

# Characters that the tokenizer's split pattern counts as white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Words, numbers, punctuation and white space, each with one leading space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

_RUN = re.compile(r" \s")
_CUT = re.compile(r" (?=\S)")


def space_pieces(text: str) -> list[str]:
    """Cut before every space that stands right before a word.

    No token ever crosses such a cut. The first piece is the text's start; every
    other piece lost its leading space. Joining with spaces gives the text back.
    """
    return _CUT.split(text) if _RUN.search(text) else text.split(" ")


def segments(text: str, special: list[str]) -> list[str]:
    """Texts between special tokens, and the special tokens, alternating."""
    if not any(s in text for s in special):
        return [text]
    longest_first = sorted(special, key=len, reverse=True)
    return re.split("(" + "|".join(map(re.escape, longest_first)) + ")", text)
