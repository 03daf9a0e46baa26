"""Whole objects in the readable beginning of a damaged JSON text."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

SPACE = re.compile(r"[ \t\r\n]*+")
STRING = re.compile(r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"')
SCALAR = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?")
CLOSING = {"{": "}", "[": "]"}


@dataclass
class Container:
    """An object or array that has not ended yet."""

    kind: str
    start: int
    index: int = 0
    key: str | None = None


def body_objects(text: str) -> list[tuple[int, bool, str]]:
    """(position, is the whole body, JSON text) of the body's objects that are complete.

    Reads up to the first character that cannot belong to one JSON value. The body is
    the value of a top-level ``"data"`` member that is not null, else the root; it gives
    its object elements when it is an array, or itself when it is an object.
    """
    at_root: list[tuple[int, bool, str]] = []
    in_data: list[tuple[int, bool, str]] | None = None
    open_now: list[Container] = []
    pos, expect = 0, "value"
    while (pos := SPACE.match(text, pos).end()) < len(text):
        char = text[pos]
        inner = open_now[-1] if open_now else None
        if inner and char == CLOSING[inner.kind] and expect in ("next", "first"):
            open_now.pop()
            pos, expect = pos + 1, "next"
            if inner.kind == "{":
                outer = open_now[-1] if open_now else None
                in_array = outer is not None and outer.kind == "["
                found = (outer.index if in_array else 0, not in_array, text[inner.start:pos])
                if not open_now or (len(open_now) == 1 and in_array):
                    at_root.append(found)
                elif open_now[0].key == "data" and (len(open_now) == 1 or (len(open_now) == 2 and in_array)):
                    in_data.append(found)
        elif expect == "next":
            if inner is None or char != ",":
                break
            inner.index += 1
            pos, expect = pos + 1, "key" if inner.kind == "{" else "value"
        elif inner and inner.kind == "{" and expect in ("first", "key"):
            name = STRING.match(text, pos)
            colon = SPACE.match(text, name.end()).end() if name else len(text)
            if text[colon:colon + 1] != ":":
                break
            inner.key = json.loads(name.group())
            pos, expect = colon + 1, "value"
        else:
            scalar = None if char in CLOSING else STRING.match(text, pos) or SCALAR.match(text, pos)
            if scalar is None and char not in CLOSING:
                break
            if len(open_now) == 1 and inner.key == "data" and not (scalar and scalar.group() == "null"):
                in_data = []
            if scalar:
                pos, expect = scalar.end(), "next"
            else:
                open_now.append(Container(char, pos))
                pos, expect = pos + 1, "first"
    return at_root if in_data is None else in_data
