"""JSON text of variant values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollwise.functions.jsonvals import computed_once, is_whole_fraction

# Numbers whose text a parsed value does not keep: 7.0, 1.50, 1e3.
_LOST_TEXT = r"[0-9](?:\.[0-9]*0|(?:\.[0-9]+)?[eE][-+]?[0-9]+)(?![0-9.eE])"


def plain_quotes(text: Column) -> Column:
    """JSON text in which quotation marks only delimit strings; escaped ones become codes."""
    return F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))


def mark_numbers(text: Column) -> Column:
    """JSON text whose numbers come out of the parser as they were sent.

    Parsing drops closing zeros and exponents. Numbers with either become strings that
    start with NUMBER_MARK; typed access reads them as numbers, ``scalar_json`` and
    ``sent_json`` print them unchanged. Texts without such numbers stay as they are.
    """
    parts = F.split(plain_quotes(text), '"')  # every second part is a string
    marked = F.transform(parts, lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, f"-?[0-9]*{_LOST_TEXT}", '"\\\\u001f$0"')).otherwise(part))
    return F.when(text.rlike(_LOST_TEXT), F.array_join(marked, '"')).otherwise(text)


def sent_json(v: Column) -> Column:
    """Compact JSON text of a value read from ``mark_numbers`` text, its numbers as sent."""
    return F.regexp_replace(F.to_json(v), r'"\\u001[fF]([^"]*)"', "$1")


def scalar_json(v: Column) -> Column:
    """Compact JSON text of a value, keeping a zero fraction on numbers.

    Plain ``to_json`` would print ``20417.0`` like the integer ``20417``.
    """
    return computed_once(sent_json(v), lambda text: F.when(
        text.rlike("^-?[0-9]+$") & is_whole_fraction(v), F.concat(text, F.lit(".0"))).otherwise(text))
