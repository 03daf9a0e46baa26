"""Typed access to parsed JSON (variant) values.

Events are kept as Spark variants: parsed once, then read field by field.
A variant keeps the JSON type of each value, which the rollup needs: a
tenant id matches only when sent as a JSON integer (``20417``, not ``"20417"``
or ``20417.0``), and only JSON numbers count as measures.

``schema_of_variant`` names the type of a value: ``BIGINT`` for integers
within 64 bits, ``DECIMAL(p,s)`` for other numbers written without an
exponent (including integers beyond 64 bits), ``DOUBLE`` for numbers with an
exponent, ``STRING``, ``BOOLEAN``, ``VOID`` for JSON null, ``OBJECT<...>`` and
``ARRAY<...>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number in Metadata values: optional minus sign,
# digits, optional fraction, optional exponent, nothing else.
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

LONG_LIMIT = 9223372036854775807

# Put before numbers that were turned into strings to keep their text (see jsontext.mark_numbers).
# Casts to numbers skip this control character like white space.
NUMBER_MARK = "\x1f"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it.

    Inside a higher-order function Spark evaluates each mention of an expression anew.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def path(*names: str) -> str:
    """A variant path for member names, quoted so any name is safe."""
    parts = []
    for name in names:
        escaped = name.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def member(v: Column, *names: str) -> Column:
    """The variant at a member path; SQL NULL when a member is missing."""
    return F.variant_get(v, path(*names), "variant")


def vtype(v: Column) -> Column:
    """Spark's type name for a variant value (see module doc)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object; a cast to an empty struct reads no members."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def json_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; NULL when absent.

    Objects are recognised without describing their contents; the type name
    is only computed for the other (small) values.
    """
    t = vtype(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(is_object(v), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .otherwise("number"))


def is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def as_integer(v: Column) -> Column:
    """The value as bigint when it is a JSON integer within 64 bits, else NULL."""
    return F.when(vtype(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def string_text(v: Column) -> Column:
    """The text of a string, or of a number kept as sent."""
    return F.ltrim(F.try_variant_get(v, "$", "string"), F.lit(NUMBER_MARK))


def is_kept_number(v: Column, t: Column) -> Column:
    """True for a number that is stored as a marked string."""
    return (t == "STRING") & F.try_variant_get(v, "$", "string").startswith(NUMBER_MARK)


def as_number(v: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    t = vtype(v)
    return (F.when(is_number_type(t), F.try_variant_get(v, "$", "double"))
            .when(is_kept_number(v, t), string_text(v).try_cast("double")))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_whole_fraction(v: Column) -> Column:
    """True for a number sent with a zero fraction, like ``42.0``.

    A variant stores it as a decimal without fraction digits. Integers within 64 bits
    are BIGINT, so such a decimal inside that range was not sent as an integer.
    """
    t = vtype(v)
    inside = F.abs(F.try_variant_get(v, "$", "decimal(38,0)")) <= F.lit(LONG_LIMIT).cast("decimal(38,0)")
    return t.startswith("DECIMAL(") & t.endswith(",0)") & inside


def as_text(v: Column) -> Column:
    """Strings as sent, numbers as their decimal text (``42.0`` keeps its fraction), else NULL."""
    t = vtype(v)
    text = string_text(v)
    return (F.when((t == "STRING") | (t == "BIGINT"), text)
            .when(is_whole_fraction(v), F.concat(text, F.lit(".0")))
            .when(is_number_type(t), text))


def numeric_text_value(text: Column) -> Column:
    """Text matching NUMERIC_TEXT as a double, else NULL."""
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def as_number_or_numeric_text(v: Column) -> Column:
    """A JSON number, or a JSON string holding numeric text, as double."""
    t = vtype(v)
    return (F.when(is_number_type(t), F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", numeric_text_value(string_text(v))))
