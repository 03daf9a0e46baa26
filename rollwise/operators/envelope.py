"""Decode payload records into JSON bodies, array elements and events.

A record's bytes must be UTF-8 holding exactly one JSON value. The body is the
value of a top-level ``"data"`` member when the root is an object with a
non-null ``data``, else the root itself; only an array body yields events.
Each array element that is an object with no key repeated at any depth is an
event; other elements are rejected with a reason.

Decoding is JVM-side: ``try_parse_json`` parses the whole record into a
variant. It returns NULL for invalid JSON and also when any object anywhere in
the record repeats a key, so the few records it refuses take a second path:
Spark's lenient JSON reader splits the body into element texts, and each
element is parsed on its own, which tells a record with one bad element from
a record that is not JSON at all. ``CASE WHEN`` keeps the second path from
running on records the first path accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions.jsontext import mark_numbers, plain_quotes
from rollwise.functions.jsonvals import is_object, json_kind

# Options for the lenient element split: standard JSON only.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedControlChars": "false"}

# A closing bracket before something that cannot follow it within one JSON value.
CLOSES_EARLY = r"\][ \t\r\n]*[^ \t\r\n,\]}]"

ELEMENT_TYPE = "array<struct<kind: string, is_event: boolean, ev: variant>>"


def _first_char(text: Column) -> Column:
    return F.substring(F.regexp_replace(text, r"^[ \t\r\n]+", ""), 1, 1)


# Put before every string by mark_strings.
MARK = "~"


def mark_strings(text: Column) -> Column:
    """JSON text whose strings, member names included, all start with MARK.

    The lenient reader hands strings back without their quotation marks. The mark
    tells the string ``"42"`` from the number and ``"{}"`` from an object.
    """
    return F.regexp_replace(plain_quotes(text), '"([^"]*)"', f'"{MARK}$1"')


def _unmarked(text: Column) -> Column:
    return F.replace(plain_quotes(text), F.lit(f'"{MARK}'), F.lit('"'))


def _text_kind(s: Column) -> Column:
    """Kind of an element given as text by the lenient reader, its strings marked."""
    first = F.substring(s, 1, 1)
    return (F.when(s.isNull(), "null")
            .when(first == MARK, "string")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(s.isin("true", "false"), "boolean")
            .otherwise("number"))


def _lenient(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON)


def _fast_elements(found: Column) -> Column:
    return F.transform(found, lambda x: F.struct(
        json_kind(x).alias("kind"), is_object(x).alias("is_event"), x.alias("ev")))


def _slow_elements(arr_text: Column) -> Column:
    def one(s: Column) -> Column:
        kind = _text_kind(s)
        parsed = F.when(kind == "object", F.try_parse_json(_unmarked(s)))
        return F.struct(kind.alias("kind"),
                        ((kind == "object") & parsed.isNotNull()).alias("is_event"),
                        parsed.alias("ev"))
    return F.transform(arr_text, one)


def decode_text(df: DataFrame, text_col: str = "text", unwrap_data: bool = True) -> DataFrame:
    """Add ``status``, ``body_from`` and ``elements`` for JSON text in ``text_col``.

    status: 'bad_utf8' (text NULL), 'bad_json', 'not_array' or 'ok'.
    body_from: 'data' or 'root' when ok. elements: array of
    struct<kind, is_event, ev variant> when ok (``ev`` set for events).
    With ``unwrap_data=False`` the root is always the body (archived lines).
    """
    text = F.col(text_col)
    # The parser stops after the first value. Inside an array, whatever follows it
    # becomes a second element or an error; only text that closes the array itself
    # could hide behind it, and fails inside an object.
    df = df.withColumn("_values", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    alone = F.try_variant_get("_values", "$[1]", "variant").isNull()
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    valid = alone & (~text.rlike(CLOSES_EARLY) | inside)

    # Path 1: the whole record parsed. Every variant taken out of another one is built
    # anew, so the elements are read straight from where they are.
    at_root = F.try_variant_get("_values", "$[0]", "array<variant>")
    at_data = F.try_variant_get("_values", "$[0]['data']", "array<variant>")
    df = df.withColumn("_found", F.when(valid, F.coalesce(at_data, at_root) if unwrap_data else at_root))
    found = F.col("_found")
    df = df.withColumn("_root", F.when(found.isNull() & valid, F.try_variant_get("_values", "$[0]", "variant")))
    root = F.col("_root")
    parsed = found.isNotNull() | root.isNotNull()

    # Path 2: valid JSON that repeats a key somewhere, or not JSON at all. Each step is
    # a column, as the later ones mention it several times.
    lead = _first_char(text)
    df = df.withColumn("_marked", F.when(~parsed, mark_strings(text)))
    marked = F.col("_marked")
    df = df.withColumn("_list", _lenient(F.concat(F.lit("["), marked, F.lit("]")), "array<string>"))
    member_of = _lenient(F.concat(F.lit('{"v":'), marked, F.lit("}")), "map<string,string>")
    df = df.withColumn("_lone", F.when((F.size("_list") == 1) & (~marked.rlike(CLOSES_EARLY) | member_of.isNotNull()),
                                       F.get("_list", F.lit(0))))
    lone = F.col("_lone")
    df = df.withColumn("_array", F.when(lone.isNotNull() & (lead == "["), _lenient(lone, "array<string>")))
    df = df.withColumn("_object", F.when(lone.isNotNull() & (lead == "{"), _lenient(lone, "map<string,string>")))
    slow_valid = F.col("_array").isNotNull() | F.col("_object").isNotNull()
    if unwrap_data:
        df = df.withColumn("_data", F.element_at("_object", F.lit(f"{MARK}data")))
        df = df.withColumn("_array", F.when(F.col("_data").isNotNull(), _lenient(F.col("_data"), "array<string>"))
                           .otherwise(F.col("_array")))
        slow_from = F.when(F.col("_data").isNotNull(), "data").otherwise("root")
        # The root is an array, or an object without usable data, which gives no elements.
        fast_from = F.when(F.try_variant_get("_values", "$[0]", "struct<>").isNotNull(), "data").otherwise("root")
    else:
        # An object line that repeats a key is rejected as a whole line.
        slow_from = fast_from = F.lit("root")

    status = (F.when(text.isNull(), "bad_utf8")
              .when(found.isNotNull(), "ok")
              .when(parsed, "not_array")
              .when(~slow_valid, "bad_json")
              .when(F.col("_array").isNotNull(), "ok")
              .otherwise("not_array"))
    df = df.withColumn("status", status)
    ok = F.col("status") == "ok"
    df = df.withColumn("body_from", F.when(ok, F.when(parsed, fast_from).otherwise(slow_from)))
    df = df.withColumn("elements", F.when(found.isNotNull(), _fast_elements(found))
                       .when(ok, _slow_elements(F.col("_array"))).cast(ELEMENT_TYPE))
    if not unwrap_data:
        # A single object line is one event at position 0.
        obj_line = (F.col("status") == "not_array") & (
            is_object(root) | (~parsed & (lead == "{")))
        line_event = root
        single = F.array(F.struct(
            F.lit("object").alias("kind"),
            line_event.isNotNull().alias("is_event"),
            line_event.alias("ev")))
        df = (df.withColumn("elements", F.when(obj_line, single).otherwise(F.col("elements")))
                .withColumn("status", F.when(obj_line, "ok").otherwise(F.col("status")))
                .withColumn("body_from", F.when(obj_line, "object").otherwise(F.col("body_from"))))
    return df.drop("_values", "_found", "_root", "_marked", "_list", "_lone", "_array", "_object", "_data")


def payload_text(payload: Column) -> Column:
    """The payload bytes as text when they are valid UTF-8, else NULL."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_records(records: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Decode payload records: adds text, status, body_from, elements.

    ``exact_numbers`` keeps every number's text (see jsontext.mark_numbers), for jobs
    that compare or print values.
    """
    text = payload_text(F.col("payload"))
    return decode_text(records.withColumn("text", mark_numbers(text) if exact_numbers else text), "text")


def explode_elements(decoded: DataFrame) -> DataFrame:
    """One row per element of each ok body: idx, kind, is_event, ev.

    ``posexplode_outer`` plus a filter on the position is used instead of
    ``posexplode``: for the inner form Spark infers a ``size(elements) > 0``
    filter below the generator, which would copy (and run) the whole decode
    expression a second time.
    """
    return (decoded.select("*", F.posexplode_outer("elements").alias("idx", "element"))
            .filter(F.col("idx").isNotNull())
            .withColumn("idx", F.col("idx").cast("int"))
            .withColumn("kind", F.col("element.kind"))
            .withColumn("is_event", F.col("element.is_event"))
            .withColumn("ev", F.col("element.ev"))
            .drop("element", "elements"))


def events_of(decoded: DataFrame) -> DataFrame:
    """The usable events: object elements with no repeated key."""
    return explode_elements(decoded).filter(F.col("is_event")).drop("kind", "is_event")
