"""Metadata typing: numeric text becomes a measure, other text a dimension.

Metadata is an open bag of members whose numbers usually arrive as text
(``"12"``, ``"007"``, ``"1e3"``). A member counts as numeric when its value is
a JSON number or text matching NUMERIC_TEXT; a key is numeric for a tenant
only when every non-NULL value of it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions import jsonvals as J
from rollwise.functions.jsontext import scalar_json
from rollwise.operators.events import METADATA_FIELD

METADATA_MAP = "map<string,variant>"


def metadata_map(ev: Column) -> Column:
    """Metadata members as map<string, variant>; NULL unless Metadata is an object."""
    return F.try_variant_get(ev, J.path(METADATA_FIELD), METADATA_MAP)


def raw_text(v: Column) -> Column:
    """A string value unchanged, other values as compact JSON, JSON null as NULL."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(J.vtype(v) == "STRING", J.string_text(v))
            .otherwise(scalar_json(v)))


def explode_metadata(events: DataFrame) -> DataFrame:
    """One row per event and Metadata member: key, val (variant), raw_text, number.

    Events whose Metadata is absent, NULL, empty or not an object give no rows.
    Uses ``explode_outer`` plus a filter so Spark does not copy the map
    expression into an inferred ``size() > 0`` filter.
    """
    out = (events.select("*", F.explode_outer(metadata_map(F.col("ev"))).alias("key", "val"))
           .filter(F.col("key").isNotNull()))
    return (out.withColumn("raw_text", raw_text(F.col("val")))
               .withColumn("number", J.as_number_or_numeric_text(F.col("val")))
               .withColumn("present", F.col("val").isNotNull() & ~F.is_variant_null(F.col("val"))))


def field_value(ev: Column, field_name: Column) -> Column:
    """The Metadata member named ``field_name`` ignoring case (variant), else NULL.

    If several members match ignoring case, the one with the smallest name is used.
    """
    m = F.map_filter(metadata_map(ev), lambda k, _: F.lower(k) == F.lower(field_name))
    keys = F.array_sort(F.map_keys(m))
    return F.when(F.size(keys) > 0, F.try_element_at(m, F.element_at(keys, 1)))
