"""Schema-driven rollup: group keys and aggregates follow each tenant's inferred schema.

For one tenant, every flattened column gets a role (see schema.role_of): dimensions are
group keys together with the time bucket and the geohash cell; measures get min, max,
mean, sum and count; the identity columns get distinct-count estimates; configured
metrics apply the tenant's chosen function to a Metadata field.

All tenants share one aggregation although their columns differ. A tenant's plan numbers
its measures, and an event carries its measures as an array in that order, so the first
number of one tenant and the first number of another meet in the same aggregate column.
Every event enters the aggregate as one row, and its dimension values cross the network
once per group. The result is packed; ``long_form`` and ``wide_form`` unpack it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollwise.functions import jsonvals as J
from rollwise.operators.joins import broadcast_if_bounded
from rollwise.operators.metadata import field_value, raw_text
from rollwise.operators.rollup import IDENTITY_RSD, METRIC_RSD
from rollwise.operators.schema import column_name, dotted, leaves

# Identity columns always counted, with the member path they are read from.
IDENTITY_COLUMNS = (("Identity_UserId", ["Identity", "UserId"]), ("TargetId", ["TargetId"]))
DISTINCT = "approx_count_distinct"

# Largest number of plans to broadcast; each holds all columns of a tenant (or
# tenant-day), so the limit is lower than for plain lookup rows.
MAX_PLANS = 200_000

PACKED_TYPES = {"dims": "array<struct<name: string, value: string>>",
                "numbers": "array<struct<min: double, max: double, sum: double, count: bigint>>",
                "distincts": "array<bigint>"}
SLOTS = "array<struct<kind: string, name: string, field: string, function: string, data_type: string>>"
STATISTIC = ("struct<kind: string, statistic: string, min: double, max: double, avg: double, "
             "sum: double, count: bigint, value: double>")


def rollup_plans(schema: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """What to group by and aggregate, one row per group of ``keys`` (tenant or tenant-day).

    ``roles`` maps a column name to its role and type, ``numbers`` lists the measures and
    the configured metrics that need numbers or counts, ``distincts`` the configured
    distinct counts. A metric configured twice is listed once. Size follows the width of
    the schemas, not the events. Store the result (``cut_lineage``) before using it.
    """
    column = F.struct("column_name", "role", "data_type")
    chosen = metrics.groupBy("tenant_id").agg(
        F.array_sort(F.collect_set(F.struct("field_name", "function"))).alias("metrics"))
    plans = (schema.groupBy(*keys).agg(F.array_sort(F.collect_list(column)).alias("columns"))
             .join(chosen, "tenant_id", "left"))
    nothing = F.lit(None).cast("string")
    measures = F.transform(F.filter("columns", lambda c: c["role"] == "measure"), lambda c: F.struct(
        F.lit("measure"), c["column_name"], nothing, nothing, c["data_type"]))
    configured = F.transform(
        F.coalesce("metrics", F.array().cast("array<struct<field_name: string, function: string>>")),
        lambda m: F.struct(F.lit("metric"), F.concat(F.lit("Metadata_"), m["field_name"], F.lit("_"), m["function"]),
                           m["field_name"], m["function"], nothing)).cast(SLOTS)
    roles = F.map_from_entries(F.transform("columns", lambda c: F.struct(
        c["column_name"], F.struct(c["role"].alias("role"), c["data_type"].alias("data_type")))))
    return plans.select(
        *keys, roles.alias("roles"),
        F.concat(measures.cast(SLOTS), F.filter(configured, lambda m: m["function"] != DISTINCT)).alias("numbers"),
        F.filter(configured, lambda m: m["function"] == DISTINCT).alias("distincts"))


def _with_plans(rows: DataFrame, plans: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(broadcast_if_bounded(plans, plans.count(), MAX_PLANS), keys)


def _dimensions(found: Column, role_map: Column) -> Column:
    """Sorted (name, field, value) of an event's non-NULL dimension values."""
    named = F.transform(F.filter(found, lambda l: role_map[l["name"]]["role"] == "dimension"),
                        lambda l: F.struct(l["name"].alias("name"), l["field"].alias("field"),
                                           raw_text(l["v"]).alias("value")))
    return F.array_sort(F.filter(named, lambda d: d["value"].isNotNull()))


def _told_apart(dims: Column) -> Column:
    """(name, value) per dimension. Two paths can give one column name (Context.Os and
    Context_Os); such an event keeps both values, each under the name and its own path."""
    def beside(i: Column) -> Column:
        return F.get(dims, i)["name"]
    return F.transform(dims, lambda d, i: F.struct(
        F.when(beside(i - 1).eqNullSafe(d["name"]) | beside(i + 1).eqNullSafe(d["name"]),
               F.concat(d["name"], F.lit(" ("), d["field"], F.lit(")"))).otherwise(d["name"]).alias("name"),
        d["value"].alias("value")))


def _event_numbers(found: Column, role_map: Column, slots: Column) -> Column:
    """min, max, sum and count of an event's own values for every slot of its plan.

    A configured ``count`` counts every value that is not NULL, the others only numbers.
    Values are read once per event, not once per slot and statistic.
    """
    def number(leaf: Column) -> Column:
        return (F.when(role_map[leaf["name"]]["data_type"] == "bigint", J.as_integer(leaf["v"]).cast("double"))
                .when(leaf["name"].startswith("Metadata_"), J.as_number_or_numeric_text(leaf["v"]))
                .otherwise(J.as_number(leaf["v"])))

    def measured(sent: Column, slot: Column) -> Column:
        own = F.transform(F.filter(sent, lambda m: m["name"] == slot["name"]), lambda m: m["number"])
        return J.computed_once(own, lambda values: F.struct(
            F.array_min(values).alias("min"), F.array_max(values).alias("max"),
            F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v)).alias("sum"),
            F.size(values).cast("long").alias("count")))

    def configured(slot: Column) -> Column:
        def statistics(sent: Column) -> Column:
            counted = (slot["function"] == "count") & raw_text(sent).isNotNull()
            return J.computed_once(J.as_number_or_numeric_text(sent), lambda n: F.struct(
                n.alias("min"), n.alias("max"), n.alias("sum"), (counted | n.isNotNull()).cast("long").alias("count")))
        return J.computed_once(field_value(F.col("ev"), slot["field"]), statistics)

    measures = F.transform(F.filter(found, lambda l: role_map[l["name"]]["role"] == "measure"), lambda l: F.struct(
        l["name"].alias("name"), number(l).alias("number")))
    return J.computed_once(F.filter(measures, lambda m: m["number"].isNotNull()), lambda sent: F.transform(
        slots, lambda slot: F.when(slot["kind"] == "measure", measured(sent, slot)).otherwise(configured(slot)))
        .cast(PACKED_TYPES["numbers"]))


def packed_rollup(events: DataFrame, plans: DataFrame, keys: list[str], identity_rsd: float = IDENTITY_RSD,
                  metric_rsd: float = METRIC_RSD) -> DataFrame:
    """One row per (keys, bucket, Geohash, dimension values), all groups in one aggregation.

    ``events`` has the keys, bucket, geohash and the event variant ``ev``; ``plans`` comes
    from rollup_plans. ``numbers`` and ``distincts`` follow the order of the plan's lists;
    entries beyond a plan's length are empty.
    """
    width = plans.agg(F.max(F.size("numbers")), F.max(F.size("distincts"))).first()
    n_numbers, n_distincts = (w or 0 for w in width)
    found = F.transform(leaves(F.col("ev")), lambda l: F.struct(
        column_name(l["path"]).alias("name"), dotted(l["path"]).alias("field"), l["v"].alias("v")))
    # Leaves and dimensions are used several times, so each is a column computed once per event.
    ev = _with_plans(events, plans, keys).withColumn("_found", found)
    ev = ev.withColumn("_dims", _dimensions(F.col("_found"), F.col("roles")))
    texts = F.transform("distincts", lambda m: raw_text(field_value(F.col("ev"), m["field"])))
    ids = [raw_text(J.member(F.col("ev"), *path)).alias(name) for name, path in IDENTITY_COLUMNS]
    rows = ev.select(*keys, "bucket", F.col("geohash").alias("Geohash"),
                     _told_apart(F.col("_dims")).cast(PACKED_TYPES["dims"]).alias("dims"), *ids,
                     _event_numbers(F.col("_found"), F.col("roles"), F.col("numbers")).alias("_n"), texts.alias("_t"))
    at = [F.get("_n", F.lit(i)) for i in range(n_numbers)]
    numbers = [F.struct(F.min(n["min"]), F.max(n["max"]), F.sum(n["sum"]), F.coalesce(F.sum(n["count"]), F.lit(0)))
               for n in at]
    distincts = [F.approx_count_distinct(F.get("_t", F.lit(i)), metric_rsd) for i in range(n_distincts)]
    return rows.groupBy(*keys, "bucket", "Geohash", "dims").agg(
        F.count(F.lit(1)).alias("event_count"),
        *[F.approx_count_distinct(name, identity_rsd).alias(name) for name, _ in IDENTITY_COLUMNS],
        F.array(*numbers).cast(PACKED_TYPES["numbers"]).alias("numbers"),
        F.array(*distincts).cast(PACKED_TYPES["distincts"]).alias("distincts"))


def _mean(n: Column) -> Column:
    return F.when(n["count"] > 0, n["sum"] / n["count"])


def _metric_value(n: Column, function: Column) -> Column:
    return (F.when(function == "min", n["min"]).when(function == "max", n["max"])
            .when(function == "sum", n["sum"]).when(function == "count", n["count"].cast("double"))
            .when(function == "avg", _mean(n)))


def long_form(packed: DataFrame, plans: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and statistic of a packed rollup.

    ``dimensions`` maps each dimension column to its text; ``statistic`` is
    ``event_count``, an identity column, a measure column the group has numbers for, or a
    configured metric (``Metadata_<field>_<function>``).
    """
    none = F.lit(None)

    def single(kind: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(kind), name, none, none, none, none, none, value).cast(STATISTIC)

    def number(slot: Column, i: Column) -> Column:
        n = F.get("_values", i)
        return F.when(slot["kind"] == "measure", F.struct(
            slot["kind"], slot["name"], n["min"], n["max"], _mean(n), n["sum"], n["count"], none)
            .cast(STATISTIC)).otherwise(single("metric", slot["name"], _metric_value(n, slot["function"])))
    rows = _with_plans(packed.withColumnsRenamed({"numbers": "_values", "distincts": "_estimates"}), plans, keys)
    fixed = F.array(single("count", F.lit("event_count"), F.col("event_count")),
                    *[single("distinct", F.lit(name), F.col(name)) for name, _ in IDENTITY_COLUMNS])
    statistics = F.concat(fixed, F.transform("numbers", number), F.transform(
        "distincts", lambda s, i: single("metric", s["name"], F.get("_estimates", i))))
    statistics = F.filter(statistics, lambda s: (s["kind"] != "measure") | (s["count"] > 0))
    return rows.select(*keys, "bucket", "Geohash", F.map_from_entries("dims").alias("dimensions"),
                       F.inline(statistics))


def wide_form(packed: DataFrame, plan: Row, dimensions: Iterable[str]) -> DataFrame:
    """The packed rows of one plan's groups with one column per dimension and aggregate.

    Columns: bucket, Geohash, the given dimensions, ``event_count``,
    ``<id>_approx_count_distinct``, ``<measure>_<function>`` and
    ``Metadata_<field>_<function>``. Booleans and long integers get their own type, other
    dimensions are text. Names that differ only in case would be one column to Spark, so
    the later ones get a number.
    """
    columns = [("bucket", F.col("bucket")), ("Geohash", F.col("Geohash"))]
    for name in sorted(dimensions):
        data_type = plan["roles"][name]["data_type"] if name in plan["roles"] else "string"
        value = F.col("_by_name")[name]
        typed = data_type == "boolean" or data_type.startswith("decimal")
        columns.append((name, value.try_cast(data_type) if typed else value))
    columns.append(("event_count", F.col("event_count")))
    columns += [(f"{name}_{DISTINCT}", F.col(name)) for name, _ in IDENTITY_COLUMNS]
    for i, slot in enumerate(plan["numbers"]):
        n = F.get("numbers", F.lit(i))
        if slot["kind"] == "metric":
            columns.append((slot["name"], _metric_value(n, F.lit(slot["function"]))))
            continue
        columns += [(f"{slot['name']}_{function}", value) for function, value in (
            ("min", n["min"]), ("max", n["max"]), ("avg", _mean(n)), ("sum", n["sum"]), ("count", n["count"]))]
    columns += [(slot["name"], F.get("distincts", F.lit(i))) for i, slot in enumerate(plan["distincts"])]
    taken: set[str] = set()
    named = []
    for name, value in columns:
        free, number = name, 2
        while free.lower() in taken:
            free, number = f"{name}_{number}", number + 1
        taken.add(free.lower())
        named.append(value.alias(free))
    return packed.withColumn("_by_name", F.map_from_entries("dims")).select(*named)
