"""Schema inference for JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    is_variant_null,
    lit,
    lower,
    map_entries,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from forgelens.functions.json_text import evaluate_once, parse_json_object
from forgelens.functions.measures import has_multiple_values
from forgelens.operators.joins import skew_join
from forgelens.schemas import STRING, struct
from forgelens.scratch import materialize
from forgelens.session import set_missing_configs

_ROOT_PATH = "$"
_FIELDS_SCHEMA = "array<struct<path: string, json_type: string>>"


def discover_schema(lines: DataFrame) -> DataFrame:
    """Count lines per event type, JSON path and JSON type.

    `share` is the fraction of the event type's lines, and `type_conflict` flags paths with multiple
    non-null types across all lines. Duplicate keys use their last value. Lines that are not a
    single JSON object, or exceed the parser's nesting limit of 1,000 levels, are excluded.
    """
    set_missing_configs(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    line, record = col("line"), col("record")
    is_object = parse_json_object(line, struct(type=STRING)).isNotNull()
    event_type = try_variant_get(record, "$.type", "variant")
    # Wrap the event type in a struct to make the join below null-safe.
    event_key = F.struct(
        when(_json_type(event_type) == "string", event_type.cast("string")).alias(
            "event_type"
        )
    )
    counts = materialize(
        lines.select(
            evaluate_once(when(is_object, try_parse_json(line))).alias("record")
        )
        .filter(record.isNotNull())
        .select(event_key.alias("event"), inline(_extract_fields(record)))
        .groupBy("event", "path", "json_type")
        .agg(count("*").alias("lines"))
    )
    is_root = col("path") == _ROOT_PATH
    json_type = col("json_type")
    totals = counts.filter(is_root).select("event", col("lines").alias("all_lines"))
    conflicts = counts.groupBy("path").agg(
        has_multiple_values(when(json_type != "null", json_type)).alias("type_conflict")
    )
    return skew_join(
        skew_join(counts.filter(~is_root), totals, "event"), conflicts, "path"
    ).select(
        "event.event_type",
        "path",
        "json_type",
        "lines",
        (col("lines") / col("all_lines")).alias("share"),
        "type_conflict",
    )


def _json_type(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(value.isNull() | is_variant_null(value), "null")
        .when(type_name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), lower(type_name))
        .otherwise("number")
    )


def _build_node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), _json_type(value).alias("json_type"), value.alias("value")
    )


def _child_nodes(node: Column) -> Column:
    members = transform(
        map_entries(node["value"].cast("map<string, variant>")),
        lambda member: _build_node(
            concat(node["path"], lit("."), member["key"]), member["value"]
        ),
    )
    elements = transform(
        node["value"].cast("array<variant>"),
        lambda element: _build_node(concat(node["path"], lit("[]")), element),
    )
    json_type = node["json_type"]
    return (
        when(json_type == "object", members)
        .when(json_type == "array", elements)
        .otherwise(array())
    )


def _extract_fields(record: Column) -> Column:
    """List a record's distinct paths and types using a breadth-first traversal."""

    def build_state(nodes: Column, fields: Column) -> Column:
        return F.struct(nodes.alias("level"), fields.alias("found"))

    def visit_level(acc: Column, _: Column) -> Column:
        level_fields = transform(acc["level"], lambda node: node.dropFields("value"))
        children = flatten(transform(acc["level"], _child_nodes))
        next_state = build_state(children, concat(acc["found"], level_fields))
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    def dedup_sorted(fields: Column) -> Column:
        """Deduplicate a sorted array. `array_distinct` would compare every pair of structs."""
        return F.filter(fields, lambda field, i: ~field.eqNullSafe(get(fields, i - 1)))

    # The number of opening brackets and braces is an upper bound on the nesting depth.
    steps = sequence(lit(0), regexp_count(to_json(record), lit(r"[\[{]")))
    initial_state = build_state(
        array(_build_node(lit(_ROOT_PATH), record)), array().cast(_FIELDS_SCHEMA)
    )
    fields = aggregate(steps, initial_state, visit_level)["found"]
    return transform(array(sort_array(fields)), dedup_sorted)[0]
