"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from forgelens.schemas import BIGINT, STRING, struct

# By default the parser rejects valid JSON that is very long or deeply nested.
JSON_PARSER_LIMITS = {
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": "1000000",
    "maxNumLen": "100000",
}

_STRICT_JSON_OPTIONS = {
    **JSON_PARSER_LIMITS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` as exactly one JSON object matching `schema`, returning null otherwise.

    On its own, `from_json` ignores content after the first value and turns type mismatches into
    nulls. To detect both, the text is wrapped in an envelope with a corrupt record column and a
    trailing checksum of the text. The parser only reaches the checksum if the text is a single
    complete value, and the text cannot forge it because it would have to contain its own hash.
    """
    checksum = xxhash64(text)
    envelope = from_json(
        concat(lit('{"_values":['), text, lit(',null],"_seal":'), checksum, lit("}")),
        struct(_values=ArrayType(schema), _seal=BIGINT, _error=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        is_valid = parsed["_error"].isNull() & (parsed["_seal"] == checksum)
        return when(is_valid & (size(parsed["_values"]) == 2), parsed["_values"][0])

    return transform(array(envelope), extract_payload)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not each recompute it."""
    return explode(array(expr))
