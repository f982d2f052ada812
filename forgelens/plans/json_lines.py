"""Validation of archive shards that are delivered as JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from forgelens import schemas
from forgelens.functions.events import TRACKED_TYPES
from forgelens.functions.json_text import evaluate_once, parse_json_object
from forgelens.plans.flatten import NESTED_FIELDS
from forgelens.schemas import STRING, struct

ACCEPTED = "accepted"
SKIPPED = "skipped"
INVALID = "invalid"
MALFORMED = "malformed"
QUARANTINED = (MALFORMED, INVALID)
STATUSES = (ACCEPTED, SKIPPED, *QUARANTINED)

# Archive schema for parsing JSON lines: `created_at` stays a string until its format is validated.
LINE_SCHEMA = struct(
    id=STRING, type=STRING, actor=schemas.ACTOR, repo=schemas.REPO, created_at=STRING
)

_DIGITS_PATTERN = r"\A[0-9]+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)\z"
)


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(sql_type))


def validate_lines(lines: DataFrame, types: Sequence[str] = TRACKED_TYPES) -> DataFrame:
    """Assign each line the first `status` that applies.

    * malformed: it is not a single complete JSON object.
    * skipped: its event type is not tracked.
    * invalid: its ID, timestamp, actor or repository is present but has the wrong format.
    * accepted: none of the above.

    Accepted lines populate the flat event columns. Malformed and invalid ones keep their `line`.
    All other columns are passed through.
    """
    line = col("line")
    event = col("event")
    status = col("status")
    # Reparse only lines that do not match the schema, to check whether they are JSON objects.
    type_struct = when(
        event.isNotNull(), F.struct(event["type"].alias("type"))
    ).otherwise(parse_json_object(line, struct(type=STRING)))
    parsed_timestamp = _cast_if_matches(
        event["created_at"], _ISO_TIMESTAMP_PATTERN, "timestamp"
    )
    invalid_id = (
        event["id"].isNotNull()
        & _cast_if_matches(event["id"], _DIGITS_PATTERN, "bigint").isNull()
    )
    invalid_timestamp = event["created_at"].isNotNull() & col("instant").isNull()
    status_expr = (
        when(col("outline").isNull(), MALFORMED)
        .when(~coalesce(col("outline.type").isin(*types), lit(False)), SKIPPED)
        .when(event.isNull() | invalid_id | invalid_timestamp, INVALID)
        .otherwise(ACCEPTED)
    )
    sources = {
        name: f"event.{NESTED_FIELDS.get(name, name)}"
        for name in schemas.FLAT_EVENT.names
    }
    sources["created_at"] = "instant"
    return (
        lines.withColumn("event", evaluate_once(parse_json_object(line, LINE_SCHEMA)))
        .withColumns({"outline": type_struct, "instant": parsed_timestamp})
        .withColumn("status", status_expr)
        .select(
            *lines.drop("line").columns,
            "status",
            *[
                when(status == ACCEPTED, col(path)).alias(name)
                for name, path in sources.items()
            ],
            when(status.isin(*QUARANTINED), line).alias("line"),
        )
    )
