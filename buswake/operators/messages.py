"""Encode and decode feed messages: one JSON object per ping and one tab-separated line per stop event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    get,
    lit,
    nullif,
    rtrim,
    size,
    split,
    struct,
    to_json,
    when,
)

from buswake import schemas
from buswake.functions import json_text, text
from buswake.functions.planning import with_pushdown_barrier
from buswake.operators.joins import first_per_key

# Zero-based index of each field in a stop message. The trip ID is always the last field.
STOP_FIELD_INDEXES = {
    "vehicle_number": 0,
    "route_number": 3,
    "direction": 4,
    "service_key": 5,
}
MIN_STOP_FIELDS = 7


def encode_pings(raw_pings: DataFrame) -> DataFrame:
    """Serialise raw pings as JSON messages. NaN and infinity become null because JSON does not support them."""
    fields = [
        (text.finite_or_null(col(name)) if dtype == "double" else col(name)).alias(
            name.upper()
        )
        for name, dtype in schemas.PING_FIELDS.items()
    ]
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return raw_pings.select("ingest_seq", "arrival_ts", payload.alias("payload"))


def decode_pings(messages: DataFrame) -> DataFrame:
    """Parse the eight ping fields and add ``accepted``, which is true if the payload is one complete JSON object.

    A field that is missing, NaN or of the wrong JSON type becomes null without affecting the others.
    """
    ping = json_text.parse_object(
        "payload", {name.upper(): dtype for name, dtype in schemas.PING_FIELDS.items()}
    )
    fields = [f"ping.{name.upper()} AS {name}" for name in schemas.PING_FIELDS]
    parsed = messages.withColumn("ping", with_pushdown_barrier(ping))
    return parsed.selectExpr(*messages.columns, "ping IS NOT NULL AS accepted", *fields)


def nullify_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for accepted pings. Rejected messages keep it, as they have no parsed fields."""
    return decoded.withColumn("payload", expr("IF(accepted, NULL, payload)"))


def decode_stop_events(messages: DataFrame) -> DataFrame:
    """Parse the five stop event columns. Rejected messages get nulls and a ``reject_reason``.

    Only line endings are stripped, so an empty first field does not shift the others.
    """
    cells = col("cells")
    column_types = schemas.parse_column_types(schemas.STOP_EVENT_SCHEMA)
    has_min_fields = size(cells) >= MIN_STOP_FIELDS

    def parse_field(name: str) -> Column:
        cell = get(cells, STOP_FIELD_INDEXES[name])
        return (
            nullif(cell, lit(""))
            if column_types[name] == "string"
            else text.to_integer(cell, column_types[name])
        )

    is_accepted = col("trip_id").isNotNull()
    return (
        messages.withColumn("cells", split(rtrim("payload", lit("\r\n")), "\t"))
        .withColumn(
            "trip_id",
            when(
                has_min_fields,
                text.to_integer(element_at(cells, -1), column_types["trip_id"]),
            ),
        )
        .select(
            *messages.columns,
            when(is_accepted, None)
            .when(has_min_fields, "bad_trip_id")
            .otherwise("too_few_cells")
            .alias("reject_reason"),
            "trip_id",
            *[
                when(is_accepted, parse_field(name)).alias(name)
                for name in column_types
                if name in STOP_FIELD_INDEXES
            ],
        )
    )


def deduplicate_stop_events(decoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first accepted stop event per batch and trip in arrival order, regardless of vehicle."""
    accepted = decoded.where("trip_id IS NOT NULL").select(
        *schemas.column_names(schemas.STOP_EVENT_SCHEMA), *by, "ingest_seq"
    )
    return first_per_key(accepted, [*by, "trip_id"], "ingest_seq").drop("ingest_seq")
