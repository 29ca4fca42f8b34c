"""Decode topic messages into typed columns. Malformed payloads never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, shiftleft, when

from hailstat.functions.events import has_valid_timestamp
from hailstat.functions.json_text import parse_object, typed_fields
from hailstat.schemas import (
    COST_SCHEMA,
    EVENT_PAYLOAD_SCHEMA,
    MESSAGE_KEY_SCHEMA,
    Columns,
)

ENVELOPE_COLUMNS = (*MESSAGE_KEY_SCHEMA, "arrived_at")

# A message id packs a flag bit, a 16-bit partition and a 46-bit offset.
_MESSAGE_ID_BASE = 1 << 62
_OFFSET_BITS = 46


def message_id() -> Column:
    """Return a message's row id, stable across replays and greater than any imported row's id."""
    packed_key = shiftleft("partition_id", _OFFSET_BITS).bitwiseOR(col("msg_offset"))
    return packed_key.bitwiseOR(_MESSAGE_ID_BASE)


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Decode each message's payload fields, leaving them all null if it is `malformed`."""
    return _decode(messages, EVENT_PAYLOAD_SCHEMA).select(
        *ENVELOPE_COLUMNS, *EVENT_PAYLOAD_SCHEMA, "malformed"
    )


def decode_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode only `vehicle_id` and the given fields, returning one row per message."""
    schema = {name: EVENT_PAYLOAD_SCHEMA[name] for name in ("vehicle_id", *fields)}
    return _decode(messages, schema).select(*ENVELOPE_COLUMNS, *schema)


def events(messages: DataFrame, *fields: str) -> DataFrame:
    """Apply `decode_fields` and keep the messages with a non-null `vehicle_id`."""
    return decode_fields(messages, *fields).filter(isnotnull("vehicle_id"))


def timestamped_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the `events` that have a valid timestamp."""
    return events(messages, "timestamp", *fields).filter(has_valid_timestamp())


def validate_telemetry(messages: DataFrame, needs_day: bool = False) -> DataFrame:
    """Decode messages and set `reason` to each one's most severe validation error.

    A message is `rejected` if it has no `vehicle_id`, or no `sim_day` when `needs_day` is set.
    Less severe errors only leave fields null. The raw payload of error-free messages is set to
    null to keep cached batches small.
    """
    no_vehicle = col("vehicle_id").isNull()
    no_day = col("sim_day").isNull() & needs_day
    reason = (
        _parse_failure_reason()
        .when(no_vehicle, "no_vehicle")
        .when(no_day, "no_day")
        .when(col("mistyped"), "wrong_type")
        .when(col("timestamp").isNull(), "no_timestamp")
    )
    return _validate_messages(
        messages, EVENT_PAYLOAD_SCHEMA, reason, rejected=no_vehicle | no_day
    )


def validate_costs(messages: DataFrame) -> DataFrame:
    """Validate cost messages like `validate_telemetry`, requiring `vehicle_id` and `sim_day`."""
    no_vehicle = col("vehicle_id").isNull()
    no_day = col("sim_day").isNull()
    reason = (
        _parse_failure_reason()
        .when(no_vehicle, "no_vehicle")
        .when(no_day, "no_day")
        .when(col("mistyped"), "wrong_type")
    )
    return _validate_messages(
        messages, COST_SCHEMA, reason, rejected=no_vehicle | no_day
    )


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that were not rejected, for downstream processing."""
    return validated.filter(~col("rejected")).drop("reason", "rejected", "payload")


def invalid_messages(validated: DataFrame) -> DataFrame:
    """Return messages with validation errors for quarantine, including their raw payload."""
    return validated.filter(col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason", "rejected", "payload"
    )


def _decode(messages: DataFrame, schema: Columns) -> DataFrame:
    return parse_object(messages, "payload", schema).select(
        *ENVELOPE_COLUMNS,
        "payload",
        *typed_fields("document", schema),
        col("document").isNull().alias("malformed"),
        "mistyped",
    )


def _parse_failure_reason() -> Column:
    has_text = col("payload").rlike(r"[^ \t\r\n]")
    return when(col("malformed"), when(has_text, "malformed").otherwise("empty"))


def _validate_messages(
    messages: DataFrame, schema: Columns, reason: Column, rejected: Column
) -> DataFrame:
    validated = _decode(messages, schema).withColumns(
        {"reason": reason, "rejected": rejected}
    )
    invalid_payload = when(col("reason").isNotNull(), col("payload")).alias("payload")
    return validated.select(
        *ENVELOPE_COLUMNS, *schema, "reason", "rejected", invalid_payload
    )
