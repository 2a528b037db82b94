"""Validating, decoding and repairing the JSON payloads of queue messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, VariantType

from millweir.functions import json_text
from millweir.functions.arrays import bind
from millweir.functions.templates import render_template
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.session import VARIANT_SETTINGS, has_settings
from millweir.sources.scratch import materialize

MALFORMED = "malformed json"
MISSING_KEY = "missing key"
DEAD_LETTER_SCHEMA = "message_id bigint, publish_ts timestamp, reason string, payload string, message string"
_REJECTION_TEMPLATE = "error '{reason}' for {payload}"


def validate_messages(
    messages: DataFrame, key: str, payload_fields: Sequence[str] = ()
) -> DataFrame:
    """Extract ``key`` and ``payload_fields`` from the payload as string columns and add a rejection ``reason``.

    The reason is null for a JSON object whose key is present and non-null; ``""``, ``0`` and ``false``
    are valid keys. Each payload is parsed once, and invalid payloads never fail the job.
    """
    field_names = list(dict.fromkeys([key, *payload_fields]))
    if collisions := set(field_names) & {*messages.columns, "reason"}:
        raise ValueError(
            f"payload members would hide columns of the message: {sorted(collisions)}"
        )
    event = F.col("_event")
    reason = F.when(event.isNull(), MALFORMED).when(event[key].isNull(), MISSING_KEY)
    parsed = with_column_computed_once(
        repartition_for_parallelism(messages),
        "_event",
        json_text.extract_string_fields("payload", field_names),
    )
    return parsed.select(
        *messages.columns,
        *(event[name].alias(name) for name in field_names),
        reason.alias("reason"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_messages`."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`validate_messages`, with the reason, payload and a log message."""
    log_message = render_template(
        _REJECTION_TEMPLATE,
        reason=F.col("reason"),
        payload=F.coalesce("payload", F.lit("")),
    )
    rejected = validated.where(F.col("reason").isNotNull())
    return rejected.select(
        "message_id", "publish_ts", "reason", "payload", log_message.alias("message")
    )


def get_distinct_events(
    messages: DataFrame,
    key: str,
    payload_fields: Sequence[str] = (),
    columns: Sequence[str] = ("publish_ts",),
) -> DataFrame:
    """Return deduplicated valid messages. Only the selected payload fields and message ``columns`` are shuffled."""
    projected = messages.select(*dict.fromkeys(["message_id", *columns, "payload"]))
    return (
        accepted(validate_messages(projected, key, payload_fields))
        .select("message_id", *columns, key, *payload_fields)
        .distinct()
    )


def _require_variant_settings(df: DataFrame) -> None:
    if not has_settings(df.sparkSession, VARIANT_SETTINGS):
        raise ValueError(
            f"payloads with a repeated name would be lost; use a session with {VARIANT_SETTINGS}"
        )


def with_members(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload is a JSON object, and add all its fields as the variant map ``members``.

    The session needs :data:`millweir.session.VARIANT_SETTINGS`. A variant can't hold an object nested about
    1,000 levels deep or with a field name of over 50,000 characters, so such messages are also dropped.
    """
    _require_variant_settings(messages)
    field_map = json_text.variant_to_map(
        json_text.parse_json_strict("payload", VariantType())
    )
    return with_column_computed_once(
        repartition_for_parallelism(messages), "members", field_map
    ).where(F.col("members").isNotNull())


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON field to an output column, with an optional variant decoder (default: string)."""

    column: str
    member: str
    read: Callable[[Column], Column] | None = None

    def value(self) -> Column:
        """Return the expression that extracts this field from the output of :func:`with_members`."""
        variant = F.col("members")[self.member]
        if self.read is not None:
            return self.read(variant)
        # Variants reorder fields and reformat numbers, so the rare non-string value is read from the raw payload.
        raw_value = F.when(
            variant.isNotNull(),
            json_text.extract_string_fields("payload", [self.member])[self.member],
        )
        return F.coalesce(json_text.as_string(variant), raw_value)


def parse_typed_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each JSON object's declared fields and list its undeclared field names in ``other_members``.

    A type mismatch produces null in that field's column and never drops the row.
    """
    declared = F.array(*(F.lit(field.member) for field in fields))
    undeclared = F.sort_array(F.array_except(F.map_keys("members"), declared))
    return with_members(messages.select("message_id", "payload")).select(
        "message_id",
        *(field.value().alias(field.column) for field in fields),
        undeclared.alias("other_members"),
    )


def profile_members(messages: DataFrame) -> DataFrame:
    """Return the distinct message count, share and first and last publish time per field name and JSON type."""
    payload_schema = F.transform(
        F.map_entries("members"),
        lambda entry: F.struct(
            entry["key"].alias("member_name"),
            json_text.json_type(entry["value"]).alias("json_type"),
        ),
    )
    parsed = with_members(messages.select("message_id", "publish_ts", "payload"))
    schema_stats = materialize(
        parsed.select("message_id", "publish_ts", payload_schema.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(F.count("*"), F.min("publish_ts"), F.max("publish_ts"))
        .toDF("shape", "messages", "first_ts", "last_ts")
    )
    field_stats = (
        schema_stats.select(F.inline("shape"), "messages", "first_ts", "last_ts")
        .groupBy("member_name", "json_type")
        .agg(F.sum("messages"), F.min("first_ts"), F.max("last_ts"))
        .toDF("member_name", "json_type", "messages", "first_ts", "last_ts")
    )
    share = F.col("messages") / schema_stats.agg(F.sum("messages")).scalar()
    return field_stats.select(
        "member_name",
        "json_type",
        "messages",
        share.alias("share"),
        "first_ts",
        "last_ts",
    )


def recover_events(
    rejected: DataFrame,
    key: str,
    key_aliases: Sequence[str],
    payload_fields: Sequence[str],
) -> DataFrame:
    """Recover events from dead letters that use an alias for ``key`` or contain an array of events.

    Returns one row per ``message_id`` and ``element_no``; ``payload`` is the individual event's JSON object.
    """
    _require_variant_settings(rejected)

    def extract_json_objects(variants: Column) -> Column:
        texts = json_text.parse_json_strict("payload", ArrayType(StringType()))
        return F.zip_with(
            variants,
            texts,
            lambda variant, text: F.when(
                json_text.json_type(variant) == "object", text
            ),
        )

    batched_events = bind(
        json_text.parse_json_strict("payload", ArrayType(VariantType())),
        extract_json_objects,
    )
    is_array = F.col("payload").rlike(r"^\s*\[")
    candidates = F.when(F.col("reason") == MISSING_KEY, F.array("payload")).when(
        is_array, batched_events
    )
    exploded = rejected.select(
        "message_id", F.posexplode(candidates).alias("element_no", "payload")
    )
    parsed = with_column_computed_once(
        exploded,
        "_event",
        json_text.extract_string_fields(
            "payload", [key, *key_aliases, *payload_fields]
        ),
    )
    event = F.col("_event")
    events = parsed.select(
        *exploded.columns,
        F.coalesce(*(event[name] for name in (key, *key_aliases))).alias(key),
        *(event[name].alias(name) for name in payload_fields),
    )
    return events.where(F.col(key).isNotNull()).distinct()
