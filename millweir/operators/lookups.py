"""Lookup file versioning, line validation and event enrichment.

Each version is a full snapshot that replaces the previous one. An event is therefore resolved to a
version before its key is looked up: a per-key as-of join would still match deleted keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions import json_text
from millweir.operators.joins import (
    MAX_BROADCAST_MARKS,
    as_of_join,
    get_latest_per_key,
    lookup_join,
)
from millweir.operators.layout import (
    collect_if_small,
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.operators.ordering import with_window_columns
from millweir.sources.scratch import materialize

MALFORMED_LINE = "malformed"
INCOMPLETE_LINE = "incomplete"
OnMiss = Literal["default", "null", "drop", "error"]


@dataclass(frozen=True)
class LookupFields:
    """The required fields of each lookup file line, and the default value for a lookup miss."""

    key: str = "user_id"
    values: tuple[str, ...] = ("first_name", "last_name")
    default: str = "unknown"

    @property
    def entry_schema(self) -> str:
        """The output schema of :func:`entries_of`, as a DDL string."""
        return ", ".join(
            [
                "upload_id bigint",
                *(f"`{name}` string" for name in (self.key, *self.values)),
            ]
        )


USER_NAMES = LookupFields()


def inline_or_materialize(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame for reuse: inline it as local data if it is small, otherwise materialize it."""
    collected = collect_if_small(df, MAX_BROADCAST_MARKS)
    return (
        materialize(df)
        if collected is None
        else df.sparkSession.createDataFrame(collected)
    )


def get_file_versions(uploads: DataFrame, object_name: str) -> DataFrame:
    """Return the ``upload_id`` and ``uploaded_ts`` of each distinct upload of one object."""
    object_uploads = uploads.where(F.col("object_name") == object_name)
    return inline_or_materialize(
        object_uploads.select("upload_id", "uploaded_ts").distinct()
    )


def with_version_numbers(versions: DataFrame) -> DataFrame:
    """Add a 1-based ``version_no``, plus ``next_upload_id`` and ``replaced_ts`` from the next version."""
    with_micros = versions.withColumn("_micros", F.unix_micros("uploaded_ts"))
    lead_columns = {
        "next_upload_id": F.col("upload_id"),
        "replaced_ts": F.col("uploaded_ts"),
    }
    numbered = with_window_columns(
        with_micros,
        [],
        ["_micros", "upload_id"],
        sums={"version_no": F.lit(1)},
        following=lead_columns,
    )
    return inline_or_materialize(numbered.drop("_micros"))


def get_first_version_ids(versions: DataFrame) -> list[int]:
    """Return the earliest version's id in a list, which is empty if there are no versions."""
    return [
        row.upload_id for row in versions.orderBy("uploaded_ts", "upload_id").take(1)
    ]


def get_latest_version_ids(versions: DataFrame) -> list[int]:
    """Return the latest version's id in a list, which is empty if there are no versions."""
    return [
        row.upload_id
        for row in versions.orderBy(F.desc("uploaded_ts"), F.desc("upload_id")).take(1)
    ]


def collect_version_ids(df: DataFrame) -> list[int]:
    """Collect the distinct ``upload_id`` values, each of which identifies a whole lookup file to read."""
    # collect_set ignores nulls. An explicit null filter would be pushed down and compute each row's id twice.
    return df.agg(F.collect_set("upload_id")).first()[0]


def get_version_ids_between(
    versions: DataFrame, start: datetime, end: datetime
) -> list[int]:
    """Return the ids of the versions in effect at any time from ``start`` through ``end``."""
    uploaded_ts = F.col("uploaded_ts")
    ids_at_start = get_latest_version_ids(versions.where(uploaded_ts <= F.lit(start)))
    return ids_at_start + collect_version_ids(
        versions.where((uploaded_ts > F.lit(start)) & (uploaded_ts <= F.lit(end)))
    )


def with_version_as_of(
    df: DataFrame, as_of: Column | str, versions: DataFrame, name: str = "upload_id"
) -> DataFrame:
    """Add column ``name`` with the id of the latest version uploaded at or before ``as_of``, or null if none."""
    version_times = versions.select(
        F.col("uploaded_ts").alias("_uploaded"), F.col("upload_id").alias(name)
    )
    return as_of_join(df, as_of, version_times, ["_uploaded", name])


def validate_lines(lines: DataFrame, fields: LookupFields = USER_NAMES) -> DataFrame:
    """Parse each ``line_text`` into string columns and add a rejection ``reason``, which is null for valid lines.

    A valid line is a JSON object with a non-null key. Its value fields may be null, but must be present.
    """
    field_names = (fields.key, *fields.values)
    line = F.col("_line")
    parsed = with_column_computed_once(
        repartition_for_parallelism(lines),
        "_line",
        json_text.extract_string_fields("line_text", field_names),
    )
    reason = F.when(line.isNull(), MALFORMED_LINE).when(
        line[fields.key].isNull(), INCOMPLETE_LINE
    )
    present_fields = json_text.get_field_names("line_text")
    for name in fields.values:
        reason = reason.when(
            line[name].isNull() & ~F.array_contains(present_fields, name),
            INCOMPLETE_LINE,
        )
    validated = with_column_computed_once(parsed, "reason", reason)
    return validated.select(
        *lines.columns, *(line[name].alias(name) for name in field_names), "reason"
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_lines`."""
    return validated.where(F.col("reason").isNull()).drop("reason", "line_text")


def filter_invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`validate_lines`, in the quarantine schema."""
    return validated.where(F.col("reason").isNotNull()).select(
        "upload_id", "position", "reason", "line_text"
    )


def entries_of(validated: DataFrame, fields: LookupFields = USER_NAMES) -> DataFrame:
    """Deduplicate valid lines by version and key, keeping the last occurrence in the file."""
    return get_latest_per_key(
        filter_valid_lines(validated), ["upload_id", fields.key], ["position"]
    ).drop("position")


def join_lookup_entries(
    events: DataFrame,
    entries: DataFrame,
    fields: LookupFields = USER_NAMES,
    on_miss: OnMiss = "default",
    *,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Enrich events with lookup values and a ``matched`` flag. Nulls in a matched entry are preserved.

    Events with an ``upload_id`` column are joined to that version; otherwise ``entries`` must contain a
    single version. Depending on ``on_miss``, an unmatched event gets the default value or nulls, is
    dropped, or fails the job. For ``traffic``, see :func:`millweir.operators.joins.salted_join`.
    """
    join_keys = (
        ["upload_id", fields.key] if "upload_id" in events.columns else [fields.key]
    )
    lookup = entries.select(*join_keys, F.struct(*fields.values).alias("_entry"))
    joined = lookup_join(
        events,
        lookup,
        join_keys,
        "inner" if on_miss == "drop" else "left",
        traffic=traffic,
    )
    matched = F.col("_entry").isNotNull()
    if on_miss == "error":
        matched = F.when(matched, True).otherwise(
            F.raise_error(F.concat(F.lit("no lookup entry for "), fields.key))
        )
    fallback = fields.default if on_miss == "default" else None
    values = {
        name: F.when(matched, F.col("_entry")[name]).otherwise(fallback)
        for name in fields.values
    }
    return joined.withColumns({"matched": matched, **values}).drop("_entry")


def with_merged_record(
    joined: DataFrame, field_name: str, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Add ``enriched``, the event payload with its ``field_name`` field set to the lookup result.

    ``joined`` is the output of :func:`join_lookup_entries`. The lookup result, which is also added as a column,
    is a JSON array of the entry's values, or the default as a JSON string for unmatched events.
    """
    entry_json = F.when(F.col("matched"), F.to_json(F.array(*fields.values))).otherwise(
        json.dumps(fields.default)
    )
    with_entry = joined.withColumn(field_name, entry_json)
    return with_entry.withColumn(
        "enriched", json_text.set_json_field("payload", field_name, F.col(field_name))
    )


def merge_table_row(
    events: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``table``, which must have one row per key. Added columns are null for unmatched events.

    For columns on both sides, the event's value takes precedence unless it is null.
    """
    value_columns = [name for name in table.columns if name not in join_keys]
    joined = lookup_join(
        events,
        table.select(*join_keys, F.struct(*value_columns).alias("_row")),
        join_keys,
    )
    row = F.col("_row")
    merged = {
        name: F.coalesce(name, row[name]) if name in events.columns else row[name]
        for name in value_columns
    }
    return joined.withColumns(merged).drop("_row")
