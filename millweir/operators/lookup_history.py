"""Change tracking across the versions of a lookup file.

``versions`` is always the result of :func:`millweir.operators.lookups.with_version_numbers`. A key has
at most one entry per version, so per-key group sizes are bounded by the number of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millweir.functions.arrays import count_leading
from millweir.functions.times import seconds_between
from millweir.operators.joins import as_of_join, lookup_join
from millweir.operators.lookups import (
    INCOMPLETE_LINE,
    MALFORMED_LINE,
    USER_NAMES,
    LookupFields,
)
from millweir.sources.scratch import materialize


def build_change_feed(
    entries: DataFrame, versions: DataFrame, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Return the keys that each version adds, removes or changes, with their ``old_`` and ``new_`` values.

    Each entry is emitted as the after image of its own version and the before image of the next one,
    so the entries are scanned once and no self-join is needed.
    """
    values = F.struct(*fields.values)
    row_images = F.array(
        F.struct("upload_id", F.lit(None).alias("old"), values.alias("new")),
        F.struct(
            F.col("next_upload_id").alias("upload_id"),
            values.alias("old"),
            F.lit(None).alias("new"),
        ),
    )
    paired = (
        entries.join(versions, "upload_id")
        .select(fields.key, F.inline(row_images))
        .where(F.col("upload_id").isNotNull())
        .groupBy("upload_id", fields.key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    return paired.where(~old.eqNullSafe(new)).select(
        "upload_id",
        fields.key,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in fields.values
        ),
    )


def build_validity_periods(
    entries: DataFrame, versions: DataFrame, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and run of consecutive versions with unchanged values."""
    key_values_window = Window.partitionBy(fields.key, *fields.values).orderBy(
        "version_no"
    )
    island_id = F.col("version_no") - F.row_number().over(key_values_window)
    return (
        entries.join(versions, "upload_id")
        .withColumn("_run", island_id)
        .groupBy(fields.key, *fields.values, "_run")
        .agg(
            F.min_by("upload_id", "version_no").alias("from_upload_id"),
            F.min("uploaded_ts").alias("valid_from"),
            F.max_by("replaced_ts", "version_no").alias("valid_to"),
            F.count("*").cast("int").alias("versions"),
        )
        .select(
            fields.key,
            "from_upload_id",
            "valid_from",
            "valid_to",
            *fields.values,
            "versions",
        )
    )


def backfill_lookup_misses(
    events: DataFrame, periods: DataFrame, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Backfill unmatched events from the first later version that contains their key.

    Sets ``repaired_upload_id`` and ``wait_s``. If there is no such version, both are null and the
    values are unchanged. ``periods`` is the result of :func:`build_validity_periods`.
    """
    period_starts = F.sort_array(
        F.collect_list(F.struct("valid_from", "from_upload_id", *fields.values))
    )
    joined = lookup_join(
        events,
        periods.groupBy(fields.key).agg(period_starts.alias("_starts")),
        [fields.key],
    )
    next_period_index = count_leading(
        F.col("_starts"), lambda period: period["valid_from"] <= F.col("publish_ts")
    )
    next_period = F.col("_fix")
    updates = {
        "repaired_upload_id": next_period["from_upload_id"],
        "wait_s": seconds_between("publish_ts", next_period["valid_from"]),
        **{
            name: F.when(next_period.isNull(), F.col(name)).otherwise(next_period[name])
            for name in fields.values
        },
    }
    return (
        joined.withColumn("_fix", F.get("_starts", next_period_index))
        .withColumns(updates)
        .drop("_starts", "_fix")
    )


def build_strict_load_report(
    validated_lines: DataFrame, versions: DataFrame, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Report each version's load status: any invalid line fails it, and the last valid version keeps serving.

    ``first_bad`` holds the ``position`` and ``line_text`` of a failed version's first invalid line.
    """
    is_invalid = F.col("reason").isNotNull()
    count_columns = ["line_count", "malformed", "incomplete", "key_count"]
    version_stats = validated_lines.groupBy("upload_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("reason") == MALFORMED_LINE).alias("malformed"),
        F.count_if(F.col("reason") == INCOMPLETE_LINE).alias("incomplete"),
        F.count_distinct(F.when(~is_invalid, F.col(fields.key))).alias("key_count"),
        F.min(F.when(is_invalid, F.struct("position", "line_text"))).alias("first_bad"),
    )
    version_statuses = materialize(
        versions.select("upload_id", "version_no")
        .join(version_stats, "upload_id", "left")
        .fillna(0, count_columns)
        .withColumn(
            "status", F.when(F.col("first_bad").isNull(), "loaded").otherwise("failed")
        )
    )
    serving_upload_id = F.col("upload_id").alias("serving_upload_id")
    loaded_versions = version_statuses.where(F.col("status") == "loaded").select(
        "version_no", serving_upload_id
    )
    return as_of_join(
        version_statuses, "version_no", loaded_versions, ["version_no"]
    ).drop("version_no")


def upsert_entries(
    target: DataFrame, entries: DataFrame, fields: LookupFields = USER_NAMES
) -> DataFrame:
    """Upsert one version's entries into a table with one row per key, recording each key's ``outcome``."""
    old, new = F.col("old"), F.col("new")
    joined = target.select(fields.key, F.struct(*fields.values).alias("old")).join(
        entries.select(fields.key, F.struct(*fields.values).alias("new")),
        fields.key,
        "full",
    )
    matched_outcome = F.when(old == new, "unchanged").otherwise("updated")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise(matched_outcome)
    )
    merged = F.coalesce(new, old)
    return joined.select(
        fields.key,
        *(merged[name].alias(name) for name in fields.values),
        outcome.alias("outcome"),
    )
