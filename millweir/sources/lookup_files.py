"""Sources for versioned, newline-delimited JSON lookup files.

Every call re-reads storage, so a running job picks up newly uploaded versions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join
from millweir.operators.lookups import (
    USER_NAMES,
    LookupFields,
    validate_lines,
    entries_of,
    get_file_versions,
    get_latest_version_ids,
)
from millweir.sources import files, scratch
from millweir.sources.datasets import SCHEMAS
from millweir.sources.tables import BatchTable, create_empty_df

_LINE_SCHEMA = (
    "position struct<file: string, offset: bigint, line: bigint>, line_text string"
)


class LookupFile(Protocol):
    """Interface for reading a lookup file and its version history."""

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return the ``upload_id`` and ``uploaded_ts`` of each version."""

    def lines(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        """Return ``upload_id``, ``line_text`` and the per-version sort key ``position`` for the given versions."""


def read_lines(
    spark: SparkSession, paths: Sequence[str], base_path: str | None = None
) -> DataFrame:
    """Read text files in parallel splits, adding a ``position`` column that records the line order.

    Lines are left as raw text for :func:`millweir.operators.lookups.validate_lines` to parse. Spark's JSON
    reader would skip blank lines, accept trailing text, and treat a missing field as null.
    """
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    position = F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines_df = reader.text(list(paths), lineSep="\n")
    return lines_df.withColumn("position", position).withColumnRenamed(
        "value", "line_text"
    )


def _read_version_folders(
    spark: SparkSession, folder: str, upload_ids: Collection[int]
) -> DataFrame:
    if not upload_ids:
        return create_empty_df(spark, f"upload_id bigint, {_LINE_SCHEMA}")
    lines_df = read_lines(
        spark,
        [f"{folder}/upload_id={upload_id}" for upload_id in upload_ids],
        base_path=folder,
    )
    if "upload_id" not in lines_df.columns:
        return create_empty_df(spark, f"upload_id bigint, {_LINE_SCHEMA}")
    return lines_df.select(F.col("upload_id").cast("bigint"), "position", "line_text")


def _read_uploaded_versions(
    spark: SparkSession, uploads_path: str, object_name: str
) -> DataFrame:
    return get_file_versions(
        spark.read.schema(SCHEMAS["lookup_uploads"]).parquet(uploads_path), object_name
    )


@dataclass(frozen=True)
class VersionFolders:
    """Lookup source backed by an uploads table, with each version's files in ``<folder>/upload_id=<id>/``."""

    uploads_path: str
    folder: str
    object_name: str

    def versions(self, spark: SparkSession) -> DataFrame:
        return _read_uploaded_versions(spark, self.uploads_path, self.object_name)

    def lines(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        return _read_version_folders(spark, self.folder, upload_ids)


@dataclass(frozen=True)
class LineArchive:
    """Lookup source backed by an uploads table and a table of numbered lines for all versions."""

    uploads_path: str
    lines_path: str
    object_name: str

    def versions(self, spark: SparkSession) -> DataFrame:
        return _read_uploaded_versions(spark, self.uploads_path, self.object_name)

    def lines(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        return self.all_lines(spark).where(F.col("upload_id").isin(list(upload_ids)))

    def all_lines(self, spark: SparkSession) -> DataFrame:
        """Return the archived lines of all uploads, regardless of ``object_name``."""
        archive_df = spark.read.schema(SCHEMAS["lookup_lines"]).parquet(self.lines_path)
        return archive_df.withColumnRenamed("line_no", "position")

    def all_entries(
        self, spark: SparkSession, fields: LookupFields = USER_NAMES
    ) -> DataFrame:
        """Return the lookup entries of all uploads."""
        return entries_of(validate_lines(self.all_lines(spark), fields), fields)

    def entries(
        self,
        spark: SparkSession,
        upload_ids: Collection[int],
        fields: LookupFields = USER_NAMES,
    ) -> DataFrame:
        """Return the lookup entries of the given versions, reading only their lines."""
        return entries_of(validate_lines(self.lines(spark, upload_ids), fields), fields)

    def newest_entries(
        self, spark: SparkSession, fields: LookupFields = USER_NAMES
    ) -> DataFrame:
        """Return the lookup entries of the latest version."""
        return self.entries(spark, get_latest_version_ids(self.versions(spark)), fields)


@dataclass(frozen=True)
class RestoredArchive:
    """Lookup source that restores archived versions to text files on demand.

    This lets a replay of archived traffic read its lookup exactly as the live job does.
    """

    archive: LineArchive

    def versions(self, spark: SparkSession) -> DataFrame:
        return self.archive.versions(spark)

    def lines(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        folder = scratch.new_temporary_path(spark, "lookup_files")
        sorted_df = self.archive.lines(spark, upload_ids).orderBy(
            "upload_id", "position"
        )
        sorted_df.select("upload_id", _normalize_line_text()).write.partitionBy(
            "upload_id"
        ).text(folder)
        partition_names = set(files.list_folder(spark, folder))
        return _read_version_folders(
            spark,
            folder,
            [i for i in upload_ids if f"upload_id={i}" in partition_names],
        )

    def first_line_numbers(self, restored_df: DataFrame) -> DataFrame:
        """Look up the lowest archived ``line_no`` per ``(upload_id, line_text)``. Restored files lack line numbers."""
        lines_df = self.archive.all_lines(restored_df.sparkSession).withColumn(
            "line_text", _normalize_line_text()
        )
        keys = ["upload_id", "line_text"]
        return (
            lookup_join(lines_df, restored_df, keys, "semi")
            .groupBy(*keys)
            .agg(F.min("position").alias("line_no"))
        )


def _normalize_line_text() -> Column:
    """Normalize ``line_text`` so that it round-trips through a text file as a single, equivalent line.

    Line feeds become carriage returns, which JSON treats the same way. A leading byte order mark is
    prefixed with a space because the reader would otherwise strip it.
    """
    text = F.replace("line_text", F.lit("\n"), F.lit("\r"))
    return F.when(
        F.col("line_text").startswith("\ufeff"), F.concat(F.lit(" "), text)
    ).otherwise(text)


@dataclass(frozen=True)
class ReplacedFile:
    """Lookup source for a file that is overwritten in place. Each observed version is snapshotted to ``history``.

    The file's modification time serves as both the version's timestamp and its ID (in epoch milliseconds).
    The first snapshot also applies to all earlier timestamps, since the file's prior contents are unknown.
    """

    path: str
    history: str

    def versions(self, spark: SparkSession) -> DataFrame:
        history_table = BatchTable(self.history)
        modified_millis = files.get_modified_millis(spark, self.path)
        if not history_table.has_batch(spark, modified_millis):
            history_table.append_once(read_lines(spark, [self.path]), modified_millis)
        upload_ids = history_table.batch_ids(spark)
        upload_id = F.col("upload_id")
        valid_from = F.timestamp_millis(
            F.when(upload_id == upload_ids[0], 0).otherwise(upload_id)
        )
        versions_df = spark.range(1).select(
            F.explode(F.lit(upload_ids).cast("array<bigint>")).alias("upload_id")
        )
        return versions_df.withColumn("uploaded_ts", valid_from)

    def lines(self, spark: SparkSession, upload_ids: Collection[int]) -> DataFrame:
        history_df = (
            BatchTable(self.history)
            .read(spark, _LINE_SCHEMA)
            .withColumnRenamed("batch_id", "upload_id")
        )
        return history_df.where(F.col("upload_id").isin(list(upload_ids)))
