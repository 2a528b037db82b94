"""Parquet output tables that stay consistent when a job is interrupted or rerun.

Both table types stage each write in a new folder and then commit it atomically. Neither supports
concurrent writers.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from millweir.sources import files

Schema = StructType | str
_WHOLE_TABLE = ""
_FEW_PARTITIONS = 16


class PurgeIncomplete(RuntimeError):
    """Raised when data purged from a table remains in superseded ``folders`` from earlier runs."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"purged data is still stored; remove these folders and run again: {' '.join(folders)}"
        )
        self.folders = list(folders)


def as_struct_type(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_batch_id(schema: Schema) -> StructType:
    """Return ``schema`` with a ``batch_id`` column appended."""
    return StructType([*as_struct_type(schema), StructField("batch_id", LongType())])


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema, in a form that lets the optimizer eliminate joins on it."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in as_struct_type(schema)
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))


class BatchTable:
    """An append-only table with one ``batch_id=<n>`` partition per batch.

    Structured Streaming replays a micro-batch after a failure. Batches that are already committed
    are skipped, which gives exactly-once output. Any Parquet reader can read the table.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(spark, f"{self.path}/batch_id={batch_id}")

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = (
            name
            for name in files.list_folder(spark, self.path)
            if name.startswith("batch_id=")
        )
        return sorted(int(name.removeprefix("batch_id=")) for name in names)

    def append_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the stored batch."""
        spark = df.sparkSession
        batch_path = f"{self.path}/batch_id={batch_id}"
        if not files.exists(spark, batch_path):
            staging_path = f"{self.path}/{files.generate_unique_name('_staged')}"
            df.write.parquet(staging_path)
            files.publish(spark, staging_path, batch_path)
        return self.read_batch(spark, df.schema, batch_id)

    def read_batch(
        self, spark: SparkSession, schema: Schema, batch_id: int
    ) -> DataFrame:
        """Read a single batch with the given schema."""
        return spark.read.schema(schema).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read all batches with the given schema, plus the ``batch_id`` column."""
        if not files.exists(spark, self.path):
            return create_empty_df(spark, with_batch_id(schema))
        return spark.read.schema(with_batch_id(schema)).parquet(self.path)

    def rows(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read all batches with the given schema, without the ``batch_id`` column."""
        return self.read(spark, schema).drop("batch_id")


@dataclass
class _Version:
    """Manifest for one version of a :class:`VersionedTable`, mapping each partition to its write folders."""

    number: int = 0
    batch_id: int | None = None
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)

    def writes(self, partitions: Iterable[int] | None = None) -> dict[str, list[str]]:
        if partitions is None:
            return self.partitions
        return {
            f"part={value}": self.partitions.get(f"part={value}", [])
            for value in partitions
        }

    def folders(self, partitions: Iterable[int] | None = None) -> set[tuple[str, str]]:
        return {
            (write_id, partition)
            for partition, writes in self.writes(partitions).items()
            for write_id in writes
        }


class VersionedTable:
    """A table that supports full or per-partition overwrites while it is being read.

    Each write goes to its own folder and is committed by a small version file that lists the active
    folders. Until that file exists, readers see the previous version. ``partition_column`` must
    contain non-null integers, such as an hour number or a hash bucket.
    """

    def __init__(self, path: str, partition_column: str | None = None):
        self.path = path.rstrip("/")
        self.partition_column = partition_column
        self._own_writes: dict[str, files.ManagedFolder] = {}
        self._last_seen: _Version | None = None

    def version(self, spark: SparkSession) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current(spark).number

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has at least one commit."""
        return self.version(spark) > 0

    def partitions(self, spark: SparkSession) -> set[int]:
        """Return the values of all written partitions, including empty partitions."""
        return {
            int(name.removeprefix("part="))
            for name in self._current(spark).partitions
            if name
        }

    def most_appends(
        self, spark: SparkSession, partitions: Iterable[int] | None = None
    ) -> int:
        """Return the maximum append count (writes after the first) over the given partitions, or all by default."""
        return max(
            (
                len(writes[1:])
                for writes in self._current(spark).writes(partitions).values()
            ),
            default=0,
        )

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the ID of the latest committed micro-batch, if any."""
        return self._current(spark).batch_id

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        last_batch_id = self.last_batch(spark)
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(
        self,
        spark: SparkSession,
        schema: Schema | None = None,
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read all or selected partitions of the current version. Given a schema, a missing table reads as empty."""
        version = self._current(spark)
        if schema is None and version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        read_schema = (
            StructType.fromJson(version.schema)
            if schema is None
            else as_struct_type(schema)
        )
        paths = sorted(
            f"{self.path}/{write_id}/{partition}"
            for write_id, partition in version.folders(partitions)
        )
        if not paths:
            return create_empty_df(spark, read_schema)
        return (
            spark.read.schema(read_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table if ``partitions`` is ``None``."""
        version = self._current(df.sparkSession)
        write_id, written_partitions = self._write(
            df, gather=partitions is None or len(partitions) > _FEW_PARTITIONS
        )
        if partitions is None:
            version.partitions = {}
        else:
            cleared_partitions: dict[str, list[str]] = {
                f"part={value}": [] for value in partitions
            }
            if unexpected_partitions := sorted(
                set(written_partitions) - set(cleared_partitions)
            ):
                raise ValueError(
                    f"rows outside the partitions to replace: {unexpected_partitions}"
                )
            version.partitions |= cleared_partitions
        version.partitions |= {
            partition: [write_id] for partition in written_partitions
        }
        self._commit(df, version, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` without rewriting existing data."""
        version = self._current(df.sparkSession)
        write_id, written_partitions = self._write(df)
        for partition in written_partitions:
            version.partitions.setdefault(partition, []).append(write_id)
        self._commit(df, version, batch_id)

    def remove_superseded(self, spark: SparkSession) -> list[str]:
        """Delete folders written by this instance that the current version no longer references.

        Superseded folders from earlier runs are never deleted. Their paths are returned so that
        the storage owner can expire them.
        """
        active_folders = self._current(spark).folders()
        unowned_paths = []
        active_writes = {write_id for write_id, _ in active_folders}
        for write_id in (
            name
            for name in files.list_folder(spark, self.path)
            if name.startswith("write_")
        ):
            partition_names = (
                self._partitions_of(spark, write_id)
                if write_id in active_writes
                else [_WHOLE_TABLE]
            )
            for partition in (
                partition
                for partition in partition_names
                if (write_id, partition) not in active_folders
            ):
                if write_id in self._own_writes:
                    self._own_writes[write_id].remove(partition)
                else:
                    unowned_paths.append(f"{self.path}/{write_id}/{partition}")
        return unowned_paths

    def finish_purge(
        self, spark: SparkSession, purge_filter: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Call :meth:`remove_superseded`, then raise :class:`PurgeIncomplete` if purged data remains in storage.

        ``purge_filter`` selects the rows that should have been deleted. Folders from incomplete writes can't be
        scanned, so they are assumed to contain such rows.
        """
        stale_paths = {folder.rstrip("/") for folder in self.remove_superseded(spark)}
        unpurged_paths = {
            folder
            for folder in stale_paths
            if files.exists(spark, f"{folder}/_temporary")
        }
        if readable_paths := sorted(stale_paths - unpurged_paths):
            write_id = F.regexp_extract(
                "_metadata.file_path", r".*/(write_[0-9a-f]+)/", 1
            )
            df = (
                spark.read.schema(self.read(spark).schema)
                .parquet(*readable_paths)
                .withColumn("_write", write_id)
            )
            unpurged_paths |= {
                f"{self.path}/{row[0]}"
                for row in purge_filter(df).select("_write").distinct().collect()
            }
        if unpurged_paths:
            raise PurgeIncomplete(sorted(unpurged_paths))

    def merge_small_writes(
        self, spark: SparkSession, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the latest writes of an unpartitioned table into one, applying ``transform`` to their rows.

        An older write is included only if it isn't much larger than the newer ones combined, so each row is
        rewritten only a logarithmic number of times as the table grows.
        """
        version = self._current(spark)
        writes = version.partitions[_WHOLE_TABLE]
        paths = []
        total_size = 0
        while writes and (
            (size := files.get_size_bytes(spark, f"{self.path}/{writes[-1]}"))
            <= 2 * total_size
            or len(paths) < 2
        ):
            paths = [*paths, f"{self.path}/{writes.pop()}"]
            total_size = total_size + size
        compacted_df = transform(
            spark.read.schema(StructType.fromJson(version.schema)).parquet(*paths)
        )
        writes.append(self._write(compacted_df)[0])
        self._commit(compacted_df, version, None)

    def _write(self, df: DataFrame, gather: bool = True) -> tuple[str, list[str]]:
        folder = files.ManagedFolder(df.sparkSession, self.path, "write")
        self._own_writes[folder.name] = folder
        if self.partition_column is None:
            df.write.parquet(folder.path)
        else:
            # Without a shuffle, every task writes a file for every partition. Rebalancing coalesces
            # small partitions into a few files while still splitting large ones across many tasks.
            out_df = df.withColumn("part", F.col(self.partition_column))
            (out_df.hint("rebalance", "part") if gather else out_df).write.partitionBy(
                "part"
            ).parquet(folder.path)
        return folder.name, self._partitions_of(df.sparkSession, folder.name)

    def _partitions_of(self, spark: SparkSession, write_id: str) -> list[str]:
        if self.partition_column is None:
            return [_WHOLE_TABLE]
        return [
            name
            for name in files.list_folder(spark, f"{self.path}/{write_id}")
            if name.startswith("part=")
        ]

    def _commit(self, df: DataFrame, version: _Version, batch_id: int | None) -> None:
        version.number += 1
        version.batch_id = version.batch_id if batch_id is None else batch_id
        version.schema = df.schema.jsonValue()
        files.write_json(
            df.sparkSession, self._version_file(version.number), asdict(version)
        )
        self._last_seen = version

    def _current(self, spark: SparkSession) -> _Version:
        """Return a copy of the current version, reloading it if the cached one is stale.

        Version numbers are contiguous, so after the initial listing it is enough to check for the next file.
        """
        if self._last_seen is None or files.exists(
            spark, self._version_file(self._last_seen.number + 1)
        ):
            self._last_seen = _Version(
                **(files.read_last_json(spark, f"{self.path}/_versions") or {})
            )
        return copy.deepcopy(self._last_seen)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"
