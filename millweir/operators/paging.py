"""Pagination over sorted, materialized query results.

A result is range-partitioned, sorted and written once. Each row stores its partition id and its offset
in that partition; a manifest of cumulative row counts maps these to a global row position. This avoids
numbering rows in a single task, and a page is read with a filter that can use Parquet statistics.
"""

from __future__ import annotations

import bisect
import hashlib
import hmac
import itertools
import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millweir.functions.arrays import literal_array
from millweir.functions.templates import render_template
from millweir.operators.joins import lookup_join
from millweir.sources import files
from millweir.sources.scratch import write_table
from millweir.sources.tables import create_empty_df

DEFAULT_PAGE_SIZE = 10
EXPORT_PAGE_SIZE = 1_000
PAGES_PER_FOLDER = 100

_ROW_OFFSET_BITS = 33
_CHECKSUM_LENGTH = 24
_PAGE_TOKEN_PATTERN = re.compile(rf"([0-9A-F]{{1,16}})-[0-9a-f]{{{_CHECKSUM_LENGTH}}}")
_RESULT_ID_PATTERN = re.compile(r"result_[0-9a-f]+")


class UnknownResult(LookupError):
    """No completed result exists with this id."""


class InvalidPageToken(ValueError):
    """The token is malformed or was issued for another result."""


@dataclass(frozen=True)
class Page:
    """A page of ordered rows with ``row_pos``, and the next page's token if more rows remain."""

    rows: DataFrame
    next_token: str | None


@dataclass(frozen=True)
class StoredResult:
    """An immutable, sorted query result."""

    spark: SparkSession
    result_id: str
    path: str
    manifest: dict

    @property
    def task_starts(self) -> list[int]:
        """The global position of each partition's first row, followed by the total row count."""
        return self.manifest["task_starts"]

    @property
    def row_count(self) -> int:
        """The total number of rows in the result."""
        return self.task_starts[-1]

    def rows(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the rows from position ``start`` (inclusive) to ``stop`` (exclusive), with their ``row_pos``.

        That column's metadata holds the ``result_id``, so downstream consumers can also paginate the result.
        """
        stored = self.spark.read.schema(
            StructType.fromJson(self.manifest["schema"])
        ).parquet(self.path)
        row_id = F.col("_place")
        if start > 0:
            stored = stored.where(row_id >= self._place(start))
        if stop is not None:
            stored = stored.where(row_id < self._place(stop))
        position = _global_row_position(literal_array(self.task_starts, "bigint"))
        return stored.select(
            position.alias("row_pos", metadata={"result_id": self.result_id}), "*"
        ).drop("_place")

    def page(self, size: int = DEFAULT_PAGE_SIZE, token: str | None = None) -> Page:
        """Return the page that ``token`` points to, or the first page if it is omitted. Tokens can be reused."""
        if size < 1:
            raise ValueError("a page must have room for at least one row")
        start = 0 if token is None else self._position_of(token)
        stop = min(start + size, self.row_count)
        rows = self.rows(start, stop).orderBy("row_pos").limit(stop - start)
        return Page(rows, self._token(stop) if stop < self.row_count else None)

    def pages(self, row_json: Column, size: int = EXPORT_PAGE_SIZE) -> DataFrame:
        """Return one row per page, with ``page_no``, ``page_rows`` and ``next_page_token``.

        An empty result has one empty page. The tokens are compatible with :meth:`page`.
        """
        if self.row_count == 0:
            pages = (
                self.spark.range(1)
                .toDF("page_no")
                .withColumn("page_rows", F.array().cast("array<string>"))
            )
        else:
            indexed_row = F.struct("row_pos", row_json.alias("json"))
            grouped = self.rows().groupBy(page_number(size).alias("page_no"))
            pages = grouped.agg(
                F.sort_array(F.collect_list(indexed_row))["json"].alias("page_rows")
            )
        stop = (F.col("page_no") + 1) * size
        checksum = F.substring(
            F.sha2(F.concat(F.lit(self.manifest["salt"]), F.hex(stop)), 256),
            1,
            _CHECKSUM_LENGTH,
        )
        return pages.withColumn(
            "next_page_token",
            F.when(stop < self.row_count, F.concat_ws("-", F.hex(stop), checksum)),
        )

    def export(self, pages: DataFrame, output_dir: str) -> None:
        """Write the output of :meth:`pages` as JSON Lines, partitioned under ``<output_dir>/first_page=<n>/``.

        ``n`` is the page number rounded down to a multiple of :data:`PAGES_PER_FOLDER`, regardless of size.
        """
        token_field = render_template(
            ',"next_page_token":"{token}"', token=F.col("next_page_token")
        )
        document = render_template(
            '{{"page_no":{number},"rows":[{rows}]{link}}}',
            number=F.col("page_no"),
            rows=F.array_join("page_rows", ","),
            link=F.coalesce(token_field, F.lit("")),
        )
        first_page = F.col("page_no") - F.col("page_no") % PAGES_PER_FOLDER
        documents = pages.select(
            first_page.alias("first_page"), document.alias("document")
        )
        documents.hint("rebalance", "first_page").write.partitionBy("first_page").text(
            output_dir
        )

    def _place(self, position: int) -> int:
        partition_offsets = self.task_starts
        partition_id = bisect.bisect_right(partition_offsets, position) - 1
        return (
            (partition_id << _ROW_OFFSET_BITS)
            + position
            - partition_offsets[partition_id]
        )

    def _token(self, position: int) -> str:
        checksum = hashlib.sha256(
            f"{self.manifest['salt']}{position:X}".encode()
        ).hexdigest()
        return f"{position:X}-{checksum[:_CHECKSUM_LENGTH]}"

    def _position_of(self, token: str) -> int:
        token_match = _PAGE_TOKEN_PATTERN.fullmatch(token)
        if token_match is None:
            raise InvalidPageToken("the page token is malformed")
        position = int(token_match[1], 16)
        if not hmac.compare_digest(token, self._token(position)):
            raise InvalidPageToken(
                f"the page token was not issued for {self.result_id}"
            )
        return position


def _global_row_position(partition_offsets: Column) -> Column:
    """Compute a stored row's global position from its partition id and its offset in that partition."""
    row_id = F.col("_place")
    return (
        F.get(partition_offsets, F.shiftright(row_id, _ROW_OFFSET_BITS).cast("int"))
        + row_id % 2**_ROW_OFFSET_BITS
    )


def page_number(size: int) -> Column:
    """Return the 0-based page number for a row's ``row_pos``."""
    return F.call_function("div", F.col("row_pos"), F.lit(size))


@dataclass(frozen=True)
class ResultStore:
    """A directory of stored results."""

    folder: str

    def save(self, df: DataFrame, order_by: Sequence[Column | str]) -> StoredResult:
        """Evaluate ``df`` once and store it in the given order under a new result id."""
        spark = df.sparkSession
        result_id = files.generate_unique_name("result")
        path = f"{self.folder}/{result_id}"
        # Break ties by source partition id to avoid skew when many rows have the same sort key.
        ordered = (
            df.withColumn("_source", F.spark_partition_id())
            .orderBy(*order_by, "_source")
            .drop("_source")
        )
        stored = write_table(
            ordered.withColumn("_place", F.monotonically_increasing_id()), path
        )
        row_counts = dict(
            stored.groupBy(F.shiftright("_place", _ROW_OFFSET_BITS)).count().collect()
        )
        partition_sizes = (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=-1) + 1)
        )
        manifest = {
            "schema": stored.schema.jsonValue(),
            "task_starts": [0, *itertools.accumulate(partition_sizes)],
            "salt": secrets.token_hex(16),
        }
        files.write_json(spark, f"{path}/_manifest.json", manifest)
        return StoredResult(spark, result_id, path, manifest)

    def open(self, spark: SparkSession, result_id: str) -> StoredResult:
        """Open the completed result with this id."""
        path = f"{self.folder}/{result_id}"
        if not _RESULT_ID_PATTERN.fullmatch(result_id) or not files.exists(
            spark, f"{path}/_manifest.json"
        ):
            raise UnknownResult(result_id)
        return StoredResult(
            spark, result_id, path, files.read_json(spark, f"{path}/_manifest.json")
        )

    def rows_of(self, results: DataFrame, schema_ddl: str) -> DataFrame:
        """Read ``row_pos`` and the ``schema_ddl`` columns of multiple results in one scan, joined to ``results``.

        ``results`` must have a ``result_id`` column and :attr:`StoredResult.task_starts` as ``task_starts``.
        """
        spark = results.sparkSession
        schema = f"{schema_ddl}, _place bigint"
        if paths := [
            f"{self.folder}/{row[0]}" for row in results.select("result_id").collect()
        ]:
            result_id = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
            stored = (
                spark.read.schema(schema)
                .parquet(*paths)
                .withColumn("result_id", result_id)
            )
        else:
            stored = create_empty_df(spark, f"{schema}, result_id string")
        joined = lookup_join(stored, results, ["result_id"], "inner")
        return joined.withColumn(
            "row_pos", _global_row_position(F.col("task_starts"))
        ).drop("_place", "task_starts")

    def fetch_page(
        self,
        spark: SparkSession,
        result_id: str,
        size: int = DEFAULT_PAGE_SIZE,
        token: str | None = None,
    ) -> Page:
        """Fetch one page of a stored result without rerunning its query."""
        return self.open(spark, result_id).page(size, token)
