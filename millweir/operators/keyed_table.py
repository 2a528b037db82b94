"""A hash-bucketed Parquet table optimised for key lookups."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millweir.operators.joins import (
    collect_pushdown_keys,
    lookup_join,
    prefilter_by_keys,
)
from millweir.operators.layout import estimate_size_bytes, stored
from millweir.sources import files

BYTES_PER_BUCKET = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 16, 16_384

_ROW_GROUP_BYTES = 8 * 1024 * 1024
_BUCKET = "key_bucket"


class KeyedTable:
    """A table partitioned by the hash bucket of a string key and sorted by key in small row groups with Bloom filters.

    A lookup of a few keys reads only their buckets, and only the row groups that contain them. Any Parquet
    reader can read the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        layout = files.read_json(spark, f"{self.path}/_layout.json")
        self.key = layout["key"]
        self.buckets = layout["buckets"]
        self._schema = StructType.fromJson(layout["schema"])

    @classmethod
    def create(
        cls, df: DataFrame, key: str, path: str, buckets: int | None = None
    ) -> KeyedTable:
        """Write ``df`` as a new table. By default, the number of ``buckets`` is derived from its estimated size."""
        df = stored(df)
        buckets = buckets or min(
            max(MIN_BUCKETS, estimate_size_bytes(df) // BYTES_PER_BUCKET), MAX_BUCKETS
        )
        layout = {"key": key, "buckets": buckets, "schema": df.schema.jsonValue()}
        files.write_json(df.sparkSession, f"{path.rstrip('/')}/_layout.json", layout)
        table = cls(df.sparkSession, path)
        table.append(df)
        return table

    def append(self, df: DataFrame) -> None:
        """Append rows, making them visible to subsequent lookups. Skewed buckets are written by multiple tasks."""
        bucket = F.coalesce(F.crc32(self.key) % self.buckets, F.lit(0)).alias(_BUCKET)
        bucketed_df = df.select(*self._schema.names, bucket).hint("rebalance", _BUCKET)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET, self.key)
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        sorted_df.write.mode("append").options(**options).partitionBy(_BUCKET).parquet(
            self.path
        )

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows for the given keys using bucket pruning and a cheap prefilter. Unmatched rows may remain."""
        pushdown_keys = collect_pushdown_keys(keys_df, self.key)
        paths = [self.path]
        if pushdown_keys:
            bucket_paths = {
                f"{self.path}/{_BUCKET}={zlib.crc32(key.encode()) % self.buckets}"
                for key in pushdown_keys
            }
            paths = [
                path for path in sorted(bucket_paths) if files.exists(self._spark, path)
            ]
        return prefilter_by_keys(
            self._spark.read.schema(self._schema).parquet(*paths).drop(_BUCKET),
            keys_df,
            self.key,
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the full rows for any number of distinct non-null keys, with each key's row count in ``matches``.

        An unmatched key yields one row of nulls with ``matches`` set to 0.
        """
        keys_df = stored(keys_df.select(self.key).dropna().distinct())
        candidates_df = self.candidates(keys_df)
        counts_df = stored(
            keys_df.join(
                candidates_df.groupBy(self.key).agg(F.count("*").alias("matches")),
                self.key,
                "left",
            )
        )
        matched_df = lookup_join(candidates_df, counts_df.dropna(), [self.key], "inner")
        unmatched_df = counts_df.where(F.col("matches").isNull()).fillna(0, "matches")
        return unmatched_df.unionByName(matched_df, allowMissingColumns=True)
