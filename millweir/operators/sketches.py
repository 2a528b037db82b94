"""Data sketches that summarise keys in constant space, or in far less space than the keys themselves."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join
from millweir.sources import files
from millweir.sources.scratch import materialize

_HLL_PRECISION = 15
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 14


def estimate_distinct_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Return the exact ``row_count`` and estimated ``distinct_keys`` per period and overall (null period).

    The overall estimate merges the per-period HyperLogLog sketches, so the input is scanned once. The
    standard error is about 0.6 percent.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), _HLL_PRECISION)
    per_period_df = df.groupBy(*group_cols, period_col).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    return per_period_df.groupingSets(
        [[*group_cols, period_col], group_cols], *group_cols, period_col
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    )


def find_heavy_hitters(df: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of all rows, with ``rows`` and ``total_rows``.

    The first pass (Misra-Gries) finds candidates using ``2 / min_share`` counters, with no false
    negatives. The second pass counts the candidates exactly and groups all other keys into one bucket.
    """
    keys_df = materialize(df.select(F.col(key_col).alias("key")))
    candidates_df = (
        keys_df.freqItems(["key"], min_share / 2)
        .toDF("keys")
        .select(F.explode("keys").alias("candidate"))
    )
    joined_df = keys_df.join(
        F.broadcast(candidates_df), F.col("key") == F.col("candidate"), "left"
    )
    counts_df = joined_df.groupBy(F.col("candidate").alias(key_col)).agg(
        F.count("*").alias("rows")
    )
    summary_df = counts_df.agg(
        F.collect_list(F.struct(key_col, "rows")).alias("counters"),
        F.sum("rows").alias("total_rows"),
    )
    is_heavy_hitter = F.col(key_col).isNotNull() & (
        F.col("rows") / F.col("total_rows") >= min_share
    )
    return summary_df.select(F.inline("counters"), "total_rows").where(is_heavy_hitter)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A persistent Bloom filter for string keys: under 3 bytes per key, about 0.2 percent false positives.

    All bits for a key fall in one 256-bit block, and the filter is a table with one row per block. It
    is built with an aggregation and probed with a join, so it never has to fit on a single machine.
    """

    path: str

    def build(self, df: DataFrame, key_col: str) -> KeyBloomFilter:
        """Build the filter from ``key_col`` and write it to ``path``."""
        num_blocks = df.count() // _KEYS_PER_BLOCK + 1
        word_aggs = (
            F.bit_or(mask).alias(name) for name, mask in self._masks(key_col).items()
        )
        df.groupBy(self._block(key_col, num_blocks).alias("_block")).agg(
            *word_aggs
        ).write.parquet(self.path)
        files.write_json(
            df.sparkSession, f"{self.path}/_filter.json", {"blocks": num_blocks}
        )
        return self

    def with_may_match(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``may_match``, which is false only for keys that are definitely absent from the source table."""
        spark = df.sparkSession
        masks = self._masks(key_col)
        num_blocks = files.read_json(spark, f"{self.path}/_filter.json")["blocks"]
        blocks_df = spark.read.schema(
            ", ".join(f"{name} bigint" for name in ("_block", *masks))
        ).parquet(self.path)
        probed_df = lookup_join(
            df.withColumn("_block", self._block(key_col, num_blocks)),
            blocks_df,
            ["_block"],
        )
        all_bits_set = reduce(
            lambda a, b: a & b,
            (F.col(name).bitwiseAND(mask) == mask for name, mask in masks.items()),
        )
        return probed_df.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("may_match")
        )

    @staticmethod
    def _block(key_col: str, num_blocks: int) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(num_blocks))

    @staticmethod
    def _masks(key_col: str) -> dict[str, Column]:
        """Return a mask per block word, with two bits chosen by successive six-bit slices of a second hash."""

        def get_bit_mask(slice_index: int) -> Column:
            position = (
                F.shiftright(F.xxhash64(F.lit("bits"), key_col), 6 * slice_index)
                .bitwiseAND(63)
                .cast("int")
            )
            return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

        return {
            f"_word_{i}": get_bit_mask(2 * i).bitwiseOR(get_bit_mask(2 * i + 1))
            for i in range(_WORDS_PER_BLOCK)
        }
