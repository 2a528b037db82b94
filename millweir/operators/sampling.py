"""Deterministic uniform sampling with a fixed sample size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join


def sample_per_group(
    df: DataFrame, id_col: str, group_col: str, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` distinct ids with the smallest hashes in each group, plus ``group_size``.

    Hashes are uniformly distributed, so those ids fall in a small, predictable fraction of the hash
    range. Only twice that fraction plus a margin is sorted; the probability that it contains too
    few ids is below 10 ** -35.
    """
    # Wrap the group key in an array to make the join null-safe.
    ids_df = df.select(id_col, F.array(group_col).alias("_group")).distinct()
    with_size_df = lookup_join(
        ids_df,
        ids_df.groupBy("_group").agg(F.count("*").alias("group_size")),
        ["_group"],
    )
    id_hash = F.shiftrightunsigned(F.xxhash64(id_col), 1)
    candidates_df = with_size_df.where(
        id_hash / 2.0**63 <= (2 * sample_size + 200) / F.col("group_size")
    )
    ranked_df = candidates_df.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("_group").orderBy(id_hash, id_col)),
    )
    return ranked_df.where(F.col("_rank") <= sample_size).select(
        id_col, F.get("_group", 0).alias(group_col), "group_size"
    )
