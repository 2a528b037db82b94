"""Helpers for size estimation, partitioning, caching and avoiding recomputation."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.session import session_settings
from millweir.sources.scratch import materialize

_MIN_BYTES_PER_TASK = 64 * 1024
_SPLIT_BYTES = 3 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

_CACHE_SETTINGS = {
    # These caches only live for a few writes, and compressing them costs as much as parsing the rows.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Without this, a small shuffle result is cached in as many partitions as a large one.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_cache_lock = threading.Lock()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size by scanning the rows. It can be a thousand times the size on disk."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, to distribute rows deterministically across task retries."""
    return F.xxhash64(
        *(
            f"`{name}`"
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else return ``None``. Fetches at most one extra row."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` only projects or filters files or a cache, so rereading it needs no recomputation."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed, so that it is cheap to reread and has a known size."""
    return df if is_materialized(df) else materialize(df)


def repartition_for_parallelism(
    df: DataFrame, min_bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition an input that would leave most cores idle during expensive per-row work.

    An input that is already large enough to use all cores is returned without a shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    num_tasks = min(num_cores, size // min_bytes_per_task)
    if num_tasks < 2 or size > num_cores * _ROW_GROUP_BYTES:
        return df
    return (
        df.repartition(num_tasks)
        if size < num_cores * _SPLIT_BYTES or _has_few_row_groups(df, num_cores)
        else df
    )


def _has_few_row_groups(df: DataFrame, num_cores: int) -> bool:
    """Return whether a Parquet scan's non-empty splits would use at most half the cores. Reads only footers."""
    if not (
        is_materialized(df)
        and any(path.endswith(".parquet") for path in df.inputFiles())
    ):
        return False
    return df.select(F.spark_partition_id()).distinct().count() <= num_cores // 2


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every filter that it pushes down.
    Producing the column with a generator prevents this, as those filters can't be pushed through it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a deterministic DataFrame while multiple outputs are written from it, and unpersist it on exit.

    The first job that reads it populates the cache and should run alone. Executors don't coordinate,
    so a concurrent job would compute and cache some partitions a second time.
    """
    with _cache_lock, session_settings(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
