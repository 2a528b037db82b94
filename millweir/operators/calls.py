"""Call a remote service once per row, with a cluster-wide concurrency limit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millweir.functions.json_text import row_json
from millweir.operators.joins import get_latest_per_key, lookup_join
from millweir.operators.layout import row_hash, stored
from millweir.session import ship_package
from millweir.sources.scratch import new_temporary_path
from millweir.sources.tables import BatchTable

DEFAULT_IN_FLIGHT = 8


def call_per_row(
    df: DataFrame,
    input_col: str,
    call_fn: Callable[[str | None], tuple],
    result_schema: str,
    max_in_flight: int,
) -> DataFrame:
    """Apply ``call_fn`` to each value of ``input_col`` and append the returned tuple as ``result_schema`` columns.

    ``max_in_flight`` is divided among tasks, at most one per core, and threads within each task. The
    result is lazy: write it to a table before reusing it, or the calls will be repeated.
    """
    if max_in_flight < 1:
        raise ValueError("at least one call must be allowed in flight")
    ship_package(df.sparkSession)
    result_struct = StructType.fromDDL(result_schema)
    arrow_schema = to_arrow_schema(result_struct)
    threads_per_task = -(
        -max_in_flight // df.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = max_in_flight // threads_per_task

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            map_fn = pool.map if threads_per_task > 1 else map
            for batch in batches:
                results = list(map_fn(call_fn, batch[input_col].to_pylist()))
                for index, field in enumerate(arrow_schema):
                    batch = batch.append_column(
                        field,
                        pa.array([result[index] for result in results], field.type),
                    )
                yield batch

    return df.repartition(num_tasks).mapInArrow(
        process_partition, StructType([*df.schema, *result_struct])
    )


def call_in_parts(
    df: DataFrame,
    call_fn: Callable[[DataFrame], DataFrame],
    batch_size: int,
    folder: str | None = None,
    try_again: Column | None = None,
) -> DataFrame:
    """Apply ``call_fn`` to ``df`` in batches, checkpointing each batch's results, and return one result per row.

    A concurrency limit also caps the task count, so a single pass over a large input would lose hours
    of paid calls whenever an executor fails. Results are stored in the ``<folder>/responses`` table,
    keyed by a ``request`` digest of the whole row. A rerun with the same ``folder`` sends only new or
    changed rows, plus those whose latest result matches the ``try_again`` predicate.
    """
    spark = df.sparkSession
    responses = BatchTable(f"{folder or new_temporary_path(spark, 'calls')}/responses")
    digest_input = F.concat(
        row_json([f"`{name}`" for name in df.columns]), F.hex(row_hash(df))
    )
    requests = pending = stored(df).withColumn(
        "request", F.unhex(F.sha2(digest_input, 256))
    )
    schema = call_fn(requests).schema
    existing_batch_ids = responses.batch_ids(spark)

    def get_latest_results() -> DataFrame:
        results = responses.read(spark, schema).drop(*df.columns)
        return get_latest_per_key(results, ["request"], ["batch_id"]).drop("batch_id")

    if existing_batch_ids:
        completed = (
            get_latest_results()
            if try_again is None
            else get_latest_results().where(~try_again)
        )
        pending = stored(
            lookup_join(
                requests, completed.select("request"), ["request"], "anti"
            ).select(requests.columns)
        )
    for batch_id, batch in enumerate(
        _split_into_parts(pending, batch_size),
        start=max(existing_batch_ids, default=-1) + 1,
    ):
        responses.append_once(call_fn(batch), batch_id)
    results = (
        lookup_join(requests, get_latest_results(), ["request"])
        if existing_batch_ids
        else responses.rows(spark, schema)
    )
    return results.drop("request")


def _split_into_parts(df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    spark = df.sparkSession
    num_batches = df.count() // batch_size + 1
    if num_batches == 1:
        yield df
        return
    batched = df.withColumn("_part", F.pmod(F.xxhash64("request"), num_batches))
    staging_path = new_temporary_path(spark, "parts")
    batched.hint("rebalance", "_part").write.partitionBy("_part").parquet(staging_path)
    staged = spark.read.schema(batched.schema).parquet(staging_path)
    yield from (
        staged.where(F.col("_part") == index).drop("_part")
        for index in range(num_batches)
    )
