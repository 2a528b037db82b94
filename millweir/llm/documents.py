"""Reading documents, and attaching results to them without moving their texts more than needed."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Concatenate, ParamSpec

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.llm.texts import SLICE_BYTES, slice_by_bytes
from millweir.operators.layout import (
    estimate_in_memory_bytes,
    row_hash,
    repartition_for_parallelism,
    stored,
)
from millweir.session import get_broadcast_threshold, session_settings, ship_package
from millweir.sources.scratch import new_temporary_path, temporary_scope, write_table

P = ParamSpec("P")

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A task holds several copies of a batch outside the heap, in the JVM and in Python. The default size is 64 MB.
_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
_JOB_CONF = {
    **_BATCH_CONF,
    # Every step ends in a written table, so its shuffle files needn't wait for a garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

logger = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet`` with all the columns that it has."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id`` as a long, ``text`` with nulls made empty, and any further columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *more
    )


def get_path_column(docs: DataFrame) -> Column:
    """The documents' ``path`` as a string, which is null if they have no such column."""
    return (
        (F.col("path") if "path" in docs.columns else F.lit(None))
        .cast("string")
        .alias("path")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """The documents that ids can refer to.

    Rows that share an id are one document: the row with the greatest text stands for them, and a warning is
    logged. A row without an id is no document. Where ids are unique, finding that out reads only the ids.
    """
    keyed = docs.where(F.col("doc_id").isNotNull())
    repeated = (
        keyed.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .select("doc_id")
    )
    if repeated.count() == 0:
        return keyed
    logger.warning("some documents have several rows; one row of each is used")
    repeated = stored(repeated)
    chosen = F.max_by(F.struct("*"), F.struct("text", row_hash(keyed))).alias("row")
    merged = (
        join_by_id(keyed, repeated, "semi")
        .groupBy("doc_id")
        .agg(chosen)
        .select("row.*")
    )
    return join_by_id(keyed, repeated, "anti").unionByName(merged)


def join_by_id(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join documents to a table that has one row per ``doc_id`` at most. The documents' columns come first.

    Facts that measure at most :data:`MAX_BROADCAST_BYTES` decoded are broadcast, which spares the texts a
    shuffle. Larger ones are joined by shuffle, in which no id is hot.
    """
    facts = stored(facts)
    if (
        get_broadcast_threshold(docs.sparkSession) >= 0
        and estimate_in_memory_bytes(facts) <= MAX_BROADCAST_BYTES
    ):
        facts = F.broadcast(facts)
    joined = docs.join(facts, "doc_id", how)
    return joined.select(
        *(f"`{name}`" for name in dict.fromkeys([*docs.columns, *joined.columns]))
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with new texts. ``n_chars``, if they have it, follows wherever the text changes."""
    changes = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = F.when(
            text.eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(length)
    return docs.withColumns(changes)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to all rows in slices of about ``max_bytes`` of ``column``, which bounds its memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch[column], max_bytes):
                yield work(batch[part])

    ship_package(rows.sparkSession)
    return repartition_for_parallelism(rows).mapInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """The column that ``work`` computes from slices of ``text``, for rows whose other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([work(texts[part]) for part in slice_by_bytes(texts)])

    ship_package(spark)
    return F.arrow_udf(apply, result_type)(
        F.coalesce(F.col("text").cast("string"), F.lit(""))
    )


def use_small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in small batches from now on, unless it sets a size of its own.

    This changes no result. It is for the operators that return a lazy DataFrame, which runs after any
    :func:`working_space` has ended.
    """
    for name, value in _BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """A block whose pinned tables and shuffle files are removed as soon as they have served."""
    with temporary_scope(spark), session_settings(spark, _JOB_CONF):
        yield


def keeps_only_result(
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Run an operator of many steps in a :func:`working_space`, and store its result in the shared folder."""

    @functools.wraps(operator)
    def run(docs: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        path = new_temporary_path(docs.sparkSession, operator.__name__)
        with working_space(docs.sparkSession):
            return write_table(operator(docs, *args, **kwargs), path)

    return run
