"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget and is repeated for as many full epochs as fit. For the final, partial epoch, its
documents are ordered by a seeded hash and taken until their cumulative size reaches the budget. Only ids and sizes
are shuffled. Budgets are also stored in a DataFrame, so sources can be as fine-grained as individual hosts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millweir.functions.arrays import literal_array, literal_dataframe
from millweir.llm.documents import (
    select_id_and_text,
    join_by_id,
    keeps_only_result,
    map_slices,
    deduplicate_by_id,
    with_text,
)
from millweir.llm.texts import Words
from millweir.operators.joins import lookup_join
from millweir.operators.ordering import with_row_index
from millweir.session import get_shuffle_partitions
from millweir.sources.files import generate_unique_name
from millweir.sources.scratch import materialize, materialize_and_aggregate

WeightRule = Callable[[DataFrame], DataFrame]
Weights = Mapping[str | None, float] | DataFrame | WeightRule

MAX_ROWS_PER_RANGE = 2_000_000

# Decimal sums, unlike double sums, don't depend on task completion order.
_WEIGHT_TYPE = "decimal(28, 12)"


def repeating_weights(*pattern: float) -> WeightRule:
    """Return a rule that assigns ``pattern`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, "position", [F.asc_nulls_last("source")])
        pattern_index = (F.col("position") % len(pattern)).cast("int")
        return indexed.withColumn(
            "weight", F.get(literal_array(pattern, "double"), pattern_index)
        ).drop("position")

    return assign_weights


def tempered_weights(exponent: float) -> WeightRule:
    """Weight each source by a power of its size. 1 keeps the corpus proportions; less upsamples small sources."""
    return lambda sources: sources.withColumn("weight", F.pow("source_size", exponent))


def allocate_source_targets(
    sources: DataFrame, total_words: float, max_epochs: float
) -> DataFrame:
    """Add ``target``: each source's share of ``total_words`` by ``weight``, capped at ``max_epochs * source_size``.

    The excess from capped sources is redistributed to the others, with one aggregation per iteration. A source without
    a positive weight gets nothing. If all other sources are capped, the targets sum to less than ``total_words``.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast(_WEIGHT_TYPE), F.lit(0))
    cap = size * float(max_epochs)
    share = F.lit(0.0)
    prev_capped_count = -1
    while True:
        is_capped = share > cap
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_size, remaining_weight = sources.agg(*aggregates).first()
        if capped_count <= prev_capped_count or not remaining_weight:
            return sources.withColumn("target", F.least(cap, share))
        remaining_words = float(total_words - max_epochs * capped_size)
        share = weight.cast("double") * remaining_words / float(remaining_weight)
        prev_capped_count = capped_count


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_words: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to take from each document for a mix of ``total_words`` (default: the corpus size).

    ``weights`` maps each ``source`` to its weight. It may also be a DataFrame of ``source`` and ``weight`` (duplicate
    sources use their maximum), or a rule that adds ``weight`` to a DataFrame of every ``source`` and ``source_size``.
    Weights are rounded to twelve decimal places. Null is a valid source, distinct from the empty string.

    Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``,
    ``taken`` (including repeats), and ``source``. For each source, ``taken`` sums to the target rounded down.
    Null and empty texts have size 0. Ties in the random order are broken by id, so the plan depends only on the rows
    and the ``seed``. Ids are handled by :func:`~millweir.llm.documents.deduplicate_by_id`.
    """
    df = select_id_and_text(
        deduplicate_by_id(docs), F.col("source").cast("string").alias("source")
    )
    doc_sizes = materialize(
        map_slices(df, _count_words, "doc_id bigint, source string, size bigint")
    )
    budgets = _compute_source_budgets(doc_sizes, weights, total_words, max_epochs)

    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11)
    keyed = lookup_join(
        doc_sizes.withColumn("source_key", _null_safe_source_key()),
        budgets,
        ["source_key"],
        "inner",
    )
    keyed = keyed.withColumns(
        {"key": sort_key, "range": F.floor(sort_key / 2**53 * F.col("ranges"))}
    )

    last_epoch_words = F.least(
        "size", F.greatest(F.lit(0), F.col("last_epoch") - F.col("words_before"))
    )
    taken = (F.col("whole_epochs") * F.col("size") + last_epoch_words).alias("taken")
    return _with_word_offsets(keyed).select(
        "doc_id", "size", "source_size", "target", taken, "source"
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns("text").append_column(
        "size", pa.array(np.diff(Words.of(batch["text"]).bounds))
    )


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights = literal_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
    if not isinstance(weights, DataFrame):
        return weights(sources)
    source_weights = weights.groupBy(_null_safe_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    return sources.join(source_weights, "source_key", "left")


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: Weights, total_words: int | None, max_epochs: float
) -> DataFrame:
    """Return each source's word budget and its number of key ranges, which is proportional to its row count."""
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = _with_weights(
        sources.withColumn("source_key", _null_safe_source_key()), weights
    )
    sources, (corpus_words, corpus_rows) = materialize_and_aggregate(
        sources, F.array(F.sum("source_size"), F.sum("rows"))
    )
    targets = allocate_source_targets(
        sources, (corpus_words or 0) if total_words is None else total_words, max_epochs
    )

    rows_per_range = min(
        MAX_ROWS_PER_RANGE,
        (corpus_rows or 1) / (2 * get_shuffle_partitions(doc_sizes.sparkSession)),
    )
    target_words = F.floor("target")
    epoch_size = F.greatest("source_size", F.lit(1))
    return targets.select(
        "source_key",
        "source_size",
        "target",
        F.call_function("div", target_words, epoch_size).alias("whole_epochs"),
        (target_words % epoch_size).alias("last_epoch"),
        F.ceil(F.col("rows") / rows_per_range).alias("ranges"),
    )


def _with_word_offsets(keyed: DataFrame) -> DataFrame:
    """Add ``words_before``, the exclusive prefix sum of ``size`` within each source in key order.

    Keys are uniformly distributed, so equal-width ranges are balanced and a skewed source is sorted across
    many tasks. Per-range totals provide the starting offset of each range.
    """
    partition_cols = ["source_key", "range"]
    preceding_rows = (Window.unboundedPreceding, -1)
    source_window = (
        Window.partitionBy("source_key").orderBy("range").rowsBetween(*preceding_rows)
    )
    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("key", "doc_id")
        .rowsBetween(*preceding_rows)
    )
    range_totals = keyed.groupBy(*partition_cols).agg(F.sum("size").alias("words"))
    range_offsets = range_totals.select(
        *partition_cols,
        F.coalesce(F.sum("words").over(source_window), F.lit(0)).alias("carried"),
    )
    words_before = F.col("carried") + F.coalesce(
        F.sum("size").over(range_window), F.lit(0)
    )
    return keyed.join(range_offsets, partition_cols).withColumn(
        "words_before", words_before
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a mix plan, returning each document with all its columns once per epoch that includes it.

    The one document per source that crosses the budget is truncated after the last word taken. Documents with no
    words, and those not selected by the plan, are dropped.
    """
    allocation_col = generate_unique_name("share")
    words_col = generate_unique_name("words")
    allocations = plan.where(F.col("taken") > 0).select(
        "doc_id", F.struct("size", "taken").alias(allocation_col)
    )
    size = F.col(allocation_col)["size"]
    taken = F.col(allocation_col)["taken"]
    copies = join_by_id(deduplicate_by_id(docs), allocations, "inner")
    copies = copies.select(
        "*", F.explode(F.sequence(taken, F.lit(1), -size)).alias(words_col)
    )
    text = F.when(F.col(words_col) >= size, F.col("text")).otherwise(
        _truncate_to_words(F.col("text"), F.col(words_col))
    )
    return with_text(copies, text).drop(allocation_col, words_col)


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    return F.regexp_substr(text, F.format_string(r"^(?:\s*+\S++){%d}+", num_words))
