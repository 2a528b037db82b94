"""Running aggregates and lag/lead over ordered groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millweir.functions.arrays import count_leading, literal_array
from millweir.operators.layout import stored
from millweir.session import get_shuffle_partitions
from millweir.sources.scratch import materialize

_NO_COLUMNS: Mapping[str, Column] = {}
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
# monotonically_increasing_id stores the row's offset in its partition in these low bits, and the partition id above.
_ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 0-based row index in the given order. The sort is distributed, and one count per partition is collected."""
    ordered = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
    ]
    return ordered.withColumn(
        name,
        F.get(literal_array(offsets, "bigint"), partition_id)
        + F.col(name) % 2**_ROW_OFFSET_BITS,
    )


def range_bucket_id(df: DataFrame, column: str) -> Column:
    """Return an ordered bucket id that splits a numeric column into ranges with roughly equal row counts."""
    num_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    value = F.col(column).cast("double")
    quantiles = literal_array(
        [i / num_buckets for i in range(1, num_buckets)], "double"
    )
    bounds = (
        df.agg(F.percentile_approx(value, quantiles, 10 * num_buckets)).first()[0] or []
    )
    return count_leading(
        literal_array(sorted(set(bounds)), "double"), lambda bound: bound < value
    )


def with_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] = _NO_COLUMNS,
    earlier_maxima: Mapping[str, Column] = _NO_COLUMNS,
    previous: Mapping[str, Column] = _NO_COLUMNS,
    following: Mapping[str, Column] = _NO_COLUMNS,
) -> DataFrame:
    """Add running ``sums``, maxima over all preceding rows, and values of the ``previous`` and ``following`` row.

    Equivalent to ``sum``, ``max``, ``lag`` and ``lead`` over each group, but avoids sorting a whole group
    in one task as a plain window would. The windows run over range buckets within a group, and one
    summary row per bucket propagates totals and boundary values across buckets.

    ``order_by`` must be unique within a group, and its first column numeric. The group columns, the
    first order column and the summed values must not be null.
    """
    bucket_keys = [*group, "_slice"]
    input_columns = {**sums, **earlier_maxima, **previous, **following}
    materialized = stored(df)
    bucketed = materialized.withColumns(
        {**input_columns, "_slice": range_bucket_id(materialized, order_by[0])}
    )

    sort_key = F.struct(*order_by)
    summaries = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in earlier_maxima),
        *(F.max_by(name, sort_key).alias(name) for name in previous),
        *(F.min_by(name, sort_key).alias(name) for name in following),
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    carry_values = F.struct(
        *(
            F.sum(name).over(group_window.rowsBetween(*_PRECEDING_FRAME)).alias(name)
            for name in sums
        ),
        *(
            F.max(name).over(group_window.rowsBetween(*_PRECEDING_FRAME)).alias(name)
            for name in earlier_maxima
        ),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
        *(F.lead(name).over(group_window).alias(name) for name in following),
    )
    joined = bucketed.join(
        summaries.select(*bucket_keys, carry_values.alias("_carried")), bucket_keys
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    results = {
        name: F.sum(name).over(running_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name in sums
    }
    for name in earlier_maxima:
        results[name] = F.greatest(
            F.max(name).over(bucket_window.rowsBetween(*_PRECEDING_FRAME)),
            f"_carried.{name}",
        )
    for names, offset_fn in ((previous, F.lag), (following, F.lead)):
        is_boundary = offset_fn("_slice").over(bucket_window).isNull()
        for name in names:
            results[name] = F.when(is_boundary, F.col(f"_carried.{name}")).otherwise(
                offset_fn(name).over(bucket_window)
            )
    return joined.withColumns(results).drop("_slice", "_carried")
