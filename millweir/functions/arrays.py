"""Array helpers whose per-row cost is near-linear in the array length."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Otherwise Spark re-evaluates an expression at each reference inside a lambda, once per array element.
    """
    return F.get(F.transform(F.array(value), func), 0)


def literal_array(items: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    items_json = json.dumps(list(items), separators=(",", ":"))
    return F.from_json(
        F.lit(items_json), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame with its rows embedded in the query plan, so reading it needs no Python task."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )


def _binary_search_steps(items: Column) -> Column:
    """Return descending powers of two, from roughly the size of ``items`` down to 1."""
    highest_bit = F.length(F.bin(F.array_size(items))) - 1
    return F.transform(
        F.sequence(highest_bit, F.lit(0)),
        lambda bit: F.call_function("shiftleft", F.lit(1), bit),
    )


def count_leading(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items that satisfy ``predicate`` using binary search. All matching items must come first."""

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step
        return F.when(
            predicate(F.try_element_at(items, candidate)), candidate
        ).otherwise(count)

    return F.aggregate(_binary_search_steps(items), F.lit(0), advance)


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))
        )

    return F.aggregate(_binary_search_steps(numbers), numbers, add_shifted)


def interleave(gaps: Column, values: Column) -> Column:
    """Concatenate ``gaps[0] values[0] gaps[1] ...``, where ``gaps`` has one more element than ``values``."""
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
