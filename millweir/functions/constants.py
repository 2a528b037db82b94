"""String sets embedded in the query plan, for lookups inside lambdas where a join isn't possible.

Spark scans an array literal linearly, and takes seconds to plan an IN list with thousands of values.
A :func:`constant_set` uses hash buckets, which take milliseconds to plan and support constant-time
lookups. The caller is responsible for limiting its size.

Add columns that use these sets with :func:`millweir.operators.layout.with_column_computed_once`. Spark evaluates
a plain projection over in-memory rows before constant folding, so it would re-parse the set on every lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from millweir.functions.arrays import literal_array


def _build_hash_buckets(keys: Collection[str]) -> list[list[str]]:
    buckets: list[list[str]] = [[] for _ in range(len(keys) // 2 + 1)]
    for key in sorted(keys):
        buckets[zlib.crc32(key.encode()) % len(buckets)].append(key)
    return buckets


def _get_bucket(key: Column, buckets: list[list], element_type: str) -> Column:
    return F.get(
        literal_array(buckets, f"array<{element_type}>"),
        (F.crc32(key) % len(buckets)).cast("int"),
    )


def constant_set(members: Collection[str]) -> Callable[[Column], Column]:
    """Return a predicate that tests whether a string is in ``members``."""
    buckets = _build_hash_buckets(set(members))
    return lambda key: F.array_contains(_get_bucket(key, buckets, "string"), key)


def is_in(text: Column, members: Collection[str]) -> Column:
    """Test membership in a small set of strings, with a predicate that can be pushed down to skip files and row groups."""
    return text.isin(sorted(members)) if members else F.lit(False)
