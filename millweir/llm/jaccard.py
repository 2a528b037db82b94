"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Given any global ordering of the shingles, two sufficiently similar sets must overlap in their first few shingles, their
*prefixes*. This holds for every ordering, so the filters of several orderings can be intersected (Rong et al.,
TKDE 2013). They are applied in order of increasing cost:

1. Hash order, which needs no statistics. Documents with too few prefix matches are pruned, which removes most of them.
2. Ascending frequency, using exact counts over the remaining documents. These prefixes are joined to generate candidate
   pairs; passages shared by many documents sort last and therefore generate no candidates.
3. Ascending and descending hash order of the shared shingles, checked per pair before its sets are intersected.

Shingles are compared by their 64-bit hashes. Documents with identical sets are joined once, as one equivalence *class*.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.llm.documents import (
    select_id_and_text,
    join_by_id,
    keeps_only_result,
    map_slices,
    deduplicate_by_id,
)
from millweir.llm.texts import Ragged, Words, mix64, ranges, window_hashes
from millweir.operators.graphs import connected_components
from millweir.operators.joins import lookup_join, salted_join
from millweir.sources.scratch import materialize, materialize_and_aggregate

Sizes = TypeVar("Sizes", np.ndarray, Column)

# Once at most this many comparisons remain per prefix shingle, they are all run in one final pass.
_COMPARISONS_PER_POSTING = 16


def _floor_div(values: Sizes, divisor: int) -> Sizes:
    return (
        F.call_function("div", values, F.lit(divisor))
        if isinstance(values, Column)
        else values // divisor
    )


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive words after ASCII lowercasing. A text with fewer words is a single shingle.
    A null or empty text has no shingles and matches nothing, not even another null or empty text.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need at least one word per shingle and a percentage from 1 to 100"
            )

    def least_overlap(self, size: Sizes) -> Sizes:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return _floor_div(size * self.percent + 99, 100)

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the similarity threshold."""
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * (
            size + other_size
        )

    def extra_prefix(self, size: Sizes) -> Sizes:
        """Return how far the hash-order prefix extends beyond the number of shingles a matching set may lack.

        Prefixes that are both extended by n must share n shingles, so a single common line doesn't pass the filter.
        """
        return 1 + _floor_div(size - self.least_overlap(size), 2)

    def hash_prefix(self, size: Sizes) -> Sizes:
        """Return the length of the hash-order prefix, not capped at the set size."""
        return size - self.least_overlap(size) + self.extra_prefix(size)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = Words.of(pc.ascii_lower(texts)).hashes()
        hashes, is_shingle = window_hashes(words, self.words)
        is_shingle[words.bounds[:-1][words.sizes > 0]] = True
        shingles = Ragged(mix64(hashes).view(np.int64), words.bounds).where(is_shingle)
        for start, end in itertools.pairwise(shingles.bounds.tolist()):
            shingles.values[start:end].sort()
        is_distinct = np.ones(len(shingles.values), bool)
        is_distinct[1:] = shingles.values[1:] != shingles.values[:-1]
        is_distinct[shingles.bounds[:-1][shingles.sizes > 0]] = True
        return shingles.where(is_distinct)


def _group_identical_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, the shingle set ``size`` and ``class_id``, the minimum id with the same non-empty set."""

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.shingle_sets(batch["text"])
        rehashed = mix64(sets.values.view(np.uint64)).view(np.int64)
        digest = {"sum": sets.sums(sets.values), "other_sum": sets.sums(rehashed)}
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sets.sizes, **digest}
        )

    key_cols = ["size", "sum", "other_sum"]
    fingerprints = materialize(
        map_slices(
            docs,
            fingerprint_batch,
            "doc_id bigint, size bigint, sum bigint, other_sum bigint",
        )
    )
    groups = fingerprints.where(F.col("size") > 0).groupBy(*key_cols)
    duplicate_groups = groups.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    ).where(F.col("members") > 1)
    labelled = lookup_join(
        fingerprints, materialize(duplicate_groups.drop("members")), key_cols
    )
    return materialize(
        labelled.select(
            "doc_id", "size", F.coalesce("first", "doc_id").alias("class_id")
        )
    )


def _explode_shingles(
    docs: DataFrame, similarity: Similarity, *, prefix_only: bool
) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.shingle_sets(batch["text"])
        counts = (
            np.minimum(sets.sizes, similarity.hash_prefix(sets.sizes))
            if prefix_only
            else sets.sizes
        )
        columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
            "size": np.repeat(sets.sizes, counts),
        }
        return pa.record_batch(
            {**columns, "shingle": sets.values[ranges(sets.bounds[:-1], counts)]}
        )

    return map_slices(docs, explode_batch, "doc_id bigint, size bigint, shingle bigint")


def _filter_by_hash_prefix(
    docs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the classes whose hash-order prefix shares enough shingles with other prefixes.

    This counts the shingles that occur in only one prefix. Each of those identifies its document, which avoids
    joining back on frequent shingles.
    """
    is_representative = F.col("doc_id") == F.col("class_id")
    size = F.col("size")
    representatives = join_by_id(
        docs, classes.where(~is_representative).select("doc_id"), "anti"
    )
    by_shingle = _explode_shingles(
        representatives, similarity, prefix_only=True
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).where(F.col("holders") == 1)
    with_counts = classes.where(is_representative & (size > 0)).join(
        singletons.groupBy("doc_id").count(), "doc_id", "left"
    )
    n_shared = F.least(size, similarity.hash_prefix(size)) - F.coalesce(
        "count", F.lit(0)
    )
    return with_counts.where(
        n_shared >= similarity.extra_prefix(similarity.least_overlap(size))
    ).select("doc_id")


def _find_shared_shingles(
    docs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each candidate class with the shingles ``shared`` with any other, in ascending frequency order.

    A set's unshared shingles sort first in every ordering and can't match anything. ``prefix`` is the prefix
    length that remains after them.
    """
    candidate_docs = join_by_id(
        docs, _filter_by_hash_prefix(docs, classes, similarity), "semi"
    )
    shingles = materialize(
        _explode_shingles(candidate_docs, similarity, prefix_only=False)
    )
    frequencies = materialize(
        shingles.groupBy("shingle").count().where(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    by_document = salted_join(shingles, frequencies, ["shingle"], "inner").groupBy(
        "doc_id", "size"
    )
    prefix_length = (
        F.size("shared") - similarity.least_overlap(F.col("size")) + 1
    ).cast("int")
    return materialize(
        by_document.agg(rarest_first.alias("shared"))
        .withColumn("prefix", prefix_length)
        .where(F.col("prefix") > 0)
    )


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index with one row per shingle of each frequency-ordered prefix.

    ``left`` counts the shingles from that position onward. A posting is ``early`` if those are enough to match a
    set of equal size. At the first common shingle of two matching sets, the smaller set's posting is always early.
    Each class starts in its own ``group``.
    """
    exploded_prefix = F.posexplode(F.slice("shared", 1, F.col("prefix"))).alias(
        "place", "shingle"
    )
    postings = sets.select(
        "doc_id", "size", F.size("shared").alias("all"), exploded_prefix
    )
    postings = postings.select(
        "shingle", "doc_id", "size", (F.col("all") - F.col("place")).alias("left")
    )
    is_early = similarity.is_enough(F.col("left"), F.col("size"), F.col("size"))
    return postings.withColumns({"early": is_early, "group": F.col("doc_id")})


def _candidates(
    probes: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join probes to postings of other groups and return the distinct pairs that pass the positional filter."""
    early_keys = F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(True))
    )
    probe = F.struct("doc_id", "size", "left", "group").alias("probe")
    probes = probes.select("shingle", F.explode(early_keys).alias("early"), probe)
    joined = salted_join(postings, probes, ["shingle", "early"], "inner").where(
        F.col("group") != F.col("probe.group")
    )
    joined = joined.where(
        similarity.is_enough(
            F.least("left", "probe.left"), F.col("size"), F.col("probe.size")
        )
    )
    pair_cols = F.least("doc_id", "probe.doc_id").alias("source"), F.greatest(
        "doc_id", "probe.doc_id"
    ).alias("target")
    return materialize(joined.select(*pair_cols).distinct())


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that pass the ascending and descending prefix filters and meet the similarity threshold."""
    for side in ("source", "target"):
        set_struct = F.struct(
            "size", "prefix", F.sort_array("shared").alias("shingles")
        ).alias(f"{side}_set")
        pairs = salted_join(
            pairs, sets.select(F.col("doc_id").alias(side), set_struct), [side], "left"
        )
    set_cols = source_set, target_set = F.col("source_set"), F.col("target_set")
    overlaps_asc = F.arrays_overlap(
        *(F.slice(col["shingles"], 1, col["prefix"]) for col in set_cols)
    )
    overlaps_desc = F.arrays_overlap(
        *(F.slice(col["shingles"], -col["prefix"], col["prefix"]) for col in set_cols)
    )
    overlap = F.when(
        overlaps_asc & overlaps_desc,
        F.size(F.array_intersect(source_set["shingles"], target_set["shingles"])),
    )
    size_cols = source_set["size"].alias("size"), target_set["size"].alias("other_size")
    with_overlap = pairs.select(
        "source", "target", *size_cols, F.explode(F.array(overlap)).alias("overlap")
    )
    matches = with_overlap.where(
        similarity.is_enough(F.col("overlap"), F.col("size"), F.col("other_size"))
    )
    jaccard = F.col("overlap") / (
        F.col("size") + F.col("other_size") - F.col("overlap")
    )
    return materialize(matches.select("source", "target", jaccard.alias("jaccard")))


def _select_leaders(postings: DataFrame, iteration: int) -> DataFrame:
    """Select one early posting per shingle: by highest ``left / size`` in the first iteration, then at random."""
    centrality = F.col("left") / F.col("size") if iteration == 0 else F.lit(0.0)
    rank = F.struct(centrality, F.xxhash64("doc_id", F.lit(iteration)))
    leader = F.max_by(F.struct("doc_id", "size", "left", "early", "group"), rank).alias(
        "best"
    )
    return (
        postings.where("early")
        .groupBy("shingle")
        .agg(leader)
        .select("shingle", "best.*")
    )


def _find_postings_outside_largest_group(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return the postings outside their shingle's largest group, and the number of comparisons they require."""
    early_count = F.count_if("early").alias("early_members")
    group_stats = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), early_count
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max_by("group", F.struct("members", "group")).alias("largest"),
        F.count("*").alias("groups"),
        F.sum("members").alias("holders"),
        F.sum("early_members").alias("early_holders"),
    )
    multi_group_shingles = materialize(
        shingle_stats.where((F.col("groups") > 1) & (F.col("early_holders") > 0))
    )
    unresolved = lookup_join(
        postings, multi_group_shingles, ["shingle"], "inner"
    ).where(F.col("group") != F.col("largest"))
    n_candidates = F.when(F.col("early"), F.col("holders")).otherwise(
        F.col("early_holders")
    )
    unresolved, n_comparisons = materialize_and_aggregate(
        unresolved, F.sum(n_candidates.cast("double"))
    )
    return unresolved, int(n_comparisons or 0)


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, component)`` for each class with a match, without enumerating every edge in a component.

    Each shingle's postings are first compared with a single leader, which clusters near-duplicates in linear
    work. This repeats for the unresolved postings as long as it pays off. A final pass compares each unresolved
    posting with all others for its shingle, so no edge between different components is missed.
    """
    postings, n_postings = materialize_and_aggregate(
        _build_postings(sets, similarity), F.count("*")
    )
    labelled = postings
    probes = _select_leaders(postings, 0)
    is_final_pass = False
    edges, prev_n_pending = None, math.inf
    for iteration in itertools.count(1):
        new_edges = _verified(
            _candidates(probes, labelled, similarity), sets, similarity
        ).drop("jaccard")
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        components = connected_components(edges)
        if is_final_pass:
            break
        with_components = lookup_join(
            postings, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
        )
        labelled = materialize(
            with_components.withColumn("group", F.coalesce("component", "doc_id")).drop(
                "component"
            )
        )
        unresolved, n_pending = _find_postings_outside_largest_group(labelled)
        if n_pending == 0:
            break
        is_final_pass = (
            n_pending <= _COMPARISONS_PER_POSTING * n_postings
            or n_pending > 0.75 * prev_n_pending
        )
        probes = unresolved if is_final_pass else _select_leaders(unresolved, iteration)
        prev_n_pending = n_pending
    return components


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

    ``component_id`` is the minimum id in the document's connected component, and ``class_id`` the minimum id with
    an identical shingle set; both default to the document's own id. The similarity threshold is inclusive.
    Ids are handled by :func:`~millweir.llm.documents.deduplicate_by_id`.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    classes = _group_identical_sets(docs, similarity)
    components = _find_components(
        _find_shared_shingles(docs, classes, similarity), similarity
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    component_ids = materialize(
        lookup_join(components, min_ids, ["component"]).select(
            F.col("node").alias("class_id"), "least"
        )
    )
    return lookup_join(classes, component_ids, ["class_id"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "class_id").alias("component_id"),
        "class_id",
    )


@keeps_only_result
def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return all matching pairs of distinct sets, as class ids ``source`` < ``target`` with their ``jaccard``.

    A group of n near-duplicates yields up to n^2 / 2 pairs. To deduplicate, use :func:`near_duplicate_groups`, which
    avoids enumerating them and also returns the members of each class.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    sets = _find_shared_shingles(
        docs, _group_identical_sets(docs, similarity), similarity
    )
    postings = materialize(_build_postings(sets, similarity))
    return _verified(
        _candidates(postings.where("early"), postings, similarity), sets, similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each group from :func:`near_duplicate_groups`, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = near_duplicate_groups(docs, similarity).where(
        F.col("doc_id") != F.col("component_id")
    )
    return join_by_id(docs, duplicates.select("doc_id"), "anti")
