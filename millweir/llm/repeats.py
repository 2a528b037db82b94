"""Exact substring deduplication: remove text that occurs earlier in the corpus (based on Lee et al., ACL 2022).

Texts are treated as UTF-8 bytes. A byte is removed if it lies in a window (100 bytes by default) that also occurs
earlier, either in a document with a smaller id or at a smaller offset in the same document. Windows never cross
document boundaries, may overlap their earlier occurrence, and are evaluated against the original input.

The suffix arrays in :mod:`millweir.llm.suffix_index` identify candidate *sites* (runs of consecutive windows). Only
the bytes at those sites, called *pieces*, are fetched and compared. The comparison finds the first occurrence of each
window, and all other windows in the sites are duplicates. Copies of a passage can therefore be deduplicated by
aggregation, without joining the result back to them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions.arrays import bind
from millweir.llm.documents import (
    select_id_and_text,
    join_by_id,
    keeps_only_result,
    deduplicate_by_id,
    with_text,
)
from millweir.llm.suffix_index import Sampling, SuffixIndex
from millweir.llm.texts import (
    SLICE_BYTES,
    Ragged,
    first_occurrences,
    sizes_to_offsets,
    ranges,
    slice_by_cost,
    substrings,
)
from millweir.operators.joins import lookup_join
from millweir.sources.files import ManagedFolder, generate_unique_name
from millweir.sources.scratch import (
    materialize,
    materialize_and_aggregate,
    new_temporary_path,
)

MAX_GROUP_PIECES = 1000

_PIECES_SCHEMA = "doc_id bigint, start bigint, lead int, piece binary"


def _pieces(docs: DataFrame, sites: DataFrame, window: int) -> DataFrame:
    """Extract the bytes covered by the windows of each site."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = Ragged.of_bytes(batch["text"])
            packed_sites = batch["sites"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["sites"].value_lengths().to_numpy()
            )
            sizes = (packed_sites >> 16 & 0xFFFF) + window - 1
            for chunk in slice_by_cost(sizes, SLICE_BYTES):
                starts = packed_sites[chunk] >> 32
                leads = (packed_sites[chunk] & 0xFFFF).astype(np.int32)
                pieces = Ragged(
                    text_bytes.values[
                        ranges(
                            text_bytes.bounds[row_indices[chunk]] + starts, sizes[chunk]
                        )
                    ],
                    sizes_to_offsets(sizes[chunk]),
                )
                doc_ids = batch["doc_id"].take(row_indices[chunk])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "lead": leads,
                        "piece": pieces.as_binaries(),
                    }
                )

    docs_with_sites = join_by_id(
        join_by_id(docs, sites.select("doc_id"), "semi"), sites, "inner"
    )
    return docs_with_sites.mapInArrow(extract_pieces, _PIECES_SCHEMA)


def _deduplicate_pieces(
    pieces: DataFrame, band_size: int, sampling: Sampling
) -> DataFrame:
    """Split pieces where the anchor offset crosses a multiple of ``band_size``, and keep the first copy of each.

    All windows in a resulting piece share a common substring, its *core*. Smaller bands give longer cores.
    Identical windows have identical cores, so only pieces with the same ``core`` need to be compared.
    """
    lead, window = F.col("lead"), sampling.window
    last_lead = lead - F.length("piece") + window
    banded_df = pieces.withColumn(
        "low",
        F.explode(
            F.sequence(last_lead - last_lead % band_size, lead, F.lit(band_size))
        ),
    )
    max_lead = F.least(lead, F.col("low") + band_size - 1)
    min_lead = F.greatest(last_lead, F.col("low"))
    piece = F.substring("piece", lead - max_lead + 1, window + max_lead - min_lead)
    position = F.struct("doc_id", (F.col("start") + lead - max_lead).alias("start"))
    deduplicated_df = banded_df.groupBy(
        piece.alias("piece"), max_lead.alias("lead")
    ).agg(F.min(position).alias("place"))

    band_start = lead - lead % band_size
    core = F.substring(
        "piece",
        lead - band_start + 1,
        window + 1 - F.least(F.lit(band_size), sampling.choices - band_start),
    )
    return deduplicated_df.select(
        F.xxhash64(core, band_start, F.lit(band_size)).alias("core"),
        "place.*",
        "lead",
        "piece",
    )


def _split_skewed_groups(
    pieces: DataFrame, sampling: Sampling, max_group: int
) -> DataFrame:
    """Deduplicate pieces and split skewed groups so that each core has at most ``max_group`` pieces.

    A core becomes a hot key when many documents share a line but follow it with different text. Its pieces are
    split into smaller bands, down to single windows if needed, where each window is its own core.
    """
    unskewed_dfs = []
    for band_size in (
        sampling.choices,
        *(band_size for band_size in (8, 1) if band_size < sampling.choices),
    ):
        pieces = materialize(_deduplicate_pieces(pieces, band_size, sampling))
        hot_keys = (
            pieces.groupBy("core")
            .count()
            .where(F.col("count") > max_group)
            .select("core")
        )
        hot_keys, n_hot_keys = materialize_and_aggregate(hot_keys, F.count("*"))
        if n_hot_keys == 0 or band_size == 1:
            break
        unskewed_dfs.append(lookup_join(pieces, hot_keys, ["core"], "anti"))
        pieces = lookup_join(pieces, hot_keys, ["core"], "semi")
    return functools.reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _rebatch_by_core(
    batches: Iterator[pa.RecordBatch], target_rows: int = 2000
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by core into small batches, keeping all rows of a core in the same batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        cores = buffer["core"].to_numpy()
        split_points = np.unique(cores.searchsorted(cores[::target_rows])).tolist()
        yield from (buffer[start:end] for start, end in pairwise(split_points))
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _find_first_occurrence_bounds(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare windows byte for byte and yield the start and end offsets of each run of first occurrences."""
    for batch in _rebatch_by_core(batches):
        pieces = Ragged.of_bytes(batch["piece"])
        cores = batch["core"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        n_windows = pieces.sizes - window + 1
        has_shared_core = (
            cores.searchsorted(cores, "right") - cores.searchsorted(cores) > 1
        )
        is_first = np.zeros(len(pieces.values), bool)
        is_first[ranges(pieces.bounds[:-1], n_windows)] = True
        candidate_offsets = ranges(
            pieces.bounds[:-1][has_shared_core], n_windows[has_shared_core]
        )
        codes = pc.dictionary_encode(
            substrings(pieces.values, candidate_offsets, window)
        ).indices.to_numpy()
        is_first[candidate_offsets] = first_occurrences(codes)

        boundaries = np.flatnonzero(np.diff(is_first, prepend=False))
        row_indices = pieces.bounds.searchsorted(boundaries, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices],
                "edge": starts[row_indices] + boundaries - pieces.bounds[row_indices],
            }
        )


def _covered_spans(boundaries: Column, window: int) -> Column:
    """Merge runs of windows into maximal byte spans. ``boundaries`` holds sorted, alternating run starts and ends."""

    def is_gap(end: Column, start: Column) -> Column:
        return F.coalesce(start - end >= window, F.lit(True))

    starts = F.filter(
        boundaries, lambda pos, i: (i % 2 == 0) & is_gap(F.get(boundaries, i - 1), pos)
    )
    ends = F.filter(
        boundaries, lambda pos, i: (i % 2 == 1) & is_gap(pos, F.get(boundaries, i + 1))
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start_pos"), (end + window - 1).alias("end_pos")
        ),
    )


def _extend_seeds(
    docs: DataFrame, seeds: DataFrame, sampling: Sampling, max_group: int
) -> DataFrame:
    """Extend seeds into duplicate spans. ``seeds`` must include every seed for each prefix it contains."""
    sites = materialize(
        seeds.groupBy("doc_id").agg(
            F.sort_array(F.array_distinct(F.collect_list("site"))).alias("sites")
        )
    )
    pieces = _split_skewed_groups(
        _pieces(docs, sites, sampling.window), sampling, max_group
    )
    sorted_pieces = (
        pieces.drop("lead")
        .repartition("core")
        .sortWithinPartitions("core", "doc_id", "start")
    )
    find_bounds = functools.partial(_find_first_occurrence_bounds, sampling.window)
    first_occurrence_bounds = sorted_pieces.mapInArrow(
        find_bounds, "doc_id bigint, edge bigint"
    )

    start = F.shiftright("site", 32)
    n_windows = F.shiftright("site", 16) % 2**16
    site_bounds = sites.select("doc_id", F.explode("sites").alias("site"))
    site_bounds = site_bounds.select(
        "doc_id", F.explode(F.array(start, start + n_windows)).alias("edge")
    )
    # First occurrences lie within the sites, so boundaries with an odd count delimit the duplicate windows.
    duplicate_bounds = (
        site_bounds.unionByName(first_occurrence_bounds)
        .groupBy("doc_id", "edge")
        .count()
        .where(F.col("count") % 2 == 1)
    )
    by_document = duplicate_bounds.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    return by_document.select(
        "doc_id", _covered_spans(F.col("edges"), sampling.window).alias("spans")
    )


def _split_by_id_range(docs: DataFrame, n_ranges: int) -> Iterator[DataFrame]:
    """Split documents into at most ``n_ranges`` ascending id ranges with roughly equal row counts."""
    quantiles = docs.agg(
        F.percentile_approx("doc_id", [i / n_ranges for i in range(n_ranges)])
    ).first()[0] or [0]
    predicates = [F.col("doc_id") <= bound for bound in sorted(set(quantiles[1:]))]
    return (
        docs.where(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(
            [F.lit(False), *predicates, F.lit(True)]
        )
    )


@keeps_only_result
def repeated_spans(
    docs: DataFrame,
    sampling: Sampling = Sampling(),
    batches: int = 4,
    max_group: int = MAX_GROUP_PIECES,
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``spans`` to remove for each document that contains duplicate text.

    Spans are byte ranges with an exclusive end. The corpus is added to a temporary index in ``batches``, which
    limits the size of each shuffle without affecting the result. Null texts and texts shorter than one window have
    no duplicate spans. See :func:`~millweir.llm.documents.deduplicate_by_id` for how ids are handled.
    """
    spark, docs = docs.sparkSession, select_id_and_text(deduplicate_by_id(docs))
    folder = ManagedFolder(spark, new_temporary_path(spark, "index"), "levels")
    index = SuffixIndex(spark, folder.path, sampling)
    seeds = functools.reduce(
        DataFrame.unionByName,
        [index.add(batch) for batch in _split_by_id_range(docs, batches)],
    )
    folder.remove()
    return _extend_seeds(docs, seeds, sampling, max_group)


@keeps_only_result
def repeated_spans_of_batch(
    batch: DataFrame, earlier: DataFrame, index: SuffixIndex
) -> DataFrame:
    """Add a batch to a persistent index and return its :func:`repeated_spans` against the corpus indexed so far.

    ``earlier`` must contain the original texts of all previously indexed documents, and the batch's ids must be
    greater than theirs. Only earlier texts that match one of the batch's suffixes are compared.
    """
    batch = select_id_and_text(deduplicate_by_id(batch))
    seeds = index.add(batch)
    corpus = select_id_and_text(deduplicate_by_id(earlier)).unionByName(batch)
    spans = _extend_seeds(
        corpus,
        seeds.unionByName(index.ties_of(seeds)),
        index.sampling,
        MAX_GROUP_PIECES,
    )
    return spans.join(batch.select("doc_id"), "doc_id", "semi")


def _remove_byte_spans(text_bytes: Column, spans: Column) -> Column:
    """Remove the spans and return the remaining bytes as a string."""
    starts = F.array_prepend(spans["end_pos"], 0)
    ends = F.array_append(spans["start_pos"], F.octet_length(text_bytes))
    return F.array_join(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        ),
        "",
    )


def _trim_to_char_boundaries(text_bytes: Column, spans: Column) -> Column:
    """Shrink spans to exclude partially covered UTF-8 characters."""

    def align_boundary(span: Column, field_name: str, direction: int) -> Column:
        offsets = F.sequence(span[field_name], span[field_name] + 3 * direction)
        char_boundaries = F.filter(
            offsets,
            lambda pos: ~F.substring(text_bytes, pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return char_boundaries[0].alias(field_name)

    return F.transform(
        spans,
        lambda span: F.struct(
            align_boundary(span, "start_pos", 1), align_boundary(span, "end_pos", -1)
        ),
    )


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from each document and return the remaining bytes with removal statistics.

    The result has ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``spans``. ``kept`` holds the
    remaining bytes and is null for a null text. A span can split a character; use :func:`remove_spans` for valid UTF-8.
    """
    joined_df = join_by_id(select_id_and_text(deduplicate_by_id(docs)), spans, "left")
    joined_df = joined_df.withColumn("spans", F.coalesce("spans", F.array()))
    n_bytes = F.octet_length("text").cast("bigint")
    removed_spans = F.col("spans")
    clean_text = bind(
        F.col("text").cast("binary"),
        lambda text_bytes: _remove_byte_spans(text_bytes, removed_spans),
    )
    remaining_text = F.when(F.size(removed_spans) > 0, clean_text).otherwise(
        F.col("text")
    )
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        removed_spans, zero, lambda acc, span: acc + span["end_pos"] - span["start_pos"]
    )
    return joined_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(removed_spans).cast("bigint").alias("n_spans"),
        remaining_text.cast("binary").alias("kept"),
        "spans",
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from each document's text, preserving all columns.

    Partially covered characters are kept intact. A fully duplicated document ends up with an empty text, and a
    null text stays null. See :func:`~millweir.llm.documents.deduplicate_by_id` for how ids are handled.
    """
    spans_col = generate_unique_name("spans")
    text = F.col("text")
    joined_df = join_by_id(
        deduplicate_by_id(docs),
        spans.select("doc_id", F.col("spans").alias(spans_col)),
        "left",
    )
    clean_text = bind(
        text.cast("binary"),
        lambda text_bytes: _remove_byte_spans(
            text_bytes, _trim_to_char_boundaries(text_bytes, F.col(spans_col))
        ),
    )
    return with_text(
        joined_df, F.when(F.array_size(spans_col) > 0, clean_text).otherwise(text)
    ).drop(spans_col)
