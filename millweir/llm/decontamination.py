"""Benchmark decontamination: find exact and approximate matches of benchmark passages in documents.

A passage starts at every character of an item. By the q-gram lemma (Jokinen and Ukkonen, 1991), a substring within
edit distance k of a passage of m characters shares at least m + 1 - q(k + 1) of its q-grams, and they lie on k + 1
adjacent diagonals. Shared q-grams are counted in a sliding window along each such band, and only passages that reach
the threshold are aligned. For adjacent passages, the overlap is aligned first, since its edit distance is a lower
bound for all of them. Neither filter produces false negatives.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and costs one scan of the documents.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.llm.documents import select_id_and_text, make_text_udf
from millweir.llm.texts import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    sizes_to_offsets,
    ranges,
    slice_by_cost,
)
from millweir.operators.joins import lookup_join
from millweir.operators.layout import (
    repartition_for_parallelism,
    stored,
    with_column_computed_once,
)
from millweir.operators.ordering import with_window_columns
from millweir.sources.files import generate_unique_name
from millweir.sources.scratch import materialize, materialize_and_aggregate

MAX_BLOCK_CHARS = 4_000_000

_LEAKS_SCHEMA = "array<struct<item_id: bigint, passages: bigint, edits: bigint, start_pos: bigint, end_pos: bigint>>"
_MATCH_AGGREGATIONS = [("edits", "min"), ("start", "min"), ("end", "max")]
_SPACE = ord(" ")
_DIAGONALS_PER_ALIGNMENT = 8
_MAIN_DIAGONAL = 1 << 31
_LOW_32_BITS_MASK = (1 << 32) - 1
_MAX_HITS = 1 << 20
_MAX_ALIGNMENTS = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Both are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one space.
    A passage is any ``passage_chars`` consecutive characters of an item, starting at any offset.
    A shorter item is a single passage. Null items are ignored, as are items under ``min_chars``, which are
    too short to be distinctive. A passage matches any substring whose Levenshtein distance is within
    ``edit_percent`` of the passage length; for very short passages, edits are capped so that one q-gram
    of length ``gram`` stays intact.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    gram: int = 8
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not (
            1 <= self.gram <= min(8, self.min_chars)
            and self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "need 1 <= gram <= 8 and gram <= min_chars <= passage_chars"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.gram - 1)


@functools.cache
def _build_normalization_table() -> np.ndarray:
    """Map each code point to its normalized form. Unicode planes 2 and above have no case or punctuation."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:0x20000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(0x20000))
    ]
    return table


@dataclass(frozen=True)
class _NormalizedTexts:
    """Concatenated normalized texts, separated by zero padding so that no alignment can span two texts."""

    codes: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int) -> _NormalizedTexts:
        joined = (" " * gap).join(["", *texts, ""])
        codes = _build_normalization_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        gap_starts = sizes_to_offsets(
            np.array([len(text) + gap for text in texts], np.int64)
        )
        codes[ranges(gap_starts, np.full(len(gap_starts), gap))] = 0
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_positions = np.flatnonzero(keep_mask)
        return cls(
            codes[source_positions],
            source_positions,
            gap_starts[:-1] + gap,
            gap_starts[1:],
        )


def _normalize_item(text: str) -> np.ndarray:
    """Return an item's normalized code points, with leading and trailing spaces stripped."""
    codes = _NormalizedTexts.of([text], gap=0).codes
    non_space = np.flatnonzero(codes != _SPACE)
    return codes[non_space[0] : non_space[-1] + 1] if len(non_space) else codes[:0]


class PassageIndex:
    """An inverted index of q-gram positions over a block of concatenated benchmark items."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], rule: MatchRule
    ):
        self.rule = rule
        items = [
            (item_id, codes)
            for item_id, codes in zip(item_ids, map(_normalize_item, texts))
            if len(codes) >= rule.min_chars
        ]
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.codes = np.concatenate(
            [np.empty(0, np.uint32), *(codes for _, codes in items)]
        )
        item_lengths = np.array([len(codes) for _, codes in items], np.int64)
        self.item_starts = sizes_to_offsets(item_lengths)[:-1]
        self.lengths = np.minimum(item_lengths, rule.passage_chars)
        self.last_starts = item_lengths - self.lengths
        self.budgets = rule.edit_budget(self.lengths)
        self.needed = self.lengths + 1 - rule.gram * (self.budgets + 1)

        gram_counts = item_lengths - rule.gram + 1
        gram_positions = ranges(self.item_starts, gram_counts)
        self.bits = min(24, len(gram_positions).bit_length() + 5)
        slots = self._slots(self.codes)[gram_positions]
        # Adding a text position to an entry gives the item index in the high 32 bits and the diagonal in the low 32.
        diagonals = (
            np.repeat(
                (np.arange(len(items)) << 32) + _MAIN_DIAGONAL + self.item_starts,
                gram_counts,
            )
            - gram_positions
        )
        self.diagonals = diagonals[np.argsort(slots)]
        self.slot_bounds = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_bounds) > 0

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add hits, so they cost time but never drop a match."""
        hashes = sliding_uint64(codes.astype(np.uint8)) & LOW_BYTE_MASKS[self.rule.gram]
        hashes *= GOLDEN_GAMMA
        hashes >>= 64 - self.bits
        return hashes.view(np.int64)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list for each text, with one struct per matching benchmark item."""
        normalized = _NormalizedTexts.of(
            texts.to_pylist(), gap=2 * self.rule.passage_chars
        )
        match_tables = [self._located(normalized, *np.empty((4, 0), np.int64))]
        for hits, positions in self._hits(normalized.codes):
            runs = self._promising_runs(hits, positions, self._promising_bands(hits))
            for bands, starts in self._candidates(normalized.codes, *runs):
                item = bands >> 32
                edits, ends = self._align(
                    normalized.codes, bands, starts, self.lengths[item]
                )
                matches = np.stack([item, starts, edits, ends])[
                    :, edits <= self.budgets[item]
                ]
                match_tables.append(self._located(normalized, *matches))
        return self._by_text(normalized, pa.concat_tables(match_tables))

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted diagonals and text positions of shared q-grams, in chunks that overlap by a full match."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_bounds.take(slots)
        counts = self.slot_bounds.take(slots + 1) - slot_starts
        for chunk in slice_by_cost(counts, _MAX_HITS):
            chunk = slice(chunk.start, chunk.stop + 2 * self.rule.passage_chars)
            hit_positions = np.repeat(positions[chunk], counts[chunk])
            hits = (
                self.diagonals.take(ranges(slot_starts[chunk], counts[chunk]))
                + hit_positions
            )
            order = np.argsort(hits)
            yield hits.take(order), hit_positions.take(order)

    def _promising_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return the bands (packed item and diagonal) whose total hits reach the q-gram lemma's threshold."""
        lookahead = self.needed.min() - 1
        starts = np.flatnonzero(
            hits[lookahead:] - hits[: max(0, len(hits) - lookahead)]
            <= self.budgets.max()
        )
        item = hits[starts] >> 32
        last_hit = starts + self.needed[item] - 1
        meets_threshold = (last_hit < len(hits)) & (
            hits.take(last_hit, mode="clip") - hits[starts] <= self.budgets[item]
        )
        return np.unique(
            hits[starts[meets_threshold]]
            // _DIAGONALS_PER_ALIGNMENT
            * _DIAGONALS_PER_ALIGNMENT
        )

    def _promising_runs(
        self, hits: np.ndarray, positions: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the band, start and size of each run of consecutive passages that reach the q-gram threshold."""
        band_starts = np.searchsorted(hits, bands)
        counts = (
            np.searchsorted(
                hits, bands + _DIAGONALS_PER_ALIGNMENT + self.budgets[bands >> 32]
            )
            - band_starts
        )
        hit_indices = ranges(band_starts, counts)
        item = np.repeat(bands >> 32, counts)
        # Each key packs the band index into the high 32 bits and the offset within the item into the low 32.
        band_keys = np.repeat(np.arange(len(bands)) << 32, counts)
        hit_keys = np.sort(
            band_keys
            + positions[hit_indices]
            - (hits[hit_indices] & _LOW_32_BITS_MASK)
            + _MAIN_DIAGONAL
        )
        last_hit = np.arange(len(hit_keys)) + self.needed[item] - 1
        earliest = np.maximum(
            hit_keys.take(last_hit, mode="clip") + self.rule.gram - self.lengths[item],
            band_keys,
        )
        latest = np.minimum(hit_keys, band_keys + self.last_starts[item])
        meets_threshold = (last_hit < len(hit_keys)) & (earliest <= latest)
        earliest = earliest[meets_threshold]
        latest = latest[meets_threshold]
        is_run_start = np.ones(len(earliest), bool)
        is_run_start[1:] = earliest[1:] > latest[:-1] + 1
        earliest = earliest[is_run_start]
        latest = latest[np.roll(is_run_start, -1)]
        return np.stack(
            [bands[earliest >> 32], earliest & _LOW_32_BITS_MASK, latest - earliest + 1]
        )

    def _candidates(
        self,
        codes: np.ndarray,
        bands: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bands and starts of candidate passages, pruning groups whose overlap exceeds the edit budget."""
        max_group_size = self.rule.passage_chars // 3 + 1
        group_counts = -(-counts // max_group_size)
        group_offsets = (
            ranges(np.zeros_like(group_counts), group_counts) * max_group_size
        )
        bands, starts, counts = np.repeat([bands, starts, counts], group_counts, axis=1)
        groups = np.stack(
            [
                bands,
                starts + group_offsets,
                np.minimum(counts - group_offsets, max_group_size),
            ]
        )
        for bands, starts, counts in np.array_split(
            groups, len(group_offsets) // _MAX_ALIGNMENTS + 1, axis=1
        ):
            edits, _ = self._align(
                codes,
                bands,
                starts + counts - 1,
                self.lengths[bands >> 32] - counts + 1,
            )
            counts = np.where(edits <= self.budgets[bands >> 32], counts, 0)
            for chunk in slice_by_cost(counts, _MAX_ALIGNMENTS):
                yield np.repeat(bands[chunk], counts[chunk]), ranges(
                    starts[chunk], counts[chunk]
                )

    def _align(
        self,
        codes: np.ndarray,
        bands: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized alignment of one item substring per band; return edit distances and end positions."""
        item = bands >> 32
        item_positions = self.item_starts[item] + starts
        max_edits = self.budgets.max(initial=0)
        window_starts = (
            (bands & _LOW_32_BITS_MASK) - _MAIN_DIAGONAL + starts - max_edits
        )
        width = _DIAGONALS_PER_ALIGNMENT + 2 * max_edits
        num_rows = lengths.max(initial=0)
        windows = codes.take(
            np.arange(num_rows + width)[:, None] + window_starts, mode="clip"
        )
        edits = np.zeros((width, len(bands)), np.int16)
        for row in range(num_rows):
            next_edits = edits + (
                windows[row : row + width]
                != self.codes.take(item_positions + row, mode="clip")
            )
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            for shift in (1 << bit for bit in range(int(max_edits).bit_length())):
                np.minimum(
                    next_edits[shift:],
                    next_edits[:-shift] + shift,
                    out=next_edits[shift:],
                )
            edits = (
                next_edits
                if row < lengths.min()
                else np.where(row < lengths, next_edits, edits)
            )
        return edits.min(axis=0), window_starts + lengths + edits.argmin(axis=0)

    def _located(
        self,
        text: _NormalizedTexts,
        item: np.ndarray,
        passage: np.ndarray,
        edits: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Table:
        """Map matches to offsets in the original texts and aggregate to one row per text, item and passage."""
        starts = ends - self.lengths[item]
        text_indices = (
            np.searchsorted(
                text.text_starts, text.origins[(starts + ends) // 2], "right"
            )
            - 1
        )
        text_starts = text.text_starts[text_indices]
        text_ends = text.text_ends[text_indices]
        matches = {
            "text": text_indices,
            "item": item,
            "passage": passage,
            "edits": edits,
            "start": np.maximum(text.origins[starts], text_starts) - text_starts,
            "end": np.minimum(text.origins[ends - 1] + 1, text_ends) - text_starts,
        }
        keys = ["text", "item", "passage"]
        aggregated = (
            pa.table(matches)
            .group_by(keys, use_threads=False)
            .aggregate(_MATCH_AGGREGATIONS)
        )
        return aggregated.select(
            [*keys, *(f"{name}_{agg}" for name, agg in _MATCH_AGGREGATIONS)]
        ).rename_columns(list(matches))

    def _by_text(self, text: _NormalizedTexts, matches: pa.Table) -> pa.Array:
        aggregations = [("passage", "count_distinct"), *_MATCH_AGGREGATIONS]
        leaks = (
            matches.group_by(["text", "item"], use_threads=False)
            .aggregate(aggregations)
            .sort_by("text")
        )
        columns = [
            self.item_ids.take(leaks["item"]),
            *(leaks[f"{name}_{agg}"] for name, agg in aggregations),
        ]
        names = ["item_id", "passages", "edits", "start_pos", "end_pos"]
        offsets = np.searchsorted(
            leaks["text"].to_numpy(), np.arange(len(text.text_starts) + 1)
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in columns], names
        )
        return pa.ListArray.from_arrays(offsets, structs)


def _iter_benchmark_blocks(benchmark: DataFrame, max_chars: int) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks that exceed ``max_chars`` characters by at most one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items_df = (
        items_df.where(F.length("text") > 0)
        .distinct()
        .withColumn("chars", F.length("text").cast("bigint"))
    )
    items_df, total_chars = materialize_and_aggregate(items_df, F.sum("chars"))
    if (total_chars or 0) <= max_chars:
        yield items_df.toArrow()
        return
    cumulative_df = materialize(
        with_window_columns(
            items_df, [], ["chars", "item_id", "text"], sums={"through": F.col("chars")}
        )
    )
    for block in range(math.ceil(total_chars / max_chars)):
        yield cumulative_df.where(
            F.floor((F.col("through") - 1) / max_chars) == block
        ).toArrow()


def _iter_broadcast_indexes(
    benchmark: DataFrame, rule: MatchRule, max_chars: int
) -> Iterator[Broadcast[PassageIndex]]:
    for items in _iter_benchmark_blocks(benchmark, max_chars):
        index = PassageIndex(
            items["item_id"].to_pylist(), items["text"].to_pylist(), rule
        )
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _search_index(
    docs: DataFrame, name: str, index: Broadcast[PassageIndex]
) -> DataFrame:
    return with_column_computed_once(
        docs,
        name,
        make_text_udf(
            docs.sparkSession, lambda texts: index.value.search(texts), _LEAKS_SCHEMA
        ),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    rule: MatchRule,
    max_block_chars: int,
) -> DataFrame:
    """Add each row's benchmark leaks as column ``name``, loading only one index block at a time per task.

    The first block is searched lazily when the result is read. The remaining blocks are searched eagerly, and only
    their matches are materialized, keyed by text digest. This avoids rewriting the corpus for every block.
    """
    indexes = _iter_broadcast_indexes(benchmark, rule, max_block_chars)
    digest_col = generate_unique_name("digest")
    extra_col = generate_unique_name("more")
    first_index, extra_leak_dfs = next(indexes), []
    for index in indexes:
        docs = stored(docs)
        matched_df = _search_index(
            repartition_for_parallelism(docs.select("text")), extra_col, index
        ).where(F.size(extra_col) > 0)
        extra_leak_dfs.append(
            materialize(
                matched_df.select(
                    _text_digest().alias(digest_col),
                    F.explode(extra_col).alias(extra_col),
                ).distinct()
            )
        )
        index.destroy()

    result_df = _search_index(repartition_for_parallelism(docs), name, first_index)
    leaks = F.col(name)
    if extra_leak_dfs:
        lookup_df = (
            functools.reduce(DataFrame.unionByName, extra_leak_dfs)
            .groupBy(digest_col)
            .agg(F.collect_list(extra_col).alias(extra_col))
        )
        result_df = lookup_join(
            result_df.withColumn(digest_col, _text_digest()),
            materialize(lookup_df),
            [digest_col],
        )
        leaks = F.concat(name, F.coalesce(extra_col, F.array()))
    return result_df.withColumn(name, F.sort_array(leaks)).drop(digest_col, extra_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_block_chars: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and ``leaks`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns; duplicate rows count once. Each leak contains the item id, the
    number of matching ``passages``, and their minimum edit distance (``edits``). ``start_pos`` and ``end_pos`` are code
    point offsets in the document that span all the matches, accurate to within the edit distance. Null and empty texts
    are never contaminated, and an empty benchmark matches nothing. Rows with null or duplicate ids are searched as usual.
    """
    leaks_df = _with_leaks(
        select_id_and_text(docs), benchmark, "leaks", rule, max_block_chars
    )
    leak_count = F.size("leaks").cast("bigint")
    return leaks_df.select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_items"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    max_block_chars: int = MAX_BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    leaks_col = generate_unique_name("leaks")
    return (
        _with_leaks(docs, benchmark, leaks_col, rule, max_block_chars)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
