"""Column expressions for finding and replacing text spans.

A *span* is a struct of zero-based code point offsets: ``start_pos`` (inclusive) and ``end_pos``
(exclusive). Span arrays are sorted and non-overlapping. No expression here rescans the text for
each span, so a megabyte-long document with thousands of findings costs no more per character
than a short one.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millweir.functions.arrays import bind, count_leading, interleave, running_totals

WORD_PATTERN = r"\p{L}+"


def _make_span(start: Column, end: Column, *extra_fields: Column) -> Column:
    return F.struct(start.alias("start_pos"), end.alias("end_pos"), *extra_fields)


def _eval_if_nonempty(items: Column, result: Column) -> Column:
    """Return ``result``, short-circuiting to an empty array if ``items`` is null or empty."""
    return F.when(F.array_size(items) > 0, result).otherwise(F.array())


def extract_words(text: Column | str) -> Column:
    """Extract words, defined as maximal runs of Unicode letters."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_word_separators(text: Column | str) -> Column:
    """Return the separator before each word from :func:`extract_words`, plus the text after the last word."""
    return F.split(text, WORD_PATTERN, -1)


def match_spans(
    text: Column, pattern: str, prefix_pattern: str | None = None
) -> Column:
    """Return the spans of all non-overlapping, non-empty matches of a Java regex.

    If ``prefix_pattern`` is given, a match must immediately follow it. The prefix is excluded from the span.
    """
    full_pattern = f"({prefix_pattern})(?:{pattern})" if prefix_pattern else pattern

    def get_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(full_pattern), group),
            lambda match: F.length(match),
        )

    def build_spans(match_lengths: Column) -> Column:
        # Slice from the end, because an empty match at offset 0 has no preceding gap.
        count = F.array_size(match_lengths)
        gaps = F.slice(
            F.array_prepend(F.split(text, full_pattern, -1), ""), -1 - count, count
        )
        ends = bind(
            F.zip_with(gaps, match_lengths, lambda gap, size: F.length(gap) + size),
            running_totals,
        )
        span_lengths = (
            F.zip_with(
                match_lengths,
                get_group_lengths(1),
                lambda size, prefix_size: size - prefix_size,
            )
            if prefix_pattern
            else match_lengths
        )
        spans = F.zip_with(
            ends,
            span_lengths,
            lambda end, size: F.when(size > 0, _make_span(end - size, end)),
        )
        return _eval_if_nonempty(match_lengths, F.array_compact(spans))

    return bind(get_group_lengths(0), build_spans)


def word_spans(text: Column, words: Column, indices: Column) -> Column:
    """Return the spans of the ``words`` at the given ``indices``, which must be in ascending order.

    Each span also has an ``after_space`` flag, true if exactly one space separates it from the previous word.
    """

    def build_spans(separators: Column) -> Column:
        def get_offset_delta(index: Column, i: Column) -> Column:
            previous_index = F.coalesce(F.get(indices, i - 1), F.lit(-1))
            start = previous_index + 2
            count = index - previous_index
            return F.length(
                F.concat_ws(
                    "", F.slice(separators, start, count), F.slice(words, start, count)
                )
            )

        def build_word_span(index: Column, end: Column) -> Column:
            after_space = (F.get(separators, index) == " ").alias("after_space")
            return _make_span(end - F.length(F.get(words, index)), end, after_space)

        return F.zip_with(
            indices,
            bind(F.transform(indices, get_offset_delta), running_totals),
            build_word_span,
        )

    return _eval_if_nonempty(indices, bind(extract_word_separators(text), build_spans))


def merge_word_spans(spans: Column) -> Column:
    """Merge consecutive spans from :func:`word_spans` that are separated by a single space."""

    def merge(words: Column) -> Column:
        def is_boundary(left: Column, right: Column) -> Column:
            is_adjacent = right["after_space"] & (
                left["end_pos"] + 1 == right["start_pos"]
            )
            return ~F.coalesce(is_adjacent, F.lit(False))

        first_words = F.filter(
            words, lambda word, i: is_boundary(F.get(words, i - 1), word)
        )
        last_words = F.filter(
            words, lambda word, i: is_boundary(word, F.get(words, i + 1))
        )
        return F.zip_with(
            first_words,
            last_words,
            lambda first, last: _make_span(first["start_pos"], last["end_pos"]),
        )

    return bind(spans, merge)


def overlap_flags(spans: Column, other_spans: Column) -> Column:
    """Flag each span that overlaps any of ``other_spans``, even partially. Adjacent spans don't overlap.

    ``other_spans`` may be unsorted and overlap each other, but must not contain zero-length spans. A span has
    an overlap if more of them start before its end than end at or before its start.
    """

    def flag_overlaps(bounds: Column) -> Column:
        def has_overlap(span: Column) -> Column:
            started_count = count_leading(
                bounds["starts"], lambda start: start < span["end_pos"]
            )
            return started_count > count_leading(
                bounds["ends"], lambda end: end <= span["start_pos"]
            )

        return F.transform(spans, has_overlap)

    starts = F.sort_array(other_spans["start_pos"])
    ends = F.sort_array(other_spans["end_pos"])
    return bind(F.struct(starts.alias("starts"), ends.alias("ends")), flag_overlaps)


def drop_overlapping_spans(spans: Column, excluded_spans: Column) -> Column:
    """Drop spans that overlap any of ``excluded_spans``; see :func:`overlap_flags`."""
    non_overlapping = F.zip_with(
        spans,
        overlap_flags(spans, excluded_spans),
        lambda span, overlaps: F.when(~overlaps, span),
    )
    return F.when(
        F.array_size(excluded_spans) > 0, F.array_compact(non_overlapping)
    ).otherwise(spans)


def _with_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a ``slice_text(start, end)`` function whose cost is independent of the offset.

    ``substring`` scans UTF-8 text from the start on every call; fixed-width UTF-32 allows random access.
    """

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        return func(slice_text)

    return bind(F.encode(text, "UTF-32"), apply_with_slicer)


def with_quotes(text: Column, spans: Column) -> Column:
    """Add a ``quote`` field to each span, containing the substring of ``text`` it covers."""

    def add_quotes(slice_text: Callable[[Column, Column], Column]) -> Column:
        return F.transform(
            spans,
            lambda span: span.withField(
                "quote", slice_text(span["start_pos"], span["end_pos"])
            ),
        )

    return _eval_if_nonempty(spans, _with_slicer(text, add_quotes))


def replace_spans(
    text: Column, spans: Column, replace_func: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replace_func(substring)``, leaving the rest unchanged."""

    def splice(slice_text: Callable[[Column, Column], Column]) -> Column:
        gap_starts = F.array_prepend(spans["end_pos"], F.lit(0))
        gap_ends = F.array_append(spans["start_pos"], F.length(text))
        replacements = F.transform(
            spans,
            lambda span: bind(
                slice_text(span["start_pos"], span["end_pos"]), replace_func
            ),
        )
        return interleave(F.zip_with(gap_starts, gap_ends, slice_text), replacements)

    return F.when(F.array_size(spans) > 0, _with_slicer(text, splice)).otherwise(text)
