"""Detect personal data in text using regex patterns and name lists.

Finding types are passed in priority order, and a candidate that overlaps a higher-priority candidate
is dropped. Patterns and lists only match what they define: detecting an unlisted name requires a
context cue or :mod:`millweir.operators.name_detector`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions import spans
from millweir.functions.constants import constant_set
from millweir.operators.joins import lookup_join
from millweir.operators.layout import (
    collect_if_small,
    repartition_for_parallelism,
    with_column_computed_once,
)

PERSON_NAME = "PERSON_NAME"
MAX_INLINE_NAMES = 200_000


class FindingType(ABC):
    """Base class for a category of personal data and its detection logic."""

    name: str

    @abstractmethod
    def with_candidates(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add a column of candidate spans, ignoring overlaps with other finding types."""

    def assemble(self, candidates: Column) -> Column:
        """Build findings from the candidates that remain after overlap removal."""
        return candidates


@dataclass(frozen=True)
class PatternType(FindingType):
    """Detect matches of a Java regex, optionally only those directly preceded by the ``lead_in`` pattern.

    ``must_contain`` is a cheap prefilter: texts without that substring skip the regex search.
    """

    name: str
    pattern: str
    lead_in: str | None = None
    must_contain: str = ""

    def with_candidates(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        matches = spans.match_spans(F.col(text_col), self.pattern, self.lead_in)
        return df.withColumn(
            output_col,
            F.when(F.col(text_col).contains(self.must_contain), matches).otherwise(
                F.array()
            ),
        )


# The leading assertion doesn't affect the matches. It stops the regex from restarting at every character
# of a long run that isn't followed by "@", which would take quadratic time.
EMAIL_ADDRESS = PatternType(
    "EMAIL_ADDRESS",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    must_contain="@",
)
PHONE_NUMBER = PatternType(
    "PHONE_NUMBER", r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}", must_contain="+"
)
IP_ADDRESS = PatternType("IP_ADDRESS", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
LONG_NUMBER = PatternType("LONG_NUMBER", r"[0-9]{13,}")


class WordType(FindingType):
    """Base class for word-level detection. Matched words separated by single spaces merge into one finding."""

    name = PERSON_NAME

    @abstractmethod
    def with_picked_words(
        self, df: DataFrame, text_col: str, words_col: str, output_col: str
    ) -> DataFrame:
        """Add the sorted indexes of the matching words in ``words_col``, which holds the words of ``text_col``."""

    def with_candidates(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        matched_df = self.with_picked_words(
            df.withColumn("_words", spans.extract_words(text_col)),
            text_col,
            "_words",
            "_picked",
        )
        word_spans = spans.word_spans(
            F.col(text_col), F.col("_words"), F.col("_picked")
        )
        return with_column_computed_once(matched_df, output_col, word_spans).drop(
            "_words", "_picked"
        )

    def assemble(self, candidates: Column) -> Column:
        return spans.merge_word_spans(candidates)


def pick_words_by_rows(
    df: DataFrame,
    text_col: str,
    output_col: str,
    matcher: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Implement :meth:`WordType.with_picked_words` for matchers that need one row per word.

    ``matcher`` receives deduplicated ``(digest, text)`` rows and returns ``(digest, word_no)`` rows.
    """
    keyed_df = df.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))
    texts = (
        keyed_df.select(F.col("_digest").alias("digest"), F.col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    grouped_matches = matcher(repartition_for_parallelism(texts)).groupBy(
        F.col("digest").alias("_digest")
    )
    indexes_df = grouped_matches.agg(
        F.sort_array(F.collect_list("word_no")).alias(output_col)
    )
    return lookup_join(keyed_df, indexes_df, ["_digest"], confidential=True).drop(
        "_digest"
    )


class NameList(WordType):
    """Match words case-insensitively against the ``name`` column of a lookup DataFrame.

    A list of up to ``max_inline`` entries is inlined in the query plan, which avoids a shuffle and also
    works on streams. A longer list is joined to the exploded words.
    """

    def __init__(self, names: DataFrame, max_inline: int = MAX_INLINE_NAMES):
        self._entries = names.select(F.lower("name").alias("word")).dropna()
        inline_names = collect_if_small(self._entries, max_inline)
        self._is_listed = (
            None
            if inline_names is None
            else constant_set(inline_names["word"].to_pylist())
        )

    def with_picked_words(
        self, df: DataFrame, text_col: str, words_col: str, output_col: str
    ) -> DataFrame:
        if self._is_listed is None:
            return pick_words_by_rows(df, text_col, output_col, self._join_words)
        lowercase_words = F.transform(words_col, lambda word: F.lower(word))
        indexes = F.transform(
            lowercase_words, lambda word, index: F.when(self._is_listed(word), index)
        )
        return with_column_computed_once(df, output_col, F.array_compact(indexes))

    def _join_words(self, texts: DataFrame) -> DataFrame:
        words = texts.select(
            "digest", F.posexplode(spans.extract_words("text")).alias("word_no", "word")
        )
        lowercase_words = words.withColumn("word", F.lower("word"))
        return lookup_join(
            lowercase_words,
            self._entries.distinct(),
            ["word"],
            "semi",
            confidential=True,
        )


def default_finding_types(known_names: DataFrame) -> list[FindingType]:
    """Return the default finding types. Emails take priority, so a name inside an address isn't reported again."""
    return [EMAIL_ADDRESS, NameList(known_names)]


def with_findings(
    df: DataFrame,
    text_col: str,
    types: Sequence[FindingType],
    output_col: str = "findings",
) -> DataFrame:
    """Add a sorted array of ``(start_pos, end_pos, info_type)`` findings, which is empty for null text."""
    if not types:
        raise ValueError("at least one finding type is needed")
    candidates_df = repartition_for_parallelism(df)
    candidate_cols = []
    findings_by_type = []
    for rank, finding_type in enumerate(types):
        col_name = f"_candidates_{rank}"
        candidates_df = finding_type.with_candidates(candidates_df, text_col, col_name)
        remaining = (
            spans.drop_overlapping_spans(F.col(col_name), F.concat(*candidate_cols))
            if candidate_cols
            else F.col(col_name)
        )
        findings_by_type.append(
            _add_info_type(finding_type.assemble(remaining), finding_type.name)
        )
        candidate_cols.append(col_name)
    return with_column_computed_once(
        candidates_df, output_col, F.sort_array(F.concat(*findings_by_type))
    ).drop(*candidate_cols)


def _add_info_type(findings: Column, info_type: str) -> Column:
    return F.transform(
        findings, lambda span: span.withField("info_type", F.lit(info_type))
    )


def list_findings(
    df: DataFrame,
    text_col: str,
    types: Sequence[FindingType],
    include_quote: bool = True,
) -> DataFrame:
    """Return one row per finding, with the source row's other columns and, optionally, the matched ``quote``."""
    findings = (
        spans.with_quotes(F.col(text_col), F.col("_findings"))
        if include_quote
        else F.col("_findings")
    )
    other_cols = [name for name in df.columns if name != text_col]
    return with_findings(df, text_col, types, "_findings").select(
        *other_cols, F.inline(findings)
    )


def count_of_type(findings: Column | str, info_type: str) -> Column:
    """Count the findings of the given type in each row."""
    return F.array_size(
        F.filter(findings, lambda finding: finding["info_type"] == info_type)
    )


def score_findings(
    df: DataFrame,
    text_col: str,
    types: Sequence[FindingType],
    info_type: str,
    labels_col: str,
) -> DataFrame:
    """Return one row of counts, precision and recall for ``info_type`` against the spans in ``labels_col``."""
    findings = F.filter("findings", lambda finding: finding["info_type"] == info_type)
    predicted = F.transform(findings, lambda finding: finding.dropFields("info_type"))
    span_arrays = {
        "marked": F.array_distinct(labels_col),
        "found": predicted,
        "correct": F.array_intersect(predicted, labels_col),
    }
    totals = with_findings(df, text_col, types).agg(
        *(
            F.coalesce(F.sum(F.array_size(array)), F.lit(0)).alias(name)
            for name, array in span_arrays.items()
        )
    )
    return _with_ratios(totals)


def score_by_type(
    df: DataFrame, text_col: str, types: Sequence[FindingType], labels_col: str
) -> DataFrame:
    """Compute the :func:`score_findings` metrics per ``info_type`` in one pass. Each label must include its type."""
    fields = ("start_pos", "end_pos", "info_type")
    labels = F.transform(
        labels_col, lambda x: F.struct(*(x[name].alias(name) for name in fields))
    )
    predicted = F.col("findings")
    span_arrays = {
        "marked": F.array_distinct(labels),
        "found": predicted,
        "correct": F.array_intersect(predicted, labels),
    }
    types_df = with_findings(df, text_col, types).select(
        *(array["info_type"].alias(name) for name, array in span_arrays.items())
    )
    types_by_role = types_df.unpivot([], list(span_arrays), "role", "types")
    spans_by_role = types_by_role.select("role", F.explode("types").alias("info_type"))
    counts = (F.count_if(F.col("role") == name).alias(name) for name in span_arrays)
    return _with_ratios(spans_by_role.groupBy("info_type").agg(*counts))


def _with_ratios(totals: DataFrame) -> DataFrame:
    ratios = {
        "precision": F.try_divide("correct", "found"),
        "recall": F.try_divide("correct", "marked"),
    }
    return totals.withColumns(ratios)
