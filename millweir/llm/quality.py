"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

Each document is evaluated independently, in a single pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.llm.documents import select_id_and_text, make_text_udf, with_text
from millweir.llm.texts import (
    Ragged,
    Words,
    is_space,
    mix64,
    sizes_to_offsets,
    window_hashes,
)
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.sources.files import generate_unique_name

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

# RE2 patterns for sentence-ending punctuation, standalone menu entries and boilerplate phrases.
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]|[:"”»]\s*$"""
_MENU_ENTRY_PATTERN = (
    r"(?i)^\W*(home|menu|search|log ?(in|out)|sign (in|up|out)|register|contact( us)?|about( us)?|read more"
    r"|(next|previous)( page| post)?|back to top|skip to( main)? content|share( this)?|print|site ?map)\W*$"
)
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|cookie policy|uses? cookies|use of cookies|terms of (use|service)"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|click here|lorem ipsum"
)
_MAX_BOILERPLATE_WORDS = 30


class Lines:
    """The lines of a batch of documents, used as input to line rules. Each attribute has one entry per line."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.split_pattern(texts, "\n")
        self.text = split_texts.flatten()
        self.by_document = Ragged(
            np.arange(len(self.text)),
            sizes_to_offsets(split_texts.value_lengths().to_numpy()),
        )
        self.word_hashes = Words.of(self.text).hashes()
        self.words = self.word_hashes.sizes
        self._bytes = Ragged.of_bytes(self.text)
        self.chars = pc.utf8_length(self.text).to_numpy() - self._bytes.counts(
            is_space(self._bytes.values)
        )
        self.symbols = self.count(SYMBOLS)
        line_keys = (
            self.by_document.owners << 32
            | pc.dictionary_encode(self.text).indices.to_numpy()
        )
        self.seen_before = pd.Index(line_keys).duplicated() & (self.words > 0)

    def count(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        return self._bytes.counts(
            np.isin(np.arange(256), list(characters)).take(self._bytes.values)
        )

    def matches(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the lines that contain a match for an RE2 pattern."""
        return pc.match_substring_regex(self.text, pattern).to_numpy(
            zero_copy_only=False
        )


LineRule = Callable[[Lines], np.ndarray]


def no_sentence_end(lines: Lines) -> np.ndarray:
    """Flag lines with no sentence-ending punctuation, such as headings, captions and keyword lists.

    A truncated paragraph passes as long as it contains a complete sentence.
    """
    return ~lines.matches(_SENTENCE_END_PATTERN)


def symbol_noise(lines: Lines) -> np.ndarray:
    """Flag lines with at least three symbols and a symbol ratio above 10%."""
    return (lines.symbols >= 3) & (10 * lines.symbols > lines.chars)


def shouting(lines: Lines) -> np.ndarray:
    """Flag lines with more exclamation marks than words, and mostly uppercase lines of five or more words."""
    n_exclamations = lines.count(b"!")
    n_uppercase = lines.count(bytes(range(ord("A"), ord("Z") + 1)))
    return (n_exclamations > lines.words) | (
        (lines.words >= 5) & (2 * n_uppercase > lines.chars)
    )


def navigation(lines: Lines) -> np.ndarray:
    """Flag menus and breadcrumbs with at least one separator per four words, and standalone menu entries."""
    n_separators = (
        lines.count(b"|>") + pc.count_substring_regex(lines.text, " [›·•] ").to_numpy()
    )
    return ((n_separators >= 2) & (4 * n_separators >= lines.words)) | lines.matches(
        _MENU_ENTRY_PATTERN
    )


def boilerplate(lines: Lines) -> np.ndarray:
    """Flag short cookie, copyright or JavaScript notices. Longer paragraphs on these topics pass."""
    return (lines.words <= _MAX_BOILERPLATE_WORDS) & lines.matches(_BOILERPLATE_PATTERN)


def repeated(lines: Lines) -> np.ndarray:
    """Flag duplicates of an earlier line in the document. Lines under three words, such as dialogue replies, pass."""
    return lines.seen_before & (lines.words >= 3)


LINE_RULES: Mapping[str, LineRule] = {
    rule.__name__: rule
    for rule in (
        no_sentence_end,
        symbol_noise,
        shouting,
        navigation,
        boilerplate,
        repeated,
    )
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level rules and document-level thresholds for quality filtering.

    A document *fails the base checks* if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by duplicate 5-grams. Otherwise it is kept unless removing its
    failing lines drops more than ``max_loss_percent`` of its word characters or leaves fewer than ``min_words``
    words. Lines with no words pass every rule. A null or empty text has no words and is rejected.
    """

    line_rules: Mapping[str, LineRule] = field(default_factory=lambda: LINE_RULES)
    min_words: int = 10
    max_repeat_percent: int = 20
    max_loss_percent: int = 30

    def verdict(self, docs: DataFrame) -> Column:
        """Return a struct column with the :func:`assess_quality` fields for each row's ``text``."""
        fields = """
            n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
            base_failed boolean, kept boolean, n_removed_lines bigint, removed_chars bigint,
            broken_rules array<string>, clean_text string"""
        return make_text_udf(docs.sparkSession, self._judge, f"struct<{fields}>")

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        by_document = lines.by_document
        violations = np.zeros((len(self.line_rules), len(lines.text)), bool)
        for rule_mask, rule in zip(violations, self.line_rules.values()):
            rule_mask[:] = rule(lines) & (lines.words > 0)
        failed = violations.any(axis=0)

        n_words = by_document.sums(lines.words)
        word_chars = by_document.sums(lines.chars)
        n_repeat_words = _count_repeated_words(
            Ragged(lines.word_hashes.values, sizes_to_offsets(n_words))
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        removed_chars = by_document.sums(lines.chars * failed)
        below_min_words = by_document.sums(lines.words * ~failed) < self.min_words
        exceeds_max_loss = 100 * removed_chars > self.max_loss_percent * word_chars

        clean_lines = pa.ListArray.from_arrays(
            by_document.where(~failed).bounds,
            lines.text.filter(~failed).cast(pa.string()),
        )
        columns = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": by_document.sums(lines.symbols),
            "n_dup_lines": by_document.counts(lines.seen_before),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(base_failed | below_min_words | exceeds_max_loss),
            "n_removed_lines": by_document.counts(failed),
            "removed_chars": removed_chars,
            "broken_rules": self._rule_names(by_document, violations),
            "clean_text": pc.binary_join(clean_lines, "\n"),
        }
        return pa.record_batch(columns).to_struct_array()

    def _rule_names(self, by_document: Ragged, violations: np.ndarray) -> pa.Array:
        doc_violations = np.zeros((len(by_document.sizes), len(violations)), bool)
        rule_indices, line_indices = np.nonzero(violations)
        doc_violations[by_document.owners[line_indices], rule_indices] = True
        names = pa.array(list(self.line_rules), pa.string()).take(
            np.nonzero(doc_violations)[1]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(doc_violations.sum(axis=1)), names
        )


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_hashes, is_complete = window_hashes(word_hashes, REPEAT_WORDS)
    starts = np.flatnonzero(is_complete)
    ngram_keys = (ngram_hashes + mix64(word_hashes.owners.astype(np.uint64)))[starts]
    starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
    covered = np.zeros(len(ngram_hashes), bool)
    for offset in range(REPEAT_WORDS):
        covered[starts + offset] = True
    return word_hashes.counts(covered)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics, the filtering decision and the cleaned text for each input row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text.
    See :class:`QualityRules` for ``base_failed`` and ``kept``. ``n_removed_lines``, ``removed_chars`` and
    ``broken_rules`` describe what the line rules removed, and ``clean_text`` is the remaining text. Rows with null
    or duplicate ids are evaluated like any other row.
    """
    texts_df = repartition_for_parallelism(select_id_and_text(docs))
    return texts_df.select("doc_id", F.inline(F.array(rules.verdict(texts_df))))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with failing lines removed and all columns preserved."""
    result_col = generate_unique_name("verdict")
    assessed_df = with_column_computed_once(
        repartition_for_parallelism(docs), result_col, rules.verdict(docs)
    )
    return with_text(
        assessed_df.where(F.col(result_col)["kept"]), F.col(result_col)["clean_text"]
    ).drop(result_col)
