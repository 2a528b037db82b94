"""High-recall detection of candidate credentials, and feature extraction for classifying them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.llm.documents import select_id_and_text, get_path_column, make_text_udf
from millweir.operators.layout import repartition_for_parallelism

CONTEXT_CHARS = 60

_KEY_NAME_PATTERN = (
    r"(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)"
)
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
# Candidate patterns in order of precedence. The first capture group is the candidate value.
_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}([A-Za-z0-9+/=\s]{32,})",
    "url_password": r"://[^\s/:@]{1,64}:([^\s/@]{4,128})@",
    "assignment": rf"""{_KEY_NAME_PATTERN}["']?[ \t]{{0,8}}(?::=|=>|=|:)[ \t]{{0,8}}["']?([^\s"',;]{{6,}})""",
    "long_token": rf"({_TOKEN_CHAR}{{20,}}={{0,2}})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]*")

_CANDIDATE_SCHEMA = (
    "kind string, start_pos int, end_pos int, value string, before string, after string"
)
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32()}
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in map(str.split, _CANDIDATE_SCHEMA.split(","))
        }
    )
)

# Base dictionary of words common in placeholders and identifiers. Training adds learned words to these.
COMMON_WORDS = frozenset("""
    abstract access account admin api application auth base bucket builder change class client code config connection
    context controller data default demo dev dummy environment example exception factory fake file foo get handler
    here host insert internal key local main manager name none null pass password path placeholder private provider
    public redacted replace request response sample secret server service session set settings source string test the
    this todo token type user value with your
    """.split())
_MAX_WORD_LENGTH = 16


def _scan_text(text: str, kinds: Iterator[str]) -> list[tuple]:
    candidates = []
    matched_mask = bytearray(len(text))
    for kind in kinds:
        for match in _COMPILED_PATTERNS[kind].finditer(text):
            value = match[1].rstrip()
            start = match.start(1)
            end = match.start(1) + len(value)
            if (
                value
                and not any(matched_mask[start:end])
                and not (kind == "long_token" and _PLAIN_WORD_PATTERN.fullmatch(value))
            ):
                matched_mask[start:end] = b"\1" * len(value)
                context = (
                    text[max(0, start - CONTEXT_CHARS) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                candidates.append((kind, start, end, value, *context))
    return sorted(candidates, key=lambda candidate: candidate[1])


def _scan_batch(texts: pa.Array) -> pa.Array:
    """Return the candidates in each text.

    RE2 filters out most texts in one linear pass per pattern, then Python locates the matches in the rest.
    """
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in _PATTERNS.values()]
    )
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(has_match.any(axis=1)):
        candidates[row] = _scan_text(
            texts[row].as_py(),
            (kind for kind, matched in zip(_PATTERNS, has_match[row]) if matched),
        )
    return pa.array(candidates, _CANDIDATES_ARROW_TYPE)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``path``, ``kind``, code point offsets, ``value`` and context.

    Candidates are private key bodies, passwords in URLs, values assigned to a name such as ``token``, and runs of
    20 or more token characters that aren't a plain word. When candidates overlap, the kind listed first takes
    precedence. ``path`` is null if the documents have none. Null and empty texts have no candidates. Every row is
    scanned regardless of its id.
    """
    texts_df = repartition_for_parallelism(
        select_id_and_text(docs, get_path_column(docs))
    )
    candidates = make_text_udf(
        docs.sparkSession, _scan_batch, f"array<struct<{_CANDIDATE_SCHEMA}>>"
    )
    return texts_df.select("doc_id", "path", F.inline(candidates))


def split_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphabetic words, splitting ``camelCase`` and ``snake_case`` identifiers."""
    spaced_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " "
    )
    return F.regexp_extract_all(F.lower(spaced_text), F.lit(r"\p{L}+"), 0)


def context_features() -> Column:
    """Build tokens from a candidate's kind, path, and neighbouring words and punctuation, prefixed by source."""

    def add_prefix(prefix: str, words: Column) -> Column:
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    preceding_words = F.reverse(split_words("before"))
    return F.concat(
        add_prefix("kind", F.array("kind")),
        add_prefix("path", F.array_distinct(split_words("path"))),
        add_prefix("before", F.slice(preceding_words, 1, 2)),
        add_prefix("after", F.slice(split_words("after"), 1, 1)),
        add_prefix(
            "mark",
            F.array_distinct(
                F.regexp_extract_all(
                    F.right("before", F.lit(4)), F.lit(r"""[=:"']"""), 0
                )
            ),
        ),
    )


def _character_class(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of characters covered by greedily matched dictionary words of three or more letters."""
    value, n_covered, pos = value.lower(), 0, 0
    while pos < len(value):
        lengths = range(min(_MAX_WORD_LENGTH, len(value) - pos), 2, -1)
        match_length = next(
            (length for length in lengths if value[pos : pos + length] in dictionary), 0
        )
        n_covered, pos = n_covered + match_length, pos + max(match_length, 1)
    return n_covered / len(value)


def shape_features(value: str, dictionary: Collection[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage, and character class and transition frequencies."""
    value = value or " "
    classes = [_character_class(char) for char in value]
    n_pairs = max(1, len(value) - 1)
    transitions = Counter(pairwise(classes))
    code_point_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    return [
        float(len(value)),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in Counter(value).values()
        ),
        _dictionary_coverage(value, dictionary),
        sum(char in "0123456789abcdefABCDEF" for char in value) / len(value),
        code_point_deltas[0] / n_pairs,
        code_point_deltas[1] / n_pairs,
        *(classes.count(char_class) / len(value) for char_class in range(4)),
        *(
            transitions[first, second] / n_pairs
            for first in range(4)
            for second in range(4)
        ),
    ]
