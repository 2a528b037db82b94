"""Tests for line-level quality rules and document filtering."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from millweir.llm import jobs
from millweir.llm.quality import (
    LINE_RULES,
    Lines,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, create_df, read_rows, collect_tuples

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
BODY = generate_prose(random.Random(1), 120)


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices(["a", "é", "#", " ", " ", "\n", "\r\n"], k=200))
        for _ in range(50)
    ]
    threshold_text = "a b c d e " + generate_prose(rng, 40) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        threshold_text,
        "a b c d\ne",
        "a b c d e",
        "ha " * 500_000,
        generate_prose(rng, 200_000),
    ]
    expected = [(doc_id, *expected_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_rows(
        assess_quality(with_conflicting_columns(documents(spark, texts))).select(
            METRIC_COLUMNS
        ),
        expected,
    )


def test_quality_verdicts_job_agrees_with_sample_labels(spark, sample_dir):
    quality_df = jobs.quality_verdicts(spark, sample_dir)
    expected = [
        (row["doc_id"], *expected_metrics(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows(quality_df.select(METRIC_COLUMNS), expected)
    assert quality_df.where("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        collect_tuples(quality_df.where("NOT base_failed").select("doc_id", "kept"))
    )
    confusion = Counter(
        (r["quality"], kept_by_id[r["doc_id"]])
        for r in read_rows(sample_dir, "labels")
        if r["doc_id"] in kept_by_id
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.2 * confusion[0, False]
    )


@pytest.mark.parametrize(
    ("line", "broken"),
    [
        ("A plain sentence that costs $5 & ends well.", []),
        ('He said: "It works!" And then the line is cut', []),
        ("这是一个句子。", []),
        ("A heading", ["no_sentence_end"]),
        ("buy### now$$$ cheap%%% pills.", ["symbol_noise"]),
        ("WHY IS NOBODY READING THIS.", ["shouting"]),
        ("so!! very!! cheap!!", ["shouting"]),
        ("Start page › Shoes › Boots", ["no_sentence_end", "navigation"]),
        ("Read more...", ["navigation"]),
        ("This site uses cookies.", ["boilerplate"]),
        (f"Our privacy policy is the subject of this essay. {BODY}", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_line_triggers_only_expected_rules(line, broken):
    assert [
        name for name, rule in LINE_RULES.items() if rule(Lines(pa.array([line])))[0]
    ] == broken


def test_removes_failing_lines_and_drops_documents_over_removal_threshold(spark):
    duplicate_line = "Said only once here."
    texts = [
        f"Home | News | Shop\n{BODY}\n\n{duplicate_line}\n{duplicate_line}",
        BODY + "\n" + BODY.upper(),
        BODY,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)] + [
        (None, BODY, None),
        (2, BODY, -1),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    cleaned_text = f"{BODY}\n\n{duplicate_line}"
    expected = [
        (0, cleaned_text, len(cleaned_text)),
        (2, BODY, -1),
        (2, BODY, -1),
        (None, BODY, None),
    ]
    assert_rows(
        filter_by_quality(docs_df), [(*CONFLICTING_COLUMNS, *row) for row in expected]
    )
    report_df = (
        assess_quality(docs_df)
        .where("doc_id < 2")
        .select("kept", "n_removed_lines", "broken_rules")
    )
    assert_rows(
        report_df,
        [
            (True, 2, ["no_sentence_end", "navigation", "repeated"]),
            (False, 1, ["shouting"]),
        ],
    )


def test_supports_custom_rules_and_empty_input(spark):
    rules = QualityRules({"mentions_ads": lambda lines: lines.matches("advert")})
    assert_rows(
        filter_by_quality(documents(spark, [f"Heading\nadvert\n{BODY}"]), rules).select(
            "text"
        ),
        [(f"Heading\n{BODY}",)],
    )
    assert_rows(assess_quality(documents(spark, [])), [])
