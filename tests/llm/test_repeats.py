"""Tests for substring deduplication against a brute-force reference that tracks every byte window seen."""

import hashlib
import random
import re

import pytest

from millweir.llm import jobs
from millweir.llm.repeats import (
    cut_spans,
    remove_spans,
    repeated_spans,
    repeated_spans_of_batch,
)
from millweir.llm.suffix_index import Sampling, SuffixIndex
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_query_plans, read_rows


def expected_cuts(texts, window_size):
    """Yield (byte length, removed byte count, span count, remaining bytes, spans) for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start_pos": run.start(), "end_pos": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield len(data), sum(mask), len(spans), bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        ), spans


def generate_overlapping_texts(rng, count):
    """Generate texts from 90- to 130-character excerpts of a shared source, often with a common prefix."""
    source = generate_prose(rng, 600)
    prefix = generate_prose(rng, 12)
    starts_per_text = (rng.sample(range(len(source)), 3) for _ in range(count))
    bodies = (
        generate_prose(rng, 1).join(
            source[s : s + rng.randrange(90, 130)] for s in starts
        )
        for starts in starts_per_text
    )
    return [rng.choice(["", prefix]) + text for text in bodies]


def assert_expected_cuts(spark, texts, sampling=Sampling(), **options):
    docs_df = with_edge_case_rows(documents(spark, texts))
    deduplicated_df = cut_spans(docs_df, repeated_spans(docs_df, sampling, **options))
    assert_rows(
        deduplicated_df,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(expected_cuts(texts, sampling.window))
        ],
    )


def test_deduplicates_overlapping_identical_periodic_and_long_texts(spark):
    rng = random.Random(10)
    base = "".join(rng.choices("abcdefgh", k=300))
    long_text = generate_prose(rng, 170_000)
    boundary_cases = [
        base,
        base[:99],
        base[99:199],
        base[150:210],
        base[210:270],
        base[:100] + base[200:],
        "🙂" * 26,
    ]
    periodic = ["a" * 100, "a" * 101, "ab" * 400, "abcdefg" * 20 + "é" + "abcdefg" * 20]
    assert_expected_cuts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *boundary_cases,
            *periodic,
            *generate_overlapping_texts(rng, 120),
            long_text + long_text[:5_000],
            long_text[-3_000:],
            base,
        ],
    )


def test_splitting_oversized_groups_preserves_results(spark, no_broadcast):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("ab", [8, 1], k=rng.randrange(150))) for _ in range(150)
    ]
    assert_expected_cuts(
        spark, texts, Sampling(window=30, depth=8), batches=2, max_group=3
    )


def test_incremental_batches_match_against_all_index_levels_and_trigger_compaction(
    spark, tmp_path
):
    texts = generate_overlapping_texts(random.Random(12), 100)
    docs_df = documents(spark, texts)
    expected = list(enumerate(expected_cuts(texts, 100)))
    level_sizes = []
    for start in range(0, 100, 20):
        index, batch_df = SuffixIndex(spark, str(tmp_path), shards=3), docs_df.where(
            f"doc_id div 20 = {start // 20}"
        )
        if start in (40, 80):
            spans_df = repeated_spans_of_batch(
                batch_df, docs_df.where(f"doc_id < {start}"), index
            )
            assert_rows(
                spans_df,
                [
                    (doc_id, row[-1])
                    for doc_id, row in expected[start : start + 20]
                    if row[-1]
                ],
            )
        else:
            index.add(batch_df)
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    older_df, newer_df = (index._read([level]) for level in index._state["levels"])
    assert "Exchange" not in get_query_plans(
        older_df.hint("merge").join(newer_df, ["prefix", "salt"])
    )


def test_remove_spans_preserves_other_columns_and_multibyte_characters(spark):
    passage = generate_prose(random.Random(21), 40)
    # In UTF-8, é and © share their last byte, and the two emoji share their first three bytes.
    original = f"é{passage}🙂"
    cases = [
        (original, original),
        (f"©{passage}🙃", "©🙃"),
        (original, ""),
        (None, None),
        ("", ""),
        ("short", "short"),
    ]
    docs_df = with_edge_case_rows(documents(spark, [text for text, _ in cases]))
    expected = [
        (*CONFLICTING_COLUMNS, doc_id, remaining, "web")
        for doc_id, (_, remaining) in enumerate(cases)
    ]
    assert_rows(remove_spans(docs_df, repeated_spans(docs_df, batches=1)), expected)


def test_handles_empty_input_and_rejects_invalid_sampling(spark):
    assert_expected_cuts(spark, [])
    with pytest.raises(ValueError):
        Sampling(window=20, depth=32)


def test_repeated_passages_job_matches_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )
    reference_rows = zip(doc_ids, expected_cuts(texts, 100))
    expected = [
        (doc_id, *row[:3], hashlib.sha256(row[3]).hexdigest())
        for doc_id, row in reference_rows
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)
