"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random

import pytest

from millweir.llm import jaccard, jobs
from millweir.llm.jaccard import Similarity, near_duplicate_groups, similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, connect_duckdb


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1) if words else 0)
    )


def find_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(
            set_a | set_b
        ):
            yield id_a, id_b, len(set_a & set_b) / len(set_a | set_b)


def expected_groups(texts, similarity=Similarity()):
    shingle_sets, labels = [shingles(text, similarity.words) for text in texts], list(
        range(len(texts))
    )
    for id_a, id_b, _ in find_similar_pairs(texts, similarity):
        low, high = sorted((labels[id_a], labels[id_b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return [
        (
            n,
            len(doc_shingles),
            labels[n],
            shingle_sets.index(doc_shingles) if doc_shingles else n,
        )
        for n, doc_shingles in enumerate(shingle_sets)
    ]


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            generate_prose(rng, 1)
        ] * rng.randrange(2)
    return " ".join(words)


def generate_edge_case_texts():
    """Generate near-threshold clusters, a transitive chain, pairs at and just below the threshold, and boilerplate."""
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, None, ""]
    for num_words in (8, 20, 60, 150, 400):
        original = generate_prose(rng, num_words)
        texts += [
            original,
            *(
                edited(rng, original, rng.randrange(num_words // 25 + 2))
                for _ in range(25)
            ),
        ]
    words = generate_prose(rng, 400).split()
    boilerplate = generate_prose(rng, 80)
    texts += [" ".join(words[start : start + 60]) for start in range(0, 150, 6)]
    texts += [" ".join(words[300:end]) for end in (344, 354)] + [
        " ".join(words[220:end]) for end in (263, 273)
    ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randrange(5, 30))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, no_broadcast):
    texts = generate_edge_case_texts()
    assert_rows(
        near_duplicate_groups(with_edge_case_rows(documents(spark, texts))),
        expected_groups(texts),
    )


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_edge_case_texts()
    representative_ids = {row[3] for row in expected_groups(texts)}
    expected = [
        pair
        for pair in find_similar_pairs(texts, Similarity())
        if {*pair[:2]} <= representative_ids
    ]
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert_rows(similar_pairs(documents(spark, texts)), expected)


def test_groups_dense_unigram_sets_with_repeated_leaders(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_COMPARISONS_PER_POSTING", 0)
    rng = random.Random(5)
    similarity = Similarity(words=1, percent=65)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randrange(1, 12)))
        for _ in range(250)
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, texts), similarity),
        expected_groups(texts, similarity),
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts, verify = [], jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    rng = random.Random(6)
    original = generate_prose(rng, 200)
    long_text = generate_prose(rng, 150_000)
    texts = [
        *(edited(rng, original, 2) for _ in range(1_500)),
        long_text,
        long_text + " end",
    ]
    group_sizes_df = (
        near_duplicate_groups(documents(spark, texts)).groupBy("component_id").count()
    )
    assert_rows(group_sizes_df, [(0, 1_500), (1_500, 2)])
    assert sum(pair_counts) < 6 * len(texts)


def test_matches_reference_sql_on_sample(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(jobs.read_reference_sql("near_duplicates"))
        .fetchall()
    )
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)
