"""Tests for the hidden Markov model, using brute-force state path enumeration and held-out likelihood."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millweir.llm import jobs
from millweir.llm.hidden_markov import HiddenMarkovModel
from millweir.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_documents,
    score_with,
)
from millweir.llm.texts import Ragged, sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, read_rows, collect_tuples

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
MODEL = HiddenMarkovModel(
    20 * np.random.default_rng(0).random((2 + 3 + 4, 3))
).normalised(np.ones(4))
SEQUENCES = [[1], [0, 3, 3, 2, 1, 0], [2, 2], [3, 1, 0, 0, 2]]


def to_ragged(sequences):
    return Ragged(
        np.concatenate(sequences),
        sizes_to_offsets(np.array([len(sequence) for sequence in sequences])),
    )


def enumerate_state_paths(sequence, start_row=0):
    """Yield every state path with its joint probability."""
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transitions[transition] for transition in itertools.pairwise(path)
        )
        yield path, MODEL.starts[
            start_row, path[0]
        ] * transition_prob * MODEL.emissions[sequence, path].prod()


def expected_unigram_rows(texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*split_words(ascii_lower(text)), None] for doc_id, text in texts
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_forward_algorithm_matches_brute_force_and_does_not_underflow():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(to_ragged(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )
    assert -10_000 < MODEL.log10_likelihoods(to_ragged([[0, 1] * 5_000]))[0] < -1_000


@pytest.mark.parametrize("segment", [100, 2])
def test_expected_counts_weight_paths_by_posterior(segment):
    expected = HiddenMarkovModel(np.zeros(MODEL.table.shape))
    for start, tokens in (
        (start, tokens)
        for tokens in SEQUENCES
        for start in range(0, len(tokens), segment)
    ):
        sequence, start_row = tokens[start : start + segment], min(start, 1)
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence, start_row))
        for path, prob in enumerate_state_paths(sequence, start_row):
            expected.starts[start_row, path[0]] += prob / likelihood
            np.add.at(expected.emissions, (sequence, path), prob / likelihood)
            for transition in itertools.pairwise(path):
                expected.transitions[transition] += prob / likelihood
    assert MODEL.expected_counts(to_ragged(SEQUENCES), segment).table == pytest.approx(
        expected.table, abs=1e-5
    )


def test_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scores_df = jobs.language_model_scores(spark, sample_dir)
    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_rows(
        scores_df.select(BASE_COLUMNS),
        expected_unigram_rows(
            texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
        ),
    )
    model_score, unigram_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.95 * unigram_score < model_score < 0


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(
    spark, no_broadcast
):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"the cat {generate_prose(rng, 5)} the end " * 2 for _ in range(40)),
        "the cat unseen " * 20_000,
    ]
    docs = with_edge_case_rows(documents(spark, texts))
    is_held_out = F.when(F.col("doc_id") % 7 == 0, True)
    broadcast_df, joined_df = (
        score_documents(
            docs,
            is_held_out,
            ModelSettings(states=2, iterations=1, broadcast_words=limit),
        )
        for limit in (10**6, 20)
    )
    assert_rows(
        joined_df.select(BASE_COLUMNS),
        expected_unigram_rows(list(enumerate(texts)), lambda doc_id: doc_id % 7 == 0),
    )
    assert_rows(joined_df, collect_tuples(broadcast_df))


def test_learns_word_order_from_training_data_only(spark):
    rng = random.Random(14)
    settings = ModelSettings(states=4, iterations=4, min_count=1)

    def generate_text(letters):
        return " ".join(rng.choices(letters, k=300))

    train_texts = [generate_text(letters) for letters in ("abc", "xyz") * 30]
    ordered_text = f"{generate_text('abc')} {generate_text('xyz')}"
    shuffled_text = " ".join(rng.sample(ordered_text.split(), 600))
    scores, train_only_scores = (
        dict(
            collect_tuples(
                score_documents(
                    documents(spark, texts), F.col("doc_id") >= 60, settings
                ).select("doc_id", "score")
            )
        )
        for texts in ([*train_texts, ordered_text, shuffled_text], train_texts)
    )
    assert scores.pop(60) > scores.pop(61) + 50
    assert scores == pytest.approx(train_only_scores, rel=1e-5)


def test_saved_model_scores_match_held_out_scores(spark, tmp_path):
    rng = random.Random(15)
    settings = ModelSettings(states=2, iterations=1, broadcast_words=20)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(f"the cat {generate_prose(rng, 5)} one end" for _ in range(40)),
        ],
    )
    is_new = F.col("doc_id") < 15
    LanguageModel.train(docs.where(~is_new), str(tmp_path), settings)
    actual_df = score_with(
        with_edge_case_rows(docs.where(is_new)),
        LanguageModel.load(spark, str(tmp_path)),
    )
    expected_df = (
        score_documents(docs, is_new, settings).where("held_out").drop("held_out")
    )
    assert np.array(sorted(collect_tuples(actual_df))) == pytest.approx(
        np.array(sorted(collect_tuples(expected_df))), rel=1e-5
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    settings = ModelSettings(states=2, iterations=1)
    (row,) = score_documents(documents(spark, ["a b"]), F.lit(True), settings).collect()
    assert row[:6] == (0, True, 3, 0, 0, 0.0) and row.perplexity == pytest.approx(1022)
    assert_rows(score_documents(documents(spark, []), F.lit(False), settings), [])
