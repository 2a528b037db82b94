"""Tests that vectorized text operations match plain Python splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millweir.llm.documents import join_by_id, deduplicate_by_id
from millweir.llm.texts import Words, slice_by_cost
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, get_query_plans

TEXTS = st.lists(
    st.lists(st.sampled_from([*"ab\0 \n\x0b\xa0é🙂", "a" * 8, "b" * 63])).map("".join)
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 30)))
def test_slice_by_cost_covers_all_items_within_budget(costs):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in slice_by_cost(np.array(costs, np.int64), 10)
    ]
    assert sum(chunks, []) == costs and all(
        chunk and sum(chunk[:-1]) < 10 for chunk in chunks
    )


def test_deduplicate_by_id_keeps_max_text_and_preserves_columns(spark):
    deduplicated_df = deduplicate_by_id(
        with_edge_case_rows(documents(spark, ["a", None, "c", "d"]))
    )
    assert_rows(
        deduplicated_df,
        [
            (*CONFLICTING_COLUMNS, doc_id, text, "web")
            for doc_id, text in enumerate(["a", None, "c", "d"])
        ],
    )


def test_join_by_id_broadcasts_only_within_size_limit(spark, monkeypatch):
    docs_df = documents(spark, ["a", "b"])
    lookup_df = (
        documents(spark, ["x" * 1000]).select("doc_id", "text").toDF("doc_id", "x")
    )
    assert "strategy=broadcast" in get_query_plans(
        join_by_id(docs_df, lookup_df, "left")
    )
    monkeypatch.setattr("millweir.llm.documents.MAX_BROADCAST_BYTES", 999)
    assert "strategy=broadcast" not in get_query_plans(
        join_by_id(docs_df, lookup_df, "left")
    )
