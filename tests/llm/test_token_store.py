"""Tests that token IDs round-trip through the token store and match the tokenizer output exactly."""

import os
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from millweir.llm import jobs
from millweir.llm.encoding import Encoder, read_tokenizer
from millweir.llm.perfect_hash import PerfectHash
from millweir.llm.token_store import TokenStore, write_token_store
from millweir.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, read_rows

TEXT_FRAGMENTS = [*"  a'sé1.\n\t\xa0 　\x1c\x85🙂<", "<|endoftext|>", "ll", " the"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(read_tokenizer(), max_cache_bytes=2_000)


def encode_texts(encoder, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.values[start:end].tolist()
        for start, end in pairwise(token_ids.bounds)
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_tokenizer(forgetful_encoder, ids_of, texts):
    assert encode_texts(forgetful_encoder, texts) == [ids_of(text) for text in texts]


def test_normalizing_tokenizer_encodes_texts_without_chunking():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = ["Two  Words é", ""]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(Encoder(tokenizer_json), texts) == expected


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.packed.nbytes <= 4 * count + 200


def test_edge_case_rows_round_trip_via_shard_files_key_lookup_and_join(
    spark, tmp_path, ids_of
):
    rng = random.Random(9)
    rows = [
        (3 * i - 5, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 100_000)])
    ]
    rows += [(2**63 - 1, "last"), *((50, text) for text in ("b", "b", "a", "a", None))]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows[::-1], (None, "no key")], "doc_id bigint, text string")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_token_store(docs_df, f"file://{tmp_path}/a store", end_id=2)

    rows.sort(key=lambda row: row[0])
    keys = [
        (doc_id, [row[0] for row in rows[:i]].count(doc_id))
        for i, (doc_id, _) in enumerate(rows)
    ]
    token_ids = [[*ids_of(text), 2] for _, text in rows]
    store = TokenStore.open(spark, f"{tmp_path}/a store")
    stream = np.concatenate(
        [
            np.fromfile(f"{store.path}/{name}", "<u2")
            for name in store.shard_files
            if name
        ]
    )
    assert stream.tolist() == [token for ids in token_ids for token in ids]
    assert [store.get(*key).tolist() for key in keys] == token_ids
    assert (
        all(store.get(missing_id) is None for missing_id in range(100, 300))
        and store.get(-5, repeat=1) is None
    )

    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (*key, offset, len(ids), np.array(ids, "<u4").tobytes())
        for key, offset, ids in zip(keys, offsets, token_ids)
    ]
    assert_rows(store.fetch(store.keys(spark)), expected)
    assert_rows(
        store.fetch(create_df(spark, [(-5,), (-5,), (0,), (None,)], "doc_id int")),
        expected[:1],
    )
    with pytest.raises(AnalysisException):
        write_token_store(docs_df, store.path, end_id=2)


def test_supports_token_ids_above_uint16_and_empty_input(spark, tmp_path):
    assert write_token_store(
        documents(spark, [""]), f"{tmp_path}/wide", end_id=70_000
    ).get(0).tolist() == [70_000]
    empty_store = write_token_store(documents(spark, []), f"{tmp_path}/empty", end_id=2)
    assert (
        empty_store.get(0) is None
        and empty_store.fetch(documents(spark, ["a"])).isEmpty()
    )


def test_token_ids_job_matches_tokenizer_on_sample_data(spark, sample_dir, ids_of):
    rows = sorted(
        (row["doc_id"], [*ids_of(row["text"]), 2])
        for row in read_rows(sample_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert_rows(
        jobs.token_ids(spark, sample_dir).select(
            "doc_id", "start", "n_tokens", "ids_crc32"
        ),
        expected,
    )
