"""End-to-end tests for the corpus pipeline, from raw documents to token IDs."""

import random
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from millweir.llm.encoding import read_tokenizer
from millweir.llm.token_store import TokenStore
from millweir.sources.scratch import get_shared_folder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import create_df


def write_corpus(spark, data_dir, doc_rows, benchmark_rows):
    with_edge_case_rows(create_df(spark, doc_rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch):
    rng = random.Random(19)
    clean_texts = [generate_prose(rng, 100) for _ in range(35)]
    item = generate_prose(rng, 30)
    rejected_texts = [
        clean_texts[0],
        clean_texts[1] + " More.",
        f"{generate_prose(rng, 50)} {item}",
        generate_prose(rng, 50).upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts = [f"Home | News | Shop\n{clean_texts[0]}", *clean_texts[1:], *rejected_texts]
    rows = [
        (doc_id, text, "books" if doc_id < 10 else None)
        for doc_id, text in enumerate(texts)
    ]
    input_schemas = []

    def record_schema(stage):
        return lambda spark, docs, *dirs: input_schemas.append(docs.dtypes) or stage(
            spark, docs, *dirs
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_schema(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    data_dir = write_corpus(spark, tmp_path, rows, [(1, item)])
    output_dir = f"{tmp_path}/store"
    result = corpus_pipeline.run(spark, data_dir, output_dir).orderBy("start").collect()
    assert input_schemas == 5 * input_schemas[:1]

    store = TokenStore.open(spark, output_dir)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    words_by_source = Counter()
    for row in result:
        text = tokenizer.decode(store.get(row.doc_id, row.repeat)[:-1].tolist())
        assert text == clean_texts[row.doc_id]
        words_by_source[rows[row.doc_id][2]] += len(split_words(text))
    assert words_by_source == {"books": 2_500, None: 1_000}
    assert [row.start for row in result] == [
        sum(row.n_tokens for row in result[:n]) for n in range(len(result))
    ]
    assert not list(Path(get_shared_folder(spark)).glob("corpus_pipeline*"))


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
