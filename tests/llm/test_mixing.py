"""Tests for source mixing against a plain Python reference that uses a sort and a running sum."""

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millweir.functions.arrays import literal_array
from millweir.llm import jobs
from millweir.llm.mixing import (
    apply_mix,
    plan_mix,
    repeating_weights,
    allocate_source_targets,
    tempered_weights,
)
from millweir.session import session_settings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_rows, create_df, read_rows, collect_tuples


def corpus():
    """Return skewed document rows covering a dominant source, tiny sources, a source with no words and a null source."""
    rng = random.Random(3)
    sources = ["big"] * 300 + ["Z", "é"] * 3 + [None] * 40 + ["mid"] * 60
    rows = [(generate_prose(rng, rng.randrange(1, 80)), source) for source in sources]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*rows, *((text, "mid") for text in EDGE_CASE_TEXTS), ("", "mute")]
        )
    ]


def redistribute_shares(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            uncapped.values()
        )
        shares = {
            source: remaining_words * weight / total_weight
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def expected_plan(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes.keys() - {None}) + [None] * (None in sizes)
    targets = redistribute_shares(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    ids_df = spark.range(1).select(
        F.explode(literal_array([row[0] for row in rows], "bigint")).alias("doc_id")
    )
    sort_keys = dict(
        collect_tuples(ids_df.select("doc_id", F.xxhash64("doc_id", F.lit(0))))
    )
    remaining = {source: math.floor(target) for source, target in targets.items()}
    taken = Counter()
    for doc_id, text, source in 3 * sorted(
        rows, key=lambda row: sort_keys[row[0]] % 2**64
    ):
        n_words = min(len(split_words(text)), remaining[source])
        taken[doc_id] += n_words
        remaining[source] -= n_words
    return [
        (
            doc_id,
            len(split_words(text)),
            sizes[source],
            targets[source],
            taken[doc_id],
            source,
        )
        for doc_id, text, source in rows
    ]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_plan_matches_reference_regardless_of_partition_count(
    spark, no_broadcast, partitions
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        plan_df = plan_mix(
            with_edge_case_rows(create_df(spark, corpus(), DOCUMENT_SCHEMA)),
            repeating_weights(5, 2, 1),
        )
    assert_rows(plan_df, expected_plan(spark, corpus()))


def test_source_mix_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows(jobs.source_mix(spark, sample_dir), expected_plan(spark, rows))


def test_source_mix_job_handles_skewed_high_cardinality_sources(spark, tmp_path):
    sources = [*(f"host{i}" for i in range(101_000)), *["big"] * 50_000, "", None]
    rows = [
        (doc_id, "word " * (1 + doc_id % 4) ** 2, source)
        for doc_id, source in enumerate(sources)
    ]
    pd.DataFrame(rows, columns=["doc_id", "text", "source"]).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_rows(jobs.source_mix(spark, str(tmp_path)), expected_plan(spark, rows))


def test_supports_table_and_size_based_weights(spark):
    docs_df = create_df(
        spark,
        [(1, "word " * 100, ""), (2, "word " * 400, None), (3, "word " * 25, "other")],
        DOCUMENT_SCHEMA,
    )
    weights_df = create_df(
        spark,
        [("", 1.0), ("", 3.0), (None, 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    table_plan_df, size_plan_df = (
        plan_mix(docs_df, weights, total_words=280)
        for weights in (weights_df, tempered_weights(0.5))
    )
    assert_rows(table_plan_df.select("doc_id", "taken"), [(1, 210), (2, 70), (3, 0)])
    assert_rows(size_plan_df.select("doc_id", "taken"), [(1, 80), (2, 160), (3, 40)])


def test_mixed_word_counts_match_source_budgets(spark):
    docs_df = with_edge_case_rows(create_df(spark, corpus(), DOCUMENT_SCHEMA))
    original_texts = {row[0]: row[1] for row in corpus()}
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, {"big": 1, None: 3}, total_words=4_000)
    )
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(split_words(row.text))
        assert row.text and original_texts[row.doc_id].startswith(row.text)
    assert word_counts == {"big": 1_000, None: 3_000}
    assert mixed_df.columns == [*CONFLICTING_COLUMNS, "doc_id", "text", "source"]


def test_truncates_long_document_at_word_boundary(spark):
    docs_df = documents(spark, ["word " * 300_000])
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, {"web": 1}, total_words=500_000))
    assert_rows(mixed_df.select(F.length("text")), [(1_500_000,), (999_999,)])


def test_caps_targets_when_sources_cannot_fill_budget(spark):
    sources_df = create_df(
        spark,
        [("a", 1, 9), ("b", 10, 1), ("c", 5, 0)],
        "source string, source_size bigint, weight int",
    )
    assert_rows(
        allocate_source_targets(sources_df, 100, 2).select("source", "target"),
        [("a", 2.0), ("b", 20.0), ("c", 0.0)],
    )
    assert_rows(plan_mix(documents(spark, []), {}), [])
    assert_rows(
        plan_mix(documents(spark, [None]), {"web": 1}), [(0, 0, 0, 0.0, 0, "web")]
    )
