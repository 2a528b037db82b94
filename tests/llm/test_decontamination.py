"""Tests for the q-gram filter and banded alignment against a full dynamic programming reference."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from millweir.llm import decontamination, jobs
from millweir.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
)
from millweir.session import session_settings
from millweir.sources.scratch import new_temporary_path, temporary_scope
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    create_df,
    read_rows,
    read_stored_text,
    collect_tuples,
)

ITEM_SCHEMA = "item_id bigint, text string"


def folded(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def min_edit_distances(passages, text):
    """Return each passage's minimum edit distance to any substring of ``text``. Passages must have equal length."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    dp_rows = np.zeros((len(passages), len(text) + 1), np.int32)
    for chars in zip(*passages):
        mismatches = code_points != np.array([*map(ord, chars)])[:, None]
        dp_rows = np.hstack(
            [
                dp_rows[:, :1] + 1,
                np.minimum(dp_rows[:, :-1] + mismatches, dp_rows[:, 1:] + 1),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets
    return dp_rows.min(axis=1)


def expected_leaks(text, items, rule):
    for item_id, item in enumerate(folded(item).strip() for item in items):
        starts = (
            range(max(0, len(item) - rule.passage_chars) + 1)
            if len(item) >= rule.min_chars
            else ()
        )
        passages = [item[start : start + rule.passage_chars] for start in starts]
        distances = zip(min_edit_distances(passages, folded(text)), map(len, passages))
        if match_distances := [
            edits
            for edits, length in distances
            if edits <= rule.edit_budget(np.array(length))
        ]:
            yield item_id, len(match_distances), min(match_distances)


def add_text_noise(rng, text, rate):
    """Add synthetic noise by randomly substituting, deleting and inserting characters."""
    return "".join(
        rng.choice(["", "q", char + "z"]) if rng.random() < rate else char
        for char in text
    )


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(passage_chars=40, edit_percent=20, gram=3)]
)
def test_filter_has_no_false_negatives_near_edit_budget(rule, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_HITS", 500)
    rng = random.Random(7)
    items = [
        *(generate_prose(rng, num_words) for num_words in (3, 6, 8, 14, 25)),
        "ab " * 30,
    ]
    texts = []
    for item in rng.choices(items, k=150):
        prefix, suffix = (generate_prose(rng, rng.randrange(3) * 5) for _ in range(2))
        texts.append(
            prefix
            + add_text_noise(rng, item[rng.randrange(8) :], rng.uniform(0, 0.25))
            + suffix
        )
    texts += [items[3][:45], items[3][45:]]
    actual = (
        PassageIndex(range(len(items)), items, rule).search(pa.array(texts)).to_pylist()
    )
    expected = [list(expected_leaks(text, items, rule)) for text in texts]
    assert [
        sorted((x["item_id"], x["passages"], x["edits"]) for x in leaks)
        for leaks in actual
    ] == expected
    assert 30 < sum(map(bool, expected)) < 145


@pytest.mark.parametrize("edits", [0, 8])
def test_detects_partial_quote_at_any_offset(edits):
    item = folded(generate_prose(random.Random(10), 70)).strip()
    # The quotes are synthetic. When edits is nonzero, every tenth character is substituted.
    quotes = [item[start : start + 80] for start in range(len(item) - 79)]
    quotes = [
        re.sub("(.{4}).(.{5})", r"\g<1>7\2", quote) if edits else quote
        for quote in quotes
    ]
    actual = PassageIndex([0], [item], MatchRule()).search(pa.array(quotes)).to_pylist()
    assert [[leak["edits"] for leak in leaks] for leaks in actual] == [[edits]] * len(
        quotes
    )


def test_noisy_excerpt_search_matches_brute_force():
    rng = random.Random(11)
    item = generate_prose(rng, 35)
    excerpts = [
        item[start : start + rng.randrange(70, 110)]
        for start in rng.choices(range(140), k=30)
    ]
    texts = [
        generate_prose(rng, 3)
        + add_text_noise(rng, text, rng.uniform(0, 0.12))
        + generate_prose(rng, 3)
        for text in excerpts
    ]
    actual = PassageIndex([0], [item], MatchRule()).search(pa.array(texts)).to_pylist()
    expected = [list(expected_leaks(text, [item], MatchRule())) for text in texts]
    assert [
        [(x["item_id"], x["passages"], x["edits"]) for x in leaks] for leaks in actual
    ] == expected
    assert any(expected) and not all(expected)


@pytest.mark.parametrize(
    "max_block_chars", [10_000, 300], ids=["one block", "several blocks"]
)
def test_locates_leaks_and_drops_contaminated_documents(spark, max_block_chars):
    rng = random.Random(8)
    item_a = generate_prose(rng, 30)
    item_b = generate_prose(rng, 40)
    long_text = generate_prose(rng, 250_000)
    benchmark = create_df(
        spark,
        [
            (1, item_a),
            (1, item_a),
            (2, item_b),
            (None, item_b),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
        ITEM_SCHEMA,
    )
    texts = [
        f"🙂 -- {item_a.upper()}",
        f"{long_text} {item_a}",
        item_b.replace(" ", "!! "),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    contaminated_df = find_contamination(
        docs, benchmark, max_block_chars=max_block_chars
    ).where("contaminated")
    leaks = {row.doc_id: row.leaks for row in contaminated_df.collect()}
    assert {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == {0: [1], 1: [1], 2: [None, 2]}
    assert all(
        texts[n][leaks[n][0].start_pos : leaks[n][0].end_pos].lower() == item_a[:-1]
        for n in (0, 1)
    )
    clean_df = drop_contaminated(
        docs.union(docs), benchmark, max_block_chars=max_block_chars
    )
    assert_rows(
        clean_df,
        2
        * [
            (*CONFLICTING_COLUMNS, doc_id, text, "web")
            for doc_id, text in enumerate(texts)
            if doc_id > 2
        ],
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few leaks", "too many to broadcast"]
)
def test_multiple_blocks_match_single_block_without_copying_corpus_per_block(
    spark, threshold
):
    rng = random.Random(9)
    items = [generate_prose(rng, 25) for _ in range(5)]
    clean_text = generate_prose(rng, 40)
    benchmark = create_df(spark, enumerate(items), ITEM_SCHEMA)
    docs = with_conflicting_columns(
        documents(
            spark,
            [clean_text, " ".join(items), *items, *items[-2:] * 20, *EDGE_CASE_TEXTS],
        )
    )
    single_block_rows = collect_tuples(find_contamination(docs, benchmark))
    assert max(count for _, _, count, _ in single_block_rows) == 5
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), temporary_scope(spark):
        assert_rows(
            find_contamination(docs, benchmark, max_block_chars=200), single_block_rows
        )
        temp_dir = Path(new_temporary_path(spark, "any")).parent
        assert read_stored_text(temp_dir).count(clean_text) == (threshold == "-1")


def test_empty_tables(spark):
    assert_rows(
        find_contamination(
            documents(spark, ["a" * 99]), create_df(spark, [], ITEM_SCHEMA)
        ),
        [(0, False, 0, [])],
    )
    assert_rows(
        find_contamination(
            documents(spark, []), create_df(spark, [(1, "a" * 99)], ITEM_SCHEMA)
        ),
        [],
    )


def test_flags_all_exact_quotes_and_only_valid_fuzzy_matches_in_sample(
    spark, sample_dir
):
    items = [folded(row["text"]).strip() for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: folded(row["text"]) for row in read_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(expected_leaks(texts[doc_id], items, MatchRule()))
        for doc_id in flagged_ids - exact_match_ids
    )
