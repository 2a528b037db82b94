"""Tests for secret candidates and their random forest classifier. All values are synthetic, not real credentials."""

import random
import string

import pytest
from pyspark.sql import functions as F

from millweir.llm.secret_candidates import COMMON_WORDS, find_candidates, shape_features
from millweir.llm.secret_scanner import SecretScanner
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, read_stored_text, collect_tuples

FILE_SCHEMA = "doc_id bigint, path string, text string"


def generate_labeled_files(seed, count):
    """Yield file rows with one candidate each. The candidate is a secret when the ID is odd.

    Negative examples differ from secrets only in variable name, file path, or having a value made of common words.
    """
    rng = random.Random(seed)
    for doc_id in range(count):
        value = "".join(
            rng.choices(
                rng.choice(["0123456789abcdef", string.ascii_letters + "0123"]), k=32
            )
        )
        name = rng.choice(["token", "api_key"])
        folder = rng.choice(["src", "config"])
        variant = doc_id % 6
        name = rng.choice(["checksum", "commit"]) if variant == 0 else name
        folder = "fixtures" if variant == 2 else folder
        value = "".join(rng.sample(sorted(COMMON_WORDS), 6)) if variant == 4 else value
        yield doc_id, f"app/{folder}/{doc_id}.py", f'{generate_prose(rng, 5)}\n{name} = "{value}"\n{generate_prose(rng, 5)}'


def test_finds_all_candidate_kinds_with_code_point_offsets(spark):
    key_body = "bWFkZSB1cCBmb3IgYSB0ZXN0\nbm90IGEga2V5IGF0IGFsbA=="
    cases = [
        ("🙂é PASSWORD: 'made-up!'", "assignment", "made-up!"),
        (
            '"apiKey": "0000made0000up0000value"',
            "assignment",
            "0000made0000up0000value",
        ),
        ("see db://me:made-up@db.example/x", "url_password", "made-up"),
        (
            f"-----BEGIN TEST PRIVATE KEY-----\n{key_body}\n-----END TEST PRIVATE KEY-----",
            "private_key",
            key_body,
        ),
        (
            "Internationalisations " * 60_000 + "MADEUP00MADEUP00MADEUP",
            "long_token",
            "MADEUP00MADEUP00MADEUP",
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*(text for text, _, _ in cases), *EDGE_CASE_TEXTS])
    )
    expected = [
        (doc_id, kind, text.index(value), text.index(value) + len(value), value)
        for doc_id, (text, kind, value) in enumerate(cases)
    ]
    assert_rows(
        find_candidates(docs_df.union(docs_df)).select(
            "doc_id", "kind", "start_pos", "end_pos", "value"
        ),
        2 * expected,
    )


def test_shape_features():
    length, entropy, coverage, *_ = features = shape_features("myKey123", {"key"})
    assert (length, entropy, coverage) == (8, 2.75, 3 / 8)
    assert sum(features[-16:]) == pytest.approx(1) and features[-16 + 1] == 1 / 7


def test_reloaded_scanner_filters_false_positives_on_holdout_set(spark, tmp_path):
    train_rows = list(generate_labeled_files(15, 900))
    findings_df = find_candidates(create_df(spark, train_rows, FILE_SCHEMA)).withColumn(
        "is_secret", F.col("doc_id") % 2 == 1
    )
    SecretScanner.train(findings_df, max_findings=800, trees=20).save(
        spark, str(tmp_path)
    )
    assert train_rows[1][2].split('"')[1] not in read_stored_text(tmp_path)

    scanner = SecretScanner.load(spark, str(tmp_path))
    predictions = collect_tuples(
        scanner.scan(
            with_conflicting_columns(
                create_df(spark, generate_labeled_files(16, 300), FILE_SCHEMA)
            )
        ).select("doc_id", "is_secret")
    )
    assert (
        len(predictions) == 300
        and sum(is_secret == doc_id % 2 for doc_id, is_secret in predictions) >= 290
    )
    assert (
        scanner.scan(
            create_df(
                spark, [(None, None, train_rows[1][2]), (None, None, None)], FILE_SCHEMA
            )
        ).count()
        == 1
    )
    assert_rows(scanner.scan(create_df(spark, [], FILE_SCHEMA)), [])

    redacted_df = scanner.redact(
        create_df(spark, generate_labeled_files(16, 300), FILE_SCHEMA)
    )
    assert_rows(
        redacted_df.select("doc_id", F.col("text").contains("[secret]")), predictions
    )


def test_flags_all_candidates_when_trained_on_single_class(spark):
    files_df = create_df(spark, generate_labeled_files(17, 4), FILE_SCHEMA)
    findings_df = find_candidates(files_df).withColumn(
        "is_secret", F.when(F.col("doc_id") == 0, False)
    )
    assert_rows(
        SecretScanner.train(findings_df)
        .scan(files_df)
        .select("probability", "is_secret"),
        4 * [(1.0, True)],
    )


def test_redaction_handles_null_ids_and_duplicate_rows(spark, no_broadcast):
    cases = {
        "🙂 token = made-up-1 and db://me:made-up@db.example": "🙂 token = [secret] and db://me:[secret]@db.example",
        "pwd: made-up-2": "pwd: [secret]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_conflicting_columns(documents(spark, 2 * [*cases])).withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    assert_rows(
        SecretScanner().redact(docs_df),
        2 * [(*CONFLICTING_COLUMNS, None, text, "web") for text in cases.values()],
    )
    assert_rows(SecretScanner().redact(documents(spark, [])), [])
