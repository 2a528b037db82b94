"""Tests for PII rules against reference regexes and for the model on held-out letters. All data is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from millweir.llm import jobs
from millweir.llm.pii import PiiModel, find_personal_data, margin_sql, redact
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plans, read_rows, collect_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_rules(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return sorted(
        ((*m.span(), kind) for kind, m in matches if RULES[kind][1](m[0])),
        key=lambda span: span[0],
    )


@pytest.fixture(scope="module")
def letters(spark, sample_dir):
    return jobs.load_labelled_letters(spark, sample_dir).dropna().distinct()


@pytest.fixture(scope="module")
def model(letters):
    return PiiModel.train(letters.where(F.xxhash64("text") % 4 != 0))


def test_rules_match_reference_regexes(spark):
    rng = random.Random(18)
    fragments = [
        *"0019...  -+@_a(é🙂",
        "255",
        "256",
        "1.2.",
        "a@b.c",
        "4242 ",
        "+1 (555) ",
        "0000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(3_000)),
        "a@b.c_d@e.f",
        "+4242424242420",
    ]
    texts += [
        "1" * 9_000 + " 1" * 200_000,
        "a@b" + ".c" * 200_000,
        "é 10.0.0.1 " * 20_000,
    ]
    rows = find_personal_data(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert {row.doc_id: [*map(tuple, row.spans)] for row in rows} == dict(
        enumerate(map(by_rules, texts))
    )
    assert (
        min(
            Counter(span.kind for row in rows for span in row.spans)[kind]
            for kind in RULES
        )
        > 20
    )


def test_margin_sql_matches_gbt_raw_prediction(spark):
    train_df = spark.range(200).select(
        F.array(F.col("id") / 7, F.col("id") % 5.0).alias("features")
    )
    train_df = train_df.withColumns(
        {
            "vector": array_to_vector("features"),
            "label": F.expr("int(features[0] > 6 * features[1])"),
        }
    )
    gbt_model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=2).fit(train_df)
    abs_error = F.abs(
        F.expr(margin_sql(gbt_model)) - vector_to_array("rawPrediction")[1]
    )
    assert gbt_model.transform(train_df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_model_detects_pii_missed_by_rules_on_holdout_set(letters, model):
    holdout_df = letters.where(F.xxhash64("text") % 4 == 0)
    detections_df = find_personal_data(holdout_df, model)
    assert not re.search("Python|Arrow|Pandas|UDF", get_query_plans(detections_df))
    rows = detections_df.collect()
    true_spans = {
        (row.doc_id, label.start_pos, label.end_pos)
        for row in holdout_df.collect()
        for label in row.marks
        if label.kind
    }
    rule_spans, all_spans = (
        {(row.doc_id, *span[:2]) for row in rows for span in row[column]}
        for column in ("rule_spans", "spans")
    )
    model_spans = all_spans - rule_spans
    assert rule_spans <= all_spans and len(rule_spans & true_spans) < 0.5 * len(
        true_spans
    )
    assert len(all_spans & true_spans) >= 0.8 * len(true_spans) and len(
        model_spans & true_spans
    ) >= 0.85 * len(model_spans)


def test_overlap_resolution_prefers_rules_then_score_then_length(spark):
    accept_all_model = PiiModel(
        "1D", dict.fromkeys(["email", "card", "phone", "birth_date", "address"], 0.5)
    )
    texts = [
        "at Old Mill Road 12b",
        "on 2001-02-03",
        "x [at] y [dot] example",
        "0000 1111 2222 3333",
        "10.20.30.40",
        None,
    ]
    spans_df = find_personal_data(documents(spark, texts), accept_all_model).select(
        "doc_id", F.inline("spans")
    )
    expected = [
        (0, 7, 20, "address"),
        (1, 3, 13, "birth_date"),
        (2, 0, 22, "email"),
        (3, 0, 19, "card"),
        (4, 0, 11, "ip"),
    ]
    assert_rows(spans_df, expected)


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark, model):
    cases = {
        "Mail 1.2.3.4@x.example now": "Mail [redacted] now",
        "I was born on 17 April 1963. Invoice dated 2021-03-04.": "I was born on [redacted]. Invoice dated 2021-03-04.",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact(
        with_conflicting_columns(documents(spark, cases)).withColumn(
            "doc_id", F.lit(None)
        ),
        model,
    )
    assert_rows(
        redacted_df,
        [(*CONFLICTING_COLUMNS, None, text, "web") for text in cases.values()],
    )


def test_model_save_load_round_trip(spark, tmp_path):
    model = PiiModel("IF(features[0] <= 0.5D, 0.1D, 0.9D)", {"email": 0.57})
    model.save(spark, f"{tmp_path}/model.json")
    assert PiiModel.load(spark, f"{tmp_path}/model.json") == model


def test_training_and_detection_handle_empty_input(spark, letters):
    assert PiiModel.train(letters.limit(0)) == PiiModel()
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_personal_data_job_finds_rule_spans_with_few_false_positives_on_sample_data(
    spark, sample_dir
):
    results = {
        row[0]: row[1:] for row in collect_tuples(jobs.personal_data(spark, sample_dir))
    }
    false_positives = 0
    for document in read_rows(sample_dir, "documents"):
        spans, (*counts, digest, reported_spans) = (
            by_rules(document["text"]),
            results[document["doc_id"]],
        )
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert counts == [sum(span[2] == kind for span in spans) for kind in RULES]
        assert digest == hashlib.sha256(
            ",".join(expected).encode()
        ).hexdigest() and set(expected) <= set(reported_spans.split(","))
        false_positives += bool(reported_spans) and not spans
    assert false_positives <= 0.005 * len(results)
