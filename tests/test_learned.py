"""Tests that evaluate trained models on held-out data."""

import statistics
import zlib

import regex
from pyspark.sql import functions as F

from millweir.operators.findings import list_findings
from millweir.operators.latency_model import LatencyModel
from millweir.operators.name_detector import NameDetector
from millweir.operators.name_gender import GenderModel
from millweir.plans import learned
from tests import plain
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows,
    create_df,
    read_rows,
    read_stored_text,
    collect_tuples,
)


def test_gender_model_is_accurate_and_reproduces_predictions_after_loading(
    spark, sample_dir, tmp_path
):
    result_df = learned.learned_name_gender(spark, sample_dir, str(tmp_path))
    rows = result_df.collect()
    assert (
        statistics.mean(row.predicted == row.label for row in rows if row.held_out)
        >= 0.8
    )
    assert all(0.5 <= row.probability <= 1 for row in rows)
    rescored_df = GenderModel.load(spark, str(tmp_path)).predict(
        result_df.select("first_name"), "first_name"
    )
    assert_rows(
        rescored_df, [(row.first_name, row.predicted, row.probability) for row in rows]
    )


def test_gender_label_uses_latest_response_with_known_gender(spark, odd_dir):
    labels_df = learned.learned_name_gender(spark, odd_dir).select(
        "first_name", "label"
    )
    assert_rows(labels_df, [("Vexa", "female"), ("Zoë", "female")])


def test_name_detector_is_accurate_and_finds_unlisted_names_after_loading(
    spark, sample_dir, tmp_path
):
    result_df = learned.learned_name_detector(spark, sample_dir, str(tmp_path))
    predictions = {row.note_id: row for row in result_df.collect()}
    true_starts, predicted_starts = set(), set()
    for note in plain.once(read_rows(sample_dir, "support_notes"), "note_id"):
        row = predictions.pop(note["note_id"])
        assert row.name_starts == sorted(set(row.name_starts))
        if row.held_out and note["name_spans"] is not None:
            predicted_starts |= {(row.note_id, start) for start in row.name_starts}
            for word in regex.finditer(r"\p{L}+", note["body"] or ""):
                if any(
                    word.start() < s["end_pos"] and s["start_pos"] < word.end()
                    for s in note["name_spans"]
                ):
                    true_starts.add((row.note_id, word.start()))
    assert not predictions
    assert len(true_starts & predicted_starts) >= 0.9 * max(
        len(true_starts), len(predicted_starts)
    )

    # A fictional name that is not in the known names list.
    text_df = create_df(
        spark, [("Spoke with Xyzzora Qwertwick about the form.",)], "text string"
    )
    findings_df = list_findings(
        text_df, "text", [NameDetector.load(spark, str(tmp_path))]
    )
    assert_rows(findings_df.select("quote"), [("Xyzzora Qwertwick",)])


def test_name_detector_falls_back_to_known_names_without_labelled_notes(spark, odd_dir):
    name_starts = dict(
        collect_tuples(learned.learned_name_detector(spark, odd_dir).drop("held_out"))
    )
    assert [name_starts[note_id] for note_id in range(4)] == [[], [], [], [0]]


def test_latency_model_beats_mean_baseline_and_ignores_held_out_latencies(
    spark, sample_dir, tmp_path
):
    rows = learned.learned_latency_model(spark, sample_dir).collect()
    train_mean = statistics.mean(r.latency_s for r in rows if not r.held_out)
    held_out = [r for r in rows if r.held_out]
    total_abs_error = sum(abs(row.predicted_s - row.latency_s) for row in held_out)
    assert total_abs_error <= 0.5 * sum(
        abs(train_mean - row.latency_s) for row in held_out
    )

    calls = read_rows(sample_dir, "model_calls")
    perturbed_calls = [
        call | {"start_s": -1e6} if call["call_id"] % 5 == 0 else call for call in calls
    ]
    retrained_df = learned.learned_latency_model(
        spark, write_tables(tmp_path, {"model_calls": perturbed_calls})
    )
    assert_rows(
        retrained_df.select("call_id", "predicted_s"),
        [(row.call_id, row.predicted_s) for row in rows],
    )


def test_unseen_model_falls_back_to_pooled_regression_with_collinear_features(spark):
    columns = [
        "'m' AS model_name",
        "id AS prompt_tokens",
        "id AS output_tokens",
        "1 + id / 10 AS s",
    ]
    calls_df = spark.range(50).selectExpr(*columns)
    predictions_df = LatencyModel.train(calls_df, "s").predict(
        calls_df.withColumn("model_name", F.lit("unseen"))
    )
    assert predictions_df.where("abs(predicted_s - s) < 1e-3").count() == 50


def test_name_detector_ignores_held_out_labels_and_stores_no_plaintext_words(
    spark, sample_dir, tmp_path
):
    notes = read_rows(sample_dir, "support_notes")
    perturbed_notes = [
        note | {"name_spans": []} if note["note_id"] % 5 == 0 else note
        for note in notes
    ]
    tables = {
        "support_notes": perturbed_notes,
        "known_names": read_rows(sample_dir, "known_names"),
    }
    retrained_df = learned.learned_name_detector(
        spark, write_tables(tmp_path / "in", tables), f"{tmp_path}/model"
    )
    assert_rows(
        retrained_df, collect_tuples(learned.learned_name_detector(spark, sample_dir))
    )
    assert "'with'" not in read_stored_text(tmp_path / "model")


def test_gender_model_ignores_held_out_labels(spark, sample_dir, tmp_path):
    def flip_held_out_label(reply):
        is_held_out = (
            zlib.crc32(reply["cache_key"].removeprefix("entity_id: ").encode()) % 5 == 0
        )
        return (
            reply | {"body": reply["body"].replace('"female"', '"male"')}
            if is_held_out and reply["body"]
            else reply
        )

    perturbed_dir = write_tables(
        tmp_path,
        {
            "service_replies": [
                *map(flip_held_out_label, read_rows(sample_dir, "service_replies"))
            ]
        },
    )
    before_df, after_df = (
        learned.learned_name_gender(spark, input_dir)
        for input_dir in (sample_dir, perturbed_dir)
    )
    assert_rows(after_df.drop("label"), collect_tuples(before_df.drop("label")))
    assert after_df.where("held_out AND label = 'female'").isEmpty()
