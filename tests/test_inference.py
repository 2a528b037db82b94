"""Tests for batch and streaming language model inference."""

import http.client
import io
import json
import shutil
import urllib.error
import urllib.request
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millweir.functions.templates import render_template
from millweir.operators.inference import Inference
from millweir.plans import model_runs
from millweir.sources.language_models import (
    HostedModel,
    ModelRequest,
    ModelSettings,
    OfflineModel,
    ModelRefusal,
    TemporaryFailure,
)
from tests import plain
from tests.recording import read_call_arguments, recorded, record_calls
from tests.support import add_file, assert_rows, create_df, read_rows


def read_questions(data_dir):
    return {
        row["question_id"]: row["body"]
        for row in read_rows(data_dir, "forum_questions")
    }


def read_first_attempt_prompts(calls_dir):
    return sorted(
        request["prompt"]
        for request in read_call_arguments(calls_dir)
        if request["attempt"] == 1
    )


def test_batch_inference_returns_all_outcomes_and_writes_latency_metrics(
    spark, data_dir, tmp_path
):
    expected = []
    for question_id, body in read_questions(data_dir).items():
        prompt, (status, response) = (
            None if body is None else plain.PROMPT + body
        ), plain.offline_answer(body)
        attempts = 0 if body is None else 1 + (status == "ok" and len(prompt) % 10 == 0)
        expected.append(
            (
                question_id,
                prompt,
                status,
                response,
                attempts,
                None if body is None else True,
            )
        )
    result_df = model_runs.batch_inference(spark, data_dir, str(tmp_path))
    assert_rows(result_df.withColumn("latency_s", F.col("latency_s") >= 0), expected)
    latency = json.loads(max(tmp_path.glob("latency/*.json")).read_text())
    assert (
        0
        <= latency["min_s"]
        <= latency["mean_s"]
        <= latency["max_s"]
        <= latency["elapsed_s"]
    )


@pytest.mark.parametrize("bound", [3, 20])
def test_calls_run_concurrently_within_max_in_flight(spark, tmp_path, bound):
    model = Inference(
        record_calls(lambda request: "fine", tmp_path, pause_s=0.2), max_in_flight=bound
    )
    model.run(
        spark.range(bound * 5).selectExpr("CAST(id AS STRING) AS text"), "text"
    ).collect()
    calls = recorded(tmp_path)
    peak_concurrency = max(
        sum(other["start"] <= call["start"] < other["end"] for other in calls)
        for call in calls
    )
    assert 1 < peak_concurrency <= bound
    settings = calls[0]["argument"]["settings"]
    assert (
        settings["max_output_tokens"],
        settings["temperature"],
        settings["top_p"],
    ) == (1200, 0, 0)
    assert settings["system_instruction"] and len(settings["safety_thresholds"]) == 4


def test_errors_do_not_fail_job_and_only_transient_errors_are_retried(spark):
    def failing_client(request):
        raise {
            "busy": TemporaryFailure("later"),
            "rude": ModelRefusal("no"),
            "bug": KeyError("x"),
        }[request.prompt]

    df = create_df(spark, [("busy",), ("rude",), ("bug",)], "text string")
    result_df = (
        Inference(failing_client, "{data}", first_pause_s=0.001)
        .run(df, "text")
        .select("status", "attempts", "error")
    )
    assert_rows(
        result_df,
        [("failed", 3, "later"), ("refused", 1, "no"), ("failed", 1, "KeyError: 'x'")],
    )


def test_interrupted_run_resends_only_missing_batches(spark, tmp_path):
    df = spark.range(30).selectExpr("id", "CAST(id AS STRING) AS text")

    def run(name):
        model = Inference(
            record_calls(OfflineModel(), tmp_path / name),
            "{data}",
            max_in_flight=2,
            calls_between_saves=6,
        )
        return model.run(df, "text", f"{tmp_path}/out")

    run("first")
    deleted_rows = spark.read.parquet(f"{tmp_path}/out/responses/batch_id=2").collect()
    shutil.rmtree(tmp_path / "out" / "responses" / "batch_id=2")
    assert_rows(
        run("second").select("id", "response"), [(i, str(i)) for i in range(30)]
    )
    assert (
        read_first_attempt_prompts(tmp_path / "second")
        == sorted(row.prompt for row in deleted_rows)
        != []
    )


def test_render_template_inserts_values_verbatim(spark):
    rendered = render_template("{{{data}}} {data}", data=F.lit("{data} %s"))
    assert spark.range(1).select(rendered).first()[0] == "{{data} %s} {data} %s"
    with pytest.raises(ValueError):
        render_template("{data.__class__}", data=F.lit(""))


def test_private_inference_deidentifies_prompts_and_reidentifies_responses(
    spark, data_dir, tmp_path
):
    names = {row["name"].lower() for row in read_rows(data_dir, "known_names")}
    expected = []
    prompts = []
    for question_id, body in read_questions(data_dir).items():
        if body is None:
            continue
        deidentified, count = plain.deidentify(body, names)
        status, response = plain.offline_answer(deidentified)
        reidentified = response
        for start, end, _ in plain.findings(body, names) if response else ():
            reidentified = reidentified.replace(
                plain.token(body[start:end]), body[start:end]
            )
        expected.append((question_id, count, status, response, reidentified))
        prompts.append(plain.PROMPT + deidentified)
    model = Inference(record_calls(OfflineModel(), tmp_path))
    assert_rows(model_runs.private_batch_inference(spark, data_dir, model), expected)
    assert read_first_attempt_prompts(tmp_path) == sorted(prompts)


def test_resumed_run_skips_answered_questions(spark, odd_dir, tmp_path):
    def run(name):
        model = Inference(record_calls(OfflineModel(), tmp_path / name))
        return model_runs.inference_resume(
            spark, odd_dir, f"{tmp_path}/table", model
        ).collect()

    first_rows = run("first")
    second_rows = run("second")
    bodies = read_questions(odd_dir)
    assert sorted(first_rows) == sorted(second_rows)
    for name, sent_outcomes in (
        ("first", ("answered", "refused")),
        ("second", ("refused",)),
    ):
        expected = [
            plain.PROMPT + bodies[row.question_id]
            for row in first_rows
            if row.outcome in sent_outcomes
        ]
        assert read_first_attempt_prompts(tmp_path / name) == sorted(expected)


def test_stream_inference_answers_questions_with_one_call_per_distinct_text(
    spark, data_dir
):
    bodies = read_questions(data_dir)
    result_df = model_runs.stream_inference(spark, data_dir)
    assert_rows(
        result_df.drop("called"),
        [
            (question_id, *plain.offline_answer(body))
            for question_id, body in bodies.items()
        ],
    )
    call_counts = Counter(
        bodies[row.question_id] for row in result_df.where("called").collect()
    )
    assert call_counts == Counter(set(bodies.values()) - {None})


def test_stream_inference_reuses_cached_responses_after_restart(spark, tmp_path):
    model = Inference(record_calls(OfflineModel(), tmp_path / "calls"), "{data}")
    for batch in ({5: "a", 6: "a"}, {1: "a", 2: "b"}):
        add_file(
            tmp_path,
            "forum_questions",
            [
                {"question_id": question_id, "body": body}
                for question_id, body in batch.items()
            ],
        )
        result_df = model_runs.stream_inference(
            spark, str(tmp_path), f"{tmp_path}/out", model
        )
    assert_rows(
        result_df.drop("status"),
        [(5, "a", True), (6, "a", False), (1, "a", False), (2, "b", True)],
    )
    assert read_first_attempt_prompts(tmp_path / "calls") == ["a", "b"]


def test_stream_inference_does_not_cache_transient_failures(spark, tmp_path):
    def unavailable_client(request):
        raise TemporaryFailure("down", retry_after_s=0)

    for question_id, client in enumerate([unavailable_client, OfflineModel()]):
        add_file(
            tmp_path, "forum_questions", [{"question_id": question_id, "body": "same"}]
        )
        result_df = model_runs.stream_inference(
            spark, str(tmp_path), f"{tmp_path}/out", Inference(client, "{data}")
        )
    assert_rows(result_df, [(0, "failed", None, True), (1, "ok", "same", True)])


def test_hosted_summaries_require_model_url(spark, odd_dir):
    with pytest.raises(LookupError, match="model.url"):
        model_runs.batch_inference_hosted_summaries(spark, odd_dir)


def test_rerun_sends_only_new_changed_or_failed_prompts(spark, tmp_path):
    def flaky_client(request):
        if request.prompt == "unlucky":
            raise TemporaryFailure("down", retry_after_s=0)
        return request.prompt

    def run(name, client, bodies):
        add_file(
            tmp_path / name,
            "forum_questions",
            [{"question_id": n, "body": body} for n, body in bodies.items()],
        )
        model = Inference(record_calls(client, tmp_path / name / "calls"), "{data}")
        return model_runs.batch_inference(
            spark, str(tmp_path / name), f"{tmp_path}/out", model
        )

    run(
        "first",
        flaky_client,
        {1: "kept", 2: "unlucky", 3: "draft", 4: "withdrawn", 5: None},
    )
    bodies = {1: "kept", 2: "unlucky", 3: "edited", 5: None, 6: "new"}
    assert_rows(
        run("second", OfflineModel(), bodies).select("question_id", "response"),
        bodies.items(),
    )
    assert read_first_attempt_prompts(tmp_path / "second" / "calls") == [
        "edited",
        "new",
        "unlucky",
    ]


def ask_hosted_model(monkeypatch, reply):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if isinstance(reply, Exception):
            raise reply
        return io.BytesIO(json.dumps({"choices": [reply]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return (
        HostedModel("https://model.example/chat")(
            ModelRequest("Question?", ModelSettings("large"))
        ),
        sent_requests[0],
    )


def test_hosted_client_sends_all_settings(monkeypatch):
    # The credential and chat message are dummy values.
    monkeypatch.setenv("MILLWEIR_MODEL_TOKEN", "not-a-real-token")
    response, request = ask_hosted_model(
        monkeypatch, {"message": {"content": "Answer."}}
    )
    body = json.loads(request.data)
    assert (response, request.get_header("Authorization")) == (
        "Answer.",
        "Bearer not-a-real-token",
    )
    assert [message["role"] for message in body["messages"]] == ["system", "user"]
    assert (body["model"], body["max_tokens"], len(body["safety_settings"])) == (
        "large",
        1200,
        4,
    )


@pytest.mark.parametrize(
    ("reply", "error"),
    [
        ({"finish_reason": "content_filter"}, ModelRefusal),
        (urllib.error.HTTPError("", 413, "", {}, None), ModelRefusal),
        (
            urllib.error.HTTPError("", 429, "", {"Retry-After": "2"}, None),
            TemporaryFailure,
        ),
        (urllib.error.HTTPError("", 503, "", {}, None), TemporaryFailure),
        (TimeoutError(), TemporaryFailure),
        (http.client.IncompleteRead(b""), TemporaryFailure),
        (urllib.error.HTTPError("", 401, "", {}, None), urllib.error.HTTPError),
    ],
)
def test_hosted_client_classifies_errors(monkeypatch, reply, error):
    with pytest.raises(error):
        ask_hosted_model(monkeypatch, reply)
