"""Jobs that summarise forum questions with a language model, and reports on previous inference runs.

``model`` is a caller-supplied client with its settings; it defaults to the model configured in the session.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators import call_statistics
from millweir.operators.inference import (
    OK,
    Inference,
    infer_deidentified,
    resume_inference,
)
from millweir.operators.protection import Tokenizer
from millweir.plans import settings
from millweir.plans.inputs import load_default_finding_types, read_distinct_calls
from millweir.sources import files
from millweir.sources.datasets import read_table, stream_table
from millweir.sources.scratch import resolve_output_folder
from millweir.sources.tables import BatchTable, VersionedTable
from millweir.streaming.inference import start_inference
from millweir.streaming.runner import JobFolders

logger = logging.getLogger(__name__)

TRIAL_ROWS = 50


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_questions").select("question_id", "body")


def _run_inference(
    spark: SparkSession, data_dir: str, output: str | None, model: Inference
) -> DataFrame:
    """Run inference, writing call outcomes to ``<output>/responses`` and per-run latency stats to ``<output>/latency``."""
    folder = resolve_output_folder(spark, output, "inference")
    responses = model.run(_read_questions(spark, data_dir), "body", folder)
    latency_stats = call_statistics.latency_summary(responses).first().asDict()
    report_folder = f"{folder}/latency"
    files.write_json(
        spark,
        f"{report_folder}/{len(files.list_folder(spark, report_folder)):012d}.json",
        latency_stats,
    )
    logger.info("model calls finished: %s", latency_stats)
    return responses


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Inference | None = None,
) -> DataFrame:
    """Send one prompt per question, retrying transient failures; return each outcome and its latency."""
    responses = _run_inference(
        spark, data_dir, output, model or settings.get_language_model(spark)
    )
    latency = call_statistics.latency().alias("latency_s")
    return responses.select(
        "question_id", "prompt", "status", "response", "attempts", latency
    )


def batch_inference_hosted_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate a two-sentence summary per question with the hosted model configured in the session.

    Raises an error if ``model.url`` is not set, because the offline stub only echoes its input.
    """
    model = settings.get_language_model(spark, required=True)
    model_name = F.lit(model.settings.model_name).alias("model_name")
    summary = F.col("response").alias("summary")
    return _run_inference(spark, data_dir, output, model).select(
        "question_id", model_name, "status", summary, "error"
    )


def inference_trial_requests(
    spark: SparkSession,
    data_dir: str,
    model: Inference | None = None,
    num_rows: int = TRIAL_ROWS,
) -> DataFrame:
    """Render the requests for the first ``num_rows`` questions, as a dry run before paying for the whole table."""
    model = model or settings.get_language_model(spark)
    questions = (
        _read_questions(spark, data_dir)
        .dropna(subset="body")
        .orderBy("question_id")
        .limit(num_rows)
    )
    return questions.select(
        "question_id",
        model.prompt("body").alias("prompt"),
        F.lit(model.settings.max_output_tokens).alias("max_output_tokens"),
        F.lit(model.settings.temperature).alias("temperature"),
        F.lit(model.settings.top_p).alias("top_p"),
    )


def private_batch_inference(
    spark: SparkSession, data_dir: str, model: Inference | None = None
) -> DataFrame:
    """Summarise the questions, de-identifying email addresses and known names before calling the model."""
    questions = _read_questions(spark, data_dir).dropna(subset="body")
    model = model or settings.get_language_model(spark)
    tokenizer = Tokenizer(settings.get_token_keys(spark))
    responses = infer_deidentified(
        questions, "body", model, tokenizer, load_default_finding_types(spark, data_dir)
    )
    return responses.select(
        "question_id", "findings", "status", "model_response", "response"
    )


def inference_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Inference | None = None,
) -> DataFrame:
    """Resume an interrupted run: reuse each question's latest logged response and call the model only for the rest."""
    calls = read_table(spark, data_dir, "model_calls")
    successful_calls = calls.where(
        (F.col("status") == OK) & F.col("response").isNotNull()
    )
    previous_responses = successful_calls.groupBy("question_id").agg(
        F.max_by("response", "call_id").alias("response")
    )
    table = VersionedTable(resolve_output_folder(spark, output, "responses"))
    model = model or settings.get_language_model(spark)
    responses = resume_inference(
        _read_questions(spark, data_dir),
        "question_id",
        "body",
        previous_responses,
        table,
        model,
    )

    call_counts = calls.groupBy("question_id").agg(
        F.count_distinct("call_id").alias("earlier_calls")
    )
    joined = responses.join(call_counts, "question_id", "left").fillna(
        0, "earlier_calls"
    )
    return joined.select("question_id", "earlier_calls", "outcome", "response")


def stream_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Inference | None = None,
) -> DataFrame:
    """Summarise questions as they arrive, reusing responses for duplicate texts to avoid paying for repeat calls."""
    folders = JobFolders.under(resolve_output_folder(spark, output, "answers"))
    model = model or settings.get_language_model(spark)
    questions = stream_table(spark, data_dir, "forum_questions")
    start_inference(questions, "question_id", "body", model, folders).awaitTermination()
    return BatchTable(folders.results).rows(
        spark, "question_id bigint, status string, response string, called boolean"
    )


def inference_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean latency and the elapsed time of each logged run."""
    return call_statistics.latency_summary(
        read_distinct_calls(spark, data_dir, "run_id"), ["run_id"]
    )


def inference_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of in-flight calls per logged run, to check it against the concurrency limit."""
    return call_statistics.concurrency(
        read_distinct_calls(spark, data_dir, "run_id"), "run_id"
    )


def inference_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per model, the final outcomes of questions after retries and the time spent retrying."""
    calls = read_distinct_calls(
        spark, data_dir, "run_id", "question_id", "model_name", "status"
    )
    return call_statistics.retry_outcomes(calls, ["run_id", "question_id"])
