"""Language model inference with one prompt per row."""

from __future__ import annotations

import random
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions.templates import render_template
from millweir.operators.calls import DEFAULT_IN_FLIGHT, call_in_parts, call_per_row
from millweir.operators.findings import FindingType
from millweir.operators.protection import Tokenizer
from millweir.sources.language_models import (
    ModelClient,
    ModelRequest,
    ModelSettings,
    ModelRefusal,
    TemporaryFailure,
)
from millweir.sources.tables import VersionedTable

# The default prompt. Don't fix the typo: stored responses and caches depend on this exact text.
SUMMARY_TEMPLATE = "Summarize the follwoing question in two sentences: {data}"

OK = "ok"
REFUSED = "refused"
FAILED = "failed"
SKIPPED = "skipped"
OUTCOME_SCHEMA = "status string, response string, error string, attempts int, start_s double, end_s double"


@dataclass(frozen=True)
class Inference:
    """A model client with its prompt template, settings, concurrency limit and retry policy.

    ``calls_between_saves`` is the number of sequential calls made between checkpoints. It limits
    how much work is repeated after an executor loss.
    """

    client: ModelClient
    template: str = SUMMARY_TEMPLATE
    settings: ModelSettings = field(default_factory=ModelSettings)
    max_in_flight: int = DEFAULT_IN_FLIGHT
    max_attempts: int = 3
    first_pause_s: float = 1.0
    longest_pause_s: float = 60.0
    calls_between_saves: int = 10_000

    def prompt(self, data: Column | str) -> Column:
        """Render the prompt template with ``data`` inserted verbatim. Null input yields null."""
        return render_template(
            self.template, data=F.col(data) if isinstance(data, str) else data
        )

    def send(self, prompts: DataFrame) -> DataFrame:
        """Send each row's ``prompt`` to the model and add the outcome columns. Failed calls don't fail the job.

        ``start_s`` and ``end_s`` are the start and end of the last attempt, in epoch seconds. Null prompts are
        skipped. The result is lazily evaluated, so write it to a table before using it more than once.
        """
        return call_per_row(
            prompts, "prompt", self._outcome, OUTCOME_SCHEMA, self.max_in_flight
        )

    def run(
        self, df: DataFrame, input_col: str, output_dir: str | None = None
    ) -> DataFrame:
        """Replace ``input_col`` with its rendered ``prompt``, :meth:`send` it, and return the persisted outcomes.

        If ``output_dir`` is set, outcomes are written to ``<output_dir>/responses``. A rerun with the same
        directory sends only new or changed rows and rows whose attempts all failed.
        """
        prompts = df.withColumn(input_col, self.prompt(input_col)).withColumnRenamed(
            input_col, "prompt"
        )
        batch_size = self.calls_between_saves * self.max_in_flight
        return call_in_parts(
            prompts,
            self.send,
            batch_size,
            output_dir,
            try_again=F.col("status") == FAILED,
        )

    def _outcome(self, prompt: str | None) -> tuple:
        if prompt is None:
            return SKIPPED, None, None, 0, None, None
        attempt = 0
        while True:
            attempt += 1
            start_s = time.time()
            monotonic_start_s = time.monotonic()
            status, response, error, retry_delay_s = self._attempt(
                ModelRequest(prompt, self.settings, attempt)
            )
            if retry_delay_s is None or attempt >= self.max_attempts:
                return (
                    status,
                    response,
                    error,
                    attempt,
                    start_s,
                    start_s + (time.monotonic() - monotonic_start_s),
                )
            time.sleep(min(retry_delay_s, self.longest_pause_s))

    def _attempt(
        self, request: ModelRequest
    ) -> tuple[str, str | None, str | None, float | None]:
        """Call the model once and return the status, response, error and retry delay (``None`` for no retry)."""
        try:
            return OK, self.client(request), None, None
        except ModelRefusal as exc:
            return REFUSED, None, str(exc), None
        except TemporaryFailure as exc:
            backoff_s = (
                self.first_pause_s
                * 2 ** (request.attempt - 1)
                * random.uniform(0.5, 1.5)
            )
            return (
                FAILED,
                None,
                str(exc),
                backoff_s if exc.retry_after_s is None else exc.retry_after_s,
            )
        except Exception as exc:
            return FAILED, None, f"{type(exc).__name__}: {exc}", None


def infer_deidentified(
    df: DataFrame,
    input_col: str,
    inference: Inference,
    tokenizer: Tokenizer,
    types: Sequence[FindingType],
) -> DataFrame:
    """Replace findings with tokens, run inference, and re-identify the ``response``.

    ``model_response`` holds the raw model output. Only tokens issued for the same row are re-identified,
    so injecting someone else's token into the input doesn't get it decrypted.
    """
    deidentified_df = tokenizer.deidentify(df, input_col, types, issued="_issued")
    outcomes_df = inference.run(
        deidentified_df.withColumn("findings", F.array_size("findings")), input_col
    )
    responses_df = outcomes_df.withColumn("model_response", F.col("response"))
    reidentified_df = tokenizer.reidentify(responses_df, "response", only="_issued")
    return reidentified_df.drop("_issued", "restored", "failed")


def resume_inference(
    df: DataFrame,
    key: str,
    input_col: str,
    previous_df: DataFrame,
    responses: VersionedTable,
    inference: Inference,
) -> DataFrame:
    """Backfill the ``responses`` table, calling the model only for rows that have no response yet.

    ``previous_df`` holds at most one ``response`` per key from other runs. A row's ``outcome`` is
    ``reused``, ``answered``, or the status of its unsuccessful call.
    """
    spark = df.sparkSession
    merged_df = df.select(key, input_col).join(
        previous_df.select(key, "response"), key, "left"
    )
    merged_df = merged_df.withColumn(
        "outcome", F.when(F.col("response").isNotNull(), "reused")
    )
    if responses.exists(spark):
        answered_df = responses.read(spark).dropna(subset="response")
        stored_df = answered_df.select(
            key, F.struct("outcome", "response").alias("_stored")
        )
        coalesced_cols = {
            name: F.coalesce(f"_stored.{name}", name)
            for name in ("outcome", "response")
        }
        merged_df = merged_df.join(stored_df, key, "left").withColumns(coalesced_cols)

    pending_df = merged_df.where(F.col("response").isNull()).select(key, input_col)
    outcomes_df = inference.run(
        pending_df,
        input_col,
        f"{responses.path}/_calls/after_{responses.version(spark)}",
    )
    outcome = F.when(F.col("status") == OK, "answered").otherwise(F.col("status"))
    new_df = outcomes_df.select(key, outcome.alias("outcome"), "response")
    responses.replace(
        merged_df.dropna(subset="response").select(*new_df.columns).unionByName(new_df)
    )
    return responses.read(spark)
