"""Streaming language model inference on text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millweir.operators.inference import FAILED, SKIPPED, Inference
from millweir.operators.joins import lookup_join
from millweir.operators.layout import cached
from millweir.sources.tables import BatchTable
from millweir.streaming.cache import KeyCache
from millweir.streaming.runner import JobFolders, start_batches


def start_inference(
    stream: DataFrame,
    key: str,
    text_col: str,
    inference: Inference,
    folders: JobFolders,
    every: str | None = None,
) -> StreamingQuery:
    """Write each row's ``status`` and ``response``, sending each distinct prompt to the model only once.

    Responses are cached by the prompt's SHA-256 before use. ``called`` marks the row that triggered
    the call. Answers and refusals are reused; a prompt whose calls all failed is retried if it
    appears in a later batch.
    """
    cache = KeyCache(
        f"{folders.state}/outcomes", "digest", transient=F.col("status") == FAILED
    )
    results_table = BatchTable(folders.results)
    prompt = inference.prompt(text_col)
    prompts = stream.select(
        key, prompt.alias("prompt"), F.unhex(F.sha2(prompt, 256)).alias("digest")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            requests = (
                batch_df.dropna(subset="prompt")
                .groupBy("digest", "prompt")
                .agg(F.min(key).alias("called_for"))
            )
            responses = cache.resolve(
                requests, lambda misses: inference.send(misses).drop("prompt"), batch_id
            )
            results = lookup_join(
                batch_df.drop("prompt"), responses, ["digest"]
            ).select(
                key,
                F.coalesce("status", F.lit(SKIPPED)).alias("status"),
                "response",
                "error",
                F.col(key).eqNullSafe(F.col("called_for")).alias("called"),
            )
            results_table.append_once(results, batch_id)

    return start_batches(prompts, process_batch, folders, every)
