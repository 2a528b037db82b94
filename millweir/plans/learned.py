"""Jobs that train local models to replace remote services or predict their latency.

Each job holds out 20% of its rows from training and predicts on all rows, so the result can be used to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators import remote
from millweir.operators.call_statistics import latency
from millweir.operators.inference import OK
from millweir.operators.joins import get_latest_per_key
from millweir.operators.latency_model import LatencyModel
from millweir.operators.layout import repartition_for_parallelism
from millweir.operators.name_detector import NameDetector
from millweir.operators.name_gender import GenderModel
from millweir.plans.inputs import read_distinct_calls
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder


def _is_holdout(split_key: Column) -> Column:
    return (split_key % 5 == 0).alias("held_out")


def learned_name_gender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts gender from a name's spelling, using cached name service responses."""
    responses = read_table(spark, data_dir, "service_replies")
    predictions = remote.with_gender_prediction(
        responses.where(F.col("cache_key").startswith(remote.CACHE_KEY_PREFIX))
    )
    known_gender = predictions.where(F.col("gender").isin("female", "male"))
    labeled_names = known_gender.select(
        remote.name_from_cache_key("cache_key").alias("first_name"),
        "gender",
        "fetched_ts",
        "reply_id",
    )
    examples = get_latest_per_key(
        labeled_names, ["first_name"], ["fetched_ts", "reply_id"]
    ).select(
        "first_name", F.col("gender").alias("label"), _is_holdout(F.crc32("first_name"))
    )
    model = GenderModel.train(examples.where(~F.col("held_out")), "first_name", "label")
    model.save(spark, resolve_output_folder(spark, output, "gender_model"))
    return model.predict(examples, "first_name")


def learned_name_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a name detector on the hand-labeled notes; return the detected name offsets for all notes."""
    notes = read_table(spark, data_dir, "support_notes").select(
        "*", _is_holdout(F.col("note_id"))
    )
    examples = (
        notes.where(~F.col("held_out"))
        .select("note_id", "body", "name_spans")
        .distinct()
    )
    detector = NameDetector.train(
        examples, "body", "name_spans", read_table(spark, data_dir, "known_names")
    )
    detector.save(spark, resolve_output_folder(spark, output, "name_detector"))
    texts = repartition_for_parallelism(
        notes.select("note_id", "held_out", "body").distinct()
    )
    predictions = detector.with_candidates(texts, "body", "names")
    return predictions.select(
        "note_id", "held_out", F.col("names.start_pos").alias("name_starts")
    )


def learned_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that predicts the latency of successful calls from model name and token counts, to plan runs."""
    calls = read_distinct_calls(
        spark, data_dir, "status", "model_name", "prompt_tokens", "output_tokens"
    )
    successful_calls = calls.where(F.col("status") == OK).dropna()
    examples = successful_calls.select(
        "*", latency().alias("latency_s"), _is_holdout(F.col("call_id"))
    )
    model = LatencyModel.train(examples.where(~F.col("held_out")), "latency_s")
    return model.predict(examples).select(
        "call_id", "latency_s", "held_out", "predicted_s"
    )
