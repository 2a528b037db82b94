"""Tests that job results are unchanged when simulated executor loss drops shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from millweir.operators.inference import Inference
from millweir.plans import model_runs, saved_sql
from millweir.session import session_settings
from millweir.sources.language_models import OfflineModel
from tests.recording import recorded, record_calls
from tests.test_specifications import check_against_sql


def simulate_executor_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@contextmanager
def recurring_losses(spark, every_s):
    stop_event = threading.Event()

    def simulate_losses_until_stopped():
        while not stop_event.wait(every_s):
            simulate_executor_loss(spark)

    thread = threading.Thread(target=simulate_losses_until_stopped)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "name_totals_incremental_merge",
        "saved_query_dependencies",
        "stream_enrich_ttl_reload",
    ],
)
def test_executor_loss_during_job_does_not_change_results(
    spark, sample_dir, no_broadcast, name
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recurring_losses(spark, every_s=2):
        check_against_sql(spark, sample_dir, name)


def test_executor_loss_after_job_does_not_repeat_model_calls_or_regenerate_ids(
    spark, odd_dir, tmp_path
):
    responses_df = model_runs.private_batch_inference(
        spark, odd_dir, Inference(record_calls(OfflineModel(), tmp_path))
    )
    created_df = saved_sql.saved_query_create(spark, odd_dir)
    before_loss = (
        set(responses_df.collect()),
        set(created_df.collect()),
        len(recorded(tmp_path)),
    )
    simulate_executor_loss(spark)
    assert (
        set(responses_df.collect()),
        set(created_df.collect()),
        len(recorded(tmp_path)),
    ) == before_loss
