"""Tests that multi-stage corpus jobs return the same results when shuffle output is repeatedly lost."""

import pytest

from millweir.llm import jobs
from tests.support import assert_rows, collect_tuples
from tests.test_executor_loss import simulate_executor_loss, recurring_losses


@pytest.mark.parametrize(
    "job",
    [jobs.token_ids, jobs.source_mix, jobs.repeated_passages, jobs.near_duplicates],
)
def test_executor_loss_during_and_after_job_does_not_change_results(
    spark, sample_dir, job
):
    expected = collect_tuples(job(spark, sample_dir))
    with recurring_losses(spark, every_s=2):
        result = job(spark, sample_dir)
    simulate_executor_loss(spark)
    assert_rows(result, expected)
