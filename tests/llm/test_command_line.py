"""Tests for running corpus jobs by name from the command line."""

import pytest
from pyspark.sql import functions as F

from millweir.llm import jobs
from millweir.llm.__main__ import main
from millweir.llm.token_store import TokenStore
from tests.llm.corpus import documents
from tests.support import assert_rows, collect_tuples


@pytest.fixture
def corpus_dir(spark, tmp_path):
    documents(spark, ["Three short words.", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_writes_report_as_parquet(spark, corpus_dir):
    main(["quality_verdicts", corpus_dir, f"{corpus_dir}/report"], spark)
    assert_rows(
        spark.read.parquet(f"{corpus_dir}/report").select("doc_id", "n_words"),
        [(0, 3), (1, 0)],
    )


def test_writes_token_ids_to_token_store(spark, corpus_dir):
    main(["token_ids", corpus_dir, f"{corpus_dir}/store"], spark)
    assert TokenStore.open(spark, f"{corpus_dir}/store").get(1).tolist() == [
        jobs.EOS_TOKEN_ID
    ]


def test_token_ids_report_is_deterministic(spark, corpus_dir):
    assert_rows(
        jobs.token_ids(spark, corpus_dir),
        collect_tuples(jobs.token_ids(spark, corpus_dir)),
    )


def test_masks_candidates_labeled_as_secrets(spark, tmp_path):
    # The password is a dummy value.
    documents(spark, ["password = made-up-1", "Nothing here."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["secret_candidates", str(tmp_path), f"{tmp_path}/candidates"], spark)
    labeled_df = spark.read.parquet(f"{tmp_path}/candidates").withColumn(
        "is_secret", F.lit(True)
    )
    labeled_df.write.parquet(f"{tmp_path}/judged_findings.parquet")
    main(["without_secrets", str(tmp_path), f"{tmp_path}/masked"], spark)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/masked").select("text"),
        [("password = [secret]",), ("Nothing here.",)],
    )
