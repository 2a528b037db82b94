"""Input table readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millweir.operators.findings import FindingType, default_finding_types
from millweir.operators.joins import get_latest_per_key
from millweir.sources.datasets import read_table
from millweir.sources.lookup_files import LineArchive

LOOKUP_OBJECT = "users.ndjson"


def get_lookup_archive(data_dir: str) -> LineArchive:
    """Return the archive of user lookup file versions."""
    return LineArchive(
        f"{data_dir}/lookup_uploads.parquet",
        f"{data_dir}/lookup_lines.parquet",
        LOOKUP_OBJECT,
    )


def read_latest_accounts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``user_id``, ``account_id`` and the given columns of each user's latest account."""
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", "account_id", *columns
    )
    return get_latest_per_key(accounts, ["user_id"], ["account_id"])


def read_distinct_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the deduplicated model calls with their ID, start and end times, and the given columns."""
    return (
        read_table(spark, data_dir, "model_calls")
        .select("call_id", "start_s", "end_s", *columns)
        .distinct()
    )


def load_default_finding_types(spark: SparkSession, data_dir: str) -> list[FindingType]:
    """Load the finding types for email addresses and for the person names in the ``known_names`` table."""
    return default_finding_types(read_table(spark, data_dir, "known_names"))
