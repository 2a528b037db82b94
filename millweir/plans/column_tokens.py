"""Jobs that apply format-preserving encryption to account columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.format_preserving import DIGITS, NAME_ALPHABET
from millweir.operators.column_cipher import (
    cipher_digits,
    digit_rejection_reason,
    rejected_values,
)
from millweir.operators.sql_jobs import run_sql_job
from millweir.plans import settings
from millweir.session import run_concurrently
from millweir.sources.datasets import read_location, read_table
from millweir.sources.scratch import resolve_output_folder, write_table

ENCRYPT_FIRST_NAMES_SQL = "SELECT account_id, CONCAT(encrypt(first_name), ' - ', last_name) AS name FROM source"
BALANCES_BY_FAMILY_SQL = """
    SELECT encrypt(last_name) AS family_token, COUNT(*) AS accounts, COUNT(DISTINCT user_id) AS users,
           CAST(SUM(balance) AS DOUBLE) AS balance
    FROM source
    GROUP BY last_name"""


def sql_job_caller_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = BALANCES_BY_FAMILY_SQL,
    table: str = "user_accounts",
) -> DataFrame:
    """Run a user-supplied query, which may call ``encrypt`` and ``decrypt``, and append to ``<output>/result``.

    The default query aggregates accounts by last name and replaces each name with its token.
    Rows with a value that can't be encrypted are reported in ``<output>/rejected``.
    """
    folder = resolve_output_folder(spark, output, "sql_job")
    cipher = settings.get_format_cipher(spark, NAME_ALPHABET)
    run_sql_job(
        spark,
        f"{data_dir}/{table}.parquet",
        f"{folder}/result",
        query,
        cipher,
        rejected=f"{folder}/rejected",
    )
    return read_location(spark, f"{folder}/result")


def sql_job_encrypt_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each account's encrypted first name and plaintext last name to ``<output>/result``.

    Accounts whose first name can't be encrypted are reported in ``<output>/rejected``.
    """
    return sql_job_caller_query(spark, data_dir, output, ENCRYPT_FIRST_NAMES_SQL)


def tokenize_digit_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write phone and member numbers as format-preserving tokens, and record a reason for each rejected value."""
    folder = resolve_output_folder(spark, output, "digit_tokens")
    cipher = settings.get_format_cipher(spark, DIGITS)
    columns = {"phone_token": "phone", "member_token": "member_no"}
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "account_id", *columns.values()
    )
    rejection_reasons = {
        column: digit_rejection_reason(column, cipher) for column in columns.values()
    }
    rejected_count = F.array_size(
        F.array_compact(F.array(*rejection_reasons.values()))
    ).alias("rejected")
    tokens = cipher_digits(accounts, columns, cipher).select(
        "account_id", *columns, rejected_count
    )
    write_tasks = [
        lambda: write_table(tokens, f"{folder}/tokens"),
        lambda: write_table(
            rejected_values(accounts, ["account_id"], rejection_reasons),
            f"{folder}/rejected",
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def detokenize_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the accounts' format-preserving card tokens back into card numbers."""
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "account_id", "card_token"
    )
    cipher = settings.get_format_cipher(spark, DIGITS)
    decrypted = cipher_digits(
        accounts, {"card_number": "card_token"}, cipher, decrypt=True
    )
    error_status = F.when(F.col("card_token").isNull(), "absent").when(
        F.col("card_number").isNull(), "invalid"
    )
    return decrypted.select(
        "account_id", "card_number", error_status.otherwise("ok").alias("status")
    )
