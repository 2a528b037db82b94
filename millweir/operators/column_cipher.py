"""Format-preserving column encryption for DataFrames and Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.arrays import interleave
from millweir.functions.format_preserving import DIGITS, FormatPreservingCipher
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.sources import files

PADDED_LENGTH = 6
# Each value takes eight AES calls, so even a few kilobytes justify a separate task.
CIPHER_BYTES_PER_TASK = 4 * 1024


def _digits(column: str) -> str:
    return f"regexp_replace(`{column}`, '[^0-9]', '')"


def _pad_to_min_length(value_sql: str) -> str:
    """Build SQL that right-pads with spaces to the minimum length; a plain ``rpad`` would truncate longer values."""
    return f"rpad({value_sql}, greatest(length({value_sql}), {PADDED_LENGTH}), ' ')"


def cipher_digits(
    df: DataFrame,
    columns: Mapping[str, str],
    cipher: FormatPreservingCipher,
    *,
    decrypt: bool = False,
) -> DataFrame:
    """For each ``output: input`` pair in ``columns``, add a column with the input's digits encrypted or decrypted.

    Non-digit characters stay in place, so equal numbers map to the same digits regardless of punctuation.
    Values with a :func:`digit_rejection_reason` become null.
    """
    if cipher.alphabet != DIGITS:
        raise ValueError("the cipher's alphabet must be the ten digits")
    result = repartition_for_parallelism(df, CIPHER_BYTES_PER_TASK).withColumn(
        "_key", cipher.key_table(df.sparkSession).scalar()
    )
    for output_col, input_col in columns.items():
        cipher_expr = F.expr(cipher.cipher_sql("_digits", "_key", decrypt=decrypt))
        result = with_column_computed_once(
            result.withColumn("_digits", F.expr(_digits(input_col))),
            "_swapped",
            cipher_expr,
        )
        formatted = interleave(F.split(input_col, "[0-9]", -1), F.split("_swapped", ""))
        result = result.withColumn(output_col, formatted).drop("_digits", "_swapped")
    return result.drop("_key")


def digit_rejection_reason(column: str, cipher: FormatPreservingCipher) -> Column:
    """Return the reason :func:`cipher_digits` rejects a non-null value, or null if there is none."""
    return F.expr(cipher.problem_sql(_digits(column)))


def encrypt_rejection_reason(column: str, cipher: FormatPreservingCipher) -> Column:
    """Return the reason the ``encrypt`` SQL function rejects a non-null value, or null if there is none."""
    return F.expr(cipher.problem_sql(_pad_to_min_length(f"CAST(`{column}` AS STRING)")))


def rejected_values(
    df: DataFrame, key_cols: Sequence[str], reasons: Mapping[str, Column]
) -> DataFrame:
    """Return one row per rejected value with its row key, ``column_name`` and ``reason``, omitting the value itself."""
    reason_map = F.create_map(
        *(item for name, reason in reasons.items() for item in (F.lit(name), reason))
    )
    return df.select(
        *key_cols, F.explode(reason_map).alias("column_name", "reason")
    ).where(F.col("reason").isNotNull())


def register_cipher_functions(
    spark: SparkSession, cipher: FormatPreservingCipher, strict: bool = False
) -> None:
    """Register ``encrypt(text)`` and ``decrypt(token)`` as temporary SQL functions in the session.

    ``encrypt`` first pads short values with spaces, which ``decrypt`` does not strip. Both are SQL
    UDFs, so they run in the JVM. Spark allows these in SELECT, WHERE, GROUP BY and HAVING; to join
    or sort by a token, select it with an alias first. A value that can't be encrypted returns null,
    or fails the query if ``strict`` is set.
    """
    key_view = files.generate_unique_name("cipher_key")
    cipher.key_table(spark).createTempView(key_view)
    key_type = "STRUCT<aes: BINARY, tweaks: ARRAY<STRING>>"
    for name, argument in (
        ("encrypt", _pad_to_min_length("value")),
        ("decrypt", "value"),
    ):
        body = cipher.cipher_sql("_value", "_key", decrypt=name == "decrypt")
        if strict and name == "encrypt":
            reason_sql = cipher.problem_sql("_value")
            body = f"IF({reason_sql} IS NULL, {body}, raise_error('a value cannot be encrypted: ' || {reason_sql}))"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION _{name}(_value STRING, _key {key_type}) RETURNS STRING RETURN {body}"
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING "
            f"RETURN _{name}({argument}, (SELECT material FROM {key_view}))"
        )
