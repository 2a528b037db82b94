"""Jobs for tokenized data: re-identification, key rotation, analysis and data subject erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators import protection
from millweir.operators.identities import identity_clusters
from millweir.operators.joins import lookup_join
from millweir.operators.layout import repartition_for_parallelism
from millweir.operators.messages import get_distinct_events
from millweir.operators.protection import Tokenizer
from millweir.plans import settings
from millweir.session import run_concurrently
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder, write_table
from millweir.sources.tables import VersionedTable


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protected_notes").select("archive_id", "body")


def _build_erasure_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``account_id``, ``kind`` and ``token`` for the email and full name of each account that requested erasure."""

    def null_if_empty(column: str) -> Column:
        return F.nullif(column, F.lit(""))

    erasure_requests = read_table(spark, data_dir, "user_accounts").where(
        "erase_requested"
    )
    full_name = F.concat(
        null_if_empty("first_name"), F.lit(" "), null_if_empty("last_name")
    )
    identifiers = erasure_requests.select(
        "account_id", null_if_empty("email").alias("email"), full_name.alias("name")
    )
    unpivoted_df = identifiers.unpivot(
        "account_id", ["email", "name"], "kind", "token"
    ).dropna()
    return Tokenizer(settings.get_token_keys(spark)).tokenize(
        unpivoted_df, {"token": F.col("token")}
    )


def reidentify_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the protected archive with its original values restored, counting the tokens that couldn't be decrypted."""
    restored_df = Tokenizer(settings.get_token_keys(spark)).reidentify(
        _read_archive(spark, data_dir), "body"
    )
    return write_table(
        restored_df.withColumnRenamed("body", "restored_body"),
        resolve_output_folder(spark, output, "restored"),
    )


def token_key_rotation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive with every token re-encrypted with the new keys. An interrupted run commits nothing."""
    archive = read_table(spark, data_dir, "protected_notes")
    rotated_table = VersionedTable(
        resolve_output_folder(spark, output, "rotated_notes")
    )
    rotated_table.replace(
        Tokenizer(settings.get_token_keys(spark)).rotate(
            archive, "body", settings.get_new_token_keys(spark)
        )
    )
    return rotated_table.read(spark).select(
        "archive_id", F.col("body").alias("rotated_body"), "rotated", "failed"
    )


def token_subject_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archived notes that mention data subjects who requested erasure, without decrypting any tokens."""
    occurrences = protection.find_token_occurrences(
        _read_archive(spark, data_dir), "archive_id", "body"
    ).drop("payload")
    matches = lookup_join(
        occurrences, _build_erasure_tokens(spark, data_dir), ["token"], "inner"
    )
    return matches.groupBy("account_id", "archive_id").agg(
        *(
            F.count_if(F.col("kind") == kind).cast("int").alias(f"{kind}_hits")
            for kind in ("email", "name")
        )
    )


def token_subject_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the stored copy of the archive without the tokens of data subjects who requested erasure.

    The first run creates the copy with erasure already applied. Later runs commit a new version, but the library
    never deletes files from earlier runs. As long as those files contain an erased token, the job raises
    :class:`~millweir.sources.tables.PurgeIncomplete`, listing the folders that the storage owner must delete.
    """
    erased_table = VersionedTable(resolve_output_folder(spark, output, "erased_notes"))
    archive = (
        erased_table.read(spark).drop("erased")
        if erased_table.exists(spark)
        else read_table(spark, data_dir, "protected_notes")
    )
    tokens = _build_erasure_tokens(spark, data_dir)

    def find_rows_to_purge(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("archive_id", F.struct("_write", "archive_id")).drop(
            "erased"
        )
        return protection.erase_tokens(keyed_df, "archive_id", "body", tokens).where(
            F.col("erased") > 0
        )

    erased_table.replace(protection.erase_tokens(archive, "archive_id", "body", tokens))
    erased_table.finish_purge(spark, find_rows_to_purge)
    return erased_table.read(spark).select(
        "archive_id", F.col("body").alias("erased_body"), "erased"
    )


def token_frequency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what frequency analysis of the archive's deterministic tokens reveals without access to the keys."""
    recurring_tokens = protection.find_recurring_tokens(
        _read_archive(spark, data_dir), "archive_id", "body"
    )
    return recurring_tokens.withColumnRenamed("rows", "notes")


def tokenized_join_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write events and accounts with ``user_id`` tokenized, then aggregate user activity with the token as the join key."""
    folder = resolve_output_folder(spark, output, "tokenized")
    tokenizer = Tokenizer(settings.get_token_keys(spark))

    def write_tokenized(table_name: str, df: DataFrame) -> DataFrame:
        tokenized_df = tokenizer.tokenize(df, {"user_token": F.col("user_id")})
        return write_table(tokenized_df.drop("user_id"), f"{folder}/{table_name}")

    plaintext_events = repartition_for_parallelism(
        get_distinct_events(
            read_table(spark, data_dir, "queue_messages"), "user_id", ["event"]
        )
    )
    plaintext_accounts = read_table(spark, data_dir, "user_accounts").select(
        "account_id", "user_id", "address.town"
    )
    write_tasks = [
        lambda: write_tokenized("events", plaintext_events),
        lambda: write_tokenized("accounts", plaintext_accounts),
    ]
    events, accounts = run_concurrently(spark, write_tasks)

    activity = events.groupBy("user_token").agg(
        F.count("*").alias("messages"),
        F.count_distinct("event").alias("event_kinds"),
        F.max("publish_ts").alias("last_ts"),
    )
    account_summary = accounts.groupBy("user_token").agg(
        F.count("*").alias("accounts"), F.max_by("town", "account_id").alias("town")
    )
    return activity.join(account_summary, "user_token", "left").fillna(0, "accounts")


def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share a key, email or phone, so that one erasure request covers all linked accounts."""
    return identity_clusters(read_table(spark, data_dir, "user_accounts"))
