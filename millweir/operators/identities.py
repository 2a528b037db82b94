"""Identity resolution: cluster the accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millweir.operators.graphs import connected_components
from millweir.operators.joins import lookup_join

MAX_ACCOUNTS_PER_IDENTIFIER = 10
MIN_PHONE_DIGITS = 6


def account_links(
    accounts: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_IDENTIFIER
) -> DataFrame:
    """Build edges between accounts that share a user ID, an email (case-insensitive) or a phone (digits only).

    Each account links only to the smallest account ID with the same identifier, so an identifier yields one edge
    per account. An email or phone shared by more than ``max_accounts`` is treated as a placeholder and ignored.
    """
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    id_map = F.create_map(
        F.lit("user"),
        F.col("user_id"),
        F.lit("email"),
        F.when(F.col("email").contains("@"), F.lower("email")),
        F.lit("phone"),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    ids_df = accounts.select(
        F.col("account_id").alias("source"), F.explode(id_map).alias("kind", "value")
    ).dropna()
    num_accounts = F.col("holders")
    shared_ids_df = (
        ids_df.groupBy("kind", "value")
        .agg(F.min("source").alias("target"), F.count("*").alias("holders"))
        .where(
            (num_accounts > 1)
            & ((F.col("kind") == "user") | (num_accounts <= max_accounts))
        )
    )
    return lookup_join(ids_df, shared_ids_df, ["kind", "value"], "inner").select(
        "source", "target"
    )


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Return each account's cluster: its ID (minimum ``account_id``), size and whether any member requested erasure."""
    components = connected_components(account_links(accounts)).withColumnRenamed(
        "node", "account_id"
    )
    members = accounts.select("account_id", "erase_requested").join(
        components, "account_id", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "account_id"))
    clusters = members.groupBy("component").agg(
        F.min("account_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.coalesce(F.bool_or("erase_requested"), F.lit(False)).alias("erase"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "account_id", "cluster_id", "cluster_size", "erase"
    )
