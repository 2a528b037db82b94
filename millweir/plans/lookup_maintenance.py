"""Jobs that load, merge and compare the versions of the user lookup file."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators import lookup_history, lookups
from millweir.operators.joins import lookup_join
from millweir.operators.keyed_table import KeyedTable
from millweir.operators.layout import cached
from millweir.operators.lookups import USER_NAMES
from millweir.operators.messages import accepted, validate_messages
from millweir.plans.inputs import get_lookup_archive, read_latest_accounts
from millweir.session import run_concurrently
from millweir.sources.datasets import read_table
from millweir.sources.lookup_files import RestoredArchive
from millweir.sources.scratch import resolve_output_folder
from millweir.sources.tables import VersionedTable
from millweir.sources.warehouse import LookupTable
from millweir.streaming.snapshots import SnapshotStore


def lookup_table_create_and_seed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Create the catalog table ``<schema>.users`` and, if it is empty, seed it with the latest file's valid lines.

    Invalid lines are quarantined. The default schema name is derived from a hash of the folder path.
    """
    folder = resolve_output_folder(spark, output, "warehouse")
    schema = schema or f"lookups_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    table = LookupTable(schema, "users", folder, USER_NAMES.key, USER_NAMES.values)
    table.create(spark)
    if table.read(spark).isEmpty():
        source = RestoredArchive(get_lookup_archive(data_dir))
        with cached(
            lookups.validate_lines(
                source.lines(
                    spark, lookups.get_latest_version_ids(source.versions(spark))
                )
            )
        ) as validated:
            VersionedTable(f"{folder}/quarantine").replace(
                lookups.filter_invalid_lines(validated)
            )
            table.insert(lookups.filter_valid_lines(validated))
    return table.read(spark)


def lookup_file_strict_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the entries of every fully valid version; report each version's load status and the version served."""
    source = RestoredArchive(get_lookup_archive(data_dir))
    versions = lookups.with_version_numbers(source.versions(spark))
    target = VersionedTable(
        f"{resolve_output_folder(spark, output, 'strict_load')}/entries", "upload_id"
    )
    with cached(
        lookups.validate_lines(
            source.lines(spark, lookups.collect_version_ids(versions))
        )
    ) as validated:
        report = lookup_history.build_strict_load_report(validated, versions)
        loaded_ids = report.where(F.col("status") == "loaded").select("upload_id")
        target.replace(
            lookups.entries_of(
                lookup_join(validated, loaded_ids, ["upload_id"], "semi")
            )
        )

    line_numbers = source.first_line_numbers(
        report.select("upload_id", "first_bad.line_text")
    )
    report_columns = [
        "line_count",
        "malformed",
        "incomplete",
        F.col("line_no").alias("first_bad_line"),
        "key_count",
    ]
    return report.join(line_numbers, "upload_id", "left").select(
        "upload_id", *report_columns, "status", "serving_upload_id"
    )


def lookup_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest file into the stored lookup table, which is initialized from each user's latest account."""
    folder = resolve_output_folder(spark, output, "lookup_merge")
    archive = get_lookup_archive(data_dir)
    target = VersionedTable(f"{folder}/users")

    def initialize_target() -> None:
        if not target.exists(spark):
            target.replace(
                read_latest_accounts(spark, data_dir, *USER_NAMES.values).drop(
                    "account_id"
                )
            )

    def load_latest_snapshot() -> DataFrame:
        return SnapshotStore(archive, folder).load(
            spark, lookups.get_latest_version_ids(archive.versions(spark))
        )

    _, entries = run_concurrently(spark, [initialize_target, load_latest_snapshot])
    target.replace(lookup_history.upsert_entries(target.read(spark), entries))
    return target.read(spark)


def lookup_table_keyed_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the accounts as a new table keyed by ``user_id``, and fetch the rows for all keys in accepted messages."""
    accounts = read_table(spark, data_dir, "user_accounts")
    table = KeyedTable.create(
        accounts, "user_id", resolve_output_folder(spark, output, "keyed_accounts")
    )
    return table.fetch(
        accepted(
            validate_messages(read_table(spark, data_dir, "queue_messages"), "user_id")
        )
    )


def lookup_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full snapshots into a change feed of the users added, removed or renamed in each version."""
    archive = get_lookup_archive(data_dir)
    return lookup_history.build_change_feed(
        archive.all_entries(spark),
        lookups.with_version_numbers(archive.versions(spark)),
    )


def lookup_history_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact all snapshots into an SCD Type 2 history table of user names and their validity periods."""
    archive = get_lookup_archive(data_dir)
    history = VersionedTable(resolve_output_folder(spark, output, "lookup_history"))
    versions = lookups.with_version_numbers(archive.versions(spark))
    history.replace(
        lookup_history.build_validity_periods(archive.all_entries(spark), versions)
    )
    return history.read(spark)
