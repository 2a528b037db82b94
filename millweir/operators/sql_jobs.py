"""Run user-supplied SQL."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millweir.functions.format_preserving import FormatPreservingCipher
from millweir.operators.column_cipher import (
    CIPHER_BYTES_PER_TASK,
    encrypt_rejection_reason,
    register_cipher_functions,
    rejected_values,
)
from millweir.operators.layout import repartition_for_parallelism
from millweir.session import run_concurrently, clone_session
from millweir.sources import files
from millweir.sources.datasets import append_to_location, read_location

logger = logging.getLogger(__name__)

SOURCE_VIEW = "source"
_ENCRYPT_CALL_PATTERN = re.compile(
    r"\bencrypt\b`?(?:\s*\(\s*(?:source\.)?`?(\w+)`?\s*\))?", re.IGNORECASE
)
_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.runSQLOnFiles": "false",
}


def create_sql_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same cluster, catalog and settings, but its own temporary views and functions.

    This isolates each job's names from other jobs. It is not a sandbox for untrusted SQL.
    """
    return clone_session(spark, _ANSI_SQL_SETTINGS)


def run_read_only_query(session: SparkSession, sql_text: str) -> DataFrame:
    """Return a lazy DataFrame for a single query. Mutating statements fail to parse.

    ``spark.sql`` executes commands eagerly, so the SQL is wrapped in a view definition, which only
    accepts a query.
    """
    view_name = files.generate_unique_name("query")
    session.sql(f"CREATE TEMPORARY VIEW {view_name} AS\n{sql_text}")
    return session.table(view_name)


def _find_encrypted_columns(query: str, columns: Sequence[str]) -> list[str] | None:
    """Return the source columns that a query encrypts.

    Returns ``None`` unless the query is a single SELECT that only encrypts source columns.
    """
    columns_by_name = {name.lower(): name for name in columns}
    arguments = dict.fromkeys(
        argument.lower() for argument in _ENCRYPT_CALL_PATTERN.findall(query)
    )
    is_simple_select = (
        len(re.findall(r"\bselect\b", query, re.IGNORECASE)) == 1
        and arguments.keys() <= columns_by_name.keys()
    )
    return (
        [columns_by_name[argument] for argument in arguments]
        if is_simple_select
        else None
    )


def run_sql_job(
    spark: SparkSession,
    source: str,
    destination: str,
    query: str,
    cipher: FormatPreservingCipher,
    cache_source: bool = False,
    *,
    rejected: str | None = None,
    row_key: Sequence[str] = (),
) -> None:
    """Run ``query`` against the ``source`` view and append the result to ``destination``.

    All tables are paths or catalog names, and are created if needed. The query may call ``encrypt`` and
    ``decrypt``. Caching the source loads every column and row, so it only helps if the query reads the
    source several times.

    Values that can't be encrypted are always reported. If the query is a single SELECT that encrypts source
    columns, the value's token is null, and the source row's ``row_key``, the column and the reason are appended
    to ``rejected`` (default: ``<destination>_rejected``). ``row_key`` defaults to the first unencrypted column.
    In any other query the value can't be traced to a source row, so the job fails.
    """
    session, rejected = (
        create_sql_session(spark),
        rejected or f"{destination.rstrip('/')}_rejected",
    )
    source_df = read_location(session, source)
    encrypted_cols = _find_encrypted_columns(query, source_df.columns)
    register_cipher_functions(session, cipher, strict=encrypted_cols is None)
    repartitioned_df = repartition_for_parallelism(source_df, CIPHER_BYTES_PER_TASK)
    (repartitioned_df.cache() if cache_source else repartitioned_df).createTempView(
        SOURCE_VIEW
    )

    def write_rejected() -> None:
        key_cols = (
            row_key
            or [name for name in source_df.columns if name not in encrypted_cols][:1]
        )
        rejected_df = rejected_values(
            source_df,
            key_cols,
            {name: encrypt_rejection_reason(name, cipher) for name in encrypted_cols},
        )
        append_to_location(rejected_df, rejected)
        if count := rejected_df.count():
            logger.warning(
                "%d values of the source can't be encrypted; see %s", count, rejected
            )

    try:
        result_df = run_read_only_query(session, query)
        run_concurrently(
            session,
            [
                lambda: append_to_location(result_df, destination),
                *([write_rejected] if encrypted_cols else []),
            ],
        )
    finally:
        repartitioned_df.unpersist()
    if "/" not in destination:
        spark.catalog.refreshTable(destination)
