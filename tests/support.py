"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millweir.sources.datasets import SCHEMAS

START = datetime(2025, 3, 3, 18, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, which is on an hour boundary."""
    return START + timedelta(seconds=seconds)


def _to_arrow_table(rows: Iterable[Sequence | Mapping], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def add_file(data_dir: Path, table: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Atomically add one Parquet file to an input table, as an upstream producer would."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), staging_path)
    staging_path.rename(table_dir / f"part{staging_path.name}.parquet")


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    exact = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return [
        *map(repr, exact),
        *(f"{value:.6g}" for value in row if type(value) is float),
    ]


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_tuples(result) if isinstance(result, DataFrame) else result,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def started_together(
    check: Callable[[str], None], names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for each job name. Small jobs are mostly idle, so this saves minutes."""
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)


def get_query_plans(df: DataFrame) -> str:
    """Return a DataFrame's logical and physical plans as they would appear in a log."""
    return df._jdf.queryExecution().toString()


def read_stored_text(directory: Path) -> str:
    """Return the contents of all files under ``directory`` as text, including superseded and uncommitted files."""
    contents = []
    for path in (path for path in directory.rglob("*") if path.is_file()):
        is_parquet = path.suffix == ".parquet"
        contents.append(
            str(pq.ParquetFile(path).read().to_pylist())
            if is_parquet
            else path.read_text(errors="ignore")
        )
    return "\n".join(contents)
