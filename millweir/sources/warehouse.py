"""A lookup table registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class LookupTable:
    """A Parquet table ``<schema>.<table>`` with string columns. ``location`` is the schema's storage directory."""

    schema: str
    table: str
    location: str
    key: str
    values: Sequence[str]

    @property
    def name(self) -> str:
        """The quoted, schema-qualified table name."""
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(self.table)}"

    def create(self, spark: SparkSession) -> None:
        """Create the schema and table if they don't exist. Existing rows are untouched."""
        columns = [
            f"{_quote_identifier(self.key)} STRING NOT NULL",
            *(f"{_quote_identifier(name)} STRING" for name in self.values),
        ]
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} LOCATION :folder",
            {"folder": self.location},
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(columns)}) USING parquet LOCATION :folder",
            {"folder": f"{self.location}/{self.table}"},
        )

    def insert(self, df: DataFrame) -> None:
        """Append rows, failing the whole insert if any key is null.

        The check is explicit because Parquet tables don't enforce NOT NULL.
        """
        non_null_key = F.coalesce(
            self.key, F.raise_error(f"{self.key} must not be null")
        )
        df.select(non_null_key, *self.values).write.insertInto(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, so that rows added by other sessions are included."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)
