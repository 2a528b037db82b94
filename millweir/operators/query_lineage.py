"""Table lineage for saved queries. SQL is tokenized rather than parsed, so any dialect is supported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.operators.graphs import shortest_hops
from millweir.operators.joins import lookup_join
from millweir.operators.layout import with_column_computed_once
from millweir.operators.saved_queries import NAMESPACE
from millweir.sources.scratch import materialize

_WORD_CHARACTER = "[A-Za-z0-9_.]"
_WRITE_PREFIX = ["create", "or", "replace", "table"]


def replace_table_name(sql_text: Column | str, old_name: str, new_name: str) -> Column:
    """Replace every occurrence of a table name, leaving longer identifiers that contain it unchanged."""
    pattern = rf"(?<!{_WORD_CHARACTER})\Q{old_name}\E(?!{_WORD_CHARACTER})"
    return F.regexp_replace(
        sql_text, pattern, new_name.replace("\\", "\\\\").replace("$", "\\$")
    )


def extract_table_references(queries_df: DataFrame) -> DataFrame:
    """Return the table each query ``writes``, if any, and those it ``reads``, qualified by project and region."""
    words = F.col("words")
    prefix_len = len(_WRITE_PREFIX)

    def qualify(table: Column) -> Column:
        return F.concat(F.to_json(F.array(*NAMESPACE)), table)

    writes = qualify(
        F.when(
            F.slice(words, 1, prefix_len) == F.lit(_WRITE_PREFIX),
            F.get(words, prefix_len),
        )
    )
    reads = F.array_distinct(
        F.filter(words, lambda _, i: F.get(words, i - 1).isin("from", "join"))
    )
    words_df = with_column_computed_once(
        queries_df,
        "words",
        F.regexp_extract_all(F.lower("sql_text"), F.lit(_WORD_CHARACTER + "+"), 0),
    )
    return words_df.select(
        "query_id", writes.alias("writes"), F.transform(reads, qualify).alias("reads")
    )


def find_upstream_queries(queries_df: DataFrame) -> DataFrame:
    """Return each query's transitive dependencies, with the minimum ``hops`` and an ``in_cycle`` flag.

    The graph is traversed over tables rather than queries. A table with many readers and writers is
    therefore a single node, and reader-writer pairs are expanded only for the final result.
    """
    references_df = materialize(extract_table_references(queries_df))
    reads_df = references_df.select(
        "query_id", "writes", F.explode("reads").alias("table")
    )
    table_hops_df = shortest_hops(
        reads_df.dropna(subset="writes")
        .select("writes", "table")
        .toDF("source", "target")
    )

    indirect_df = lookup_join(
        reads_df.withColumnRenamed("table", "source"),
        table_hops_df,
        ["source"],
        "inner",
    )
    deps_df = materialize(
        reads_df.withColumn("hops", F.lit(1))
        .union(indirect_df.select("query_id", "writes", "target", F.col("hops") + 1))
        .groupBy("query_id", "writes", "table")
        .agg(F.min("hops").alias("hops"))
    )
    writers_df = (
        references_df.select("writes", "query_id")
        .toDF("table", "upstream_query_id")
        .dropna()
    )
    pairs_df = lookup_join(deps_df, writers_df, ["table"], "inner").where(
        F.col("query_id") != F.col("upstream_query_id")
    )
    reverse_deps_df = deps_df.select("query_id", "table", F.lit(True)).toDF(
        "upstream_query_id", "writes", "back"
    )
    flagged_df = lookup_join(pairs_df, reverse_deps_df, ["upstream_query_id", "writes"])
    return flagged_df.select(
        "query_id",
        "upstream_query_id",
        "hops",
        F.col("back").isNotNull().alias("in_cycle"),
    )
