"""Jobs that persist a sorted result once and serve it in pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.json_text import row_json
from millweir.operators.paging import (
    DEFAULT_PAGE_SIZE,
    EXPORT_PAGE_SIZE,
    ResultStore,
    StoredResult,
    page_number,
)
from millweir.operators.totals import RunningTotals, ranking_order
from millweir.sources.datasets import read_table
from millweir.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)


class PageRequest(NamedTuple):
    """A page size and, optionally, the number of the earlier request that supplies the page token."""

    size: int = DEFAULT_PAGE_SIZE
    after_request: int | None = None


SAMPLE_PAGE_REQUESTS = (
    PageRequest(),
    PageRequest(1_000, after_request=1),
    PageRequest(25, after_request=2),
    PageRequest(after_request=1),
)
FIRST_NEW_YEAR = 2010


def _store_name_totals(
    spark: SparkSession, data_dir: str, store: ResultStore
) -> StoredResult:
    """Store the birth totals per name in descending order, and log the result id used to fetch pages."""
    totals = (
        read_table(spark, data_dir, "birth_names")
        .groupBy("name")
        .agg(F.sum("number").alias("total_people"))
    )
    result = store.save(totals, ranking_order("total_people", "name"))
    logger.info(
        "stored %d name totals as %s in %s",
        result.row_count,
        result.result_id,
        store.folder,
    )
    return result


def _get_result_store(spark: SparkSession, output: str | None) -> ResultStore:
    return ResultStore(resolve_output_folder(spark, output, "results"))


def name_totals_stored_result(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the birth totals per name, and return the stored rows with their positions."""
    return _store_name_totals(spark, data_dir, _get_result_store(spark, output)).rows()


def name_totals_paged_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the birth totals per name to ``<output>/pages/<result id>`` as JSON pages with next-page tokens."""
    store = _get_result_store(spark, output)
    result = _store_name_totals(spark, data_dir, store)
    pages = result.pages(row_json(["name", "total_people"]))
    result.export(pages, f"{store.folder}/pages/{result.result_id}")
    row_count = F.array_size("page_rows").alias("row_count")
    has_next = F.col("next_page_token").isNotNull().alias("has_next")
    return pages.select("page_no", row_count, "page_rows", has_next, "next_page_token")


def result_page_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Sequence[PageRequest] = SAMPLE_PAGE_REQUESTS,
) -> DataFrame:
    """Store the birth totals per name and serve page requests, numbered from 1, from the stored result.

    A request is skipped if the request it continues from had no next page.
    """
    store = _get_result_store(spark, output)
    result_id = _store_name_totals(spark, data_dir, store).result_id
    page_tokens: dict[int | None, str | None] = {None: None}
    page_dfs = []
    for request_no, request in enumerate(requests, start=1):
        if request.after_request not in page_tokens:
            continue
        page = store.fetch_page(
            spark, result_id, request.size, page_tokens[request.after_request]
        )
        if page.next_token is not None:
            page_tokens[request_no] = page.next_token
        has_next = F.lit(page.next_token is not None).alias("has_next")
        page_dfs.append(
            page.rows.select(F.lit(request_no).alias("request_no"), "*", has_next)
        )
    return reduce(DataFrame.unionByName, page_dfs)


def name_totals_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_year: int = FIRST_NEW_YEAR,
) -> DataFrame:
    """Merge births from ``first_new_year`` onward into the earlier totals, and compare the old and new rankings.

    A rerun with the same ``output`` reads only the files added since the previous run.
    """
    births = read_table(spark, data_dir, "birth_names")
    store = _get_result_store(spark, output)
    is_old = F.coalesce(F.col("birth_year") < first_new_year, F.lit(False))
    baseline_totals, merged_totals = (
        RunningTotals(
            store, "name", "number", "total_people", f"{prefix}_{first_new_year}"
        )
        for prefix in ("before", "with")
    )
    baseline_df = baseline_totals.catch_up(births, {"old": is_old}).rows()
    merged_df = merged_totals.catch_up(
        births, {"old": is_old, "new": ~is_old}, start=baseline_totals
    ).rows()
    old_ranking = baseline_df.toDF("old_row_pos", "old_name", "old_total")
    comparison_df = merged_df.join(
        old_ranking, F.col("name").eqNullSafe(F.col("old_name")), "left"
    )
    return comparison_df.select(
        "name", "total_people", "row_pos", "old_total", "old_row_pos"
    )


def table_paged_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the accounts as JSON pages by descending balance, and return each row's JSON and page number."""
    store = _get_result_store(spark, output)
    json_col = row_json(
        ["user_id", "last_name", "birth_date", "balance", "address"]
    ).alias("row_json")
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "account_id", "balance", json_col
    )
    result = store.save(accounts, ranking_order("balance", "account_id"))
    result.export(
        result.pages(F.col("row_json")), f"{store.folder}/pages/{result.result_id}"
    )
    return result.rows().select(
        "row_pos",
        page_number(EXPORT_PAGE_SIZE).alias("page_no"),
        "account_id",
        "row_json",
    )
