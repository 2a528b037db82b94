"""Look up first names in a remote service and maintain the response cache."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from http import HTTPStatus
from http.client import HTTPException

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions.json_text import extract_string_fields
from millweir.operators.calls import DEFAULT_IN_FLIGHT, call_in_parts, call_per_row
from millweir.operators.joins import get_latest_per_key
from millweir.operators.layout import with_column_computed_once
from millweir.sources.name_service import ServiceResponse, ServiceClient
from millweir.sources.scratch import materialize
from millweir.sources.tables import VersionedTable

CACHE_KEY_PREFIX = "entity_id: "
CACHE_SCHEMA = "cache_key string, fetched_ts timestamp, status int, body string"
UNKNOWN_GENDER = "unknown"
UNREACHABLE = 0
_CALLS_PER_CHECKPOINT = 100_000


def cache_key(name: Column | str) -> Column:
    """Return the response cache key for a name."""
    return F.concat(F.lit(CACHE_KEY_PREFIX), name)


def name_from_cache_key(key: Column | str) -> Column:
    """Extract the name from a :func:`cache_key`."""
    return F.substr(key, F.lit(len(CACHE_KEY_PREFIX) + 1))


def is_successful() -> Column:
    """Return whether a response's ``status`` is HTTP 200."""
    return F.col("status") == HTTPStatus.OK.value


@dataclass(frozen=True)
class NameService:
    """A service client with a cluster-wide limit on concurrent requests."""

    client: ServiceClient
    max_in_flight: int = DEFAULT_IN_FLIGHT

    def ask(self, keys_df: DataFrame) -> DataFrame:
        """Call the service for each row's ``cache_key`` and add ``status`` and ``body``.

        Network errors produce status 0. The result is lazy: write it to a table before reusing it
        to avoid repeating the requests.
        """
        names_df = keys_df.withColumn("_name", name_from_cache_key("cache_key"))
        return call_per_row(
            names_df,
            "_name",
            self._reply,
            "status int, body string",
            self.max_in_flight,
        ).drop("_name")

    def ask_and_store(self, keys_df: DataFrame) -> DataFrame:
        """Run :meth:`ask` eagerly, in batches, for any number of keys and return the stored responses."""
        return call_in_parts(
            keys_df, self.ask, _CALLS_PER_CHECKPOINT * self.max_in_flight
        )

    def resolve(self, df: DataFrame, name_col: str) -> DataFrame:
        """Return ``status``, ``gender`` and ``probability`` for each distinct non-null name.

        Each name is requested once and its response is stored.
        """
        keys_df = (
            df.select(name_col)
            .dropna()
            .distinct()
            .withColumn("cache_key", cache_key(name_col))
        )
        return with_gender_prediction(self.ask_and_store(keys_df)).drop(
            "cache_key", "body"
        )

    def _reply(self, name: str) -> ServiceResponse:
        try:
            return self.client(name)
        except (OSError, HTTPException):
            return ServiceResponse(UNREACHABLE, None)


def with_gender_prediction(responses_df: DataFrame) -> DataFrame:
    """Add ``gender`` and ``probability``. Failed requests get ``unknown`` and a null probability."""
    body = F.when(
        is_successful(), extract_string_fields("body", ["gender", "probability"])
    )
    prediction_cols = {
        "gender": F.when(is_successful(), F.col("_body.gender")).otherwise(
            UNKNOWN_GENDER
        ),
        "probability": F.col("_body.probability").try_cast("double"),
    }
    return (
        with_column_computed_once(responses_df, "_body", body)
        .withColumns(prediction_cols)
        .drop("_body")
    )


def get_latest_responses(response_log_df: DataFrame) -> DataFrame:
    """Return the latest response per key, by ``fetched_ts`` and then ``reply_id``, in the cache schema."""
    latest_df = get_latest_per_key(
        response_log_df, ["cache_key"], ["fetched_ts", "reply_id"]
    )
    return latest_df.select("cache_key", "fetched_ts", "status", "body")


def with_fallback(
    predictions_df: DataFrame, name_col: str, name_counts_df: DataFrame
) -> DataFrame:
    """For failed requests, fall back to the majority gender in local ``(name, gender, number)`` counts.

    ``origin`` records the source of each prediction: ``service``, ``counts``, or ``none`` if the
    request failed and the counts are tied or missing.
    """

    def sum_for_gender(gender: str) -> Column:
        return F.sum(F.when(F.col("gender") == gender, F.col("number")).otherwise(0))

    valid_df = name_counts_df.where(
        (F.col("number") > 0) & F.col("gender").isin("F", "M")
    )
    totals_df = valid_df.groupBy(F.col("name").alias(name_col)).agg(
        sum_for_gender("F").alias("female"), sum_for_gender("M").alias("male")
    )
    female_count = F.col("female")
    male_count = F.col("male")
    use_fallback = ~is_successful() & (female_count != male_count)
    majority_gender = F.when(female_count > male_count, "female").otherwise("male")
    majority_share = F.greatest(female_count, male_count) / (female_count + male_count)
    return predictions_df.join(totals_df, name_col, "left").select(
        name_col,
        F.when(is_successful(), "service")
        .when(use_fallback, "counts")
        .otherwise("none")
        .alias("origin"),
        F.when(use_fallback, majority_gender)
        .otherwise(F.col("gender"))
        .alias("gender"),
        F.when(use_fallback, majority_share)
        .otherwise(F.col("probability"))
        .alias("probability"),
    )


def refresh_cache(
    cache: VersionedTable,
    requested_keys_df: DataFrame,
    service: NameService,
    now: datetime,
    ttl: timedelta,
) -> DataFrame:
    """Refresh the cache and return each key's ``outcome``.

    Keeps unexpired successful responses, fetches the remaining requested keys and evicts the rest.
    """
    spark = requested_keys_df.sparkSession
    requested_df = (
        requested_keys_df.select("cache_key")
        .distinct()
        .withColumn("_wanted", F.lit(True))
    )
    outcome = (
        F.when(is_successful() & (F.col("fetched_ts") > F.lit(now - ttl)), "kept")
        .when(F.col("_wanted").isNull(), "evicted")
        .when(F.col("status").isNull(), "added")
        .otherwise("refetched")
    )
    joined_df = cache.read(spark, CACHE_SCHEMA).join(requested_df, "cache_key", "full")
    outcomes_df = materialize(joined_df.withColumn("outcome", outcome).drop("_wanted"))

    to_fetch_df = outcomes_df.where(F.col("outcome").isin("added", "refetched")).select(
        "cache_key", "outcome"
    )
    fetched_df = service.ask_and_store(to_fetch_df).withColumn("fetched_ts", F.lit(now))
    cache.replace(outcomes_df.where(F.col("outcome") == "kept").unionByName(fetched_df))

    evicted_df = outcomes_df.where(F.col("outcome") == "evicted").select(
        "cache_key", "outcome"
    )
    return cache.read(spark).unionByName(evicted_df, allowMissingColumns=True)
