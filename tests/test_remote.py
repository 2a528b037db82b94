"""Tests for the name service, its cache and its call budget."""

import http.client
import io
import random
import urllib.error
import urllib.request
from collections import Counter

import pytest

from millweir.operators.cache_budget import simulate_ttl_cache
from millweir.operators.remote import NameService, with_fallback
from millweir.plans import remote_lookups
from millweir.sources.name_service import (
    HttpNameService,
    ServiceResponse,
    offline_name_service,
)
from millweir.sources.tables import VersionedTable
from tests.recording import read_call_arguments, record_calls
from tests.support import assert_rows, at, create_df, collect_tuples


def test_http_client_url_encodes_name_and_returns_error_status(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("busy"):
            raise urllib.error.HTTPError(url, 429, "busy", {}, None)
        response = io.BytesIO(url.encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = HttpNameService("https://names.example/v1")
    assert client("Zoë&admin=1") == ServiceResponse(
        200, "https://names.example/v1?name=Zo%C3%AB%26admin%3D1"
    )
    assert client("busy") == ServiceResponse(429, None)


def test_falls_back_to_counts_when_service_is_unreachable(spark):
    def unreachable_service(name):
        raise TimeoutError(name) if name == "most" else http.client.IncompleteRead(b"")

    names_df = create_df(
        spark,
        [("most",), ("most",), ("tied",), ("absent",), (None,)],
        "first_name string",
    )
    counts = [("most", "F", 1), ("most", "M", 3), ("most", "F", -9), ("most", None, 9)]
    counts += [("tied", "F", 2), ("tied", "M", 2)]
    responses_df = NameService(unreachable_service).resolve(names_df, "first_name")
    resolved_df = with_fallback(
        responses_df,
        "first_name",
        create_df(spark, counts, "name string, gender string, number bigint"),
    )
    unknown = ("none", "unknown", None)
    assert_rows(
        resolved_df,
        [("most", "counts", "male", 0.75), ("tied", *unknown), ("absent", *unknown)],
    )


@pytest.mark.parametrize(
    "job",
    [remote_lookups.enrich_remote_with_fallback, remote_lookups.enrich_chained_lookups],
)
def test_service_is_called_once_per_name_across_multiple_actions(
    spark, odd_dir, tmp_path, job
):
    result_df = job(
        spark,
        odd_dir,
        service=NameService(record_calls(offline_name_service, tmp_path)),
    )
    assert len(result_df.collect()) == result_df.count()
    assert set(Counter(read_call_arguments(tmp_path)).values()) == {1}


def test_cache_refresh_fetches_only_misses_and_drops_evicted_keys(
    spark, odd_dir, tmp_path
):
    service = NameService(record_calls(offline_name_service, tmp_path / "calls"))
    outcomes_df = remote_lookups.remote_cache_refresh(
        spark, odd_dir, f"{tmp_path}/cache", service
    )
    cached_keys_df = VersionedTable(f"{tmp_path}/cache").read(spark).select("cache_key")
    assert_rows(
        cached_keys_df,
        collect_tuples(outcomes_df.where("outcome <> 'evicted'").select("cache_key")),
    )
    assert sorted(read_call_arguments(tmp_path / "calls")) == ["12", "Zoë"]


@pytest.mark.parametrize("max_in_one_row", [10_000, 20], ids=["walked", "doubled"])
def test_call_budget_matches_sequential_simulation(spark, max_in_one_row):
    rng = random.Random(3)
    request_times = {
        "hot": [rng.randrange(1_200) / 2 for _ in range(900)] + [5_000],
        "": [0, 0, 59.5, 60],
        "once": [7],
    }
    expected = []
    for ttl_seconds in (7, 60, 86_400):
        for name, times in request_times.items():
            call_times = []
            for time in sorted(times):
                if not call_times or time >= call_times[-1] + ttl_seconds:
                    call_times.append(time)
            expected.append(
                (
                    ttl_seconds,
                    name,
                    len(call_times),
                    len(times) - len(call_times),
                    at(call_times[-1]),
                )
            )
    rows = [(name, at(time)) for name, times in request_times.items() for time in times]
    requests_df = create_df(spark, rows, "name string, time timestamp")
    assert_rows(
        simulate_ttl_cache(
            requests_df, "name", "time", [7, 60, 86_400], max_in_one_row
        ),
        expected,
    )


def test_call_budget_deduplicates_redelivered_messages(spark, odd_dir):
    budget_df = (
        remote_lookups.remote_call_budget(spark, odd_dir)
        .where("first_name = 'Zoë'")
        .drop("first_name")
    )
    assert_rows(
        budget_df,
        [(60, 8, 4, at(14_500)), (3_600, 5, 7, at(14_500)), (86_400, 1, 11, at(0))],
    )
