"""Tests for payload validation and decoding, using Python's JSON parser as the reference."""

import json
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millweir.operators.messages import accepted, validate_messages, dead_letters
from millweir.plans import enrichment_batches, enrichment_streams
from millweir.plans.specifications import prepend_shared_ctes
from millweir.session import VARIANT_SETTINGS, has_settings, session_settings
from millweir.sources.datasets import messages_from_kafka, read_table
from millweir.sources.tables import VersionedTable
from tests import plain
from tests.odd_tables import (
    ACCEPTED_PAYLOADS,
    MISSING_KEY_PAYLOADS,
    MALFORMED_PAYLOADS,
    PAYLOADS,
    write_tables,
)
from tests.support import (
    add_file,
    assert_rows,
    at,
    connect_duckdb,
    create_df,
    read_rows,
)


def check_payloads(spark, payloads):
    messages = [
        (message_id, at(0), None, payload)
        for message_id, payload in enumerate(payloads)
    ]
    return validate_messages(create_df(spark, messages, "queue_messages"), "user_id")


def read_distinct_messages(data_dir):
    return {
        row["message_id"]: row["payload"]
        for row in read_rows(data_dir, "queue_messages")
    }.items()


def test_validation_assigns_expected_rejection_reasons(spark):
    payloads_by_reason = {
        "malformed json": MALFORMED_PAYLOADS,
        "missing key": MISSING_KEY_PAYLOADS,
        None: ACCEPTED_PAYLOADS,
    }
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    assert_rows(check_payloads(spark, PAYLOADS).select("payload", "reason"), expected)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_validation_of_corrupted_payloads_matches_python_parser(spark, random):
    # Simulate corruption by replacing, deleting or inserting one character in a valid payload.
    payloads = []
    for payload in random.choices(ACCEPTED_PAYLOADS + MISSING_KEY_PAYLOADS, k=3000):
        position = random.randrange(len(payload) + 1)
        inserted = random.choice([*"{}[]\",:\\' \n\t\x00/#-+01u", ""])
        payloads.append(
            payload[:position] + inserted + payload[position + random.randrange(2) :]
        )
    validated_df = check_payloads(spark, payloads).selectExpr(
        "payload", "reason <=> 'malformed json'", "user_id"
    )
    assert_rows(
        validated_df,
        [
            (p, plain.parse_json_object(p) is None, plain.member(p, "user_id"))
            for p in payloads
        ],
    )


def test_filtering_does_not_duplicate_payload_parsing(spark, sample_dir):
    validated_df = validate_messages(
        read_table(spark, sample_dir, "queue_messages"), "user_id", ["event"]
    )
    for branch_df in (accepted(validated_df), dead_letters(validated_df)):
        assert (
            branch_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("from_json(")
            == 1
        )


def test_rejects_field_that_shadows_existing_column(spark):
    with pytest.raises(ValueError, match="payload"):
        validate_messages(
            create_df(spark, [], "queue_messages"), "user_id", ["payload"]
        )


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_df(
        spark, [(b"device", b"{}", 0, 7, at(1)), (None, None, 1, 7, at(2))], schema
    )
    assert_rows(
        messages_from_kafka(kafka_df),
        [(7, at(1), "device", "{}"), (2**48 + 7, at(2), None, None)],
    )


def to_typed_row(event):
    def typed_or_none(value, *allowed_types):
        return value if type(value) in allowed_types else None

    def parse_timestamp(text):
        try:
            return (
                datetime.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text)
                else None
            )
        except ValueError:
            return None

    amount = typed_or_none(event.get("amount"), int, float)
    tags = typed_or_none(event.get("tags"), list)
    return (
        plain.as_text(event.get("user_id")),
        plain.as_text(event.get("event")),
        parse_timestamp(typed_or_none(event.get("sent_at"), str) or ""),
        None if amount is None else float(amount),
        typed_or_none(event.get("consent"), bool),
        typed_or_none((typed_or_none(event.get("device"), dict) or {}).get("os"), str),
        tags if all(type(tag) is str for tag in tags or []) else None,
        sorted(
            event.keys()
            - {"user_id", "event", "sent_at", "amount", "consent", "device", "tags"}
        ),
    )


def test_typed_fields_accept_only_matching_json_types(spark, data_dir):
    events = [
        (message_id, plain.parse_json_object(payload))
        for message_id, payload in read_distinct_messages(data_dir)
    ]
    expected = [
        (message_id, *to_typed_row(event))
        for message_id, event in events
        if event is not None
    ]
    assert_rows(enrichment_batches.message_fields_typed(spark, data_dir), expected)


def test_enrichment_preserves_other_fields(spark, data_dir, no_broadcast):
    latest_names_sql = "-- uses: entries\nSELECT user_id, [first_name, last_name] FROM entries WHERE replaced_ts IS NULL"
    names_by_user_id = dict(
        connect_duckdb(data_dir).sql(prepend_shared_ctes(latest_names_sql)).fetchall()
    )
    payloads = {
        message_id: text
        for message_id, text in read_distinct_messages(data_dir)
        if plain.member(text, "user_id") is not None
    }
    rows = enrichment_batches.enrich_keep_all_fields(spark, data_dir).collect()
    assert sorted(row.message_id for row in rows) == sorted(payloads)
    for row in rows:
        event = plain.parse_json_object(payloads[row.message_id])
        expected = event | {
            "user_name": names_by_user_id.get(
                plain.as_text(event["user_id"]), "unknown"
            )
        }
        assert json.loads(row.enriched) == expected
        assert len(json.loads(row.enriched, object_pairs_hook=list)) == len(expected)
        assert row.user_name == plain.to_compact_json(expected["user_name"])
        assert (row.members, row.overwritten) == (
            sorted(expected),
            "user_name" in event,
        )


def test_replay_is_idempotent_and_keeps_unrecovered_dead_letters(
    spark, data_dir, tmp_path
):
    accounts = plain.get_latest_accounts(read_rows(data_dir, "user_accounts"))
    expected = []
    rejected_ids = set()
    for message_id, payload in read_distinct_messages(data_dir):
        if plain.member(payload, "user_id") is not None:
            continue
        rejected_ids.add(message_id)
        value = plain.parse_json_value(payload)
        for index, event in enumerate(value if isinstance(value, list) else [value]):
            keys = (
                [event.get(name) for name in ("user_id", "userId")]
                if isinstance(event, dict)
                else []
            )
            for key in [plain.as_text(key) for key in keys if key is not None][:1]:
                account = [
                    accounts.get(key, {}).get(name)
                    for name in ("account_id", "first_name", "last_name")
                ]
                expected.append(
                    (
                        message_id,
                        index,
                        key,
                        plain.as_text(event.get("event")),
                        *account,
                    )
                )

    for _ in range(2):
        assert_rows(
            enrichment_batches.dead_letter_replay(spark, data_dir, str(tmp_path)),
            expected,
        )
    remaining = VersionedTable(f"{tmp_path}/dead_letters").read(spark).collect()
    assert {row.message_id for row in remaining} == rejected_ids - {
        row[0] for row in expected
    }


def test_setting_field_preserves_other_fields_verbatim_in_edge_cases(spark, tmp_path):
    other_fields = [
        '"note":"id:12e345"',
        '"amount":1.2345678901234567890123e5',
        '"in":{"user_name":[1,{"a":"},\\""}]},"":0',
        '"deep":' + "[" * 1_100 + "]" * 1_100,
        f'"{"n" * 60_000}":"{"v" * 60_000}"',
    ]
    conflicts = [
        "",
        '"user_name":{"x":[1,2]},',
        '"user\\u005fname":null,"user_name":"old",',
    ]
    payloads = {
        f'{{"user_id":"a",{conflict}{fields}}}': fields
        for conflict in conflicts
        for fields in other_fields
    }
    tables = {
        "queue_messages": [
            (message_id, at(0), None, text) for message_id, text in enumerate(payloads)
        ]
    }
    enriched_df = enrichment_batches.enrich_keep_all_fields(
        spark, write_tables(tmp_path, tables)
    )
    expected = [
        (i, f'{{"user_id":"a",{fields},"user_name":"unknown"}}', i >= 5)
        for i, fields in enumerate(payloads.values())
    ]
    assert_rows(enriched_df.select("message_id", "enriched", "overwritten"), expected)


@pytest.mark.parametrize("from_stream", [False, True])
def test_subsequent_replay_recovers_new_dead_letters(spark, tmp_path, from_stream):
    data_dir = write_tables(tmp_path, {})
    dead_letter_path = f"{tmp_path}/stream/dead_letters" if from_stream else None
    for message_id in (1, 2):
        add_file(
            tmp_path,
            "queue_messages",
            [
                (message_id, at(0), None, '{"userId":"a"}'),
                (-message_id, at(0), None, "{"),
            ],
        )
        enrichment_streams.stream_dead_letters(spark, data_dir, f"{tmp_path}/stream")
        recovered_df = enrichment_batches.dead_letter_replay(
            spark, data_dir, f"{tmp_path}/out", dead_letter_path
        )
    assert_rows(recovered_df.select("message_id"), [(1,), (2,)])
    assert_rows(
        VersionedTable(f"{tmp_path}/out/dead_letters").read(spark).select("message_id"),
        [(-1,), (-2,)],
    )


def test_full_payload_decoding_leaves_session_config_unchanged(spark, odd_dir):
    with session_settings(spark, dict.fromkeys(VARIANT_SETTINGS, "false")):
        assert (
            enrichment_batches.message_fields_typed(spark, odd_dir)
            .where("user_id = 'b'")
            .count()
            > 0
        )
        assert not has_settings(spark, VARIANT_SETTINGS)
