"""Tests for jobs on tokenized data, checked against a pure-Python reference implementation."""

import shutil
from collections import Counter, defaultdict

import pytest

from millweir.functions.tokens import TokenKeys
from millweir.operators.protection import Tokenizer
from millweir.plans import enrichment_streams, token_archive
from millweir.sources.tables import PurgeIncomplete
from tests import plain
from tests.support import (
    add_file,
    assert_rows,
    read_rows,
    read_stored_text,
    collect_tuples,
)


def archive(data_dir):
    return [
        (row["archive_id"], row["body"])
        for row in read_rows(data_dir, "protected_notes")
    ]


def read_erasure_requests(data_dir):
    """Yield (account ID, email token, name token) for each erasure request, with None for missing tokens."""
    for account in read_rows(data_dir, "user_accounts"):
        if account["erase_requested"]:
            first_name = account["first_name"]
            last_name = account["last_name"]
            full_name = (
                f"{first_name} {last_name}" if first_name and last_name else None
            )
            yield account["account_id"], plain.token(
                account["email"] or None
            ), plain.token(full_name)


def test_reidentified_archive_matches_reference(spark, data_dir):
    expected = [
        (archive_id, *plain.reidentify(body)) for archive_id, body in archive(data_dir)
    ]
    assert_rows(token_archive.reidentify_text(spark, data_dir), expected)


def test_key_rotation_reencrypts_each_valid_token_once(spark, data_dir):
    def encrypt_with_new_keys(marker, value):
        return marker + plain.payload(value, plain.NEW_KEYS)

    rotated_df = token_archive.token_key_rotation(spark, data_dir)
    assert_rows(
        rotated_df,
        [
            (archive_id, *plain.rewrite_tokens(body, encrypt_with_new_keys))
            for archive_id, body in archive(data_dir)
        ],
    )
    rotated_twice_df = Tokenizer(TokenKeys(*plain.KEYS)).rotate(
        rotated_df, "rotated_body", TokenKeys(*plain.NEW_KEYS)
    )
    assert_rows(
        rotated_twice_df.select("rotated_body"),
        collect_tuples(rotated_df.select("rotated_body")),
    )


def test_subject_search_matches_reference(spark, data_dir):
    notes, expected = archive(data_dir), []
    for account_id, *tokens in read_erasure_requests(data_dir):
        for archive_id, body in notes:
            match_counts = [
                body.count(token) if body and token else 0 for token in tokens
            ]
            if any(match_counts):
                expected.append((account_id, archive_id, *match_counts))
    assert expected
    assert_rows(token_archive.token_subject_search(spark, data_dir), expected)


def test_erasure_purges_tokens_from_all_files_and_is_idempotent(
    spark, data_dir, tmp_path
):
    tokens_to_erase = {
        token
        for _, *tokens in read_erasure_requests(data_dir)
        for token in tokens
        if token
    }
    expected = []
    for archive_id, body in archive(data_dir):
        erased_count = 0
        for token in tokens_to_erase if body else ():
            erased_count = erased_count + body.count(token)
            body = body.replace(token, "[erased]")
        expected.append((archive_id, body, erased_count))

    assert_rows(
        token_archive.token_subject_erasure(spark, data_dir, str(tmp_path)), expected
    )
    assert_rows(
        token_archive.token_subject_erasure(spark, data_dir, str(tmp_path)),
        [(*r[:2], 0) for r in expected],
    )
    stored_text = read_stored_text(tmp_path)
    assert "[erased]" in stored_text and not any(
        token in stored_text for token in tokens_to_erase
    )


def test_activity_by_token_matches_activity_by_plaintext_key(spark, data_dir, tmp_path):
    messages_by_user = defaultdict(list)
    accounts = read_rows(data_dir, "user_accounts")
    for message in plain.once(read_rows(data_dir, "queue_messages"), "message_id"):
        messages_by_user[plain.member(message["payload"], "user_id")].append(message)
    del messages_by_user[None]
    latest_accounts = plain.get_latest_accounts(accounts)
    account_counts = Counter(account["user_id"] for account in accounts)
    expected = [
        (
            plain.token(user_id),
            len(messages),
            len(
                {plain.member(message["payload"], "event") for message in messages}
                - {None}
            ),
            max(message["publish_ts"] for message in messages),
            account_counts[user_id],
            (latest_accounts.get(user_id, {}).get("address") or {}).get("town"),
        )
        for user_id, messages in messages_by_user.items()
    ]
    assert_rows(
        token_archive.tokenized_join_activity(spark, data_dir, str(tmp_path)), expected
    )
    assert "user_id" not in read_stored_text(tmp_path)


def test_enriched_stream_stores_tokens_and_no_plaintext_pii(spark, data_dir, tmp_path):
    accounts = plain.get_latest_accounts(read_rows(data_dir, "user_accounts"))
    expected = []
    for message in read_rows(data_dir, "queue_messages"):
        if (user_id := plain.member(message["payload"], "user_id")) is None:
            continue
        tokens = ["unknown", "unknown"]
        if user_id in accounts:
            names = [accounts[user_id]["first_name"], accounts[user_id]["last_name"]]
            tokens = [
                None if None in names else plain.token(" ".join(names)),
                plain.token(accounts[user_id]["email"]),
            ]
        expected.append(
            (
                message["message_id"],
                plain.member(message["payload"], "event"),
                user_id in accounts,
                *tokens,
            )
        )
    assert_rows(
        enrichment_streams.stream_enrich_and_protect(spark, data_dir, str(tmp_path)),
        expected,
    )
    stored_text = read_stored_text(tmp_path)
    assert (
        "missing key" in stored_text
        and "first_name" not in stored_text
        and ".example" not in stored_text
    )


def test_erasure_fails_while_files_from_previous_run_contain_token(spark, tmp_path):
    # Synthetic email address.
    token = plain.token("vexa@mail.example")
    output_dir = tmp_path / "out"
    add_file(tmp_path, "protected_notes", [{"archive_id": 1, "body": f"from {token}"}])
    add_file(tmp_path, "user_accounts", [])
    token_archive.token_subject_erasure(spark, str(tmp_path), str(output_dir))
    add_file(
        tmp_path,
        "user_accounts",
        [{"account_id": 1, "email": "vexa@mail.example", "erase_requested": True}],
    )
    for _ in range(2):
        with pytest.raises(PurgeIncomplete) as exc_info:
            token_archive.token_subject_erasure(spark, str(tmp_path), str(output_dir))
    (folder,) = exc_info.value.folders
    shutil.rmtree(folder)
    assert_rows(
        token_archive.token_subject_erasure(spark, str(tmp_path), str(output_dir)),
        [(1, "from [erased]", 0)],
    )
    assert token not in read_stored_text(output_dir)
