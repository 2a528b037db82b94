"""Tests for PII detection and de-identification. All names, numbers and addresses here are synthetic."""

import random
from collections import Counter
from datetime import UTC

import pytest
import regex
from pyspark.sql import functions as F

from millweir.functions.tokens import TokenKeys
from millweir.operators import context_types
from millweir.operators.findings import (
    EMAIL_ADDRESS,
    NameList,
    PatternType,
    list_findings,
)
from millweir.operators.protection import Tokenizer
from millweir.plans import text_privacy
from tests import plain
from tests.odd_tables import NAMES, TEXTS, write_tables
from tests.support import (
    assert_rows,
    create_df,
    get_query_plans,
    read_rows,
    read_stored_text,
    collect_tuples,
)

TOKENIZER = Tokenizer(TokenKeys(*plain.KEYS))
KNOWN_NAMES = {name.lower() for name in NAMES}


def read_known_names(data_dir):
    return {row["name"].lower() for row in read_rows(data_dir, "known_names")}


def read_support_notes(data_dir):
    return plain.once(read_rows(data_dir, "support_notes"), "note_id")


def texts(spark, values):
    return create_df(spark, enumerate(values), "id bigint, text string")


def default_types(spark, **options):
    return [
        EMAIL_ADDRESS,
        NameList(
            create_df(spark, [(name,) for name in NAMES], "name string"), **options
        ),
    ]


def generate_random_texts(count):
    fragments = [
        "Vexa",
        "orn",
        "ZOË",
        "𝒜lva",
        " ",
        " ",
        " ",
        "@",
        ".",
        "ab",
        "a@b.cd",
        "-",
        "é",
        "🙂",
        "\n",
        "1",
        "\ufeff",
    ]
    rng = random.Random(5)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("max_inline", [100, 0], ids=["inlined list", "joined list"])
def test_findings_in_random_texts_match_reference(spark, max_inline):
    values = TEXTS + generate_random_texts(3000)
    expected = [
        (i, *f, text[f[0] : f[1]])
        for i, text in enumerate(values)
        for f in plain.findings(text, KNOWN_NAMES)
    ]
    assert_rows(
        list_findings(
            texts(spark, values), "text", default_types(spark, max_inline=max_inline)
        ),
        expected,
    )


@pytest.mark.parametrize("surrogate", ["🔒DLP🔒", "MAIL", r"$1\E[(.*"])
def test_deidentify_and_reidentify_round_trip(spark, surrogate):
    tokenizer = Tokenizer(TOKENIZER.keys, surrogate)
    original_df = texts(spark, [None, *generate_random_texts(500)])
    restored_df = tokenizer.reidentify(
        tokenizer.deidentify(original_df, "text", default_types(spark)), "text"
    )
    unrestored_count = F.array_size("findings") - F.col("restored")
    assert_rows(
        restored_df.select("id", "text", unrestored_count, "failed"),
        [(*row, 0, 0) for row in collect_tuples(original_df)],
    )


def test_token_matches_known_value(spark):
    protected_df = TOKENIZER.deidentify(
        texts(spark, ["Vexa"]), "text", default_types(spark)
    )
    assert (
        protected_df.first().text
        == "🔒DLP🔒(44):nStoSH2WZPrLaWtiQxHWvtsWA1cbOgSwuvirTsush98="
        == plain.token("Vexa")
    )


def test_large_text_is_deidentified_without_truncation(spark):
    repeats = 30_000
    text = "é Vexa Orn, v@mail.example " * repeats + "x" * 500_000
    row = TOKENIZER.deidentify(
        texts(spark, [text]), "text", default_types(spark)
    ).first()
    assert len(row.findings) == 2 * repeats
    assert (
        row.text
        == f"é {plain.token('Vexa Orn')}, {plain.token('v@mail.example')} " * repeats
        + "x" * 500_000
    )


def test_tokenization_uses_no_shuffle_or_python_udf_and_leaks_no_keys(spark):
    protected_df = TOKENIZER.deidentify(
        texts(spark, TEXTS[:5]), "text", default_types(spark)
    )
    rotated_df = TOKENIZER.rotate(protected_df, "text", TokenKeys(*plain.NEW_KEYS))
    rotated_df.collect()
    debug_output = get_query_plans(rotated_df) + repr(TOKENIZER)
    assert not regex.search("Exchange|Python|Arrow", debug_output)
    for key in (*plain.KEYS, *plain.NEW_KEYS):
        for xor_mask in (0, 0x36, 0x5C):
            assert (
                bytes(byte ^ xor_mask for byte in key).hex() not in debug_output.lower()
            )


@pytest.mark.parametrize(
    "keys", [(b"short", bytes(32)), (bytes(32), b"short"), (bytes(32), bytes(32))]
)
def test_weak_keys_are_rejected(keys):
    with pytest.raises(ValueError):
        TokenKeys(*keys)


def test_pattern_type_ignores_zero_length_matches(spark):
    findings_df = list_findings(
        texts(spark, ["ab12c3", "12"]), "text", [PatternType("DIGITS", "[0-9]*")]
    )
    assert_rows(
        findings_df.drop("info_type"),
        [(0, 2, 4, "12"), (0, 5, 6, "3"), (1, 0, 2, "12")],
    )


def test_info_types_are_detected_from_context(spark):
    text = (
        "Dear Ilvo D'Arbe-Lund, you moved from 12 Old Mill Road to Hirvex Way 7. Card no. 4000 1234 5678 9010, "
        "born on 1990-02-03, phone: +99 (30) 123-4567. Order 1234567 of 2025-01-01. Regards,\nÉva <e@mail.example>"
    )
    findings_df = list_findings(
        texts(spark, [text]), "text", context_types.ALL_TYPES
    ).select("info_type", "quote")
    assert collect_tuples(findings_df) == [
        ("PERSON_NAME", "Ilvo D'Arbe-Lund"),
        ("STREET_ADDRESS", "12 Old Mill Road"),
        ("STREET_ADDRESS", "Hirvex Way 7"),
        ("CREDIT_CARD_NUMBER", "4000 1234 5678 9010"),
        ("DATE_OF_BIRTH", "1990-02-03"),
        ("PHONE_NUMBER", "+99 (30) 123-4567"),
        ("PERSON_NAME", "Éva"),
        ("EMAIL_ADDRESS", "e@mail.example"),
    ]


def test_deidentify_by_context_tokenizes_labeled_names_and_is_reversible(
    spark, data_dir
):
    protected_rows = text_privacy.deidentify_by_context(spark, data_dir).collect()
    expected = [
        (note["note_id"], plain.reidentify(note["body"])[0])
        for note in read_support_notes(data_dir)
    ]
    assert_rows(
        [
            (row.note_id, plain.reidentify(row.protected_body)[0])
            for row in protected_rows
        ],
        expected,
    )
    assert not any(plain.findings(row.protected_body, ()) for row in protected_rows)

    bodies_by_id = {row.note_id: row.protected_body for row in protected_rows}
    leak_flags = [
        note["body"][span["start_pos"] : span["end_pos"]]
        in bodies_by_id[note["note_id"]]
        for note in read_support_notes(data_dir)
        if note["body"]
        for span in note["name_spans"] or []
    ]
    assert sum(leak_flags) <= 0.05 * len(leak_flags)


def test_findings_in_notes_match_reference(spark, data_dir):
    names = read_known_names(data_dir)
    expected = [
        (note["note_id"], start, end, info_type, note["body"][start:end])
        for note in read_support_notes(data_dir)
        for start, end, info_type in plain.findings(note["body"], names)
    ]
    assert_rows(text_privacy.pii_findings(spark, data_dir), expected)


def test_earlier_custom_type_takes_precedence_on_overlap(spark, data_dir):
    patterns = {
        "EMAIL_ADDRESS": plain.EMAIL,
        "PHONE_NUMBER": r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
        "IP_ADDRESS": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
        "LONG_NUMBER": "[0-9]{13,}",
    }
    expected = []
    for document in read_rows(data_dir, "documents"):
        earlier_matches = []
        for info_type, pattern in patterns.items():
            candidates = list(regex.finditer(pattern, document["text"] or ""))
            non_overlapping = [
                c
                for c in candidates
                if not any(
                    c.start() < e.end() and e.start() < c.end() for e in earlier_matches
                )
            ]
            expected += [
                (document["doc_id"], *match.span(), info_type, match[0])
                for match in non_overlapping
            ]
            earlier_matches += candidates
    assert_rows(text_privacy.pii_findings_custom_types(spark, data_dir), expected)


def test_leak_audit_ignores_tokens(spark, data_dir):
    names, expected = read_known_names(data_dir), []
    for note in read_rows(data_dir, "protected_notes"):
        masked_body = regex.sub(
            r"🔒DLP🔒\([0-9]+\):[A-Za-z0-9+/=]*",
            lambda match: "#" * len(match[0]),
            note["body"] or "",
        )
        expected += [
            (note["archive_id"], *finding)
            for finding in plain.findings(masked_body, names)
        ]
    assert_rows(text_privacy.pii_leak_audit(spark, data_dir), expected)


def test_column_profile_matches_reference(spark, data_dir):
    names = read_known_names(data_dir)
    profile = text_privacy.pii_column_profile(spark, data_dir).collect()
    assert len(profile) == 13
    for table, column, *counts in profile:
        values = [
            row[column] for row in read_rows(data_dir, table) if row[column] is not None
        ]
        types_per_value = [
            [info_type for _, _, info_type in plain.findings(value, names)]
            for value in values
        ]
        value_counts = [
            sum(info_type in types for types in types_per_value)
            for info_type in ("EMAIL_ADDRESS", "PERSON_NAME")
        ]
        assert counts == [len(values), *value_counts, sum(map(len, types_per_value))]


def test_name_list_detector_is_scored_against_labeled_notes(spark, sample_dir):
    names = read_known_names(sample_dir)
    labeled = set()
    detected = set()
    for note in read_support_notes(sample_dir):
        if note["name_spans"] is not None and note["body"] is not None:
            labeled |= {
                (note["note_id"], span["start_pos"], span["end_pos"])
                for span in note["name_spans"]
            }
            detected |= {
                (note["note_id"], *f[:2])
                for f in plain.findings(note["body"], names)
                if f[2] == "PERSON_NAME"
            }
    true_positives = len(labeled & detected)
    scores_df = (
        text_privacy.pii_detector_quality(spark, sample_dir)
        .where("detector = 'name list'")
        .drop("detector")
    )
    assert_rows(
        scores_df,
        [
            (
                len(labeled),
                len(detected),
                true_positives,
                true_positives / len(detected),
                true_positives / len(labeled),
            )
        ],
    )


def test_deidentified_notes_match_reference(spark, data_dir):
    names = read_known_names(data_dir)
    expected = [
        (note["note_id"], *plain.deidentify(note["body"], names))
        for note in read_support_notes(data_dir)
    ]
    assert_rows(text_privacy.deidentify_text(spark, data_dir), expected)


def test_deidentified_documents_match_reference(spark, data_dir):
    expected = [
        (row["doc_id"], *plain.deidentify(row["text"], (), "MAIL"))
        for row in read_rows(data_dir, "documents")
    ]
    assert_rows(text_privacy.deidentify_documents_emails(spark, data_dir), expected)


def test_deidentified_dead_letters_match_reference(spark, data_dir):
    names, expected = read_known_names(data_dir), []
    for message in plain.once(read_rows(data_dir, "queue_messages"), "message_id"):
        if plain.member(message["payload"], "user_id") is None:
            reason = (
                "malformed json"
                if plain.parse_json_object(message["payload"]) is None
                else "missing key"
            )
            expected.append(
                (
                    message["message_id"],
                    reason,
                    *plain.deidentify(message["payload"], names),
                )
            )
    assert_rows(text_privacy.deidentify_dead_letters(spark, data_dir), expected)


def test_streamed_notes_are_archived_without_plaintext_pii(spark, data_dir, tmp_path):
    names, expected = read_known_names(data_dir), []
    for note in read_support_notes(data_dir):
        protected_body, finding_count = plain.deidentify(note["body"], names)
        email_count = len(plain.findings(note["body"], ()))
        expected.append(
            (
                note["note_id"],
                note["created_ts"].astimezone(UTC).date(),
                protected_body,
                email_count,
                finding_count - email_count,
            )
        )
    assert_rows(
        text_privacy.stream_deidentify_notes(spark, data_dir, str(tmp_path)), expected
    )
    assert not plain.findings(read_stored_text(tmp_path), ())


def test_deidentify_by_context_tokenizes_names_in_holdout_notes(
    spark, sample_dir, tmp_path
):
    holdout = {
        note["note_id"]: note
        for note in read_support_notes(sample_dir)
        if note["note_id"] % 4 == 0 and note["body"]
    }
    notes = [
        note | {"name_spans": None} if note["note_id"] in holdout else note
        for note in read_support_notes(sample_dir)
    ]
    protected_df = text_privacy.deidentify_by_context(
        spark, write_tables(tmp_path, {"support_notes": notes})
    )
    bodies_by_id = dict(
        collect_tuples(protected_df.select("note_id", "protected_body"))
    )
    leak_flags = [
        note["body"][span["start_pos"] : span["end_pos"]] in bodies_by_id[note_id]
        for note_id, note in holdout.items()
        for span in note["name_spans"] or []
    ]
    assert leak_flags and sum(leak_flags) <= 0.1 * len(leak_flags)


def find_pattern_matches(text, info_types):
    """Yield (start, end, type name) for each match that does not overlap a match of an earlier type."""
    earlier_spans = []
    for info_type in info_types:
        spans = [
            match.span(1)
            for match in regex.finditer(
                f"{info_type.lead_in or ''}({info_type.pattern})", text or ""
            )
        ]
        yield from (
            (a, b, info_type.name)
            for a, b in spans
            if not any(a < end and start < b for start, end in earlier_spans)
        )
        earlier_spans += spans


def test_cue_detector_is_scored_against_labeled_notes(spark, sample_dir):
    notes = [
        note
        for note in read_support_notes(sample_dir)
        if None not in (note["name_spans"], note["body"])
    ]
    labeled = {
        (n["note_id"], s["start_pos"], s["end_pos"], "PERSON_NAME")
        for n in notes
        for s in n["name_spans"]
    }
    spans = (
        (n["note_id"], *span)
        for n in notes
        for span in find_pattern_matches(
            n["body"], [EMAIL_ADDRESS, context_types.NAME_AFTER_KEYWORD]
        )
    )
    detected = {span for span in spans if span[3] == "PERSON_NAME"}
    scores_df = text_privacy.pii_detector_quality(spark, sample_dir).where(
        "detector = 'cues'"
    )
    assert_rows(
        scores_df.select("marked", "found", "correct"),
        [(len(labeled), len(detected), len(labeled & detected))],
    )


def test_context_rules_are_scored_against_labeled_letters(spark, sample_dir):
    letters = [
        row
        for row in read_rows(sample_dir, "customer_letters")
        if None not in (row["marks"], row["body"])
    ]
    labeled = {
        (row["letter_id"], m["start_pos"], m["end_pos"], m["info_type"])
        for row in letters
        for m in row["marks"]
    }
    detected = {
        (row["letter_id"], *span)
        for row in letters
        for span in find_pattern_matches(row["body"], context_types.ALL_TYPES)
    }
    counts = [
        Counter(span[3] for span in spans)
        for spans in (labeled, detected, labeled & detected)
    ]
    scores_df = text_privacy.pii_context_quality(spark, sample_dir).drop(
        "precision", "recall"
    )
    assert_rows(
        scores_df,
        [
            (info_type, *(counter[info_type] for counter in counts))
            for info_type in counts[0] | counts[1]
        ],
    )
