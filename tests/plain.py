"""Pure-Python, row-by-row reference implementations of the library's logic, written for clarity."""

from __future__ import annotations

import base64
import functools
import hmac
import json
from collections.abc import Callable, Collection, Iterable

import regex

from tests.plain_crypto import ff3_1, gcm_stream, gcm_tag

# Test-only keys, identical to the library's public sample keys.
KEYS = (bytes(range(0, 32)), bytes(range(32, 64)))
NEW_KEYS = (bytes(range(64, 96)), bytes(range(96, 128)))
FORMAT_KEY = bytes(range(16))
FORMAT_TWEAK = bytes.fromhex("0123456789abcd")

SURROGATE = "🔒DLP🔒"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PROMPT = "Summarize the follwoing question in two sentences: "
Finding = tuple[int, int, str]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json_value(text: str | None) -> object:
    try:
        return json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None


def parse_json_object(text: str | None) -> dict | None:
    value = parse_json_value(text)
    return value if isinstance(value, dict) else None


def to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else to_compact_json(value)


def member(text: str | None, name: str) -> str | None:
    return as_text((parse_json_object(text) or {}).get(name))


def once(rows: Iterable[dict], key: str) -> list[dict]:
    """Deduplicate rows by ``key``, keeping the last occurrence."""
    return list({row[key]: row for row in rows}.values())


def get_latest_accounts(accounts: Iterable[dict]) -> dict[str, dict]:
    return {
        account["user_id"]: account
        for account in sorted(accounts, key=lambda row: row["account_id"])
    }


def findings(text: str | None, names: Collection[str]) -> list[Finding]:
    """Return the spans of email addresses and of consecutive words found in ``names``, which must be lowercase."""
    text = text or ""
    email_spans = (
        [match.span() for match in regex.finditer(EMAIL, text)] if "@" in text else []
    )
    name_spans: list[tuple[int, int]] = []
    for word in regex.finditer(r"\p{L}+", text):
        start, end = word.span()
        if word[0].lower() in names and not any(
            start < stop and begin < end for begin, stop in email_spans
        ):
            if name_spans and text[name_spans[-1][1] : start] == " ":
                start = name_spans.pop()[0]
            name_spans.append((start, end))
    return sorted(
        [(*span, "EMAIL_ADDRESS") for span in email_spans]
        + [(*span, "PERSON_NAME") for span in name_spans]
    )


@functools.cache
def payload(value: str, keys: tuple[bytes, bytes] = KEYS) -> str:
    iv = hmac.digest(keys[1], value.encode(), "sha256")[:12]
    ciphertext = gcm_stream(keys[0], iv, value.encode())
    return base64.b64encode(iv + ciphertext + gcm_tag(keys[0], iv, ciphertext)).decode()


def token(
    value: str | None, surrogate: str = SURROGATE, keys: tuple[bytes, bytes] = KEYS
) -> str | None:
    return (
        None
        if value is None
        else f"{surrogate}({len(payload(value, keys))}):{payload(value, keys)}"
    )


@functools.cache
def value_of(encoded: str) -> str | None:
    try:
        decoded = base64.b64decode(encoded, validate=True)
    except ValueError:
        return None
    iv = decoded[:12]
    ciphertext = decoded[12:-16]
    tag = decoded[-16:]
    if len(decoded) < 28 or gcm_tag(KEYS[0], iv, ciphertext) != tag:
        return None
    return gcm_stream(KEYS[0], iv, ciphertext).decode()


def deidentify(
    text: str | None, names: Collection[str], surrogate: str = SURROGATE
) -> tuple[str | None, int]:
    pii_spans = findings(text, names)
    for start, end, _ in reversed(pii_spans):
        text = text[:start] + token(text[start:end], surrogate) + text[end:]
    return text, len(pii_spans)


def rewrite_tokens(
    text: str | None, replace_fn: Callable[[str, str], str]
) -> tuple[str | None, int, int]:
    """Replace valid tokens with ``replace_fn(marker, value)``; return the text and the valid and invalid counts."""
    markers = list(regex.finditer(SURROGATE + r"\(([0-9]+)\):", text or ""))
    result = text
    num_valid = 0
    for marker in reversed(markers):
        end = marker.end() + int(marker[1])
        if (
            end <= len(text)
            and (value := value_of(text[marker.end() : end])) is not None
        ):
            result = (
                result[: marker.start()] + replace_fn(marker[0], value) + result[end:]
            )
            num_valid = num_valid + 1
    return result, num_valid, len(markers) - num_valid


def reidentify(text: str | None) -> tuple[str | None, int, int]:
    return rewrite_tokens(text, lambda marker, value: value)


def encrypt_digits(text: str | None) -> str | None:
    digits = regex.sub("[^0-9]", "", text or "")
    if not 6 <= len(digits) <= 56:
        return None
    encrypted = iter(ff3_1(FORMAT_KEY, FORMAT_TWEAK, "0123456789", digits))
    return regex.sub("[0-9]", lambda _: next(encrypted), text)


def offline_answer(body: str | None) -> tuple[str, str | None]:
    """Return the offline model's expected status and response for a question."""
    if body is None:
        return "skipped", None
    prompt = PROMPT + body
    if len(prompt) > 8000:
        return "refused", None
    period_indices = [i for i, char in enumerate(prompt) if char == "."]
    return "ok", prompt[: period_indices[1] + 1] if len(period_indices) > 1 else prompt
