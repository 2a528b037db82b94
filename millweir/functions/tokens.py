"""Reversible, deterministic tokenization of sensitive values in text.

A token consists of a *marker*, ``<surrogate>(<n>):``, and an n-character *payload*: the base64
encoding of a 12-byte IV, the AES-GCM ciphertext and its 16-byte tag. The IV is the value's truncated
HMAC-SHA-256 under a second key. Equal values therefore produce equal tokens, which preserves joins
and counts, and different values don't share an IV. Tokens leak equality and length.

Every ``keys`` argument is the column added by :meth:`TokenKeys.attach`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millweir.functions.arrays import bind, interleave

DEFAULT_SURROGATE = "🔒DLP🔒"
IV_BYTES = 12
OVERHEAD_BYTES = IV_BYTES + 16
_MIN_PAYLOAD_CHARS = 40
_SHA256_BLOCK_BYTES = 64


@dataclass(frozen=True)
class TokenKeys:
    """The AES key used to encrypt values and the HMAC key used to derive their IVs."""

    cipher_key: bytes = field(repr=False)
    hmac_key: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.cipher_key) not in (16, 24, 32):
            raise ValueError("the cipher key must have 16, 24 or 32 bytes")
        if not 16 <= len(self.hmac_key) <= _SHA256_BLOCK_BYTES:
            raise ValueError("the HMAC key must have 16 to 64 bytes")
        if self.cipher_key == self.hmac_key:
            raise ValueError("the cipher key and the HMAC key must differ")

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        """Add the keys as ``column``, which the caller should drop after use.

        The keys come from a scalar subquery because a literal would appear in query plans, and
        therefore in event logs and error messages.
        """
        padded_key = self.hmac_key.ljust(_SHA256_BLOCK_BYTES, b"\0")
        key_material = {
            "cipher": self.cipher_key,
            "inner_pad": bytes(byte ^ 0x36 for byte in padded_key),
            "outer_pad": bytes(byte ^ 0x5C for byte in padded_key),
        }
        return df.withColumn(
            column,
            df.sparkSession.createDataFrame(
                pa.table({"keys": [key_material]})
            ).scalar(),
        )


def _hmac_sha256(data: Column, keys: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104) using ``sha2``, since Spark has no HMAC function."""
    inner_hash = F.unhex(F.sha2(F.concat(keys["inner_pad"], data), 256))
    return F.unhex(F.sha2(F.concat(keys["outer_pad"], inner_hash), 256))


def encrypt_payload(value: Column, keys: Column) -> Column:
    """Encrypt a string into a base64 payload. Null input returns null."""
    plaintext = value.cast("binary")
    iv = F.substring(_hmac_sha256(plaintext, keys), 1, IV_BYTES)
    encrypted = F.aes_encrypt(
        plaintext, keys["cipher"], F.lit("GCM"), F.lit("DEFAULT"), iv
    )
    return F.replace(F.base64(encrypted), F.lit("\r\n"), F.lit(""))


def decrypt_payload(payload: Column, keys: Column) -> Column:
    """Decrypt a well-formed payload, or return null if it was tampered with or uses a different key."""
    return F.try_aes_decrypt(F.unbase64(payload), keys["cipher"], F.lit("GCM")).cast(
        "string"
    )


def to_token(value: Column, keys: Column, surrogate: str = DEFAULT_SURROGATE) -> Column:
    """Encrypt a string into a full token (marker and payload). Null input returns null."""

    def prepend_marker(payload: Column) -> Column:
        return F.concat(
            F.lit(f"{surrogate}("),
            F.length(payload).cast("string"),
            F.lit("):"),
            payload,
        )

    return bind(encrypt_payload(value, keys), prepend_marker)


def marker_pattern(surrogate: str) -> str:
    """Return a Java regex matching the markers of ``surrogate``, with all its characters escaped."""
    if not surrogate:
        raise ValueError("the surrogate must not be empty")
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in surrogate)
    return escaped + r"\([0-9]+\):"


def split_at_markers(text: Column, surrogate: str = DEFAULT_SURROGATE) -> Column:
    """Split a text into a ``head`` and a ``pieces`` array with one entry per marker. No key is needed.

    Each piece contains the ``marker``, the ``tail`` up to the next marker, and the ``payload`` at the
    start of the tail. The payload is null unless the marker's declared length covers complete, padded
    base64 of at least the minimum size, so a malformed token never hides the next one.
    """
    pattern = marker_pattern(surrogate)

    def parse_piece(marker: Column, tail: Column) -> Column:
        declared_length = F.regexp_extract(marker, r"([0-9]+)\):\z", 1).try_cast("int")

        def extract_payload(size: Column) -> Column:
            payload = F.substring(tail, 1, size)
            has_valid_length = (
                (size >= _MIN_PAYLOAD_CHARS)
                & (size % 4 == 0)
                & (F.length(payload) == size)
            )
            return F.when(
                has_valid_length & payload.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z"), payload
            )

        return F.struct(
            marker.alias("marker"),
            bind(declared_length, extract_payload).alias("payload"),
            tail.alias("tail"),
        )

    def build_result(segments: Column) -> Column:
        tails = F.slice(segments, 2, F.array_size(segments))
        pieces = F.zip_with(
            F.regexp_extract_all(text, F.lit(pattern), 0), tails, parse_piece
        )
        return F.struct(
            F.get(segments, 0).alias("head"),
            F.coalesce(pieces, F.array()).alias("pieces"),
        )

    return bind(F.split(text, pattern, -1), build_result)


def extract_well_formed_tokens(
    text: Column, surrogate: str = DEFAULT_SURROGATE
) -> Column:
    """Return the ``marker`` and ``payload`` of each well-formed token, including duplicates."""
    pieces = F.filter(
        split_at_markers(text, surrogate)["pieces"],
        lambda piece: piece["payload"].isNotNull(),
    )
    return F.transform(pieces, lambda piece: piece.dropFields("tail"))


def rewrite_tokens(
    text: Column,
    rewrite: Callable[[Column, Column], Column],
    surrogate: str = DEFAULT_SURROGATE,
) -> Column:
    """Replace each token with ``rewrite(marker, payload)``, leaving it unchanged if the result is null.

    Returns a struct with the new ``text`` and the counts of markers ``rewritten`` and ``left`` unchanged.
    """

    def rewrite_piece(piece: Column) -> Column:
        payload, tail = piece["payload"], piece["tail"]
        return F.concat(
            rewrite(piece["marker"], payload), F.substr(tail, F.length(payload) + 1)
        )

    def rewrite_parts(parts: Column) -> Column:
        pieces = parts["pieces"]

        def build_result(rewrites: Column) -> Column:
            output_pieces = F.zip_with(
                rewrites,
                pieces,
                lambda new, old: F.coalesce(new, F.concat(old["marker"], old["tail"])),
            )
            rewritten_count = F.array_size(F.array_compact(rewrites))
            return F.struct(
                F.concat(parts["head"], F.array_join(output_pieces, "")).alias("text"),
                rewritten_count.alias("rewritten"),
                (F.array_size(pieces) - rewritten_count).alias("left"),
            )

        return bind(F.transform(pieces, rewrite_piece), build_result)

    return bind(split_at_markers(text, surrogate), rewrite_parts)


def mask_tokens(text: Column, surrogate: str = DEFAULT_SURROGATE) -> Column:
    """Mask every marker, valid or not, and the base64 after it with ``#``, preserving character offsets."""
    pattern = marker_pattern(surrogate) + "[A-Za-z0-9+/=]*+"
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)
    masks = F.transform(tokens, lambda token: F.repeat(F.lit("#"), F.length(token)))
    return interleave(F.split(text, pattern, -1), masks)
