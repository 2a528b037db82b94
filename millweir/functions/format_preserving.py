"""Format-preserving encryption: FF3-1 (NIST SP 800-38G Rev. 1) implemented in Spark SQL with ``aes_encrypt``.

Encryption is deterministic and preserves the length and alphabet of the plaintext. FF3-1 has
published attacks (Beyne, CRYPTO 2021); if the format doesn't need to be preserved, prefer
:mod:`millweir.functions.tokens`.

Expressions are built as SQL strings so that DataFrames and SQL functions share one implementation. Their
``value_col`` and ``key_col`` arguments are column names; the key comes from :meth:`FormatPreservingCipher.key_table`.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DIGITS = string.digits
NAME_ALPHABET = " '-" + string.ascii_uppercase + string.ascii_lowercase

_FEISTEL_ROUNDS = 8
_MIN_DOMAIN_SIZE = 1_000_000

# Chunk widths for the 32 hex digits of a round's AES output. Each chunk fits in a BIGINT, as does a
# remainder below 2**47 shifted left by the width of any later chunk.
_HEX_CHUNK_WIDTHS = (12, 4, 4, 4, 4, 4)


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _text_literal(text: str) -> str:
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def _reverse_bytes(binary: str) -> str:
    return f"encode(reverse(decode({binary}, 'ISO-8859-1')), 'ISO-8859-1')"


@dataclass(frozen=True)
class FormatPreservingCipher:
    """FF3-1 cipher for strings over ``alphabet``, with a fixed key and 7-byte tweak."""

    key: bytes = field(repr=False)
    tweak: bytes = field(repr=False)
    alphabet: str = DIGITS

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32):
            raise ValueError("the key must have 16, 24 or 32 bytes")
        if len(self.tweak) != 7:
            raise ValueError("the tweak must have 7 bytes")
        if not 2 <= len(self.alphabet) <= 2**16 or len(set(self.alphabet)) != len(
            self.alphabet
        ):
            raise ValueError(
                "the alphabet must have 2 to 65,536 characters, each of them once"
            )

    @property
    def min_length(self) -> int:
        """Minimum input length that reaches the domain size of one million required by the standard."""
        return max(2, sum(power < _MIN_DOMAIN_SIZE for power in self._wide.powers))

    @property
    def max_length(self) -> int:
        """Maximum input length for which each half fits in an AES block together with the tweak."""
        return self._wide.max_length

    def key_table(self, spark: SparkSession) -> DataFrame:
        """Return the key material as a one-row, one-column DataFrame. Read it as a subquery to keep it out of plans."""
        left_tweak = int.from_bytes(self.tweak[:4]) & 0xFFFFFFF0
        right_tweak = int.from_bytes(self.tweak[4:]) << 8 | (self.tweak[3] & 0x0F) << 4
        round_tweaks = [
            f"{(left_tweak if i % 2 else right_tweak) ^ i:08x}"
            for i in range(_FEISTEL_ROUNDS)
        ]
        return spark.createDataFrame(
            pa.table({"material": [{"aes": self.key[::-1], "tweaks": round_tweaks}]})
        )

    def problem_sql(self, value_col: str) -> str:
        """Build SQL that returns the validation error for ``value_col``, or null if the value is valid or null."""
        return f"""CASE
            WHEN length({value_col}) < {self.min_length} THEN 'too short'
            WHEN length({value_col}) > {self.max_length} THEN 'too long'
            WHEN translate({value_col}, {_text_literal(self.alphabet)}, '') <> '' THEN 'outside alphabet'
        END"""

    def cipher_sql(self, value_col: str, key_col: str, *, decrypt: bool = False) -> str:
        """Build SQL that encrypts or decrypts ``value_col``. Null or invalid values yield null."""
        bigint_network = _FeistelNetwork(
            self.alphabet, "BIGINT", type_bits=63, half_bits=47
        )
        return f"""CASE
            WHEN {value_col} IS NULL OR {self.problem_sql(value_col)} IS NOT NULL THEN NULL
            WHEN length({value_col}) <= {bigint_network.max_length} THEN {bigint_network.sql(value_col, key_col, decrypt)}
            ELSE {self._wide.sql(value_col, key_col, decrypt)}
        END"""

    @property
    def _wide(self) -> _FeistelNetwork:
        return _FeistelNetwork(
            self.alphabet, "DECIMAL(38,0)", type_bits=126, half_bits=96
        )


@dataclass(frozen=True)
class _FeistelNetwork:
    """Feistel network over halves of up to ``half_bits`` bits, computed in a single SQL numeric type.

    DECIMAL can hold any half the standard allows, but decimal division is several times slower
    than the rest of the computation. Most values are short enough for BIGINT.
    """

    alphabet: str
    number_type: str
    type_bits: int
    half_bits: int

    @property
    def powers(self) -> list[int]:
        radix = len(self.alphabet)
        return [
            radix**exponent
            for exponent in range(self.half_bits + 1)
            if radix**exponent <= 2**self.half_bits
        ]

    @property
    def max_length(self) -> int:
        return 2 * (len(self.powers) - 1)

    def sql(self, value_col: str, key_col: str, decrypt: bool) -> str:
        sizes = f"array(CAST((length({value_col}) + 1) DIV 2 AS INT), CAST(length({value_col}) DIV 2 AS INT))"
        left = self._to_number(f"left({value_col}, _sizes[0])")
        right = self._to_number(f"right({value_col}, _sizes[1])")
        modulus = self._power("_sizes[_step % 2]")
        if decrypt:
            rounds = f"sequence({_FEISTEL_ROUNDS - 1}, 0)"
            round_expr = f"array(pmod(_halves[1] - {self._mask('_halves[0]', key_col, modulus)}, {modulus}), _halves[0])"
        else:
            rounds = f"sequence(0, {_FEISTEL_ROUNDS - 1})"
            round_expr = f"array(_halves[1], pmod(_halves[0] + {self._mask('_halves[1]', key_col, modulus)}, {modulus}))"
        halves = f"aggregate({rounds}, array({left}, {right}), (_halves, _step) -> {round_expr})"
        encoded_halves = f"zip_with({halves}, _sizes, (_half, _size) -> {self._to_text('_half', '_size')})"
        return f"array_join({_let('_sizes', sizes, encoded_halves)}, '')"

    def _power(self, exponent: str) -> str:
        return f"CAST(split('{' '.join(map(str, self.powers))}', ' ') AS ARRAY<{self.number_type}>)[{exponent}]"

    def _to_number(self, text: str) -> str:
        """Build SQL that decodes ``text`` as a number, least significant digit first."""
        digit = f"(instr({_text_literal(self.alphabet)}, _character) - 1)"
        return f"""aggregate(
            reverse(split({text}, '')), CAST(0 AS {self.number_type}),
            (_number, _character) -> _number * {len(self.alphabet)} + {digit})"""

    def _to_text(self, number: str, size: str) -> str:
        digit = f"CAST(({number} % {self._power('_place')}) DIV {self._power('_place - 1')} AS INT)"
        character = f"substr({_text_literal(self.alphabet)}, {digit} + 1, 1)"
        return f"array_join(transform(sequence(1, {size}), _place -> {character}), '')"

    def _mask(self, half: str, key_col: str, modulus: str) -> str:
        """Build SQL for the round function: AES-encrypt the round tweak and ``half``, then reduce modulo ``modulus``."""
        high = f"{half} DIV {2**48}"
        low = f"CAST({half} % {2**48} AS BIGINT)"
        block = f"unhex(concat({key_col}.tweaks[_step], lpad(hex({high}), 12, '0'), lpad(hex({low}), 12, '0')))"
        ciphertext = _reverse_bytes(
            f"substr(aes_encrypt({_reverse_bytes(block)}, {key_col}.aes, 'ECB'), 1, 16)"
        )

        number = f"CAST(0 AS {self.number_type})"
        bits = 0
        start = 1
        for width in _HEX_CHUNK_WIDTHS:
            if bits + 4 * width > self.type_bits:
                number = f"{number} % {modulus}"
                bits = self.half_bits
            number = f"({number} * {16**width} + CAST(conv(substr(_hex, {start}, {width}), 16, 10) AS BIGINT))"
            bits, start = bits + 4 * width, start + width
        return _let("_hex", f"hex({ciphertext})", f"{number} % {modulus}")
