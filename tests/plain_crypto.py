"""Unoptimized reference AES (FIPS 197), GCM (SP 800-38D) and FF3-1 (SP 800-38G) for verifying the Spark expressions."""

from __future__ import annotations

import functools

Block = bytes


def _gf_multiply(a: int, b: int) -> int:
    product = 0
    while b:
        product ^= a * (b & 1)
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b = b >> 1
    return product


def _substitute_byte(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    product = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (product ^ product >> 8 ^ 0x63) & 0xFF


_SBOX = [_substitute_byte(byte) for byte in range(256)]
_DOUBLE = [_gf_multiply(byte, 2) for byte in range(256)]


def _xor(a: bytes, b: bytes) -> bytes:
    return bytes(x ^ y for x, y in zip(a, b))


@functools.cache
def _expand_key(key: bytes) -> list[Block]:
    words = [key[i : i + 4] for i in range(0, len(key), 4)]
    num_key_words = len(key) // 4
    round_constant = 1
    for i in range(num_key_words, 4 * (num_key_words + 7)):
        word = words[-1]
        if i % num_key_words == 0:
            word = _xor(
                bytes(_SBOX[byte] for byte in word[1:] + word[:1]),
                bytes([round_constant, 0, 0, 0]),
            )
            round_constant = _DOUBLE[round_constant]
        elif num_key_words == 8 and i % num_key_words == 4:
            word = bytes(_SBOX[byte] for byte in word)
        words.append(_xor(words[-num_key_words], word))
    return [b"".join(words[i : i + 4]) for i in range(0, len(words), 4)]


def aes(key: bytes, block: Block) -> Block:
    initial_key, *round_keys, final_key = _expand_key(key)
    state = _xor(block, initial_key)
    for round_key in round_keys:
        shifted = [_SBOX[state[5 * i % 16]] for i in range(16)]
        mixed = []
        for start in range(0, 16, 4):
            column = shifted[start : start + 4]
            column_xor = column[0] ^ column[1] ^ column[2] ^ column[3]
            mixed += [
                column[i] ^ column_xor ^ _DOUBLE[column[i] ^ column[(i + 1) % 4]]
                for i in range(4)
            ]
        state = _xor(bytes(mixed), round_key)
    return _xor(bytes(_SBOX[state[5 * i % 16]] for i in range(16)), final_key)


def gcm_stream(key: bytes, iv: bytes, data: bytes) -> bytes:
    """Encrypt or decrypt ``data`` by XORing it with the GCM keystream."""
    return _xor(
        data,
        b"".join(
            aes(key, iv + (i + 2).to_bytes(4)) for i in range(len(data) // 16 + 1)
        ),
    )


def gcm_tag(key: bytes, iv: bytes, ciphertext: bytes) -> bytes:
    hash_key = int.from_bytes(aes(key, bytes(16)))
    digest = 0
    padded = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    for start in range(0, len(padded), 16):
        factor = digest ^ int.from_bytes(padded[start : start + 16])
        digest = 0
        for bit in range(127, -1, -1):
            digest ^= factor * (hash_key >> bit & 1)
            factor = factor >> 1 ^ (0xE1 << 120) * (factor & 1)
    return _xor(digest.to_bytes(16), aes(key, iv + (1).to_bytes(4)))


def ff3_1(key: bytes, tweak: bytes, alphabet: str, plaintext: str) -> str:
    radix = len(alphabet)
    midpoint = (len(plaintext) + 1) // 2

    def to_int(half: str) -> int:
        return sum(
            alphabet.index(char) * radix**position for position, char in enumerate(half)
        )

    nibbles = tweak.hex()
    tweak_halves = [int(nibbles[8:] + nibbles[7] + "0", 16), int(nibbles[:7] + "0", 16)]
    a, b = plaintext[:midpoint], plaintext[midpoint:]
    for round_index in range(8):
        block = (tweak_halves[round_index % 2] ^ round_index).to_bytes(4) + to_int(
            b
        ).to_bytes(12)
        total = to_int(a) + int.from_bytes(aes(key[::-1], block[::-1]), "little")
        a, b = b, "".join(
            alphabet[total // radix**position % radix] for position in range(len(a))
        )
    return a + b
