"""Encode batches of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millweir.llm.texts import Ragged, sizes_to_offsets, ranges, slice_by_cost

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 16 * 1024 * 1024

_BYTES_PER_CALL = 4096
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE never merges across the space before a word. For such tokenizers, texts are split at those spaces
    into *pieces*, and each distinct piece is encoded once. Token ids are cached up to ``max_cache_bytes``. When the
    cache is full, the newer half is evicted, since common words tend to appear early. Any other tokenizer
    encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._by_piece = _merges_within_words(config)
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in config["added_tokens"]),
            ]
        ] = False
        self._max_cache_bytes = max_cache_bytes
        self.forget()

    def forget(self) -> None:
        """Clear the cache and release its memory to the OS, since worker processes are reused across tasks."""
        self._pieces = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, np.uint32), np.zeros(1, np.int64))
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must be non-null."""
        # Spark gives a task one core; the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._by_piece:
            return self._encode_each(texts)
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[:-2] = (text_bytes.values[:-1] == ord(" ")) & self._opens_word.take(
            text_bytes.values[1:]
        )
        is_boundary[text_bytes.bounds[text_bytes.bounds > 0] - 1] = False
        is_boundary[text_bytes.bounds] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pc.dictionary_encode(
            Ragged(text_bytes.values, piece_offsets).as_binaries()
        )
        cache_indices = self._entries(pieces.dictionary)
        starts = self._ids.bounds[cache_indices]
        piece_indices = pieces.indices.to_numpy()
        sizes = (self._ids.bounds[cache_indices + 1] - starts)[piece_indices]
        return Ragged(
            self._ids.values[ranges(starts[piece_indices], sizes)],
            sizes_to_offsets(sizes)[piece_offsets.searchsorted(text_bytes.bounds)],
        )

    def _trim_cache(self) -> None:
        while len(self._pieces) and self._cache_bytes() > self._max_cache_bytes:
            self._pieces = self._pieces[: len(self._pieces) // 2]
            offsets = self._ids.bounds[: len(self._pieces) + 1]
            self._ids = Ragged(self._ids.values[: offsets[-1]], offsets)

    def _cache_bytes(self) -> int:
        return self._pieces.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting any cache misses."""
        self._trim_cache()
        cache_indices = np.full(len(pieces), -1)
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids = self._encode_pieces(Ragged.of_bytes(new_pieces))
        offsets = np.concatenate(
            [self._ids.bounds, self._ids.bounds[-1] + ids.bounds[1:]]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = Ragged(np.concatenate([self._ids.values, ids.values]), offsets)
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """Encode pieces in concatenated batches, then split the ids by piece using each token's byte length."""
        starts = pieces.bounds[:-1]
        second_bytes = pieces.values.take(starts + 1, mode="clip")
        is_batch_start = (
            (pieces.values[starts] != ord(" "))
            | (pieces.sizes < 2)
            | ~self._opens_word[second_bytes]
        )
        is_batch_start[
            [chunk.start for chunk in slice_by_cost(pieces.sizes, _BYTES_PER_CALL)]
        ] = True
        batches = Ragged(
            pieces.values, np.append(starts[is_batch_start], pieces.bounds[-1])
        )
        ids = self._encode_each(batches.as_binaries().cast(pa.string())).values
        return Ragged(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(pieces.bounds)
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return Ragged(
            np.concatenate([np.empty(0, np.uint32), *ids]),
            sizes_to_offsets(np.array([len(text_ids) for text_ids in ids])),
        )


def _merges_within_words(config: dict) -> bool:
    """Return whether a text's tokens reproduce its bytes exactly and never merge across the start of a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_plain_added_tokens = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and (
            pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
        )
        == (True, False)
        and model.get("type") == "BPE"
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and has_plain_added_tokens
    )
