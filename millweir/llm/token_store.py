"""Store a corpus as raw token ids on shared storage, sorted by document id, with constant-time document lookup.

A store is a directory containing:

* ``shard_*.ids``: raw little-endian token ids, 16 bits wide if the vocabulary allows. Concatenated in manifest
  order, the shards form the full token stream, so a trainer can memory-map them.
* ``index_*.npz``: one index partition each, with a minimal perfect hash of its keys and one slot per key. A slot
  holds the key's fingerprint, used to reject unknown keys, and its shard, offset and length.
* ``keys/``: a Parquet table of the keys.
* ``manifest.json``: the token id width and the committed files. It is written last.

Each task attempt writes uniquely named files, and only those from attempts that Spark accepted enter the manifest.
Tasks access the directory through PyArrow, so it must be on a supported file system: a shared mount, HDFS, S3, GCS.
"""

from __future__ import annotations

import functools
import io
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.llm.documents import select_id_and_text, working_space
from millweir.llm.encoding import Encoder, read_tokenizer
from millweir.llm.perfect_hash import PerfectHash
from millweir.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    slice_by_bytes,
    slice_by_cost,
)
from millweir.operators.layout import estimate_size_bytes, stored
from millweir.session import ship_package, get_shuffle_partitions
from millweir.sources import files
from millweir.sources.scratch import write_table

KEYS_PER_INDEX_PART = 1 << 18
INPUT_BYTES_PER_SHARD = 512 * 1024 * 1024

_SLOT = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("n_tokens", "<u4"), ("offset", "<i8")]
)
_KEY_SCHEMA = "doc_id bigint, repeat bigint"
_LOCATION_SCHEMA = f"{_KEY_SCHEMA}, shard int, offset bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 20


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path.replace(" ", "%20") if ":" in path.partition("/")[0] else path
    )


def _open_output(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_file_system(path)
    return file_system.open_output_stream(fs_path, compression=None)


def _open_input(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_file_system(path)
    return file_system.open_input_file(fs_path)


def _compute_fingerprints(doc_ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Compute a 64-bit fingerprint per key. Distinct ids with the same repeat never collide."""
    return mix64(doc_ids.view(np.uint64)) + repeats.view(np.uint64) * GOLDEN_GAMMA


def _index_part(num_parts: int) -> Column:
    return F.crc32(F.concat_ws(":", "doc_id", "repeat")) % num_parts


def _iter_run_slices(starts_run: np.ndarray) -> Iterator[slice]:
    """Yield one slice per run of rows. Runs start at row 0 and at each row ``i + 1`` where ``starts_run[i]`` is set."""
    return (
        slice(*pair)
        for pair in pairwise(
            [0, *(np.flatnonzero(starts_run) + 1).tolist(), len(starts_run) + 1]
        )
    )


@functools.lru_cache(maxsize=8)
def _load_index_part(path: str) -> tuple[PerfectHash, np.ndarray]:
    with _open_input(path) as file:
        arrays = np.load(io.BytesIO(file.read()))
    return (
        PerfectHash.from_packed(arrays["bits"], arrays["level_sizes"]),
        arrays["slots"],
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Documents are keyed by ``doc_id`` and ``repeat``, which is 0 for an id's first row."""

    path: str
    dtype: str
    shard_files: list[str]
    shard_tokens: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store that :func:`write_token_store` committed at ``path``."""
        return cls(**{**files.read_json(spark, f"{path}/manifest.json"), "path": path})

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``repeat`` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.path}/keys")

    def get(self, doc_id: int, repeat: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or ``None``, without Spark. Reads only one index partition and the ids."""
        part = zlib.crc32(f"{doc_id}:{repeat}".encode()) % len(self.index_files)
        locations = self._locate(
            part, pa.record_batch({"doc_id": [doc_id], "repeat": [repeat]})
        )
        return self._read(locations).values if len(locations) else None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up keys in the index and read their token ids from the shards. ``repeat`` defaults to 0 if absent.

        The result has ``doc_id``, ``repeat``, ``start`` (the offset in the full token stream), ``n_tokens``, and
        ``ids`` as little-endian unsigned 32-bit integers. Null and unknown keys are dropped, and repeated keys
        are deduplicated.
        """

        def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = batch["part"].to_numpy()
                for run in _iter_run_slices(np.diff(parts) != 0):
                    yield self._locate(
                        parts[run.start], batch[run].drop_columns("part")
                    )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_starts = sizes_to_offsets(np.array(self.shard_tokens))
            for batch in batches:
                for locations in (
                    batch[chunk]
                    for chunk in slice_by_cost(
                        batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
                    )
                ):
                    token_ids = self._read(locations)
                    start = (
                        shard_starts[locations["shard"].to_numpy()]
                        + locations["offset"].to_numpy()
                    )
                    token_cols = {
                        "start": start,
                        "n_tokens": token_ids.sizes,
                        "ids": token_ids.as_binaries(),
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": locations["doc_id"],
                            "repeat": locations["repeat"],
                            **token_cols,
                        }
                    )

        ship_package(keys.sparkSession)
        repeat = F.col("repeat") if "repeat" in keys.columns else F.lit(0)
        lookup_keys = (
            keys.select(
                F.col("doc_id").cast("bigint"), repeat.cast("bigint").alias("repeat")
            )
            .dropna()
            .distinct()
        )
        by_part = lookup_keys.withColumn(
            "part", _index_part(len(self.index_files))
        ).repartition("part")
        locations = by_part.sortWithinPartitions("part").mapInArrow(
            locate_keys, _LOCATION_SCHEMA
        )
        by_shard = locations.repartition(
            max(1, len(self.shard_files)), "shard"
        ).sortWithinPartitions("shard", "offset")
        return by_shard.mapInArrow(
            read_tokens, f"{_KEY_SCHEMA}, start bigint, n_tokens bigint, ids binary"
        )

    def _locate(self, part: int, keys: pa.RecordBatch) -> pa.RecordBatch:
        """Return the keys found in an index partition, with their shard, offset and token count."""
        found, slots = np.zeros(len(keys), bool), np.zeros(len(keys), _SLOT)
        if self.index_files[part] is not None:
            perfect_hash, slot_table = _load_index_part(
                f"{self.path}/{self.index_files[part]}"
            )
            fingerprints = _compute_fingerprints(
                keys["doc_id"].to_numpy(), keys["repeat"].to_numpy()
            )
            slots = slot_table[perfect_hash.slots(fingerprints)]
            found = slots["fingerprint"] == fingerprints
        slots = slots[found]
        locations = {
            "shard": slots["shard"],
            "offset": slots["offset"],
            "n_tokens": slots["n_tokens"].astype(np.int64),
        }
        return pa.record_batch(
            {
                **{name: keys[name].filter(found) for name in ("doc_id", "repeat")},
                **locations,
            }
        )

    def _read(self, locations: pa.RecordBatch) -> Ragged:
        """Read the token ids at ``locations``, coalescing contiguous ranges into a single read."""
        shard, offset, count = (
            locations[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        itemsize = np.dtype(self.dtype).itemsize
        chunks = []
        for run in _iter_run_slices(
            (np.diff(shard) != 0) | (np.diff(offset) != count[:-1])
        ):
            with _open_input(
                f"{self.path}/{self.shard_files[shard[run.start]]}"
            ) as file:
                content = file.read_at(
                    itemsize * count[run].sum(), itemsize * offset[run.start]
                )
            chunks.append(np.frombuffer(content, self.dtype))
        token_ids = np.concatenate(chunks).astype("<u4")
        if len(token_ids) != count.sum():
            raise OSError(f"a shard of {self.path} is shorter than its index says")
        return Ragged(token_ids, sizes_to_offsets(count))


def write_token_store(
    docs: DataFrame, path: str, end_id: int, tokenizer_file: str | None = None
) -> TokenStore:
    """Encode the documents, append ``end_id`` to each, and write them to a new store in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids, such as the epochs of a data mix, are
    all written: contiguously, in descending text order, and numbered by ``repeat``. Rows with a null id cannot be
    keyed and are dropped. Empty input produces an empty store. Raises an error if the store already exists.
    """
    spark, path = docs.sparkSession, path.rstrip("/")
    encoder = Encoder(read_tokenizer(tokenizer_file))
    dtype = "<u2" if max(encoder.id_count, end_id + 1) <= 2**16 else "<u4"
    ship_package(spark)
    files.make_folder(spark, path)
    with working_space(spark):
        valid_docs = stored(select_id_and_text(docs).where(F.col("doc_id").isNotNull()))
        num_shards = max(
            get_shuffle_partitions(spark),
            math.ceil(estimate_size_bytes(valid_docs) / INPUT_BYTES_PER_SHARD),
        )
        sorted_docs = valid_docs.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id", F.desc("text"))
        write_shard = functools.partial(_write_shard, path, encoder, end_id, dtype)
        written = sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
            write_shard, f"{_LOCATION_SCHEMA}, file string"
        )
        locations = write_table(written, f"{path}/keys")

        shard_stats = (
            locations.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        num_shards = max((row["shard"] + 1 for row in shard_stats), default=0)
        shard_files = [""] * num_shards
        shard_tokens = [0] * num_shards
        for shard, file, num_tokens, _ in shard_stats:
            shard_files[shard], shard_tokens[shard] = file, num_tokens

        num_parts = max(
            1,
            num_shards,
            math.ceil(sum(row[-1] for row in shard_stats) / KEYS_PER_INDEX_PART),
        )
        by_part = (
            locations.drop("file")
            .withColumn("part", _index_part(num_parts))
            .groupBy("part")
        )
        indexed = by_part.applyInArrow(
            lambda group: _write_index_part(path, group), "part bigint, file string"
        )
        index_files = dict(indexed.collect())
    store = TokenStore(
        path,
        dtype,
        shard_files,
        shard_tokens,
        [index_files.get(part) for part in range(num_parts)],
    )
    files.write_json(spark, f"{path}/manifest.json", asdict(store))
    return store


def _write_shard(
    path: str,
    encoder: Encoder,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's sorted documents to a new shard file and yield their locations."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = (
        files.generate_unique_name(f"shard_{first_batch['shard'][0].as_py():06d}")
        + ".ids"
    )
    tokens_written, last_id, next_repeat = 0, None, 0
    with _open_output(f"{path}/{file_name}") as file:
        for batch in (
            source[chunk]
            for source in chain([first_batch], batches)
            for chunk in slice_by_bytes(source["text"])
        ):
            token_ids, doc_ids = (
                encoder.encode(batch["text"]),
                batch["doc_id"].to_numpy(),
            )
            file.write(
                np.insert(token_ids.values.astype(dtype), token_ids.bounds[1:], end_id)
            )
            offsets = (
                tokens_written + token_ids.bounds + np.arange(len(token_ids.bounds))
            )
            repeats = (
                np.arange(len(batch))
                - doc_ids.searchsorted(doc_ids)
                + next_repeat * (doc_ids == last_id)
            )
            locations = {
                "shard": batch["shard"],
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "repeat": repeats,
                    **locations,
                    "file": [file_name] * len(batch),
                }
            )
            tokens_written, last_id, next_repeat = (
                offsets[-1],
                doc_ids[-1],
                repeats[-1] + 1,
            )
    encoder.forget()


def _write_index_part(path: str, locations: pa.Table) -> pa.Table:
    fingerprints = _compute_fingerprints(
        locations["doc_id"].to_numpy(), locations["repeat"].to_numpy()
    )
    perfect_hash = PerfectHash.build(fingerprints)
    slots = np.zeros(len(locations), _SLOT)
    slot_indices = perfect_hash.slots(fingerprints)
    slots["fingerprint"][slot_indices] = fingerprints
    for name in ("shard", "offset", "n_tokens"):
        slots[name][slot_indices] = locations[name].to_numpy()

    part = locations["part"][0].as_py()
    buffer = io.BytesIO()
    name = files.generate_unique_name(f"index_{part:06d}") + ".npz"
    np.savez(
        buffer,
        bits=perfect_hash.packed,
        level_sizes=perfect_hash.level_sizes,
        slots=slots,
    )
    with _open_output(f"{path}/{name}") as file:
        file.write(buffer.getvalue())
    return pa.table({"part": [part], "file": [name]})
