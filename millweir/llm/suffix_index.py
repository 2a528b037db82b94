"""Incremental index of sparse suffix arrays for finding where a new batch may duplicate earlier text.

Minimizer sampling (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015): only one suffix per
window of text is indexed. This suffix, the window's *anchor*, depends only on the window's content. Identical windows
therefore have identical anchors, so no full-window match is missed while only about one suffix in 35 is stored.

Logarithmic merging (Bentley and Saxe, 1980): each batch becomes a new level, and two levels with the same number of
batches are merged. So n batches produce at most about log2(n) levels, and a suffix is rewritten that many times.

Each level is a Parquet table of suffixes, bucketed into shards and sorted by their leading bytes. All levels use the
same bucketing, so joining or merging them requires no shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millweir.llm.documents import select_id_and_text
from millweir.llm.texts import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    Ragged,
    sliding_uint64,
    first_occurrences,
    ranges,
    substrings,
)
from millweir.operators.joins import lookup_join
from millweir.operators.layout import repartition_for_parallelism
from millweir.session import ship_package, get_shuffle_partitions
from millweir.sources import files
from millweir.sources.scratch import materialize

_SUFFIX_SCHEMA = "prefix binary, salt int, doc_id bigint, site bigint, shared boolean"
_LEVEL_SCHEMA = f"{_SUFFIX_SCHEMA}, tie boolean"
_RUN_KEY_COLUMNS = ["prefix", "salt"]
_NUM_SALTS = 1 << 12
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Sampling:
    """Minimizer sampling: each ``window``-byte window is indexed by a suffix whose first ``depth`` bytes lie in it.

    Consecutive windows usually share an anchor. Such a run of windows is a *site*, packed into a 64-bit integer:
    the start offset of its first window (high 32 bits), the number of windows (16 bits), and the anchor's offset
    within the first window, called the *lead* (low 16 bits).
    """

    window: int = 100
    depth: int = 32

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= self.window < 2**15:
            raise ValueError("need 8 <= depth <= window < 32768")

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.window - self.depth + 1

    def anchors(self, byte_ngrams: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the anchor of each window starting in a range: the leftmost position with the lowest 8-byte hash."""
        ranks = (byte_ngrams[start : end + self.choices - 1] * GOLDEN_GAMMA) >> 16 << 16
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        n_covered = 1
        while n_covered < self.choices:
            step = min(n_covered, self.choices - n_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered = n_covered + step
        return (ranks & 0xFFFF).view(np.int64) + start

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchor suffixes of all windows in the documents, processing the text in 1 MB chunks.

        When a prefix repeats within a chunk, its later suffixes get a ``salt`` that spreads them across shards.
        This limits skew: a very frequent passage adds at most one unsalted row per chunk to its own shard.
        """
        for batch in batches:
            text_bytes = Ragged.of_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            byte_ngrams, total_windows = (
                sliding_uint64(text_bytes.values),
                len(text_bytes.values) - self.window + 1,
            )
            tail_sizes = np.minimum(text_bytes.sizes, self.window - 1)
            crosses_boundary = np.zeros(len(text_bytes.values), bool)
            crosses_boundary[ranges(text_bytes.bounds[1:] - tail_sizes, tail_sizes)] = (
                True
            )
            for chunk_start in range(0, total_windows, SLICE_BYTES):
                chunk_end = min(chunk_start + SLICE_BYTES, total_windows)
                block_starts = range(chunk_start, chunk_end, _WINDOWS_PER_BATCH)
                anchors = np.concatenate(
                    [
                        self.anchors(
                            byte_ngrams, pos, min(pos + _WINDOWS_PER_BATCH, chunk_end)
                        )
                        for pos in block_starts
                    ]
                )
                anchors[crosses_boundary[chunk_start:chunk_end]] = -1
                starts = np.flatnonzero(np.diff(anchors, prepend=-2))
                n_windows = np.diff(starts, append=len(anchors))
                is_valid = anchors[starts] >= 0
                anchors = anchors[starts[is_valid]]
                starts = starts[is_valid] + chunk_start
                n_windows = n_windows[is_valid]

                row_indices = text_bytes.bounds.searchsorted(starts, "right") - 1
                prefixes = substrings(text_bytes.values, anchors, self.depth)
                codes = pc.dictionary_encode(prefixes).indices.to_numpy()
                columns = {
                    "prefix": prefixes.cast(pa.binary()),
                    "salt": np.where(
                        first_occurrences(codes), 0, 1 + starts % _NUM_SALTS
                    ).astype(np.int32),
                    "doc_id": doc_ids[row_indices],
                    "site": (starts - text_bytes.bounds[row_indices]) << 32
                    | n_windows << 16
                    | (anchors - starts),
                    "shared": np.bincount(codes)[codes] > 1,
                }
                yield pa.record_batch(columns)


class SuffixIndex:
    """A multi-level suffix index stored in a folder. Reopening the folder resumes the index with its saved settings.

    Within a level, the first suffix with a given prefix is its *head* and the others are *ties*. Heads are unique,
    so joins between them do not fan out. Choose ``shards`` so that one task can process a shard of the largest
    level; it defaults to the number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sampling: Sampling = Sampling(),
        shards: int | None = None,
    ):
        self._spark, self._path = spark, path.rstrip("/")
        shards = shards or get_shuffle_partitions(spark)
        initial_state = {
            "sampling": asdict(sampling),
            "shards": shards,
            "version": 0,
            "levels": [],
        }
        self._state = (
            files.read_last_json(spark, f"{self._path}/_versions") or initial_state
        )
        self._own: dict[str, files.ManagedFolder] = {}
        self.sampling = Sampling(**self._state["sampling"])

    @property
    def level_sizes(self) -> list[int]:
        """Number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def add(self, batch: DataFrame) -> DataFrame:
        """Index documents with new, unique ids and return the resulting *seeds*.

        A seed is a suffix that shares its prefix with another suffix, given as ``doc_id``, ``site`` and
        ``prefix_hash``. The result contains all seeds in the batch and the earlier heads they match; use
        :meth:`ties_of` for the rest. Pending merges run first, so a job does not pay for one after its last batch.
        """
        ship_package(self._spark)
        self._merge_equal_levels()
        suffixes = repartition_for_parallelism(select_id_and_text(batch)).mapInArrow(
            self.sampling.suffixes, _SUFFIX_SCHEMA
        )
        new_level = self._write_level(
            suffixes.repartition(self._state["shards"], *_RUN_KEY_COLUMNS), batches=1
        )

        new_suffixes = self._read([new_level])
        seeds = new_suffixes.where("shared").select("prefix", "doc_id", "site")
        if self._state["levels"]:
            position = F.struct("doc_id", "site")
            existing_heads = (
                self._read(self._state["levels"])
                .where("NOT tie")
                .select(*_RUN_KEY_COLUMNS, position.alias("earlier"))
            )
            matched_heads = (
                new_suffixes.where("NOT tie")
                .hint("merge")
                .join(existing_heads, _RUN_KEY_COLUMNS)
            )
            seeds = seeds.unionByName(
                matched_heads.select("prefix", F.inline(F.array(position, "earlier")))
            )
        seeds = materialize(
            seeds.select("doc_id", "site", F.xxhash64("prefix").alias("prefix_hash"))
        )
        self._publish([*self._state["levels"], new_level])
        return seeds

    def ties_of(self, seeds: DataFrame) -> DataFrame:
        """Return the ties from all levels that share a prefix with any seed, with the same schema as ``seeds``."""
        ties = self._read(self._state["levels"]).where("tie")
        ties = ties.select("doc_id", "site", F.xxhash64("prefix").alias("prefix_hash"))
        return lookup_join(
            ties, seeds.select("prefix_hash").distinct(), ["prefix_hash"], "semi"
        )

    def _merge_equal_levels(self) -> None:
        """Merge the newest levels when their batch counts are equal, combining cascading merges into one pass."""
        levels, n_to_merge = self._state["levels"], 1
        while n_to_merge < len(levels) and levels[-n_to_merge - 1]["batches"] == sum(
            self.level_sizes[-n_to_merge:]
        ):
            n_to_merge += 1
        if n_to_merge > 1:
            merged_level = self._write_level(
                self._read(levels[-n_to_merge:]), sum(self.level_sizes[-n_to_merge:])
            )
            self._publish([*levels[:-n_to_merge], merged_level])
            for name in (
                level["name"]
                for level in levels[-n_to_merge:]
                if level["name"] in self._own
            ):
                self._own.pop(name).remove()

    def _write_level(self, suffixes: DataFrame, batches: int) -> dict:
        window_spec = Window.partitionBy(*_RUN_KEY_COLUMNS).orderBy("doc_id", "site")
        is_tie = (F.col("salt") != 0) | F.lag("site").over(window_spec).isNotNull()
        is_shared = (
            F.col("shared") | is_tie | F.lead("site").over(window_spec).isNotNull()
        )
        flagged_df = suffixes.withColumns({"shared": is_shared, "tie": is_tie})
        folder = files.ManagedFolder(self._spark, self._path, "level")
        self._own[folder.name] = folder
        writer = flagged_df.write.bucketBy(
            self._state["shards"], *_RUN_KEY_COLUMNS
        ).sortBy(*_RUN_KEY_COLUMNS)
        writer.saveAsTable(folder.name, "parquet", path=folder.path, compression="zstd")
        self._spark.sql(f"DROP TABLE {folder.name}")
        return {"name": folder.name, "batches": batches}

    def _read(self, levels: list[dict]) -> DataFrame:
        return functools.reduce(
            DataFrame.unionByName, (self._read_level(level["name"]) for level in levels)
        )

    def _read_level(self, name: str) -> DataFrame:
        """Read a level via a short-lived external table, since Spark only gets bucketing metadata from the catalog."""
        table_name = files.generate_unique_name("level")
        key_cols = ", ".join(_RUN_KEY_COLUMNS)
        bucket_spec = f"CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {self._state['shards']} BUCKETS"
        location = f"{self._path}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _publish(self, levels: list[dict]) -> None:
        self._state = {
            **self._state,
            "levels": levels,
            "version": self._state["version"] + 1,
        }
        files.write_json(
            self._spark,
            f"{self._path}/_versions/{self._state['version']:012d}.json",
            self._state,
        )
