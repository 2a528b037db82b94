"""Document scoring with a hidden Markov language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. The hidden states emit *symbols*: the end token,
one symbol for each of the most common words, and classes that bucket all other words by their first and last byte.
Within a class, word probabilities use add-one smoothed corpus counts, with one count per class reserved for unseen words.
The model is therefore a proper distribution over texts that covers the full vocabulary with a fixed-size dense part.

:func:`score_documents` trains and scores in one job. To train once on trusted texts and score other corpora later,
use :meth:`LanguageModel.train` and :func:`score_with`. Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.llm.documents import (
    select_id_and_text,
    keeps_only_result,
    map_slices,
    deduplicate_by_id,
    working_space,
)
from millweir.llm.hidden_markov import HiddenMarkovModel
from millweir.llm.texts import SLICE_BYTES, Ragged, Words, slice_by_bytes
from millweir.operators.joins import salted_join
from millweir.sources import files
from millweir.sources.scratch import materialize

_END, _CLASSES = 0, 1021
_SEGMENT_SYMBOLS = 256
_SEED_SYMBOLS = 1000
_SUMS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, within_classes double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    The ``own_symbols`` most common words with at least ``min_count`` occurrences get their own emission
    probabilities. Words that account for at least ``1 / broadcast_words`` of the training tokens are looked up in a
    broadcast table, which therefore has at most ``broadcast_words`` entries. All rarer words are looked up with a
    join, where none of them is a hot key; the setting doesn't affect any counts.
    """

    states: int = 16
    iterations: int = 5
    own_symbols: int = 16_000
    min_count: int = 10
    broadcast_words: int = 1 << 21
    seed: int = 0

    def __post_init__(self) -> None:
        if 1 + _CLASSES + self.own_symbols > 2**16:
            raise ValueError("symbols are stored in 16 bits")


def _words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes of each text and the class symbol of each word."""
    words = Words.of(pc.ascii_lower(texts))
    boundary_bytes = (
        words.data[words.starts].astype(np.int32) << 8 | words.data[words.ends - 1]
    )
    return Ragged(words.hashes().values.view(np.int64), words.bounds), (
        1 + boundary_bytes % _CLASSES
    ).astype(np.int16)


def _count_words(train_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, classes = _words(batch["text"])
        codes, unique_words = pd.factorize(words.values)
        word_classes = np.zeros(len(unique_words), np.int16)
        word_classes[codes] = classes
        return pa.record_batch(
            {"word": unique_words, "class": word_classes, "count": np.bincount(codes)}
        )

    partial_counts = map_slices(
        train_df,
        count_batch,
        "word bigint, class smallint, count bigint",
        max_bytes=4 * SLICE_BYTES,
    )
    return materialize(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Word count statistics broadcast to tasks. ``masses`` holds the add-one smoothed count of each symbol."""

    tokens: int
    distinct: int
    texts: int
    frequent: pd.Index
    log_counts: np.ndarray
    own_symbols: int
    masses: np.ndarray

    @classmethod
    def of(
        cls, counts: DataFrame, n_texts: int, settings: ModelSettings
    ) -> _Vocabulary:
        by_class = (
            counts.groupBy("class")
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
            .toArrow()
        )
        class_tokens = by_class["tokens"].to_numpy()
        class_words = by_class["words"].to_numpy()
        n_tokens = int(class_tokens.sum()) + n_texts
        vocab_size = int(class_words.sum()) + (n_texts > 0)

        frequent_words = counts.where(
            F.col("count") >= n_tokens / settings.broadcast_words
        ).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        frequencies = frequent_words["count"].to_numpy()
        n_word_symbols = min(
            settings.own_symbols, int((frequencies >= settings.min_count).sum())
        )

        masses = np.concatenate(
            [[n_texts + 1.0], np.ones(_CLASSES), frequencies[:n_word_symbols] + 1]
        )
        masses[by_class["class"].to_numpy()] += class_tokens + class_words
        np.subtract.at(
            masses,
            frequent_words["class"].to_numpy()[:n_word_symbols],
            frequencies[:n_word_symbols] + 1,
        )
        return cls(
            n_tokens,
            vocab_size,
            n_texts,
            pd.Index(frequent_words["word"].to_numpy()),
            np.log10(frequencies + 1),
            n_word_symbols,
            masses,
        )

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode each text as symbols, with partial sums over frequent words and the ``rare`` words to look up later."""
        words, classes = _words(batch["text"])
        rank = self.frequent.get_indexer(words.values)
        uses_class_symbol = (rank < 0) | (rank >= self.own_symbols)
        log_counts = np.append(self.log_counts, 0.0)[rank]
        symbols = np.where(uses_class_symbol, classes, 1 + _CLASSES + rank).astype(
            "<u2"
        )
        sequences = Ragged(
            np.insert(symbols, words.bounds[1:], _END),
            words.bounds + np.arange(len(words.bounds)),
        )
        columns = {
            "symbols": sequences.as_binaries(),
            "n_tokens": sequences.sizes,
            "n_known": words.counts(rank >= 0) + (self.texts > 0),
            "log_counts": words.sums(log_counts) + np.log10(self.texts + 1),
            "within_classes": words.sums(
                (log_counts - np.log10(self.masses)[classes]) * uses_class_symbol
            ),
            "rare": words.where(rank < 0).as_lists(),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "held_out": batch["held_out"], **columns}
        )


def _initialize_model(
    train_df: DataFrame, prior: np.ndarray, settings: ModelSettings
) -> HiddenMarkovModel:
    """Seed each state's emissions from a random text and favor self-transitions, to speed up convergence."""
    prefix = F.substring("symbols", 1, 2 * _SEED_SYMBOLS).alias("symbols")
    is_short = (F.col("n_tokens") < _SEED_SYMBOLS // 4).alias("short")
    seed_candidates = train_df.select(
        prefix, is_short, F.xxhash64("doc_id", F.lit(settings.seed)).alias("key")
    )
    counts = HiddenMarkovModel(
        np.zeros((2 + settings.states + len(prior), settings.states))
    )
    counts.transitions[:] = 10 * settings.states * np.eye(settings.states)
    for state, row in enumerate(
        seed_candidates.orderBy("short", "key").take(settings.states)
    ):
        symbols = np.frombuffer(row["symbols"], "<u2")
        counts.emissions[:, state] = (
            np.bincount(symbols, minlength=len(prior)) * prior.sum() / len(symbols)
        )
    return counts.normalised(prior)


def _compute_expected_counts(
    train_df: DataFrame, model: HiddenMarkovModel
) -> HiddenMarkovModel:
    """Run the E-step on each partition, then sum the expected counts across partitions by table row."""
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(model)
    state_cols = [f"state_{state}" for state in range(model.table.shape[1])]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_model.value.table.shape)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["symbols"], SLICE_BYTES // 4):
                sequences = Ragged.of_bytes(batch["symbols"][row_slice], "<u2")
                counts += broadcast_model.value.expected_counts(
                    sequences, _SEGMENT_SYMBOLS
                ).table
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                **dict(zip(state_cols, counts[nonzero_rows].T.astype(np.float32))),
            }
        )

    partial_counts = train_df.select("symbols").mapInArrow(
        run_e_step, ", ".join(["row bigint", *(f"{col} float" for col in state_cols)])
    )
    total_counts = (
        partial_counts.groupBy("row")
        .agg(*(F.sum(col).alias(col) for col in state_cols))
        .toArrow()
    )
    broadcast_model.destroy()
    table = np.zeros(model.table.shape)
    table[total_counts["row"].to_numpy()] = np.column_stack(
        [total_counts[col].to_numpy() for col in state_cols]
    )
    return HiddenMarkovModel(table)


def _run_baum_welch(
    train_df: DataFrame, vocabulary: _Vocabulary, settings: ModelSettings
) -> HiddenMarkovModel:
    prior = vocabulary.masses / vocabulary.masses.sum() * len(vocabulary.masses)
    model = _initialize_model(train_df, prior, settings)
    for _ in range(settings.iterations):
        model = _compute_expected_counts(train_df, model).normalised(prior)
    return model


def _aggregate_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each document's rare words that were seen in training, and sum their log counts.

    A word that is rare in training can still be frequent in held-out texts, so the join is salted to handle skew.
    """
    rare_words = encoded.select("doc_id", F.explode("rare").alias("word"))
    known_words = salted_join(rare_words, counts.drop("class"), ["word"], "inner")
    aggregates = F.count("*").alias("rare_known"), F.sum(
        F.log10(F.col("count") + 1)
    ).alias("rare_log_counts")
    return known_words.groupBy("doc_id").agg(*aggregates)


def _encode_documents(docs: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"doc_id bigint, held_out boolean, symbols binary, {_SUMS_SCHEMA}, rare array<bigint>"
    return materialize(
        map_slices(docs, lambda batch: broadcast_vocab.value.encode(batch), schema)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` is a table of all training words; the other fields are bounded in size."""

    counts: DataFrame
    vocabulary: _Vocabulary
    chain: HiddenMarkovModel

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Train on all documents, as in :func:`score_documents`, and save the model to a new directory."""
        spark = docs.sparkSession
        with working_space(spark):
            model, _ = _fit(docs, F.lit(False), settings)
            model.counts.write.parquet(f"{path}/counts")
        payload = {
            "settings": asdict(settings),
            "texts": model.vocabulary.texts,
            "chain": model.chain.table.tolist(),
        }
        files.write_json(spark, f"{path}/model.json", payload)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model saved at ``path`` by a completed :meth:`train` call."""
        payload = files.read_json(spark, f"{path}/model.json")
        counts = spark.read.parquet(f"{path}/counts")
        vocabulary = _Vocabulary.of(
            counts, payload["texts"], ModelSettings(**payload["settings"])
        )
        return cls(counts, vocabulary, HiddenMarkovModel(np.array(payload["chain"])))


def _flag_held_out(docs: DataFrame, held_out: Column) -> DataFrame:
    return select_id_and_text(
        deduplicate_by_id(docs), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )


def _fit(
    docs: DataFrame, held_out: Column, settings: ModelSettings
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the documents that aren't held out, and return it with all documents encoded as symbols."""
    flagged_docs = _flag_held_out(docs, held_out)
    is_train = ~F.col("held_out")
    counts = _count_words(flagged_docs.where(is_train).select("text"))
    vocabulary = _Vocabulary.of(counts, flagged_docs.where(is_train).count(), settings)
    encoded = _encode_documents(flagged_docs, vocabulary)
    return (
        LanguageModel(
            counts,
            vocabulary,
            _run_baum_welch(encoded.where(is_train), vocabulary, settings),
        ),
        encoded,
    )


def _score_documents(model: LanguageModel, encoded: DataFrame) -> DataFrame:
    broadcast_hmm = encoded.sparkSession.sparkContext.broadcast(model.chain)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        log_likelihoods = broadcast_hmm.value.log10_likelihoods(
            Ragged.of_bytes(batch["symbols"], "<u2")
        )
        return batch.drop_columns("symbols").append_column(
            "of_symbols", pa.array(log_likelihoods)
        )

    schema = f"doc_id bigint, held_out boolean, {_SUMS_SCHEMA}, of_symbols double"
    scored = map_slices(
        encoded.drop("rare"), score_batch, schema, "symbols", 4 * SLICE_BYTES
    )
    rare_sums = _aggregate_rare_words(encoded, model.counts)
    scored = scored.join(rare_sums, "doc_id", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    log_unigram_total = float(
        np.log10(model.vocabulary.tokens + model.vocabulary.distinct + 1)
    )
    score = F.col("of_symbols") + F.col("within_classes") + F.col("rare_log_counts")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.col("rare_log_counts")
            - F.col("n_tokens") * log_unigram_total
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


@keeps_only_result
def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on all documents where ``held_out`` is false or null, then score every document.

    ``score`` is the model's log10 probability of the whole text, and ``perplexity`` is its per-token perplexity.
    ``base_score`` is the log10 probability under an add-one unigram baseline. ``n_tokens`` includes the end token,
    ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text consists of just the end token. With no training texts, all symbols are equally likely.
    Ids are handled by :func:`~millweir.llm.documents.deduplicate_by_id`.
    """
    return _score_documents(*_fit(docs, held_out, settings))


@keeps_only_result
def score_with(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents with a trained model, returning the columns of :func:`score_documents` except ``held_out``."""
    return _score_documents(
        model, _encode_documents(_flag_held_out(docs, F.lit(True)), model.vocabulary)
    ).drop("held_out")
