"""A person-name detector trained on annotated texts, so it can find names that are not in any list.

Each word is classified using its spelling, adjacent words, surrounding punctuation and a *lexicon*
that records whether it is a known name and how common it is in lower case. The lexicon covers every
lower-case word found in at least two texts. Some are names, so it stores keyed hashes, never plaintext.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millweir.functions import spans
from millweir.functions.arrays import bind
from millweir.operators.classifier import HashedFeatureClassifier, hash_features
from millweir.operators.findings import WordType, pick_words_by_rows
from millweir.operators.joins import lookup_join
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.session import get_shuffle_partitions
from millweir.sources import files
from millweir.sources.scratch import materialize

MAX_TRAINING_TEXTS = 200_000

_LEXICON_SCHEMA = "entry binary, kind string"
_LISTED = "listed"
_LIKELY, _PLAUSIBLE = 0.5, 0.2


def _shape(word_column: str) -> Column:
    """Return the case pattern of a word's first two letters: ``Xx``, ``XX``, ``xx`` and so on."""
    letters = (F.substring(word_column, position, 1) for position in (1, 2))
    return F.concat(
        *(F.when(letter == F.lower(letter), "x").otherwise("X") for letter in letters)
    )


def _digest(key: str, word: Column) -> Column:
    return F.unhex(F.left(F.sha2(F.concat(F.lit(key), word), 256), F.lit(20)))


@dataclass(frozen=True)
class _Lexicon:
    """A mapping from ``entry``, a lower-cased word hashed with ``key``, to its category ``kind``."""

    entries: DataFrame
    key: str = field(repr=False)

    @classmethod
    def of(cls, texts: DataFrame, known_names: DataFrame | None) -> _Lexicon:
        """Build a lexicon from texts and known names. Labels aren't needed, so unlabelled texts also contribute."""
        words = texts.select(
            F.explode(F.array_distinct(spans.extract_words("text"))).alias("word")
        )
        doc_frequencies = (
            words.where(F.col("word") == F.lower("word"))
            .groupBy("word")
            .count()
            .where(F.col("count") > 1)
        )
        word_kinds = doc_frequencies.select(
            "word", F.when(F.col("count") > 4, "common").otherwise("rare").alias("kind")
        )
        if known_names is not None:
            word_kinds = word_kinds.union(
                known_names.select(F.lower("name"), F.lit(_LISTED))
            )
        key = secrets.token_hex(16)
        kind = F.concat_ws(",", F.sort_array(F.collect_set("kind"))).alias("kind")
        return cls(
            materialize(
                word_kinds.groupBy(_digest(key, F.col("word")).alias("entry")).agg(kind)
            ),
            key,
        )

    def with_word_kind(self, words: DataFrame) -> DataFrame:
        """Add the ``word_kind`` of each ``word``, or null if it is not in the lexicon."""
        hashed = words.withColumn("entry", _digest(self.key, F.lower("word")))
        return lookup_join(
            hashed,
            self.entries.toDF("entry", "word_kind"),
            ["entry"],
            confidential=True,
        ).drop("entry")


def _build_word_features(
    texts: DataFrame, lexicon: _Lexicon, labels: Column
) -> DataFrame:
    """Explode each ``(digest, text)`` into one row per word, with hashed features in ``clues``.

    Rows also have ``word_no``, ``label`` and ``word_kind``. The lexicon is joined once; features of
    adjacent words then come from a window partitioned by text.
    """
    words, separators = F.col("words"), F.col("gaps")
    for name, expr in (
        ("words", spans.extract_words("text")),
        ("gaps", spans.extract_word_separators("text")),
    ):
        texts = with_column_computed_once(texts, name, expr)

    def build_context(word: Column, i: Column) -> Column:
        return F.struct(
            i.alias("word_no"),
            word.alias("word"),
            F.get("labels", i).alias("label"),
            F.right(F.get(separators, i), F.lit(2)).alias("before"),
            F.left(F.get(separators, i + 1), F.lit(2)).alias("after"),
        )

    tokens = with_column_computed_once(texts, "labels", labels).select(
        "digest", F.inline(F.transform(words, build_context))
    )
    text_window = Window.partitionBy("digest").orderBy("word_no")
    context_columns = {}
    for name, offset_fn in (("last", F.lag), ("next", F.lead)):
        context_columns |= {
            name: offset_fn("word", 1, "").over(text_window),
            f"{name}_kind": offset_fn("word_kind").over(text_window),
        }
    tokens = lexicon.with_word_kind(tokens).withColumns(context_columns)
    tokens = tokens.withColumns(
        {f"{name}_shape": _shape(name) for name in ("last", "word", "next")}
    )
    features = {
        "kind": ["word_kind"],
        "word": ["word_kind", "word_shape"],
        "length": [F.least(F.length("word"), F.lit(12)).cast("string")],
        **{
            f"ending{length}": [F.lower(F.right("word", F.lit(length)))]
            for length in (2, 3)
        },
        "before": ["before", "word_shape"],
        "after": ["after", "word_shape"],
        "last_word": ["last"],
        "next_word": ["next"],
        "last": ["last_kind", "last_shape"],
        "next": ["next_kind", "next_shape"],
        "next_ending": [
            "word_shape",
            "after",
            "next_shape",
            F.lower(F.right("next", F.lit(2))),
        ],
        "shapes": ["last_shape", "word_shape", "next_shape"],
    }
    return tokens.select(
        "digest",
        "word_no",
        "label",
        "word_kind",
        hash_features(features).alias("clues"),
    )


def _word_labels() -> Column:
    """Label each of ``words`` by whether it overlaps a ``marked`` span. The spans need not be sorted."""
    words = F.col("words")
    word_spans = bind(
        F.transform(words, lambda _, i: i),
        lambda indices: spans.word_spans(F.col("text"), words, indices),
    )
    return spans.overlap_flags(
        word_spans, F.filter("marked", lambda span: span["start_pos"] < span["end_pos"])
    )


class NameDetector(WordType):
    """A trained classifier and its lexicon, usable wherever a finding type is expected."""

    def __init__(self, classifier: HashedFeatureClassifier, lexicon: _Lexicon):
        self._classifier = classifier
        self._lexicon = lexicon

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_column: str,
        spans_column: str,
        known_names: DataFrame | None = None,
        max_texts: int = MAX_TRAINING_TEXTS,
    ) -> NameDetector:
        """Train on the distinct rows where ``spans_column`` is not null.

        With no labelled rows, detection falls back to ``known_names`` alone. With more than ``max_texts``,
        a deterministic random sample is used. The lexicon is built from all rows.
        """
        texts = repartition_for_parallelism(
            examples.select(
                F.col(text_column).alias("text"), F.col(spans_column).alias("marked")
            )
        )
        lexicon = _Lexicon.of(texts, known_names)
        labelled = (
            texts.dropna().distinct().withColumn("digest", F.xxhash64("text", "marked"))
        )
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        sample = (
            labelled.orderBy("digest")
            .limit(max_texts)
            .repartition(num_partitions, "digest")
        )
        word_features = _build_word_features(sample, lexicon, _word_labels())
        return cls(
            HashedFeatureClassifier.train(word_features, penalty=0.3, iterations=20),
            lexicon,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a new directory.

        The lexicon key allows testing whether a word occurs in the training texts, so treat it as equally sensitive.
        """
        self._lexicon.entries.write.parquet(f"{path}/lexicon")
        files.write_json(spark, f"{path}/lexicon_key.json", self._lexicon.key)
        self._classifier.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NameDetector:
        """Load a detector written by :meth:`save`."""
        entries = spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon")
        lexicon = _Lexicon(entries, files.read_json(spark, f"{path}/lexicon_key.json"))
        return cls(HashedFeatureClassifier.load(spark, path), lexicon)

    def with_picked_words(
        self, df: DataFrame, text_column: str, words_column: str, output_column: str
    ) -> DataFrame:
        return pick_words_by_rows(df, text_column, output_column, self._name_words)

    def _name_words(self, texts: DataFrame) -> DataFrame:
        word_features = _build_word_features(
            texts, self._lexicon, labels=F.array().cast("array<boolean>")
        )
        if not self._classifier.weights:
            return word_features.where(F.col("word_kind").contains(_LISTED))
        return _select_name_words(self._classifier.with_chance(word_features))


def _select_name_words(scored: DataFrame) -> DataFrame:
    """Select words scoring above ``_LIKELY``, plus adjacent words scoring above ``_PLAUSIBLE``.

    Adjacent words get a lower threshold because names tend to span several words.
    """
    grouped = scored.where(F.col("chance") > _PLAUSIBLE).groupBy("digest")
    candidates = F.col("found")

    def is_name(word: Column, i: Column) -> Column:
        context = F.array(F.get(candidates, i - 1), word, F.get(candidates, i + 1))
        adjacent = F.filter(
            context,
            lambda candidate: F.abs(candidate["word_no"] - word["word_no"]) <= 1,
        )
        return F.exists(adjacent, lambda candidate: candidate["chance"] > _LIKELY)

    candidates_per_text = grouped.agg(
        F.sort_array(F.collect_list(F.struct("word_no", "chance"))).alias("found")
    )
    return candidates_per_text.select("digest", F.inline(F.filter(candidates, is_name)))
