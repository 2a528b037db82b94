"""Secret scanning with a random forest that filters false positives out of high-recall candidates."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.spans import replace_spans
from millweir.llm.documents import get_path_column, with_text
from millweir.llm.secret_candidates import (
    COMMON_WORDS,
    context_features,
    find_candidates,
    shape_features,
    split_words,
)
from millweir.operators.joins import lookup_join
from millweir.operators.layout import cached, stored
from millweir.session import ship_package
from millweir.sources import files
from millweir.sources.scratch import materialize

MAX_TRAINING_FINDINGS = 20_000

_CONTEXT_HASH_BUCKETS = 256
_MIN_WORD_FINDINGS = 3


def _with_features(candidates: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    def compute_shape_features(values: pa.Array) -> pa.Array:
        return pa.array(
            [shape_features(value, dictionary) for value in values.to_pylist()],
            pa.list_(pa.float64()),
        )

    ship_package(candidates.sparkSession)
    hasher = HashingTF(
        inputCol="clues",
        outputCol="hashed",
        numFeatures=_CONTEXT_HASH_BUCKETS,
        binary=True,
    )
    hashed_df = hasher.transform(
        candidates.withColumn("clues", F.array_compact(context_features()))
    )
    features = F.concat(
        F.arrow_udf(compute_shape_features, "array<double>")("value"),
        vector_to_array("hashed"),
    )
    return hashed_df.withColumn("features", array_to_vector(features)).drop(
        "clues", "hashed"
    )


@dataclass(frozen=True)
class SecretScanner:
    """Random forest classifier for candidate secrets.

    Features include length, character transitions, dictionary coverage, path and neighbouring words. Training
    requires both positive and negative examples. Without a trained model, every candidate is treated as a secret.
    """

    forest: RandomForestClassificationModel | None = None
    dictionary: frozenset[str] = COMMON_WORDS

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        *,
        max_findings: int = MAX_TRAINING_FINDINGS,
        trees: int = 40,
        depth: int = 10,
    ) -> SecretScanner:
        """Train a scanner on :func:`find_candidates` rows manually labelled with a boolean ``is_secret`` column.

        Unlabelled and duplicate rows are dropped. If more than ``max_findings`` remain, a deterministic random
        sample of that size is used. Words that appear in the context of several findings are added to the
        dictionary. Candidate values are never written out or stored in the model.
        """
        input_cols = ["path", "kind", "value", "before", "after"]
        labelled_df = findings.select(
            *input_cols, F.col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        sample = (
            labelled_df.distinct()
            .orderBy(F.xxhash64(*input_cols), "label")
            .limit(max_findings)
        )
        with cached(sample.repartition(4)) as sample:
            if sample.select("label").distinct().count() < 2:
                return cls()
            context_words = sample.select(
                F.explode(
                    F.array_union(split_words("before"), split_words("after"))
                ).alias("word")
            )
            frequent_words = (
                context_words.groupBy("word")
                .count()
                .where(F.col("count") >= _MIN_WORD_FINDINGS)
                .collect()
            )
            dictionary = COMMON_WORDS | {row["word"] for row in frequent_words}
            classifier = RandomForestClassifier(
                numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
            )
            with cached(
                _with_features(sample, dictionary).select("features", "label")
            ) as training_df:
                return cls(classifier.fit(training_df), dictionary)

    def scan(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify every candidate in the documents, without a shuffle.

        The result has ``doc_id``, ``path``, ``kind``, ``start_pos``, ``end_pos``, the model's ``probability``, and
        ``is_secret``, which is true when the probability is at least ``threshold``. Candidate values are omitted.
        See :func:`~millweir.llm.secret_candidates.find_candidates` for edge cases.
        """
        candidates = find_candidates(docs)
        probability = F.lit(1.0)
        if self.forest is not None:
            candidates = self.forest.transform(
                _with_features(candidates, self.dictionary)
            )
            probability = vector_to_array("probability")[1]
        prediction_cols = probability.alias("probability"), (
            probability >= threshold
        ).alias("is_secret")
        return candidates.select(
            "doc_id", "path", "kind", "start_pos", "end_pos", *prediction_cols
        )

    def redact(
        self, docs: DataFrame, threshold: float = 0.5, mask: str = "[secret]"
    ) -> DataFrame:
        """Replace each secret detected by :meth:`scan` with ``mask``, preserving all rows and columns.

        Spans are joined back on a hash of path and text, so rows with null or duplicate ids are redacted like any
        other row, and copies of a heavily duplicated file are spread across tasks. A null text stays null.
        """
        join_key = files.generate_unique_name("file")
        spans_col = files.generate_unique_name("spans")
        keyed_df = stored(docs).withColumn(
            join_key, F.xxhash64(get_path_column(docs), "text")
        )
        secrets = self.scan(
            keyed_df.withColumn("doc_id", F.col(join_key)), threshold
        ).where("is_secret")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start_pos", "end_pos"))
        ).alias(spans_col)
        joined_df = lookup_join(
            keyed_df,
            materialize(
                secrets.groupBy(F.col("doc_id").alias(join_key)).agg(sorted_spans)
            ),
            [join_key],
        )
        return with_text(
            joined_df,
            replace_spans(F.col("text"), F.col(spans_col), lambda value: F.lit(mask)),
        ).drop(join_key, spans_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scanner to a new folder."""
        if self.forest is not None:
            self.forest.save(f"{path}/forest")
        metadata = {
            "has_forest": self.forest is not None,
            "dictionary": sorted(self.dictionary),
        }
        files.write_json(spark, f"{path}/scanner.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretScanner:
        """Read a saved scanner."""
        metadata = files.read_json(spark, f"{path}/scanner.json")
        forest = (
            RandomForestClassificationModel.load(f"{path}/forest")
            if metadata["has_forest"]
            else None
        )
        return cls(forest, frozenset(metadata["dictionary"]))
