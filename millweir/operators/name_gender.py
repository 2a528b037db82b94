"""Predicting the gender returned by the name service from a name's spelling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.operators.classifier import HashedFeatureClassifier, hash_features


def _build_spelling_features(name: str) -> Column:
    normalized = F.lower(F.trim(name))
    suffixes = {
        f"ending{length}": [F.right(normalized, F.lit(length))]
        for length in (1, 2, 3, 4)
    }
    prefixes = {
        f"beginning{length}": [F.left(normalized, F.lit(length))] for length in (1, 2)
    }
    return hash_features(suffixes | prefixes)


@dataclass(frozen=True)
class GenderModel:
    """A local substitute for the name service that classifies names by their prefixes and suffixes."""

    classifier: HashedFeatureClassifier

    @classmethod
    def train(cls, labelled_names: DataFrame, name: str, gender: str) -> GenderModel:
        """Train on names labelled ``female`` or ``male``."""
        examples = labelled_names.select(
            _build_spelling_features(name).alias("clues"),
            (F.col(gender) == "female").alias("label"),
        )
        return cls(HashedFeatureClassifier.train(examples, penalty=3.0, iterations=15))

    def predict(self, names: DataFrame, name: str) -> DataFrame:
        """Add the ``predicted`` gender and its ``probability``, which ranges from 0.5 to 1."""
        scored = self.classifier.with_chance(
            names.withColumn("clues", _build_spelling_features(name))
        )
        female_probability = F.col("chance")
        prediction_columns = {
            "predicted": F.when(female_probability >= 0.5, "female").otherwise("male"),
            "probability": F.greatest(female_probability, 1 - female_probability),
        }
        return scored.withColumns(prediction_columns).drop("chance")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenderModel:
        """Load a model written by :meth:`save`."""
        return cls(HashedFeatureClassifier.load(spark, path))
