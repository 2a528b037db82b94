"""A binary classifier over hashed features, read from the ``clues`` column."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.arrays import literal_array
from millweir.operators.layout import with_column_computed_once
from millweir.sources import files
from millweir.sources.scratch import materialize, temporary_scope

NUM_FEATURES = 1 << 17
_EXAMPLES_PER_TASK = 30_000
_DIGITS = 3


def hash_features(features: Mapping[str, Sequence[Column | str]]) -> Column:
    """Return an array with one integer per feature, hashed from its name and values."""
    return F.array(
        *(
            F.hash(F.concat_ws("|", F.lit(name), *values))
            for name, values in features.items()
        )
    )


@dataclass(frozen=True)
class HashedFeatureClassifier:
    """Logistic regression with features hashed into :data:`NUM_FEATURES` buckets, so none is out of vocabulary."""

    bias: float
    weights: Sequence[float]

    @classmethod
    def train(
        cls, examples: DataFrame, penalty: float, iterations: int
    ) -> HashedFeatureClassifier:
        """Fit a model that predicts the boolean ``label`` from ``clues``. Single-class data gives a bias-only model.

        ``penalty`` is the L2 penalty. It is divided by the example count, so regularisation weakens as the data grows.
        """
        with temporary_scope(examples.sparkSession):
            training = materialize(
                examples.select("clues", F.col("label").cast("double"))
            )
            total, positives = training.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            if positives in (0, total):
                return cls(math.log((positives + 1) / (total - positives + 1)), [])
            # Each iteration runs a Spark job, so coalesce small training sets to reduce task overhead.
            training = training.coalesce(total // _EXAMPLES_PER_TASK + 1)
            estimator = LogisticRegression(
                regParam=penalty / total,
                standardization=False,
                maxIter=iterations,
                tol=1e-4,
            )
            hasher = HashingTF(
                inputCol="clues", outputCol="features", numFeatures=NUM_FEATURES
            )
            model = estimator.fit(hasher.transform(training))
        # Round to make training reproducible: the low-order digits depend on task completion order.
        return cls(
            round(model.intercept, _DIGITS),
            model.coefficients.toArray().round(_DIGITS).tolist(),
        )

    def with_chance(self, df: DataFrame) -> DataFrame:
        """Replace ``clues`` with ``chance``, the positive-class probability, without a shuffle."""
        weights = literal_array(self.weights, "double")

        def add_weight(acc: Column, feature: Column) -> Column:
            # This matches the index that HashingTF assigns to an integer feature.
            return acc + F.coalesce(
                F.get(weights, F.pmod(F.hash(feature), NUM_FEATURES)), F.lit(0.0)
            )

        return with_column_computed_once(
            df,
            "chance",
            1 / (1 + F.exp(-F.aggregate("clues", F.lit(self.bias), add_weight))),
        ).drop("clues")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        files.write_json(
            spark,
            f"{path}/classifier.json",
            {"bias": self.bias, "weights": self.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashedFeatureClassifier:
        """Load a classifier written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{path}/classifier.json"))
