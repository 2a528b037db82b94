"""Predict call latency from the model name and token counts.

Fits a least-squares linear regression per model. The coefficients are solved in closed form from means and
covariances, so one aggregation fits any number of models without iterating or collecting to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millweir.operators.joins import lookup_join
from millweir.sources.scratch import materialize

MIN_CALLS_PER_MODEL = 10
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class LatencyModel:
    """Per-model linear regression of latency on token counts.

    ``planes`` holds one row of coefficients per ``model_name``, plus a row with a null name for the global fit.
    """

    planes: DataFrame

    @classmethod
    def train(
        cls, calls: DataFrame, latency_col: str, min_calls: int = MIN_CALLS_PER_MODEL
    ) -> LatencyModel:
        """Fit on calls with the columns ``model_name``, ``prompt_tokens``, ``output_tokens`` and ``latency_col``.

        To avoid overfitting, models with fewer than ``min_calls`` calls don't get their own coefficients.
        """
        # A small ridge penalty keeps the system solvable when the token counts are constant or collinear.
        prompt_var, output_var = (
            F.var_pop(name) * (1 + _RIDGE_PENALTY) + _RIDGE_PENALTY
            for name in ("prompt_tokens", "output_tokens")
        )
        feature_cov = F.covar_pop("prompt_tokens", "output_tokens")
        prompt_cov = F.covar_pop("prompt_tokens", latency_col)
        output_cov = F.covar_pop("output_tokens", latency_col)
        determinant = prompt_var * output_var - feature_cov * feature_cov
        prompt_coef = (prompt_cov * output_var - output_cov * feature_cov) / determinant
        output_coef = (output_cov * prompt_var - prompt_cov * feature_cov) / determinant
        intercept = (
            F.avg(latency_col)
            - prompt_coef * F.avg("prompt_tokens")
            - output_coef * F.avg("output_tokens")
        )
        coefs = F.struct(
            intercept.alias("base"),
            prompt_coef.alias("per_prompt"),
            output_coef.alias("per_output"),
        )
        coefs_df = calls.rollup("model_name").agg(
            F.count("*").alias("calls"), coefs.alias("plane")
        )
        return cls(
            materialize(
                coefs_df.where(
                    F.col("model_name").isNull() | (F.col("calls") >= min_calls)
                )
            )
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_s``. Unseen models and models with too few training calls fall back to the global fit."""
        global_coefs = (
            self.planes.where(F.col("model_name").isNull()).select("plane").scalar()
        )
        joined_df = lookup_join(
            calls, self.planes.select("model_name", "plane"), ["model_name"]
        )
        coefs = F.coalesce("plane", global_coefs)
        token_term = coefs["per_prompt"] * F.col("prompt_tokens") + coefs[
            "per_output"
        ] * F.col("output_tokens")
        return joined_df.select(
            *calls.columns,
            F.greatest(coefs["base"] + token_term, F.lit(0.0)).alias("predicted_s"),
        )
