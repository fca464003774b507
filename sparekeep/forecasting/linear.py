"""Linear models fitted with Spark ML and scored with column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights are rounded for reproducibility: further digits depend on task completion order.
_ROUNDING_DIGITS = 6


def ridge_penalty(num_examples: int) -> float:
    """Return an L2 penalty that prevents overfitting on small samples and decays with more data."""
    return 1e-3 + 1 / num_examples


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(train_df))
        weights = [
            round(float(weight), _ROUNDING_DIGITS) for weight in model.coefficients
        ]
        return cls(
            dict(zip(features, weights)), round(model.intercept, _ROUNDING_DIGITS)
        )

    def score(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
