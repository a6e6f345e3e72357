"""Linear models fitted with MLlib and scored with native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task completion order is nondeterministic and perturbs the weights' last digits. Rounding makes reruns reproducible.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class Forecast:
    """A fitted model, its predictions for the holdout period, and a single row of evaluation metrics."""

    model: LinearModel
    predictions: DataFrame
    quality: DataFrame


def fit_linear(
    estimator: Predictor, examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel | None:
    """Fit an MLlib linear estimator on the labelled ``examples``. Return None if there are none."""
    labelled = examples.select(*features, label.cast("double").alias("label")).filter(
        F.col("label").isNotNull()
    )
    if labelled.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    fitted = estimator.fit(assembler.transform(labelled).select("features", "label"))
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in fitted.coefficients.toArray()
    )
    return LinearModel(
        round(fitted.intercept, _WEIGHT_DECIMALS), dict(zip(features, weights))
    )
