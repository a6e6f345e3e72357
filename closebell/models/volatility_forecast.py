"""Forecast each stock's volatility over its next 30 bars.

The model is a log-log regression on the stock's mean absolute return and range over the last week, the
last six weeks and its full history (Corsi, 2009). These inputs are capped because a single spurious price
jump dominates the standard deviation for 30 bars but has no predictive value for the next 30.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.models.features import clamp, range_pct, with_moving_means
from closebell.models.linear import Forecast, LinearModel, fit_linear
from closebell.operators import series
from closebell.scratch import materialize

_ABS_RETURN_CAP_PCT = 12.0
_RANGE_CAP_PCT = 20.0
_RAW_FEATURES = (
    "volatility_30d",
    "move_5",
    "move_30",
    "move_all",
    "range_5",
    "range_30",
    "range_all",
)
_FEATURES = [f"log_{name}" for name in _RAW_FEATURES]
_BASELINE_MODEL = LinearModel(0.0, {"log_volatility_30d": 1.0})


def forecast_volatility(panel: DataFrame, cutoff: date) -> Forecast:
    """Train on the bars before ``cutoff`` and predict for every bar on or after it that has a non-null volatility.

    An example is used for training only if its target date is also before the cutoff. With no training
    examples, the forecast falls back to the current volatility.
    """
    examples = materialize(_build_examples(panel), "volatility-examples")
    training = examples.filter(F.col("target_date") < cutoff)
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = (
        fit_linear(estimator, training, _FEATURES, F.log1p("future_volatility"))
        or _BASELINE_MODEL
    )
    predicted = F.expm1(clamp(model.score(), 0.0, 100.0)).alias("predicted_volatility")
    holdout = examples.filter(F.col("date") >= cutoff)
    predictions = holdout.select(
        "ticker", "date", "volatility_30d", "future_volatility", predicted
    )
    return Forecast(model, predictions, _evaluate_predictions(predictions))


def _build_examples(panel: DataFrame) -> DataFrame:
    bars = series.with_volatility(series.with_returns(panel)).withColumns(
        {
            "move": clamp(F.abs("return_pct"), 0.0, _ABS_RETURN_CAP_PCT),
            "range": clamp(range_pct(), 0.0, _RANGE_CAP_PCT),
        }
    )
    history_window = series.history(panel)
    horizon = series.VOLATILITY_WINDOW_SIZE
    examples = with_moving_means(bars, ["move", "range"], [5, 30]).select(
        "ticker",
        "date",
        "volatility_30d",
        F.lead("volatility_30d", horizon)
        .over(history_window)
        .alias("future_volatility"),
        F.lead("date", horizon).over(history_window).alias("target_date"),
        *(
            F.log1p(F.greatest(raw_name, F.lit(0.0))).alias(name)
            for raw_name, name in zip(_RAW_FEATURES, _FEATURES)
        ),
    )
    return examples.dropna(subset="volatility_30d")


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    actual = F.col("future_volatility")
    return predictions.agg(
        F.count(actual).alias("judged_rows"),
        F.avg(F.abs(F.col("predicted_volatility") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("volatility_30d") - actual)).alias("no_change_error"),
    )
