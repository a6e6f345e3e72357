"""Forecast the probability that a stock's next bar is a volume spike.

The model is a logistic regression on the stock's daily, weekly and long-run volume relative to
its 20-bar baseline, and on its historical spike rate.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import total
from closebell.models.features import clamp, with_moving_means
from closebell.models.linear import Forecast, LinearModel, fit_linear
from closebell.operators import series
from closebell.scratch import materialize

_FEATURES = ("today", "this_week", "long_run", "spiked", "is_idle", "past_odds")
# Prior for a stock with no history: one spike in twenty days.
_PRIOR_SPIKES, _PRIOR_CALM_DAYS = 1, 19
_BASELINE_MODEL = LinearModel(0.0, {"past_odds": 1.0})


def forecast_spikes(panel: DataFrame, cutoff: date) -> Forecast:
    """Train on the bars before ``cutoff`` and predict for every bar on or after it.

    An example is used for training only if its next bar is also before the cutoff. With no training
    examples, the forecast falls back to the stock's historical spike rate.
    """
    examples = materialize(_build_examples(panel), "spike-examples")
    training = examples.filter(F.col("target_date") < cutoff)
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
    model = (
        fit_linear(estimator, training, _FEATURES, F.col("next_is_spike"))
        or _BASELINE_MODEL
    )
    probability = (1 / (1 + F.exp(-model.score()))).alias("spike_probability")
    predictions = examples.filter(F.col("date") >= cutoff).select(
        "ticker", "date", "next_is_spike", probability
    )
    return Forecast(model, predictions, _evaluate_predictions(predictions))


def _build_examples(panel: DataFrame) -> DataFrame:
    def log_relative_volume(volume_col: str) -> Column:
        return F.log1p(
            F.coalesce(
                clamp(F.try_divide(volume_col, "shares_20"), 0.0, 20.0), F.lit(0.0)
            )
        )

    bars = series.with_volume_profile(panel).withColumns(
        {
            "shares": F.col("volume").cast("double"),
            "spiked": F.col("is_volume_spike").cast("double"),
        }
    )
    spike_count = F.sum("spiked").over(series.cumulative_window(panel))
    return with_moving_means(bars, ["shares"], [5, 20]).select(
        "ticker",
        "date",
        F.lead("is_volume_spike").over(series.history(panel)).alias("next_is_spike"),
        F.lead("date").over(series.history(panel)).alias("target_date"),
        log_relative_volume("shares").alias("today"),
        log_relative_volume("shares_5").alias("this_week"),
        log_relative_volume("shares_all").alias("long_run"),
        "spiked",
        (F.col("volume") == 0).cast("double").alias("is_idle"),
        F.log(
            (spike_count + _PRIOR_SPIKES)
            / (F.col("bar_number") - spike_count + _PRIOR_CALM_DAYS)
        ).alias("past_odds"),
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted probability and the observed spike rate."""
    labelled = predictions.dropna(subset="next_is_spike")
    # Rounding to four decimal places gives at most 10,001 probability bins, few enough to rank in a single task.
    bins = labelled.groupBy(
        F.rint(F.col("spike_probability") * 10_000).alias("level")
    ).agg(
        F.count_if("next_is_spike").alias("spikes"),
        F.count_if(~F.col("next_is_spike")).alias("calm_days"),
        F.sum("spike_probability").alias("expected"),
    )
    positives = F.col("spikes").cast("double")
    negatives = F.col("calm_days")
    ranked = bins.withColumn(
        "calm_below", F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    )
    row_count = total(F.col("spikes") + negatives)
    return ranked.agg(
        row_count.alias("judged_rows"),
        F.try_divide(
            F.sum(positives * F.col("calm_below")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_area"),
        F.try_divide(F.sum("expected"), row_count).alias("mean_probability"),
        F.try_divide(F.sum(positives), row_count).alias("spike_share"),
    )
