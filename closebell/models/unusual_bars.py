"""Score each bar as a multivariate outlier against its stock's distribution of return, range and volume.

The score is a Mahalanobis distance. It also detects anomalies that single-feature thresholds miss,
such as a large return on low volume or high volume with no price change.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.arithmetic import correlation
from closebell.models.features import clamp, range_pct
from closebell.operators import series

# The 99.9th percentile of the Mahalanobis distance under a three-dimensional normal distribution.
ANOMALY_SCORE_THRESHOLD = 4.03

_FEATURES = ("return", "range", "volume")
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# These prevent division by zero for stocks that rarely trade or change price.
_MIN_SCALE = 0.1
_CORRELATION_SHRINKAGE = 0.9


def unusual_bar_scores(
    panel: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return each bar with a robust z-score per feature, the combined ``unusual_score`` and its ``main_cause``.

    ``is_unusual`` flags scores above ``threshold``; the rule-based ``is_volume_spike`` flag is included
    for comparison. A missing feature, such as the first bar's return, gets a z-score of zero.
    """
    bars = _with_correlations(
        _with_z_scores(series.with_volume_profile(series.with_returns(panel)))
    )
    z_scores = [F.col(f"{feature}_z") for feature in _FEATURES]
    causes = [
        F.struct(F.abs(z).alias("size"), F.lit(feature).alias("aspect"))
        for z, feature in zip(z_scores, _FEATURES)
    ]
    return bars.withColumn("unusual_score", _mahalanobis_distance(*z_scores)).select(
        "ticker",
        "date",
        "sector_name",
        *z_scores,
        "unusual_score",
        F.greatest(*causes)["aspect"].alias("main_cause"),
        (F.col("unusual_score") > threshold).alias("is_unusual"),
        "is_volume_spike",
    )


def _with_z_scores(bars: DataFrame) -> DataFrame:
    """Standardise the log-transformed features by each stock's median and IQR, which are robust to outliers."""
    raw_features = {
        "return": F.abs("return_pct"),
        "range": range_pct(),
        "volume": F.greatest("volume", F.lit(0)),
    }
    with_logs = bars.withColumns(
        {f"{feature}_log": F.log1p(value) for feature, value in raw_features.items()}
    )
    stock_window = series.full_history_window(bars)
    with_quartiles = with_logs.withColumns(
        {
            f"{feature}_quartiles": F.percentile(
                f"{feature}_log", [0.25, 0.5, 0.75]
            ).over(stock_window)
            for feature in _FEATURES
        }
    )

    def z_score(feature: str) -> Column:
        q1, median, q3 = (F.col(f"{feature}_quartiles")[index] for index in range(3))
        scale = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_SCALE))
        return F.coalesce((F.col(f"{feature}_log") - median) / scale, F.lit(0.0))

    return with_quartiles.withColumns(
        {f"{feature}_z": z_score(feature) for feature in _FEATURES}
    )


def _with_correlations(bars: DataFrame) -> DataFrame:
    """Add ``<a>_with_<b>`` for each feature pair: the per-stock correlation of their capped z-scores, with shrinkage."""
    stock_window = series.full_history_window(bars)
    capped = {feature: clamp(F.col(f"{feature}_z"), -3.0, 3.0) for feature in _FEATURES}
    correlations = {
        f"{a}_with_{b}": F.coalesce(
            correlation(capped[a], capped[b], stock_window) * _CORRELATION_SHRINKAGE,
            F.lit(0.0),
        )
        for a, b in combinations(_FEATURES, 2)
    }
    return bars.withColumns(correlations)


def _mahalanobis_distance(x: Column, y: Column, z: Column) -> Column:
    """Compute the Mahalanobis distance using the closed-form inverse of the 3x3 correlation matrix."""
    xy, xz, yz = (F.col(f"{a}_with_{b}") for a, b in combinations(_FEATURES, 2))
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    return F.sqrt((squared_terms + 2 * cross_terms) / determinant)
