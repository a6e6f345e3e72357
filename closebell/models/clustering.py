"""K-means clustering of stocks by return, volatility and volume spike frequency, regardless of sector."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators import series
from closebell.operators.joins import join_lookup
from closebell.operators.numbering import with_row_number
from closebell.scratch import materialize

RISK_FEATURES = ("mean_return_pct", "volatility", "spike_share")
_RANK_COLUMNS = [f"{feature}_rank" for feature in RISK_FEATURES]
_STOCKS_PER_TASK = 250_000


def compute_risk_profiles(panel: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the ``RISK_FEATURES`` of each stock with at least ``min_returns`` returns."""
    bars = series.with_volume_profile(series.with_returns(panel))
    profiles = bars.groupBy(*series.stock_key(panel)).agg(
        F.count("return_pct").alias("return_count"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.stddev_samp("return_pct").alias("volatility"),
        F.avg(F.col("is_volume_spike").cast("int")).alias("spike_share"),
    )
    return profiles.filter(F.col("return_count") >= min_returns).select(
        "ticker", *RISK_FEATURES
    )


def risk_clusters(panel: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return ``compute_risk_profiles`` with a k-means ``cluster_id``, numbered by ascending volatility.

    Stocks are clustered on feature ranks, so a few outliers from spurious price jumps can't form
    their own clusters.
    """
    ranked_profiles = materialize(
        _with_ranks(compute_risk_profiles(panel)), "risk-points"
    )
    return ranked_profiles.select(
        "ticker",
        *RISK_FEATURES,
        _nearest_centroid(_fit_centroids(ranked_profiles, clusters, seed)).alias(
            "cluster_id"
        ),
    )


def _with_ranks(profiles: DataFrame) -> DataFrame:
    """Add a zero-based rank column for each feature: the number of stocks with a smaller value."""
    unpivoted = profiles.unpivot("ticker", list(RISK_FEATURES), "figure", "value")
    numbered = with_row_number(unpivoted, "position", "figure", ["value", "ticker"])
    ranks = numbered.groupBy("figure", "value").agg(
        (F.min("position") - 1).alias("rank")
    )

    def pivot_feature(feature: str, column: str) -> Column:
        return F.max(F.when(F.col("figure") == feature, F.col(column)))

    return (
        join_lookup(numbered, ranks, ["figure", "value"])
        .groupBy("ticker")
        .agg(
            *(
                pivot_feature(feature, "value").alias(feature)
                for feature in RISK_FEATURES
            ),
            *(
                pivot_feature(feature, "rank").alias(rank_col)
                for feature, rank_col in zip(RISK_FEATURES, _RANK_COLUMNS)
            ),
        )
    )


def _fit_centroids(
    ranked_profiles: DataFrame, clusters: int, seed: int
) -> list[list[float]]:
    stock_count = ranked_profiles.count()
    if not stock_count:
        return []
    # K-means initialization samples by partition and row position, so make both deterministic for the same data.
    partitioned = ranked_profiles.repartition(
        math.ceil(stock_count / _STOCKS_PER_TASK), "ticker"
    ).sortWithinPartitions("ticker")
    vectors = (
        VectorAssembler(inputCols=_RANK_COLUMNS, outputCol="features")
        .transform(partitioned)
        .select("features")
    )
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=stock_count / 1000).fit(
        vectors
    )
    volatility_index = RISK_FEATURES.index("volatility")
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[volatility_index],
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = [
        sum(
            (F.col(rank_col) - coord) ** 2
            for rank_col, coord in zip(_RANK_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distance_array = F.array(*squared_distances).cast("array<double>")
    return (F.array_position(distance_array, F.array_min(distance_array)) - 1).cast(
        "int"
    )
