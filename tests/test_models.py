"""Tests for model holdout accuracy, agreement with brute-force references, and data leakage."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebell.models import comoving_pairs
from closebell.models.clipping import clipped_volatility
from closebell.models.clustering import RISK_FEATURES, risk_clusters
from closebell.models.comoving_pairs import comoving_stock_pairs
from closebell.models.return_hashing import Hashing
from closebell.models.sector_inference import infer_sectors
from closebell.models.spike_forecast import forecast_spikes
from closebell.models.unusual_bars import unusual_bar_scores
from closebell.models.volatility_forecast import forecast_volatility
from closebell.queries import HOLDOUT_START, models
from closebell.sources.dataset import Dataset
from tests.brute_force import (
    compute_returns,
    compute_sector_returns,
    flag_volume_spikes,
    group_bars_by_ticker,
)
from tests.builders import day, history, money, make_panel, settings, collect_tuples
from tests.comparison import assert_matches_sql, assert_same_rows

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


def prices_from_returns(returns):
    return 1000 * np.cumprod(1 + np.asarray(returns) / 100)


def test_volatility_forecast_beats_naive_baseline(spark, large_dir):
    forecast = forecast_volatility(Dataset(spark, large_dir).panel(), HOLDOUT_START)
    predictions = forecast.predictions.toPandas()
    assert (
        np.isfinite(predictions.predicted_volatility).all()
        and (predictions.predicted_volatility >= 0).all()
    )
    errors = [
        (predictions[name] - predictions.future_volatility).abs().mean()
        for name in ("predicted_volatility", "volatility_30d")
    ]
    assert errors[0] <= 0.85 * errors[1]
    assert list(forecast.quality.first()) == pytest.approx(
        [predictions.future_volatility.count(), *errors]
    )


def test_spike_forecast_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    forecast = forecast_spikes(Dataset(spark, large_dir).panel(), HOLDOUT_START)
    predictions = forecast.predictions.toPandas()
    assert predictions.spike_probability.between(0, 1).all()
    labeled = predictions.dropna()
    is_spike = labeled.next_is_spike.astype(bool)
    probability = labeled.spike_probability
    roc_auc = (probability.rank()[is_spike].mean() - (is_spike.sum() + 1) / 2) / (
        ~is_spike
    ).sum()
    assert roc_auc >= 0.66
    assert abs(probability.mean() - is_spike.mean()) <= 0.005
    assert list(forecast.quality.first()) == pytest.approx(
        [len(labeled), roc_auc, probability.mean(), is_spike.mean()], 1e-3
    )


@pytest.mark.parametrize("forecast", [forecast_volatility, forecast_spikes])
def test_forecasts_have_no_lookahead_and_are_deterministic(spark, sample_dir, forecast):
    panel = Dataset(spark, sample_dir).panel()
    through_first_week = F.col("date") < F.date_add(F.lit(HOLDOUT_START), 7)
    full_forecast = forecast(panel, HOLDOUT_START)
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            forecast(panel.where(F.col("date") < HOLDOUT_START), HOLDOUT_START).model
            == full_forecast.model
        )
        point_in_time_df = forecast(
            panel.where(through_first_week), HOLDOUT_START
        ).predictions
    columns = ("ticker", "date", point_in_time_df.columns[-1])
    assert sorted(collect_tuples(point_in_time_df, *columns)) == sorted(
        collect_tuples(full_forecast.predictions.where(through_first_week), *columns)
    )


@pytest.mark.parametrize("cutoff", [day(0), day(70)])
def test_forecasts_handle_empty_or_constant_training_data(spark, cutoff):
    panel = make_panel(spark, history("FLAT", [5] * 80))
    assert set(
        collect_tuples(
            forecast_volatility(panel, cutoff).predictions, "predicted_volatility"
        )
    ) == {(0.0,)}
    assert all(
        0 <= row.spike_probability < 0.05
        for row in forecast_spikes(panel, cutoff).predictions.collect()
    )


def test_unlabeled_examples_are_excluded_from_training(spark):
    panel = make_panel(
        spark, history("GONE", [*range(1, 20), *[0] * 80]) + history("FLAT", [5] * 100)
    )
    assert forecast_volatility(panel, day(90)).predictions.count() == 10


def test_risk_cluster_features_match_reference(spark, awkward_dir):
    expected = []
    for ticker, bars in group_bars_by_ticker(
        Dataset(spark, awkward_dir).panel()
    ).items():
        returns = [value for value in compute_returns(bars) if value is not None]
        if len(returns) >= 30:
            expected.append(
                (
                    ticker,
                    statistics.mean(returns),
                    statistics.stdev(returns),
                    np.mean(flag_volume_spikes(bars)),
                )
            )
    clusters_df = models.risk_clusters(spark, awkward_dir)
    assert_same_rows(
        collect_tuples(
            clusters_df.where("cluster_id BETWEEN 0 AND 4").drop("cluster_id")
        ),
        expected,
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "large_dir"])
def test_risk_clusters_are_compact_and_deterministic(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    stocks = models.risk_clusters(spark, data_dir).toPandas().set_index("ticker")
    points = (stocks[list(RISK_FEATURES)].rank(method="min") - 1) / len(stocks)
    centroids = points.groupby(stocks.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.volatility.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == stocks.cluster_id).mean() >= 0.98
    assert (
        squared_distances[range(len(stocks)), stocks.cluster_id].sum()
        <= 0.4 * ((points - points.mean()) ** 2).sum().sum()
    )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert dict(
            collect_tuples(
                models.risk_clusters(spark, data_dir), "ticker", "cluster_id"
            )
        ) == dict(stocks.cluster_id)


def test_sector_inference_recovers_stored_sectors(spark, large_dir):
    stocks_df = models.sector_inference(spark, large_dir)
    eligible_stocks_sql = """
        SELECT ticker, count(*) AS return_count, sector_name
        FROM (SELECT stock_id FROM fact_prices QUALIFY lag(close) OVER (PARTITION BY stock_id ORDER BY date) <> 0)
        JOIN dim_stock USING (stock_id) LEFT JOIN dim_sector USING (sector_id)
        GROUP BY ALL HAVING return_count >= 60"""
    assert_matches_sql(
        stocks_df.dropna(subset="predicted_sector").drop("predicted_sector"),
        large_dir,
        eligible_stocks_sql,
    )
    assert (
        stocks_df.agg(
            F.avg((F.col("sector_name") == F.col("predicted_sector")).cast("int"))
        ).first()[0]
        >= 0.88
    )


def test_sector_inference_ignores_own_sector_label(spark):
    rng = np.random.default_rng(5)
    factors = {sector: rng.normal(size=90) for sector in ("Bank", "Farm", "Tech")}
    closes = {
        f"{name}{n}": prices_from_returns(factor + rng.normal(size=90) / 2)
        for name, factor in factors.items()
        for n in range(4)
    }
    target_closes = closes.pop("Bank0")
    other_bars = [
        bar
        for ticker in closes
        for bar in history(ticker, closes[ticker], sector=ticker[:4])
    ]
    for stored_sector in ("Bank", "Tech", "Its Own", None):
        stocks_df = infer_sectors(
            make_panel(
                spark,
                other_bars + history("Bank0", target_closes, sector=stored_sector),
            )
        )
        assert (
            dict(collect_tuples(stocks_df, "ticker", "predicted_sector"))["Bank0"]
            == "Bank"
        )


def test_sector_inference_without_overlapping_dates(spark):
    early_bars = history("EARLY", range(1, 70), sector="Bank")
    late_bars = history("LATE", [5] * 70, sector=None, start=200)
    stocks_df = infer_sectors(
        make_panel(
            spark, early_bars + late_bars + history("SHORT", [1, 2], sector="Tech")
        )
    )
    assert dict(collect_tuples(stocks_df, "ticker", "predicted_sector")) == {
        "EARLY": None,
        "LATE": "Bank",
    }


def reference_sigma_clip(panel):
    for sector, returns in compute_sector_returns(panel).items():
        retained, iterations = returns, 0
        while len(returns) > 1:
            mean, stddev = statistics.mean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 4 * stddev]
            if inliers == retained:
                yield sector, len(returns), len(
                    retained
                ), iterations, mean, stddev * math.sqrt(252)
                break
            retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_clipped_volatility(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    clipped_df = models.clipped_volatility(spark, data_dir)
    assert_same_rows(
        clipped_df.collect(), reference_sigma_clip(Dataset(spark, data_dir).panel())
    )


def test_clipping_iterates_until_only_constant_returns_remain(spark):
    constant_return_bars = [
        bar for n in range(1, 90) for bar in history(f"S{n}", [3 * n, 4 * n])
    ]
    panel = make_panel(
        spark,
        constant_return_bars
        + history("WILD", [0.01, 10_000, 500_000, 900_000, 1_210_000]),
    )
    (result,) = clipped_volatility(panel).collect()
    assert_same_rows([result], reference_sigma_clip(panel))
    assert (result.kept_count, result.rounds) == (89, 4)


def reference_correlated_pairs(panel):
    stocks = sorted(group_bars_by_ticker(panel).items())
    returns = pd.DataFrame(
        {
            ticker: pd.Series(compute_returns(bars), [bar.date for bar in bars])
            for ticker, bars in stocks
        }
    )
    correlations = returns.astype(float).corr(min_periods=250).stack()
    for (a, b), correlation in correlations[correlations >= 0.95].items():
        if a < b:
            yield a, b, len(returns[[a, b]].dropna()), correlation


@pytest.mark.parametrize(
    ("dataset", "at_least"), [("sample_dir", 3), ("large_dir", 21)]
)
def test_comoving_pairs_match_brute_force(spark, request, dataset, at_least):
    data_dir = request.getfixturevalue(dataset)
    expected = list(reference_correlated_pairs(Dataset(spark, data_dir).panel()))
    assert len(expected) >= at_least
    assert_same_rows(models.comoving_stock_pairs(spark, data_dir).collect(), expected)


def test_comoving_pairs_handle_identical_series_late_listings_and_shared_jumps(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)

    def sample_noise(scale=1.0):
        return scale * rng.normal(size=600)

    def with_jump(returns, index):
        return np.where(np.arange(600) == index, 400, returns)

    base_returns = sample_noise()
    shared_returns = sample_noise()
    closes = {
        **{f"COPY{n}": prices_from_returns(base_returns) for n in range(9)},
        **{
            f"NEAR{n}": prices_from_returns(base_returns + sample_noise(0.15))
            for n in range(7)
        },
        "LOOSE": prices_from_returns(base_returns + sample_noise(0.45)),
        "SPLIT EARLY": prices_from_returns(with_jump(shared_returns, 100)),
        "LISTED LATE": [None] * 340
        + list(prices_from_returns(shared_returns + sample_noise(0.2))[340:]),
        "TOO SHORT": [None] * 351 + list(prices_from_returns(shared_returns)[351:]),
        "JUMP A": prices_from_returns(with_jump(sample_noise(), 599)),
        "JUMP B": prices_from_returns(with_jump(sample_noise(), 599)),
        "FLAT A": [5] * 600,
        "FLAT B": [5] * 600,
    }
    panel = make_panel(
        spark,
        [bar for ticker, series in closes.items() for bar in history(ticker, series)],
    )
    expected = list(reference_correlated_pairs(panel))
    assert len(expected) == math.comb(16, 2) + 2
    monkeypatch.setattr("closebell.models.comoving_pairs._TILE_SIZE", 3)
    assert_same_rows(comoving_stock_pairs(panel).collect(), expected)


def test_history_is_shuffled_once_per_stock_group_not_per_pair(spark, monkeypatch):
    rng = np.random.default_rng(9)
    shared_returns = rng.normal(size=300)
    panel = make_panel(
        spark,
        [
            bar
            for n in range(30)
            for bar in history(
                f"S{n}", prices_from_returns(rng.normal(shared_returns, 0.1))
            )
        ],
    )
    shuffled_row_count = spark.sparkContext.accumulator(0)
    original_fn = comoving_pairs._side_by_side

    def count_rows(batches):
        for batch in batches:
            shuffled_row_count.add(len(batch))
            yield batch

    monkeypatch.setattr(comoving_pairs, "_STOCKS_PER_LANE", 12)
    monkeypatch.setattr(
        comoving_pairs,
        "_side_by_side",
        lambda batches: original_fn(count_rows(batches)),
    )
    pairs = comoving_stock_pairs(panel).collect()
    assert_same_rows(pairs, list(reference_correlated_pairs(panel)))
    assert len(pairs) == 435 and 30 < shuffled_row_count.value <= 30 * 4


def test_comoving_pairs_include_thinly_traded_stocks(spark):
    rng = np.random.default_rng(8)
    shared_returns = rng.normal(size=300)
    noise_scales = {"A": 0.1, "B": 0.1, "C": 2}
    closes = {
        ticker: prices_from_returns(shared_returns + scale * rng.normal(size=300))
        for ticker, scale in noise_scales.items()
    }
    bars = [
        bar._replace(date=day(30 * n))
        for ticker in closes
        for n, bar in enumerate(history(ticker, closes[ticker]))
    ]
    assert [
        row[:3] for row in comoving_stock_pairs(make_panel(spark, bars)).collect()
    ] == [("A", "B", 299)]


def test_hash_collisions_per_stock_stay_bounded_at_10x_scale_with_sector_factors():
    def measure_collisions_and_recall(num_stocks, num_pairs=50):
        rng = np.random.default_rng(num_stocks)
        sector_factors = rng.normal(size=(10, 270))[np.arange(num_stocks) % 10]
        returns = (
            0.7 * rng.normal(size=270)
            + 0.7 * sector_factors
            + rng.normal(size=(num_stocks, 270))
        )
        returns[:num_pairs] = returns[-num_pairs:] + 0.43 * rng.normal(
            size=(num_pairs, 270)
        )
        market = pd.DataFrame(
            {
                "stock_id": range(num_stocks),
                "days": [np.arange(270)] * num_stocks,
                "returns": list(returns),
            }
        )
        signatures = pd.concat(
            Hashing.sized_for(num_stocks, market[num_pairs:500], 0.95, 0).sign([market])
        )
        collisions, found = 0, np.zeros(num_pairs, bool)
        for _, period_signatures in signatures.groupby("period"):
            hashes = np.stack(period_signatures.sort_values("id")["hashes"].to_list())
            collisions += sum(
                (np.unique(column, return_counts=True)[1] ** 2).sum() - num_stocks
                for column in hashes.T
            )
            matches = hashes[:num_pairs] == hashes[-num_pairs:]
            collisions = collisions - 2 * matches.sum()
            found = found | matches.any(axis=1)
        return collisions / len(signatures), found.mean()

    (collisions_small, recall_small), (collisions_large, recall_large) = (
        measure_collisions_and_recall(1000),
        measure_collisions_and_recall(10_000),
    )
    assert collisions_large < 1.5 * collisions_small < 4
    assert min(recall_small, recall_large) >= 0.95


def test_injected_anomalies_get_highest_scores(spark):
    rng = np.random.default_rng(7)
    latent_factor = rng.normal(size=400)
    returns = rng.normal(size=400)
    volumes = 1e5 * np.exp(0.3 * latent_factor + 0.05 * rng.normal(size=400))
    relative_ranges = 0.01 * np.exp(0.3 * latent_factor)
    returns[100], volumes[200], relative_ranges[300] = 60, 300, 0.3
    # Multivariate outlier: the volume and range are each typical, but their combination is not.
    volumes[350], relative_ranges[350] = 1e5 * np.exp(0.55), 0.01 * np.exp(-0.55)
    bars = history("A", prices_from_returns(returns), volumes)
    bars = [
        bar._replace(reach=money(float(bar.close) * relative_range))
        for bar, relative_range in zip(bars, relative_ranges)
    ]
    scored_rows = (
        unusual_bar_scores(make_panel(spark, bars))
        .orderBy(F.desc("unusual_score"))
        .collect()
    )
    top_rows = sorted(scored_rows[:4], key=lambda row: row.date)
    assert [row.date for row in top_rows] == [day(100), day(200), day(300), day(350)]
    assert [row.main_cause for row in top_rows[:3]] == ["return", "volume", "range"]
    assert all(row.is_unusual and not row.is_volume_spike for row in top_rows)
    assert sum(row.is_unusual for row in scored_rows) <= 6


def test_every_bar_gets_a_finite_score(spark, awkward_dir):
    scores = [
        row.unusual_score
        for row in models.unusual_bar_scores(spark, awkward_dir).collect()
    ]
    assert len(scores) == Dataset(spark, awkward_dir).panel().count()
    assert all(math.isfinite(score) and score >= 0 for score in scores)


@pytest.mark.parametrize(
    "model", [risk_clusters, infer_sectors, clipped_volatility, comoving_stock_pairs]
)
def test_single_bar_input_returns_no_rows(spark, model):
    assert model(make_panel(spark, history("A", [1]))).collect() == []
