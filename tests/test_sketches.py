"""Tests that approximate counts and quantiles stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from closebell.operators.sketches import PERCENTILES, approx_heavy_tickers
from closebell.queries import analytics, quality
from closebell.sources.dataset import Dataset
from tests.brute_force import compute_sector_returns
from tests.builders import collect_tuples
from tests.comparison import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_return_quantiles(spark, data_dir):
    returns = {
        name: sorted(values)
        for name, values in compute_sector_returns(
            Dataset(spark, data_dir).panel()
        ).items()
    }
    estimates = analytics.approx_return_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(
        product(sorted(returns), PERCENTILES)
    )
    for sector, percentile, count, estimate in estimates:
        assert count == len(returns[sector])
        min_rank = max(math.floor((percentile / 100 - 0.001) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.001) * count) + 1, count)
        assert (
            returns[sector][min_rank - 1] - 1e-9
            <= estimate
            <= returns[sector][max_rank - 1] + 1e-9
        )


def test_staging_profile(spark, data_dir):
    deliveries = defaultdict(list)
    for batch_date, *row in (
        connect_duckdb(data_dir)
        .sql("SELECT batch_date, ticker, date FROM raw_prices")
        .fetchall()
    ):
        deliveries[batch_date].append(row)
    profile = sorted(quality.approx_staging_profile(spark, data_dir).collect())
    assert [row[:2] for row in profile] == [
        (batch_date, len(rows)) for batch_date, rows in sorted(deliveries.items())
    ]
    cumulative_bar_keys = set()
    for batch_date, _, *estimates in profile:
        tickers = {ticker for ticker, _ in deliveries[batch_date] if ticker}
        bar_keys = {
            (ticker, raw_date[:10])
            for ticker, raw_date in deliveries[batch_date]
            if ticker and raw_date
        }
        cumulative_bar_keys |= bar_keys
        assert estimates == pytest.approx(
            [len(tickers), len(bar_keys), len(cumulative_bar_keys)], rel=0.05, abs=2
        )


def test_heavy_tickers(spark, data_dir):
    staged_rows = (
        connect_duckdb(data_dir).sql("SELECT ticker FROM raw_prices").fetchall()
    )
    counts = Counter(ticker for (ticker,) in staged_rows if ticker)
    total = counts.total()
    expected = [
        (ticker, row_count, total)
        for ticker, row_count in counts.items()
        if 100 * row_count >= total
    ]
    assert sorted(
        collect_tuples(quality.approx_heavy_tickers(spark, data_dir))
    ) == sorted(expected)


def test_finds_heavy_hitter_at_exact_threshold_in_high_cardinality_data(spark):
    ticker = F.when(F.col("id") % 100 == 7, "HEAVY").otherwise(
        F.col("id").cast("string")
    )
    staged_df = spark.range(70_000, numPartitions=13).select(ticker.alias("ticker"))
    assert collect_tuples(approx_heavy_tickers(staged_df)) == [("HEAVY", 700, 70_000)]
