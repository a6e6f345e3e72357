"""Tests that compare recursive indicators with a plain Python loop over each stock."""

import math
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.operators import recurrences
from closebell.queries import analytics
from closebell.sources.dataset import Dataset
from tests.brute_force import compute_returns, flag_volume_spikes, group_bars_by_ticker
from tests.builders import day, history, make_panel, settings, collect_tuples
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_exponential_averages(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    for bars in group_bars_by_ticker(Dataset(spark, data_dir).panel()).values():
        short_ema = long_ema = float(bars[0].close)
        variance = None
        for bar, daily_return in zip(bars, compute_returns(bars)):
            short_ema += 2 / 21 * (float(bar.close) - short_ema)
            long_ema += 2 / 51 * (float(bar.close) - long_ema)
            if daily_return is not None:
                variance = (
                    daily_return**2
                    if variance is None
                    else 0.94 * variance + 0.06 * daily_return**2
                )
            expected.append(
                (
                    bar.ticker,
                    bar.date,
                    short_ema,
                    long_ema,
                    None if variance is None else math.sqrt(variance),
                )
            )
    assert_same_rows(
        analytics.exponential_averages(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_unmasked_volume_spikes(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    for bars in group_bars_by_ticker(Dataset(spark, data_dir).panel()).values():
        spike_indices = set()
        for n, (bar, is_standard_spike) in enumerate(
            zip(bars, flag_volume_spikes(bars))
        ):
            baseline_volumes = [
                bars[i].volume
                for i in range(max(0, n - 19), n + 1)
                if i not in spike_indices
            ]
            baseline = Fraction(sum(baseline_volumes), len(baseline_volumes))
            if bar.volume > 2 * baseline:
                spike_indices.add(n)
                expected.append(
                    (
                        bar.ticker,
                        bar.date,
                        bar.volume,
                        float(baseline),
                        not is_standard_spike,
                    )
                )
    assert_same_rows(
        analytics.unmasked_volume_spikes(spark, data_dir).collect(), expected
    )


def test_detects_spike_masked_by_previous_outlier(spark):
    panel = make_panel(spark, history("A", [1] * 6, [100, 100, 100, 100, 9000, 600]))
    spikes = collect_tuples(recurrences.unmasked_volume_spikes(panel))
    assert spikes == [
        ("A", day(4), 9000, 1880.0, False),
        ("A", day(5), 600, 200.0, True),
    ]


def test_chunks_are_bounded_and_never_split_a_stock(spark):
    def describe_chunk(chunk, start_offsets):
        days = chunk["number"].to_pylist()
        days_per_stock = [
            days[start:end]
            for start, end in zip(start_offsets, [*start_offsets[1:], len(days)])
        ]
        return pa.table(
            {"days": days_per_stock, "chunk": [len(chunk)] * len(days_per_stock)}
        )

    stock_days_df = spark.range(1, 61).select(
        F.col("id").alias("stock_id"), F.explode(F.sequence(F.col("id"), F.lit(1)))
    )
    bars = stock_days_df.withColumns(
        {"number": F.col("col"), "date": F.date_from_unix_date("col")}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results = recurrences.apply_per_stock(
            bars, ["number"], describe_chunk, "days array<long>, chunk long", 25
        ).collect()
    assert sorted(row.days for row in results) == [
        list(range(1, n + 1)) for n in range(1, 61)
    ]
    assert max(row.chunk for row in results) <= 60 + 25
