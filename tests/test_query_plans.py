"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from closebell.operators.bars import lookback
from closebell.operators.facts import (
    find_new_bars,
    deduplicate_keep_first,
    get_stored_bars,
)
from closebell.operators.indicators import moving_averages
from closebell.operators.joins import join_lookup
from closebell.operators.numbering import with_row_number
from closebell.operators.star import attach_sector, price_panel
from closebell.operators.validation import validate_rows, coerce_prices
from closebell.plans.bucketing import save_bucketed
from closebell.plans.load import load_prices
from closebell.queries.catalog import all_queries
from closebell.schemas import PROVIDER_ERRORS_SCHEMA
from closebell.sources.dataset import Dataset
from closebell.sources.providers import TableProvider
from closebell.sources.staging import DELIVERY_ORDER
from tests.builders import day, make_df, history, settings, make_star, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PER_STOCK_QUERIES = [
    "moving_averages",
    "daily_returns",
    "rolling_volatility",
    "volume_anomaly",
    "stock_detail_page",
    "return_histogram",
    "ma_crossovers",
    "max_drawdown",
    "unusual_bar_scores",
]


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that captures the physical plan of a DataFrame or named query."""

    def explain(df_or_name, mode="simple"):
        df = (
            all_queries()[df_or_name](spark, sample_dir)
            if isinstance(df_or_name, str)
            else df_or_name
        )
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_STOCK_QUERIES)
def test_per_stock_queries_use_one_shuffle_one_sort_and_no_python_udfs(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("- Exchange"),
        plan_text.count("- Sort "),
        plan_text.count("FileScan"),
    ) == (1, 1, 3)
    assert not re.search("Python|Pandas|Arrow", plan_text)


def test_large_dimensions_are_not_broadcast_and_windows_reuse_join_partitioning(
    spark, plan
):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan("stock_detail_page")
    assert "Broadcast" not in plan_text
    assert "Exchange" not in plan_text[: plan_text.index("SortMergeJoin")]


def test_bucketed_warehouse_avoids_fact_table_shuffle(
    spark, sample_dir, plan, tmp_path
):
    data = Dataset(spark, sample_dir)
    spark.sql(f"CREATE SCHEMA reporting LOCATION '{tmp_path}'")
    bucketed_star = save_bucketed(data.star(), "reporting", buckets=8)
    with settings(spark, NO_BROADCAST_CONF):
        averages_df = moving_averages(price_panel(bucketed_star))
        plan_text = plan(averages_df)
    assert "Exchange" not in plan_text[: plan_text.index("reporting.fact_prices")]
    assert sorted(collect_tuples(averages_df)) == sorted(
        collect_tuples(moving_averages(data.panel()))
    )


@pytest.mark.parametrize(
    "name",
    [
        "market_kpis",
        "total_returns",
        "monthly_bars",
        "earliest_rows",
        "latest_volatility",
    ],
)
def test_summary_queries_partially_aggregate_facts_before_shuffle(spark, plan, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(name)
    plan_above_scan = plan_text[: plan_text.index("FileScan")]
    assert re.search("partial_|Partial", plan_above_scan.rpartition("Exchange")[2])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan):
    assert "ReadSchema: struct<stock_id:bigint,date:date,close:decimal(18,2)>" in plan(
        "moving_averages", "formatted"
    )
    assert "EqualTo(stock_id," in plan("stock_ma_series", "formatted")
    assert "GreaterThanOrEqual(date,2024-06-10" in plan("fetch_bars", "formatted")
    recent_facts = lookback(
        Dataset(spark, sample_dir).table("fact_prices"), date(2026, 1, 11), 10
    )
    assert "GreaterThanOrEqual(date,2026-01-01" in plan(recent_facts, "formatted")


def test_single_stock_sql_pushes_down_filter_and_leaves_views_unfiltered(spark, plan):
    scans = [
        node
        for node in plan("run_query", "formatted").split("\n\n")
        if "fact_prices.parquet" in node
    ]
    assert len(scans) == 2 and all("EqualTo(stock_id," in scan for scan in scans)
    assert spark.table("vw_volatility").select("ticker").distinct().count() > 50


def test_load_shuffles_stored_facts_once_after_partial_aggregation(
    spark, sample_dir, plan, monkeypatch
):
    data, plans = Dataset(spark, sample_dir), []
    warehouse = data.branch()
    monkeypatch.setattr(
        warehouse.fact_prices, "append", lambda df: plans.append(plan(df))
    )
    with settings(spark, NO_BROADCAST_CONF):
        load_prices(validate_rows(data.table("raw_prices")), warehouse, DELIVERY_ORDER)
    assert plans[0].count("fact_prices") == 1
    plan_above_scan = (
        plans[0][: plans[0].index("fact_prices")]
        .rpartition("FileScan")[0]
        .rpartition("FileScan")[2]
    )
    assert plan_above_scan.count("Exchange") == 1 and "Join" not in plan_above_scan
    assert "partial_bit_or" in plan_above_scan.partition("Exchange")[2]


def test_daily_top_movers_applies_group_limit_before_shuffle_by_date(plan):
    assert re.search(
        r"Exchange hashpartitioning\(date.*\n.*WindowGroupLimit.*Partial",
        plan("daily_top_movers"),
    )


def test_staged_rows_are_parsed_once_and_deduplicated_before_shuffle(
    spark, sample_dir, plan
):
    data = Dataset(spark, sample_dir)
    with settings(spark, NO_BROADCAST_CONF):
        bars = deduplicate_keep_first(
            coerce_prices(data.table("raw_prices")), DELIVERY_ORDER
        )
        plan_text = plan(
            find_new_bars(
                bars,
                get_stored_bars(data.table("fact_prices"), data.table("dim_stock")),
            )
        )
    assert plan_text.count("RLIKE(date#") == 1
    assert (
        "partial_min"
        in plan_text[: plan_text.index("FileScan")].rpartition("Exchange")[2]
    )


def joined_to_stocks(bars, star):
    return attach_sector(bars, star.dim_stock, star.dim_sector)


def fetched_for_stocks(bars, star):
    errors_df = make_df(
        bars.sparkSession,
        PROVIDER_ERRORS_SCHEMA,
        [("OTHER", datetime(2025, 1, 1), None)],
    )
    return TableProvider(bars, errors_df).fetch(
        star.dim_stock.withColumn("sector", F.lit("Tech")), day(0), day(1)
    )


def joined_to_own_counts(bars, star):
    return join_lookup(bars, bars.groupBy("ticker").count(), "ticker")


@pytest.mark.parametrize(
    "join", [joined_to_stocks, fetched_for_stocks, joined_to_own_counts]
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    star = make_star(spark, [bar for n in range(200) for bar in history(str(n), [1])])
    bars = spark.range(300_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id") % 200)
        .cast("string")
        .alias("ticker"),
        F.lit(day(0)).alias("date"),
        F.xxhash64("id").alias("volume"),
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with settings(spark, NO_BROADCAST_CONF | scaled_down_conf):
        joined_df = join(bars, star).withColumn("task", F.spark_partition_id())
        partition_sizes = [
            row.rows
            for row in joined_df.groupBy("task")
            .agg(F.count("*").alias("rows"), F.max("volume"))
            .collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 30_000


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(spark):
    group_col = F.when(F.col("id") % 3 > 0, "hot").when(
        F.col("id") % 5 > 0, (F.col("id") % 5).cast("string")
    )
    df = spark.range(3000).withColumns({"group": group_col, "score": F.col("id") % 7})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_rows = collect_tuples(
            with_row_number(df, "place", "group", [F.desc("score"), "id"])
        )
    for group_key in {row[1] for row in numbered_rows}:
        group_rows = sorted(
            (row for row in numbered_rows if row[1] == group_key),
            key=lambda row: (-row[2], row[0]),
        )
        assert [row[3] for row in group_rows] == list(range(1, len(group_rows) + 1))
    assert len(numbered_rows) == 3000
