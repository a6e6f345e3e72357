"""Tests that streaming jobs produce the same tables regardless of batching, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from closebell.operators import facts
from closebell.operators.facts import get_stored_bars
from closebell.operators.star import prices_by_natural_key
from closebell.plans.tails import TAIL_LENGTH, TickerStateTable
from closebell.queries import expected_sql
from closebell.schemas import COMPANY_NAMES_SCHEMA, RAW_PRICES_SCHEMA
from closebell.sources import tables
from closebell.sources.dataset import Dataset
from closebell.sources.folders import publish
from closebell.sources.staging import land_deliveries
from closebell.sources.warehouse import Warehouse
from closebell.streaming.alerts import SpikeAlerts
from closebell.streaming.boards import LatestBars, LiveIndicators, SectorCloses
from closebell.streaming.load import IncrementalLoad, LoadAudit, incremental_load
from closebell.streaming.replay import replay_deliveries
from tests.builders import (
    day,
    make_delivery_rows,
    make_df,
    history,
    make_panel,
    make_staged_row,
    make_star,
    collect_tuples,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def replay_with_crashes(monkeypatch, tmp_path):
    """Return a function that replays deliveries, crashing and restarting the job after every commit."""
    crashes = []

    def publish_then_crash(*args):
        publish(*args)
        crashes.append(args[-1])
        raise ConnectionError("power cut")

    def run(job, deliveries_df, deliveries_per_run):
        original_catch_up = job.catch_up
        delivery_count = deliveries_df.select("batch_date").distinct().count()

        def catch_up_with_retries(landing_dir):
            while True:
                try:
                    return original_catch_up(landing_dir)
                except StreamingQueryException as error:
                    assert (
                        "power cut" in str(error)
                        and len(set(crashes)) == len(crashes) <= 4 * delivery_count
                    )

        monkeypatch.setattr(tables, "publish", publish_then_crash)
        monkeypatch.setattr(job, "catch_up", catch_up_with_retries)
        replay_deliveries(
            job, deliveries_df, str(tmp_path / "landing"), deliveries_per_run
        )
        assert len(crashes) >= 3

    return run


@pytest.mark.parametrize(
    ("query", "job_type", "has_opening"),
    [
        ("stream_load_audit", LoadAudit, True),
        ("stream_spike_alerts", SpikeAlerts, True),
        ("stream_latest_bars", LatestBars, False),
        ("stream_sector_close", SectorCloses, False),
        ("stream_indicators", LiveIndicators, False),
    ],
)
def test_streaming_job_recovers_from_crashes(
    spark, awkward_dir, tmp_path, replay_with_crashes, query, job_type, has_opening
):
    data = Dataset(spark, awkward_dir)
    initial_state_args = (
        [get_stored_bars(data.table("fact_prices"), data.table("dim_stock"))]
        if has_opening
        else []
    )
    job = job_type(spark, str(tmp_path / "output"), *initial_state_args)
    replay_with_crashes(job, data.table("raw_prices"), deliveries_per_run=3)
    assert_matches_sql(job.read(), awkward_dir, expected_sql(query))


def test_incremental_load_recovers_from_crashes(
    spark, awkward_dir, tmp_path, replay_with_crashes
):
    data = Dataset(spark, awkward_dir)
    warehouse = data.branch()
    job = IncrementalLoad(
        warehouse, str(tmp_path / "checkpoint"), data.table("company_names")
    )
    replay_with_crashes(job, data.table("raw_prices"), deliveries_per_run=4)
    assert_matches_sql(
        prices_by_natural_key(warehouse.star()), awkward_dir, expected_sql("run_load")
    )
    rejected_sql = f"SELECT bad_field FROM ({expected_sql('rejected_prices')})"
    assert_matches_sql(
        warehouse.quarantine.read().select("bad_field"), awkward_dir, rejected_sql
    )


def test_backlog_is_processed_per_delivery_and_only_late_bars_need_full_history(
    spark, tmp_path, monkeypatch
):
    initial_bars = make_panel(
        spark, history("A", [10] * 200) + history("B", [10] * 30 + [None] + [10] * 169)
    )
    job = SpikeAlerts(spark, str(tmp_path / "alerts"), initial_bars)
    context_row_counts = []
    original_context = job.ledger.tails.context

    def spy_context(*args):
        context_row_counts.append(
            dict(original_context(*args).groupBy("ticker").count().collect())
        )
        return original_context(*args)

    monkeypatch.setattr(job.ledger.tails, "context", spy_context)
    rows = make_delivery_rows(
        [
            make_staged_row(day(200), "A", volume=2100),
            make_staged_row(day(200), "B"),
            make_staged_row(day(3), "B", volume=9999),
        ],
        [make_staged_row(day(201), "A"), make_staged_row(day(30), "B", volume=600)],
    )
    replay_deliveries(
        job, make_df(spark, RAW_PRICES_SCHEMA, rows), str(tmp_path / "landing")
    )
    assert context_row_counts == [
        {"A": TAIL_LENGTH, "B": TAIL_LENGTH},
        {"A": TAIL_LENGTH, "B": 200},
    ]
    assert sorted(collect_tuples(job.read(), "ticker", "date", "volume_ratio")) == [
        ("A", day(200), 10.5),
        ("B", day(30), 4.8),
    ]


def test_ticker_state_is_read_without_merge_and_returns_only_bars_in_window(
    spark, tmp_path
):
    bars = make_panel(spark, history("A", [10] * 103) + history("B", [10] * 5))
    state_table = TickerStateTable(spark, str(tmp_path / "tails"))
    state_table.open_with(bars.filter(bars.date < day(100)))
    for day_offset in (100, 101, 101):
        state_table.extend(bars.filter(bars.date == day(day_offset)))
    state_df = state_table.table.read()
    assert len({file.rpartition("/")[0] for file in state_df.inputFiles()}) == 1
    assert dict(state_df.select("ticker", "tail.date").collect()) == {
        "A": [day(101 - lag) for lag in range(TAIL_LENGTH)],
        "B": [day(4 - lag) for lag in range(5)],
    }
    window_bars = state_table.nearby(
        bars.filter(bars.date == day(102)), bars.filter(bars.date < day(102)), 20
    )
    assert sorted(collect_tuples(window_bars, "ticker", "date")) == [
        ("A", day(day_offset)) for day_offset in range(83, 102)
    ]


def test_delivery_is_deduplicated_only_against_facts_loaded_since_summary(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse.branch(
        make_star(spark, history("A", [10] * 50)), str(tmp_path / "warehouse")
    )
    input_row_counts = []
    original_unstored_bars = facts.unstored_bars

    def spy_unstored_bars(bars, fact_prices):
        input_row_counts.append((bars.count(), fact_prices.count()))
        return original_unstored_bars(bars, fact_prices)

    monkeypatch.setattr(facts, "unstored_bars", spy_unstored_bars)
    rows = make_delivery_rows(
        *(
            [
                make_staged_row(day(day_offset), "A", num_days)
                for day_offset in range(num_days)
            ]
            for num_days in (51, 52)
        )
    )
    job = IncrementalLoad(
        warehouse,
        str(tmp_path / "checkpoint"),
        make_df(spark, COMPANY_NAMES_SCHEMA, []),
    )
    replay_deliveries(
        job, make_df(spark, RAW_PRICES_SCHEMA, rows), str(tmp_path / "landing")
    )
    assert input_row_counts == [(1, 0), (2, 1)]
    assert sorted(
        collect_tuples(warehouse.fact_prices.added.read(), "date", "close")
    ) == [(day(50), 51), (day(51), 52)]
    assert len(set(collect_tuples(warehouse.fact_prices.read(), "price_id"))) == 52


def test_incremental_load_is_idempotent_after_checkpoint_loss(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    land_deliveries(
        make_df(
            spark,
            RAW_PRICES_SCHEMA,
            make_delivery_rows(
                [make_staged_row(day(1), "A"), make_staged_row("", "A")]
            ),
        ),
        landing_dir,
    )
    for checkpoint in ("first", "second"):
        incremental_load(
            spark,
            landing_dir,
            warehouse_dir,
            str(tmp_path / checkpoint),
            make_df(spark, COMPANY_NAMES_SCHEMA, []),
        )
    warehouse = Warehouse.at(spark, warehouse_dir)
    assert [
        table.count()
        for table in (*warehouse.star().tables().values(), warehouse.quarantine.read())
    ] == [1] * 4


def test_stream_started_on_empty_folder_processes_new_deliveries(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = LatestBars(spark, str(tmp_path / "board"))
    arrivals = [(5, 50), (1, 10), (5, 99), (3, 40), (2, 20), (6, 25)]
    observed_closes = []
    stream = job.start(landing_dir, every="100 milliseconds")
    try:
        for row in make_delivery_rows(
            *(
                [make_staged_row(day(day_offset), "A", close)]
                for day_offset, close in arrivals
            )
        ):
            land_deliveries(make_df(spark, RAW_PRICES_SCHEMA, [row]), landing_dir)
            stream.processAllAvailable()
            observed_closes += collect_tuples(job.read(), "close", "prev_close_price")
    finally:
        stream.stop()
    assert observed_closes == [
        (50, None),
        (50, 10),
        (50, 10),
        (50, 40),
        (50, 40),
        (25, 50),
    ]
