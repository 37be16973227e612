"""Test query plan properties that matter at cluster scale but do not show up in small results."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.times import epoch_day, from_epoch_second
from fillscope.jobs import ingest, reporting, upkeep
from fillscope.plans import arrival, conditions, market, post_trade, reports, selection
from fillscope.plans.arrival import prevailing_quote_asof
from fillscope.plans.benchmarks import interval_vwap_shortfall
from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.history import QuoteHistory
from fillscope.sources.live_table import LiveTable, collect_daily_spans
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable, DailyTable
from fillscope.streaming.alerts import start_cost_alerts
from fillscope.streaming.replay import split_by_arrival, replay
from tests.comparing import get_physical_plan, collect_rows, count_scanned_rows
from tests.samples import MARKET_OPEN, at, make_dataframe, make_order, make_quote

SECONDS_PER_DAY = 86_400
TODAY = epoch_day(MARKET_OPEN.date())


class _ReadCountingQuotes:
    """Wrap a quotes DataFrame with an accumulator to count how many times it is scanned."""

    def __init__(self, quotes: DataFrame):
        self._size = quotes.count()
        self._rows = rows_read = quotes.sparkSession.sparkContext.accumulator(0)
        self.quotes = quotes.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            quotes.schema,
        )

    @property
    def passes(self) -> float:
        return self._rows.value / self._size


@pytest.fixture
def watched(awkward) -> _ReadCountingQuotes:
    return _ReadCountingQuotes(awkward.quotes)


@pytest.fixture
def five_days(spark) -> DataFrame:
    """Return 100 quotes per day for the five days ending on TODAY."""
    return make_dataframe(
        spark,
        [
            make_quote("A", n - day * SECONDS_PER_DAY)
            for day in range(5)
            for n in range(100)
        ],
        QUOTES,
    )


def _corrupt_other_days(table_path: Path | str) -> None:
    """Corrupt the Parquet files outside the TODAY partition so that reading them fails."""
    files = list(
        Path(str(table_path).removeprefix("file:")).glob("*/epoch_day=*/**/*.parquet")
    )
    assert files
    for file in files:
        if f"epoch_day={TODAY}" not in file.parts:
            file.write_bytes(b"not parquet")


def _get_quote_scans(df) -> list[str]:
    plan_nodes = get_physical_plan(df).split("\n\n")
    return [
        node
        for node in plan_nodes
        if "Scan parquet" in node and "market_quotes" in node
    ]


def test_watchlist_and_lookback_filters_are_pushed_down(awkward):
    recent_df = selection.recent_quotes(awkward.quotes, as_of=MARKET_OPEN)
    (scan,) = _get_quote_scans(selection.security_filter(recent_df, awkward.watchlist))
    assert "In(security_id" in scan
    assert "GreaterThanOrEqual(timestamp,2024-01-02T09:29:30)" in scan


def test_band_join_pushes_down_time_range_and_prunes_columns(awkward):
    (scan,) = _get_quote_scans(post_trade.markout_join(awkward.orders, awkward.quotes))
    assert (
        "GreaterThanOrEqual(timestamp" in scan and "LessThanOrEqual(timestamp" in scan
    )
    assert "volume" not in scan and "condition_code" not in scan


def test_condition_code_filter_does_not_shuffle_quotes(awkward):
    plan = get_physical_plan(
        conditions.filter_quotes(awkward.quotes, awkward.orders, awkward.rules)
    )
    assert "BroadcastHashJoin LeftAnti" in plan
    assert not re.search(r"\) Exchange", plan)


def test_latest_quotes_applies_window_limit_before_shuffle(awkward):
    plan = get_physical_plan(selection.latest_quotes(awkward.quotes, awkward.watchlist))
    assert "row_number(), 10, Partial" in plan


def test_asof_join_scans_quotes_once(awkward):
    assert (
        len(_get_quote_scans(prevailing_quote_asof(awkward.orders, awkward.quotes)))
        == 1
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_interval_vwap_scans_quotes_once_for_both_endpoints(awkward, watched):
    collect_rows(interval_vwap_shortfall(awkward.orders, watched.quotes))
    assert watched.passes == 1


@pytest.mark.parametrize(
    ("plan", "passes"),
    [
        (reports.tca_report, 2),
        (arrival.closest_mid_price, 1),
        (arrival.attach_arrival_price, 1),
        (arrival.quote_band_join, 1),
        (arrival.rank_closest_quotes, 1),
        (
            lambda quotes, orders, _: post_trade.post_trade_path_sorted(orders, quotes),
            1,
        ),
    ],
)
def test_quotes_are_scanned_once_for_matching_and_once_for_vwap(
    awkward, watched, plan, passes
):
    assert collect_rows(plan(watched.quotes, awkward.orders, awkward.rules))
    assert watched.passes == passes


def test_backfill_scans_twice_regardless_of_chunk_count(spark, watched, tmp_path):
    ingest.backfill_quote_store(
        watched.quotes, QuoteStore(spark, tmp_path), chunk_days=1
    )
    assert watched.passes == 2


def test_replay_scans_twice_regardless_of_batch_count(watched):
    assert all(
        batch_df.count()
        for batch_df in split_by_arrival(watched.quotes, "timestamp", 9)
    )
    assert watched.passes == 2


@pytest.mark.parametrize(("days", "passes"), [(99, 2), (3, 1)])
def test_daily_run_does_not_rescan_history(awkward, watched, tmp_path, days, passes):
    report_table = DailyTable(awkward.spark, tmp_path)
    reporting.daily_shortfall_run(
        watched.quotes, awkward.orders, report_table, days_per_batch=days
    )
    assert watched.passes == passes


def test_time_filter_prunes_store_partitions(spark, five_days, tmp_path):
    store = QuoteStore(spark, tmp_path)
    store.append(five_days)
    assert (
        count_scanned_rows(selection.recent_quotes(store.read_dated(), as_of=at(99)))
        == 100
    )
    assert count_scanned_rows(store.read_days([TODAY, TODAY - 3])) == 200

    _corrupt_other_days(tmp_path)
    feed_df = make_dataframe(spark, [make_quote("A", 1), make_quote("A", 1.5)], QUOTES)
    assert collect_rows(upkeep.insert_new_quotes(store, feed_df)) == [
        make_quote("A", 1.5)
    ]


def test_alert_batch_reads_only_its_day_partitions(spark, five_days, tmp_path):
    history = QuoteHistory(five_days, str(tmp_path / "history"))
    assert 100 < count_scanned_rows(history.in_force_on([TODAY])) <= 105

    alerts_table = BatchTable(spark, tmp_path / "alerts")
    start_alerts = partial(start_cost_alerts, quotes=five_days, alerts=alerts_table)

    def start_query(orders, progress):
        if alerts_table.exists():
            _corrupt_other_days(f"{progress.folder}/history/quotes")
        return start_alerts(orders=orders, progress=progress)

    replay(
        start_query,
        orders=[
            make_dataframe(spark, [make_order("A", fill_second, 200)], ORDERS)
            for fill_second in (-SECONDS_PER_DAY, -1)
        ],
    )
    assert sorted(collect_rows(alerts_table.read().select("quote_time"))) == [
        (at(-SECONDS_PER_DAY),),
        (at(99 - SECONDS_PER_DAY),),
    ]


def test_live_table_skips_earlier_batches_from_same_day(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "timestamp")
    batch_dfs = [
        make_dataframe(spark, [make_quote("A", offset + n) for n in range(30)], QUOTES)
        for offset in (0, 30, 60)
    ]
    for batch_df in batch_dfs:
        table.append(batch_df)
    assert (
        count_scanned_rows(
            table.read_spans(
                collect_daily_spans(batch_dfs[2], "timestamp"), batch_dfs[2]
            )
        )
        == 30
    )


def test_hot_key_is_distributed_across_all_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_rows = 60_000
    num_partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    # A third of the rows are duplicates of one quote.
    epoch_second = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    quotes_df = session.range(num_rows).select(
        F.lit("HOT").alias("security_id"),
        from_epoch_second(epoch_second).alias("timestamp"),
        F.lit(99.0).alias("bid_price"),
        F.lit(101.0).alias("ask_price"),
    )
    partition_totals_df = (
        market.smoothed_mid_price(quotes_df)
        .groupBy(F.spark_partition_id())
        .sum("smoothed_mid")
    )
    totals = [total for _, total in partition_totals_df.collect()]
    assert len(totals) == num_partitions
    assert max(totals) < 2 * sum(totals) / num_partitions
