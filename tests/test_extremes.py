"""Test that extreme timestamps and trade sizes neither drop rows nor affect other results."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillscope.jobs import reporting
from fillscope.plans import benchmarks
from fillscope.queries.catalogue import QUERIES
from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.dataset import Dataset, table_path
from fillscope.sources.tables import DailyTable
from fillscope.streaming.matching import LiveClosestMids, LiveMarkouts
from fillscope.streaming.replay import replay
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import TABLE_SCHEMAS, at, make_dataframe, make_order, make_quote


@pytest.fixture(scope="module")
def far_dated(spark, tmp_path_factory) -> Dataset:
    """Build a dataset with a few rows in 2024 and copies shifted to the year 12024."""
    tables = {
        "market_quotes": [make_quote("A", 4), make_quote("A", 20, bid=103, ask=105)],
        "executed_orders": [make_order("A", 5, price=102)],
        "quote_feed": [(*make_quote("A", 4.5, bid=101, ask=103), at(6))],
        "condition_filter": [],
    }
    data_dir = str(tmp_path_factory.mktemp("far-dated"))
    for name, rows in tables.items():
        base_df = make_dataframe(spark, rows, TABLE_SCHEMAS[name])
        timestamp_cols = (
            column for column, dtype in base_df.dtypes if dtype == "timestamp_ntz"
        )
        future_df = base_df.withColumns(
            {c: F.expr(f"{c} + INTERVAL 10000 YEARS") for c in timestamp_cols}
        )
        base_df.union(future_df).write.parquet(table_path(data_dir, name))
    return Dataset(spark, data_dir)


@pytest.mark.parametrize(
    ("name", "time", "column", "value"),
    [
        ("daily_shortfall_run", "trade_date", "arrival_shortfall_bps", 2.0),
        ("incremental_daily_vwap", "trade_date", "quote_count", 3),
        ("stream_cost_alerts", "fulfill_time", "arrival_shortfall_bps", 2.0),
        ("compact_quote_store", "trade_date", "rows_after", 2),
    ],
)
def test_queries_preserve_far_future_rows(far_dated, name, time, column, value):
    result = QUERIES[name](far_dated.spark, far_dated.folder)
    assert_same_rows(
        result.select(F.year(time), column), [(2024, value), (12024, value)]
    )


def test_far_future_quotes_are_backfilled(far_dated):
    summary = QUERIES["backfill_quote_store"](far_dated.spark, far_dated.folder)
    assert collect_rows(summary.select("row_count", F.year("last_time"))) == [
        (4, 12024)
    ]


def test_far_future_orders_are_restated(far_dated, tmp_path):
    report = DailyTable(far_dated.spark, tmp_path)
    reporting.publish_arrival_report(far_dated.quotes, far_dated.orders, report)
    reporting.restate_arrival_report(report, far_dated.feed)
    restated = report.read().select(F.year("trade_date"), "pre_trade_price")
    assert_same_rows(restated, [(2024, 102.0), (12024, 102.0)])


def test_far_future_orders_match_quotes_from_later_batch(far_dated, tmp_path):
    expected_by_matcher = {
        LiveClosestMids(far_dated.rules, str(tmp_path / "mids")): ("mid_price", 100.0),
        LiveMarkouts(far_dated.spark, str(tmp_path / "markouts")): ("end_price", 104.0),
    }
    for matcher, (column, price) in expected_by_matcher.items():
        quote_batches = [far_dated.quotes.limit(0), far_dated.quotes]
        replay(matcher.start, orders=[far_dated.orders], quotes=quote_batches)
        matched = matcher.read().select(F.year("timestamp"), column)
        assert_same_rows(matched, [(2024, price), (12024, price)])


def test_twap_carries_mid_forward_for_open_ended_order(spark):
    max_offset = (date.max - at(0).date()).days * 86_400
    orders = make_dataframe(
        spark, [make_order("A", 5, start=1, end=max_offset)], ORDERS
    )
    quotes = make_dataframe(spark, [make_quote("A", 0, bid=4999, ask=5001)], QUOTES)
    twap = benchmarks.interval_twap_benchmark(orders, quotes).select("twap_price")
    assert_same_rows(twap, [(5000.0,)])


def test_vwap_preserves_precision_for_extreme_trade_sizes(spark):
    trades = {"huge": (100.0, 1e15), "tiny": (1.23456e-8, 1e-8)}
    quotes = [
        make_quote(key, 1, trade=price, volume=size)
        for key, (price, size) in trades.items()
    ]
    orders = make_dataframe(spark, [make_order(key, 5) for key in trades], ORDERS)
    result = benchmarks.interval_vwap_shortfall(
        orders, make_dataframe(spark, quotes, QUOTES)
    )
    expected = {
        key: pytest.approx(price, rel=1e-14, abs=0)
        for key, (price, _) in trades.items()
    }
    assert dict(collect_rows(result.select("security_id", "interval_vwap"))) == expected


def test_volume_above_keeps_precision_when_volume_below_is_huge(spark):
    quotes = [
        make_quote("A", 1, trade=99, volume=1e19),
        make_quote("A", 2, trade=101, volume=100),
    ]
    input_dfs = make_dataframe(spark, [make_order("A", 5)], ORDERS), make_dataframe(
        spark, quotes, QUOTES
    )
    result = benchmarks.execution_price_percentile(*input_dfs)
    assert collect_rows(result.select("volume_below", "volume_above")) == [
        (1e19, 100.0)
    ]


@pytest.mark.parametrize("earlier_volume", [7.58, 1e300])
def test_pwp_ends_at_trade_that_exactly_reaches_target_volume(spark, earlier_volume):
    trades = [
        (-1, 100, earlier_volume),
        (1, 100, 19),
        (2, 100, 22),
        (3, 100, 179),
        (4, 110, 100),
    ]
    quotes = make_dataframe(
        spark, [make_quote("A", t, trade=p, volume=v) for t, p, v in trades], QUOTES
    )
    orders = make_dataframe(spark, [make_order("A", 5, size=22)], ORDERS)
    result = benchmarks.participation_weighted_price(orders, quotes)
    assert collect_rows(result.select("done_time", "pwp_price")) == [(at(3), 100.0)]


_offsets = st.sampled_from([0, 1e-6, 0.2, 0.7, 1, 149, 150, 151, 900, 901.5])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    later=st.lists(
        st.tuples(_offsets, st.integers(1, 99).map(lambda n: n / 10)), min_size=20
    ),
    earlier=st.lists(st.tuples(_offsets, st.floats(1e-9, 1e30)), min_size=20),
)
def test_pwp_ignores_trades_before_order_start(spark, later, earlier):
    start = 150.5
    quotes = [
        make_quote(key, start + t, trade=1 + t, volume=v)
        for t, v in later
        for key in "AB"
    ]
    quotes += [make_quote("B", start - 1e-6 - t, volume=v) for t, v in earlier]
    orders = [
        make_order(key, 5, start=start, size=n / 100)
        for n in range(1, 999)
        for key in "AB"
    ]
    input_dfs = make_dataframe(spark, orders, ORDERS), make_dataframe(
        spark, quotes, QUOTES
    ).coalesce(1)
    rows = collect_rows(benchmarks.participation_weighted_price(*input_dfs))
    baseline, with_earlier_trades = (
        {row[1:] for row in rows if row[0] == key} for key in "AB"
    )
    assert baseline == with_earlier_trades and any(row[3] for row in baseline)
