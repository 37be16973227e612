"""Test that execution price percentiles shuffle only the required trades without dropping any."""

import pytest

from fillscope.operators import pruning
from fillscope.plans.benchmarks import execution_price_percentile
from fillscope.queries import benchmarks
from fillscope.schemas import ORDERS, QUOTES
from tests.comparing import assert_matches_sql, collect_rows, collect_job_metrics
from tests.samples import make_dataframe, make_order, make_quote, write_dataset

TRADES = 10_000
SECONDS_PER_YEAR = 365 * 86_400


def _measure_shuffle_per_trade(spark, orders: list[tuple]) -> float:
    quotes = [make_quote("A", second, trade=1 + second) for second in range(TRADES)]
    input_dfs = make_dataframe(spark, orders, ORDERS), make_dataframe(
        spark, quotes, QUOTES
    )
    return (
        collect_job_metrics(
            spark, lambda: collect_rows(execution_price_percentile(*input_dfs))
        )["shuffled"]
        / TRADES
    )


def test_trades_outside_order_intervals_are_not_shuffled(spark):
    orders = [
        make_order("A", start, start=start, end=start + 20) for start in (0, 5000, 9000)
    ]
    assert _measure_shuffle_per_trade(spark, orders) < 0.1


def test_long_order_does_not_amplify_shuffle_for_other_orders(spark):
    nested_orders = [make_order("B", 0, start=-n, end=n) for n in range(40)]
    assert (
        _measure_shuffle_per_trade(
            spark, [make_order("A", 0, end=TRADES), *nested_orders]
        )
        < 4.5
    )


@pytest.mark.parametrize(
    ("words", "longest"), [(1, 900), (2**21, 900), (2**21, 2000 * SECONDS_PER_YEAR)]
)
def test_percentiles_are_exact_for_edge_case_orders_and_trades(
    spark, tmp_path, monkeypatch, words, longest
):
    monkeypatch.setattr(pruning, "_BITMAP_WORDS", words)
    time_offsets = [
        None,
        -60 * SECONDS_PER_YEAR,
        -1e-6,
        0,
        0,
        5,
        10,
        10 + 1e-6,
        299.999999,
        300,
        700,
    ]
    trades = [(99, 1), (100, 2), (101, 4), (None, 8), (100, None), (0, 16), (100, -32)]
    quotes = [
        make_quote(security_id, offset, trade=price, volume=volume)
        for security_id in ("A", "a", "", None)
        for offset in time_offsets
        for price, volume in trades
    ]
    intervals = [
        (0, 10),
        (0, 10),
        (5, 5),
        (10, 0),
        (None, 10),
        (0, None),
        (11, 12),
        (10, 300),
    ]
    intervals += [(-60 * SECONDS_PER_YEAR, -60 * SECONDS_PER_YEAR), (-longest, longest)]
    orders = [
        make_order(security_id, None, price, start=start, end=end)
        for security_id in ("A", "", "B", None)
        for price in (100, 100.5, 0, None)
        for start, end in intervals
    ]
    data_dir = write_dataset(tmp_path, market_quotes=quotes, executed_orders=orders)
    percentiles_df = benchmarks.execution_price_percentile(spark, data_dir)
    assert_matches_sql(
        percentiles_df, benchmarks.EXECUTION_PRICE_PERCENTILE_SQL, data_dir
    )
