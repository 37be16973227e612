"""Test each benchmark, cost and market query against hand-calculated expected results."""

from datetime import date, timedelta
from math import log

import pytest

from fillscope.queries.catalogue import QUERIES
from tests.comparing import assert_same_rows
from tests.samples import at, make_order, make_quote, write_dataset

SECONDS_PER_DAY = 86_400
TODAY = date(2024, 1, 2)
YESTERDAY = TODAY - timedelta(days=1)
NEXT_WEEK = TODAY + timedelta(days=7)

# Mid prices are 90 on the previous day, then 100, 110, 120 and 100.
QUOTE_ROWS = [
    make_quote("A", -SECONDS_PER_DAY, "R", 89, 91, 90, 750),
    make_quote("A", -SECONDS_PER_DAY + 1800, "R", None, None, 90, 250),
    make_quote("A", 0, "R", 99, 101, 100, 10),
    make_quote("A", 30, "R", 108, 112, 111, 30),
    make_quote("A", 40, "R", 119, 121, 119, 20),
    make_quote("A", 330, "R", 99, 101, 100, 40),
]

ONE_ORDER = [make_order("A", 31, price=111, start=0, end=40, size=4)]
_WORKED = ("A", at(0), at(40))
_FILL = ("A", at(31))
_VWAP = 6710 / 60
_SMOOTHED_PRICE = 120 - 15 * 0.5 ** (10 / 30)
ONE_ORDER_EXPECTED = {
    "interval_vwap_shortfall": [
        (*_WORKED, 4.0, 111.0, 3, 60.0, _VWAP, -5000 / 6710, 4 / 60)
    ],
    "interval_twap_benchmark": [(*_WORKED, 111.0, 102.5, 111 / 102.5)],
    "implementation_shortfall": [
        (*_FILL, 4.0, 111.0, 100.0, 110.0, 1, 40.0, 4.0, 44.0)
    ],
    "open_close_shortfall": [
        (*_FILL, 111.0, 100.0, 100.0, 90.0, 11.0, 11.0, 2100 / 90)
    ],
    "execution_price_percentile": [(*_WORKED, 111.0, 10.0, 30.0, 20.0, 2500 / 60)],
    "participation_weighted_price": [
        ("A", at(0), 4.0, 111.0, at(30), 108.25, 275 / 108.25)
    ],
    "order_episodes": [(*_WORKED, 1, 4.0, 111.0, 100.0, 11.0)],
    "effective_realized_spread": [
        ("A", "XA", at(31), 111.0, 110.0, 120.0, 1, 200 / 110, -1800 / 110, 2000 / 110)
    ],
    "price_improvement": [("XA", "inside", 1, 4.0, 4.0)],
    "minute_bars": [
        ("A", at(-SECONDS_PER_DAY), 90.0, 90.0, 90.0, 90.0, 1, 750.0, 90.0, 90.0),
        (
            "A",
            at(-SECONDS_PER_DAY + 1800),
            90.0,
            90.0,
            90.0,
            90.0,
            1,
            250.0,
            90.0,
            90.0,
        ),
        ("A", at(0), 100.0, 119.0, 100.0, 119.0, 3, 60.0, _VWAP, _VWAP),
        ("A", at(300), 100.0, 100.0, 100.0, 100.0, 1, 40.0, 100.0, 107.1),
    ],
    "mid_price_grid": [
        ("A", at(-SECONDS_PER_DAY), at(-SECONDS_PER_DAY), 90.0),
        ("A", at(0), at(0), 100.0),
        ("A", at(300), at(40), 120.0),
    ],
    "time_weighted_spread": [
        ("A", YESTERDAY, 1, 0.0, None),
        ("A", TODAY, 4, 330.0, (30 * 2 + 10 * 400 / 110 + 290 * 200 / 120) / 330),
    ],
    "realized_volatility": [("A", YESTERDAY, 0, None), ("A", TODAY, 1, 100 * log(1.2))],
    "intraday_volume_profile": [
        ("A", 570, 2, 850.0, 850 / 1100, 850 / 1100),
        ("A", 600, 1, 250.0, 250 / 1100, 1.0),
    ],
    "trade_sign_imbalance": [
        ("A", YESTERDAY, 0.0, 0.0, 1000.0, None),
        ("A", TODAY, 30.0, 60.0, 10.0, -1 / 3),
    ],
    "smoothed_mid_price": [
        ("A", at(-SECONDS_PER_DAY), 90.0, 90.0),
        ("A", at(0), 100.0, 100.0),
        ("A", at(30), 110.0, 105.0),
        ("A", at(40), 120.0, _SMOOTHED_PRICE),
        ("A", at(330), 100.0, 100 + (_SMOOTHED_PRICE - 100) * 0.5 ** (290 / 30)),
    ],
    "vwap_schedule_backtest": [("A", TODAY, 1, 107.1, 107.1, 0.25, 1.0)],
}

# All orders fill when the mid is 100. Costs are 1 to 5 on XA, and 1, 1, 2, 2, 2, then 100 on XB.
MANY_ORDERS = [
    *(make_order("A", 5, price, "XA", size=5) for price in (101, 102, 103, 104, 105)),
    *(make_order("A", 5, price, "XB", size=50) for price in (101, 101, 102, 102, 102)),
    make_order("A", 7 * SECONDS_PER_DAY, 200, "XB", size=5000),
]
MANY_ORDERS_EXPECTED = {
    "exchange_scorecard": [
        ("day", "XA", TODAY, 5, 5, 3.0, 2575.0, 1555 / 515),
        ("day", "XB", TODAY, 5, 5, 1.6, 25_400.0, 814 / 508),
        ("day", "XB", NEXT_WEEK, 1, 1, 100.0, 1e6, 100.0),
        ("exchange", "XA", None, 5, 5, 3.0, 2575.0, 1555 / 515),
        ("exchange", "XB", None, 6, 6, 18.0, 1_025_400.0, 100_040_700 / 1_025_400),
        ("all", None, None, 11, 11, 123 / 11, 1_027_975.0, 100_048_475 / 1_027_975),
    ],
    "cost_by_order_size": [
        ("small", 5, 3.0, 3.0),
        ("medium", 5, 1.6, 2.0),
        ("block", 1, 100.0, 100.0),
    ],
    "worst_executions": [
        *(
            ("XA", 6 - n, "A", at(5), 5.0, 100.0 + n, 100.0, 5.0 * n)
            for n in range(1, 6)
        ),
        ("XB", 1, "A", at(7 * SECONDS_PER_DAY), 5000.0, 200.0, 100.0, 500_000.0),
        *[("XB", 2, "A", at(5), 50.0, 102.0, 100.0, 100.0)] * 3,
        *[("XB", 5, "A", at(5), 50.0, 101.0, 100.0, 50.0)] * 2,
    ],
    "cost_outliers": [("A", "XB", at(7 * SECONDS_PER_DAY), 200.0, 100.0, 2.0, 1.0)],
    "best_exchange_ranking": [
        ("A", "XA", 5, 3.0, 2, 5 / 11),
        ("A", "XB", 6, 2.0, 1, 6 / 11),
    ],
    "rolling_cost_trend": [
        ("XA", TODAY, 3.0, 5, 3.0, 0, None),
        ("XB", TODAY, 1.6, 5, 1.6, 0, None),
        ("XB", NEXT_WEEK, 100.0, 1, 100.0, 5, 1.6),
    ],
    "clipped_cost_stats": [("A", 11, 10, 1, 2.3, 5.0)],
}


@pytest.mark.parametrize("name", ONE_ORDER_EXPECTED)
def test_benchmark_and_market_queries(spark, tmp_path, name):
    data_dir = write_dataset(
        tmp_path, market_quotes=QUOTE_ROWS, executed_orders=ONE_ORDER
    )
    assert_same_rows(QUERIES[name](spark, data_dir), ONE_ORDER_EXPECTED[name])


@pytest.mark.parametrize("name", MANY_ORDERS_EXPECTED)
def test_cost_statistics(spark, tmp_path, name):
    data_dir = write_dataset(
        tmp_path, market_quotes=QUOTE_ROWS, executed_orders=MANY_ORDERS
    )
    assert_same_rows(QUERIES[name](spark, data_dir), MANY_ORDERS_EXPECTED[name])


def test_review_sample_selects_one_order_per_small_exchange(spark, tmp_path):
    data_dir = write_dataset(tmp_path, executed_orders=MANY_ORDERS)
    sample = QUERIES["order_review_sample"](spark, data_dir)
    assert_same_rows(
        sample.select("mic_exchange", "sample_weight"), [("XA", 5.0), ("XB", 6.0)]
    )


def test_adjusted_return_is_zero_when_explained_by_market_beta(spark, tmp_path):
    close_prices = {"M1": (10, 20), "M2": (50, 100), "A": (100, 400)}
    quotes = [
        make_quote(
            security, day * SECONDS_PER_DAY, bid=prices[day % 2], ask=prices[day % 2]
        )
        for security, prices in close_prices.items()
        for day in range(11)
    ]
    orders = [
        make_order("A", 5, price=100),
        make_order("A", 10 * SECONDS_PER_DAY, price=100),
    ]
    data_dir = write_dataset(tmp_path, market_quotes=quotes, executed_orders=orders)
    expected = (
        "A",
        "XA",
        at(5),
        100.0,
        TODAY + timedelta(days=1),
        400.0,
        log(2),
        2.0,
        0.0,
    )
    assert_same_rows(QUERIES["market_adjusted_returns"](spark, data_dir), [expected])
