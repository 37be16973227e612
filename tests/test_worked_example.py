"""Check the cost reports against hand-calculated results for eleven quotes and six orders."""

import pandas as pd
import pytest

from fillscope.defaults import BASIS_POINTS
from fillscope.jobs.reporting import (
    load_and_report,
    load_and_score,
    get_stored_closest_mids,
)
from fillscope.plans import arrival, conditions, diagnostics, post_trade, reports, vwap
from fillscope.schemas import ORDERS, QUOTES, RULES
from fillscope.sources.catalog import AnalysisTables
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import at, make_dataframe, make_order, make_quote

QUOTE_ROWS = [
    make_quote("AAA", -10, "R", 89, 91, 90, 1000),
    make_quote("AAA", 2.1, "R", 99, 101, 100, 100),
    make_quote("AAA", 5, "X", 109, 111, 110, 100),
    make_quote("AAA", 20.4, "R", 103, 105, 104, 50),
    make_quote("BBB", 4.2, "R", 49, 51, 50, 100),
    make_quote("BBB", 4.7, None, 51, 53, None, 100),
    make_quote("BBB", 21, "R", 54, 56, 55, 10),
    make_quote("CCC", 1, "R", 19, 21, 20, 0),
    make_quote("DDD", 3, "X", 9, 11, 10, 10),
    make_quote("EEE", 4, "X", 39, 41, 40, 10),
    make_quote("EEE", 7, "R", 41, 43, 42, 10),
]
ORDER_ROWS = [
    make_order("AAA", 5.9, 102),
    make_order("BBB", 5, 51),
    make_order("CCC", 5, 21),
    make_order("EEE", 5, 41),
    make_order("EEE", 8, 42, exchange="XB"),
    make_order("FFF", 5, 10),
]
RULE_ROWS = [("XA", "X")]

EXPECTED_SHORTFALLS = [
    ("AAA", 102.0, 110.0, 105.0, -800 / 110, -300 / 105),
    ("BBB", 51.0, 52.0, 25.0, -100 / 52, 104.0),
    ("CCC", 21.0, 20.0, None, 5.0, None),
    ("EEE", 41.0, 40.0, 41.0, 2.5, 0.0),
    ("EEE", 42.0, 42.0, 41.0, 0.0, 100 / 41),
]
EXPECTED_FULL_REPORT = [
    ("AAA", 102.0, 100.0, 105.0, 104.0, 2.0, -300 / 105, -200 / 104, 200 / 102)
]


@pytest.fixture(scope="module")
def quotes(spark):
    return make_dataframe(spark, QUOTE_ROWS, QUOTES)


@pytest.fixture(scope="module")
def orders(spark):
    return make_dataframe(spark, ORDER_ROWS, ORDERS)


@pytest.fixture(scope="module")
def rules(spark):
    return make_dataframe(spark, RULE_ROWS, RULES)


def test_quote_is_dropped_only_if_all_exchanges_exclude_its_code(quotes, orders, rules):
    allowed_quotes = conditions.allowed_quotes(
        quotes, orders.union(orders), rules.union(rules)
    )
    assert_same_rows(
        allowed_quotes, [row for row in QUOTE_ROWS if row[:2] != ("AAA", at(5))]
    )


def test_closest_mids_keep_ties_and_require_only_leading_columns(quotes, orders, rules):
    narrow_quotes = quotes.select(QUOTES.names[:5])
    narrow_orders = orders.select(ORDERS.names[:3])
    assert_same_rows(
        arrival.closest_mid_price(narrow_quotes, narrow_orders, rules),
        [
            ("AAA", at(5.9), 100.0),
            ("BBB", at(5), 50.0),
            ("BBB", at(5), 52.0),
            ("EEE", at(5), 40.0),
            ("EEE", at(8), 42.0),
        ],
    )


def test_closest_mids_from_narrow_stored_tables_without_rules(
    spark, quotes, orders, tmp_path
):
    quotes.select(QUOTES.names[:5]).write.parquet(
        str(tmp_path / "market_quotes.parquet")
    )
    orders.select(ORDERS.names[:3]).write.parquet(
        str(tmp_path / "executed_orders.parquet")
    )
    closest_mids = get_stored_closest_mids(
        AnalysisTables(spark, "worked_narrow"), tmp_path, tolerance=0
    )
    assert collect_rows(closest_mids) == [("AAA", at(5.9), 110.0)]


@pytest.mark.parametrize(
    ("tolerance", "matched"),
    [(0, set()), (1, {"BBB", "EEE"}), (4, {"AAA", "BBB", "CCC", "EEE"})],
)
def test_tolerance_is_measured_in_whole_seconds(
    quotes, orders, rules, tolerance, matched
):
    closest_mids = arrival.closest_mid_price(quotes, orders, rules, tolerance)
    assert {row[0] for row in collect_rows(closest_mids)} == matched


def test_prevailing_quote_ignores_condition_code_and_age(quotes, orders):
    prices = arrival.prevailing_quote_asof(orders, quotes).select(
        "security_id", "pre_trade_price"
    )
    expected = [
        ("AAA", 110.0),
        ("BBB", 52.0),
        ("CCC", 20.0),
        ("EEE", 40.0),
        ("EEE", 42.0),
    ]
    assert_same_rows(prices, [*expected, ("FFF", None)])


def test_vwap_denominator_includes_volume_with_null_price(quotes, orders):
    assert_same_rows(
        vwap.horizon_vwap(quotes, orders).select("security_id", "vwap_price"),
        [("AAA", 105.0), ("BBB", 25.0), ("CCC", None), ("DDD", 10.0), ("EEE", 41.0)],
    )


def test_load_and_score_returns_expected_shortfalls(spark, quotes, orders, tmp_path):
    tables = AnalysisTables(spark, "worked_shortfalls")
    assert_same_rows(
        load_and_score(tables, tmp_path, quotes, orders), EXPECTED_SHORTFALLS
    )


def test_full_report_from_pandas_frames_without_column_names(spark, tmp_path):
    inputs = map(pd.DataFrame, (QUOTE_ROWS, ORDER_ROWS, RULE_ROWS))
    report = load_and_report(AnalysisTables(spark, "worked_report"), tmp_path, *inputs)
    assert_same_rows(report, EXPECTED_FULL_REPORT)


@pytest.mark.usefixtures("no_broadcasts")
def test_full_report_without_broadcast_joins(quotes, orders, rules):
    assert_same_rows(reports.tca_report(quotes, orders, rules), EXPECTED_FULL_REPORT)


def test_full_report_with_custom_horizon_in_basis_points(quotes, orders, rules):
    report = reports.tca_report(quotes, orders, rules, horizon=11, scale=BASIS_POINTS)
    assert_same_rows(
        report.select("security_id", "end_price", "arrival_shortfall_bps"),
        [("BBB", 55.0, 200.0), ("BBB", 55.0, -10_000 / 52)],
    )


@pytest.mark.parametrize("setting", [{"horizon": 0}, {"tolerance": -1}])
def test_report_rejects_invalid_settings(quotes, orders, rules, setting):
    with pytest.raises(ValueError):
        reports.tca_report(quotes, orders, rules, **setting)


def test_match_funnel_accounts_for_every_order(quotes, orders, rules):
    assert_same_rows(
        diagnostics.order_match_funnel(quotes, orders, rules, tolerance=2),
        [
            ("XA", "only_dropped_quotes", 1),
            ("XA", "no_end_quote", 2),
            ("XA", "no_recent_quote", 2),
            ("XB", "no_end_quote", 1),
        ],
    )


def test_report_excludes_orders_without_vwap(spark, quotes, rules):
    null_start_orders = make_dataframe(
        spark, [make_order("AAA", 5.9, start=None)], ORDERS
    )
    funnel = diagnostics.order_match_funnel(quotes, null_start_orders, rules)
    assert collect_rows(funnel) == [("XA", "no_vwap", 1)]
    assert reports.tca_report(quotes, null_start_orders, rules).isEmpty()


def test_post_trade_path_is_sorted(awkward):
    path = post_trade.post_trade_path_sorted(awkward.orders, awkward.quotes, horizon=20)
    sort_keys = [(row.security_id, row.time_diff) for row in path.collect()]
    assert sort_keys == sorted(sort_keys)
    assert max(seconds for _, seconds in sort_keys) == 20
