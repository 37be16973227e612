"""Test analyses with non-default parameters against reference SQL with matching constants."""

import pytest

from fillscope.plans import (
    arrival,
    benchmarks,
    costs,
    diagnostics,
    market,
    pulls,
    quality,
)
from tests.comparing import REFERENCE_SQL, assert_matches_sql

_QUOTES, _PULLS = ["quotes"], ["pulls", "quotes"]
_ORDERS = ["orders", "quotes"]
_ALL = ["quotes", "orders", "rules"]

CASES = [
    (arrival.own_exchange_arrival, _ALL, {"tolerance": 400}, {"<= 3": "<= 400"}),
    (arrival.quote_band_join, _ALL, {"tolerance": 0}, {"<= 3": "<= 0"}),
    (diagnostics.arrival_method_comparison, _ALL, {"tolerance": 11}, {"<= 3": "<= 11"}),
    (
        diagnostics.order_match_funnel,
        _ALL,
        {"tolerance": 20, "horizon": 1},
        {"<= 3": "<= 20", "= 10": "= 1"},
    ),
    (
        benchmarks.participation_weighted_price,
        _ORDERS,
        {"market_multiple": 2},
        {"10 *": "2 *"},
    ),
    (costs.cost_by_order_size, _ORDERS, {"usual_days": 2}, {"LIMIT 20": "LIMIT 2"}),
    (market.mid_price_grid, _QUOTES, {"step_seconds": 900}, {"5 MINUTE": "15 MINUTE"}),
    (market.smoothed_mid_price, _QUOTES, {"half_life": 1}, {"30e6": "1e6"}),
    (market.smoothed_mid_price, _QUOTES, {"half_life": 3600}, {"30e6": "3600e6"}),
    (pulls.pull_overlap_audit, _PULLS, {"lookback": 7}, {"30 SECOND": "7 SECOND"}),
    (
        quality.bad_tick_detection,
        _QUOTES,
        {"reach": 2, "threshold_pct": 0.0625},
        {"5 PRECEDING AND 5": "2 PRECEDING AND 2", "20 *": "1600 *"},
    ),
]


@pytest.mark.parametrize(("plan", "tables", "parameters", "constants"), CASES)
def test_non_default_parameters_match_reference_sql(
    awkward, plan, tables, parameters, constants
):
    sql = REFERENCE_SQL[plan.__name__]
    for default, replacement in constants.items():
        assert default in sql
        sql = sql.replace(default, replacement)
    result_df = plan(*(getattr(awkward, table) for table in tables), **parameters)
    assert_matches_sql(result_df, sql, awkward.folder)
