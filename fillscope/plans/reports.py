"""Transaction cost reports that compare each execution against several benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, PERCENT, TOLERANCE_SECONDS
from fillscope.functions.prices import shortfall
from fillscope.operators.days import filter_time_range
from fillscope.operators.lookup import lookup_join
from fillscope.operators.pruning import prune_quotes_by_bands
from fillscope.operators.slices import BY_SECURITY_DAY
from fillscope.plans.arrival import (
    pre_fill_band,
    prevailing_quote_asof,
    with_closest_quotes,
)
from fillscope.plans.conditions import allowed_quotes
from fillscope.plans.post_trade import horizon_band, with_end_quotes
from fillscope.plans.series import with_trade_date, drop_trade_columns
from fillscope.plans.vwap import daily_horizon_vwap, horizon_vwap, vwap_benchmark_join

_PRICE_COLUMNS = ("security_id", "execution_price", "pre_trade_price", "vwap_price")


def _shortfall_columns(scale: float) -> list[Column]:
    return [
        shortfall("execution_price", "pre_trade_price", scale).alias(
            "arrival_shortfall_bps"
        ),
        shortfall("execution_price", "vwap_price", scale).alias("vwap_shortfall_bps"),
    ]


def shortfall_metrics(
    quotes: DataFrame, orders: DataFrame, scale: float = PERCENT
) -> DataFrame:
    """Compute each order's shortfall against its prevailing mid and its security's VWAP.

    Returns one row for each order whose security has a quote in the orders' horizon.
    """
    executions = prevailing_quote_asof(orders, quotes)
    return vwap_benchmark_join(executions, horizon_vwap(quotes, orders)).select(
        *_PRICE_COLUMNS, *_shortfall_columns(scale)
    )


def daily_shortfall_metrics(
    quotes: DataFrame,
    orders: DataFrame,
    scale: float = PERCENT,
    in_force: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`shortfall_metrics` independently for each fill date, in a single query.

    A prevailing quote may be arbitrarily old, so all history up to the last fill is scanned unless
    ``in_force`` supplies the prevailing quotes for those dates.
    """
    if in_force is None:
        in_force = filter_time_range(
            quotes, None, orders.agg(F.max("fulfill_time")).scalar()
        )
    executions = with_trade_date(
        prevailing_quote_asof(orders, in_force), "fulfill_time"
    )
    return lookup_join(
        executions, daily_horizon_vwap(quotes, orders), BY_SECURITY_DAY
    ).select("trade_date", *_PRICE_COLUMNS, *_shortfall_columns(scale))


def tca_report(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    horizon: int = HORIZON_SECONDS,
    scale: float = PERCENT,
) -> DataFrame:
    """Build the full TCA report, comparing executions with arrival price, VWAP and post-trade mid.

    Each order produces one row per combination of a closest pre-fill quote and a quote ``horizon``
    seconds after its end, using only the quotes matched to that order. Orders missing either quote
    or a VWAP are dropped; ``diagnostics.order_match_funnel`` counts them by reason.
    """
    bands = pre_fill_band(tolerance), horizon_band(horizon)
    pruned = prune_quotes_by_bands(
        drop_trade_columns(quotes), orders, *bands, for_reuse=True
    )
    executions = with_closest_quotes(
        orders, allowed_quotes(pruned, orders, rules), tolerance
    )
    markouts = with_end_quotes(executions, pruned, horizon, scale)
    return vwap_benchmark_join(markouts, horizon_vwap(quotes, orders)).select(
        *_PRICE_COLUMNS,
        "end_price",
        *_shortfall_columns(scale),
        "settlement_shortfall_bps",
        "return_after_execution_bps",
    )
