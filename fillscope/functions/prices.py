"""Quote-derived prices and execution cost metrics.

A null input or a zero divisor yields null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillscope.defaults import PERCENT
from fillscope.functions.columns import ColumnLike, as_column


def mid_price(bid: ColumnLike = "bid_price", ask: ColumnLike = "ask_price") -> Column:
    """Return the bid-ask midpoint. Crossed and zero quotes get no special handling."""
    return (as_column(bid) + as_column(ask)) / 2


def is_two_sided(
    bid: ColumnLike = "bid_price", ask: ColumnLike = "ask_price"
) -> Column:
    """Return true for a tradable quote: the bid is positive and does not exceed the ask."""
    return (as_column(bid) > 0) & (as_column(bid) <= as_column(ask))


def spread_pct(bid: ColumnLike = "bid_price", ask: ColumnLike = "ask_price") -> Column:
    """Return the bid-ask spread as a percentage of the mid price."""
    bid, ask = as_column(bid), as_column(ask)
    return F.try_divide(2 * PERCENT * (ask - bid), ask + bid)


def shortfall(
    price: ColumnLike, benchmark: ColumnLike, scale: float = PERCENT
) -> Column:
    """Return the relative shortfall, ``(price - benchmark) / benchmark * scale``.

    Arrival, VWAP and settlement shortfall all use this formula with different benchmarks.
    """
    benchmark = as_column(benchmark)
    return F.try_divide(as_column(price) - benchmark, benchmark) * scale


def post_trade_return(
    price: ColumnLike, later_price: ColumnLike, scale: float = PERCENT
) -> Column:
    """Return the relative change from the execution price to a later price."""
    return shortfall(later_price, price, scale)


def absolute_cost(price: ColumnLike, benchmark: ColumnLike) -> Column:
    """Return the absolute shortfall in percent. Orders have no side, so the sign is ambiguous."""
    return F.abs(shortfall(price, benchmark))


def implied_side(price: ColumnLike, mid: ColumnLike) -> Column:
    """Infer the trade side: 1 (buy) above the mid, -1 (sell) below it and 0 at the mid."""
    return F.signum(as_column(price) - as_column(mid)).try_cast("int")


def notional(
    price: ColumnLike = "trade_price", quantity: ColumnLike = "volume"
) -> Column:
    """Return the notional value, price times quantity."""
    return as_column(price) * as_column(quantity)


def vwap(price: ColumnLike = "trade_price", quantity: ColumnLike = "volume") -> Column:
    """Return an aggregate expression for the volume-weighted average price.

    Each sum ignores nulls independently, so volume with a null price still counts in the divisor.
    """
    return F.try_divide(F.sum(notional(price, quantity)), F.sum(quantity))
