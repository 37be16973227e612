"""Benchmark prices that depend on an order's own interval, size or day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import all_positive
from fillscope.functions.prices import implied_side, notional, shortfall
from fillscope.operators.asof import daily_lookup
from fillscope.operators.intervals import group_overlapping_intervals
from fillscope.operators.lookup import lookup_join
from fillscope.operators.price_levels import volume_around_price
from fillscope.operators.ranges import range_sums, time_weighted_mean
from fillscope.operators.slices import BY_SECURITY_DAY
from fillscope.operators.volume_clock import with_volume_reached
from fillscope.plans.arrival import prevailing_mids
from fillscope.plans.series import (
    with_trade_date,
    two_sided_mid_series,
    filter_trades,
    volume_series,
)
from fillscope.scratch import checkpoint

_INTERVAL_KEYS = ("security_id", "order_start_time", "order_end_time")


def interval_vwap_shortfall(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each order's VWAP shortfall and participation rate over its working interval."""
    sums = {
        "trade_count": F.lit(1),
        "market_volume": "volume",
        "market_notional": notional(),
    }
    interval_totals = range_sums(
        orders, filter_trades(quotes), "order_start_time", "order_end_time", sums
    )
    interval_vwap = F.try_divide("market_notional", "market_volume")
    return interval_totals.select(
        *_INTERVAL_KEYS,
        "order_size",
        "execution_price",
        "trade_count",
        "market_volume",
        interval_vwap.alias("interval_vwap"),
        shortfall("execution_price", interval_vwap).alias("shortfall_pct"),
        F.try_divide("order_size", "market_volume").alias("participation"),
    )


def interval_twap_benchmark(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare each execution with the time-weighted average mid (TWAP) of its working interval.

    Two-sided mids are forward-filled, including overnight. Time before the security's first
    two-sided quote is excluded.
    """
    mids = two_sided_mid_series(quotes)
    fills = orders.select(*_INTERVAL_KEYS, "execution_price")
    return time_weighted_mean(
        fills, mids, *_INTERVAL_KEYS[1:], "mid_price", "twap_price"
    ).withColumn("price_ratio", F.try_divide("execution_price", "twap_price"))


def implementation_shortfall(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Decompose each order's monetary cost into delay cost and trading cost.

    Uses the prevailing mids at the order's start and fill times, and infers the side from the
    execution price. Orders are excluded unless their size, price and both mids are positive.
    """
    asof_times = {"decision": "order_start_time", "arrival": "fulfill_time"}
    orders_with_mids = prevailing_mids(orders, quotes, asof_times).select(
        "security_id",
        "fulfill_time",
        "order_size",
        "execution_price",
        F.col("decision.mid_price").alias("decision_mid"),
        F.col("arrival.mid_price").alias("arrival_mid"),
        implied_side("execution_price", "arrival.mid_price").alias("side"),
    )

    def signed_cost(from_price: str, to_price: str) -> Column:
        return (
            F.col("side") * (F.col(to_price) - F.col(from_price)) * F.col("order_size")
        )

    is_valid = all_positive(
        "decision_mid", "arrival_mid", "order_size", "execution_price"
    )
    return orders_with_mids.filter(is_valid).withColumns(
        {
            "delay_cost": signed_cost("decision_mid", "arrival_mid"),
            "trading_cost": signed_cost("arrival_mid", "execution_price"),
            "total_cost": signed_cost("decision_mid", "execution_price"),
        }
    )


def open_close_shortfall(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each order's shortfall against the day's open and close, and the previous close."""
    sort_key = F.struct("timestamp", "trade_price")
    daily_prices = (
        with_trade_date(filter_trades(quotes))
        .groupBy(*BY_SECURITY_DAY)
        .agg(
            F.min(sort_key).trade_price.alias("open"),
            F.max(sort_key).trade_price.alias("close"),
        )
    )
    lookup = daily_lookup(orders, daily_prices, "fulfill_time")
    return lookup_join(
        with_trade_date(orders, "fulfill_time"), lookup, BY_SECURITY_DAY, "left"
    ).select(
        "security_id",
        "fulfill_time",
        "execution_price",
        F.col("same_day.open").alias("open_price"),
        F.col("same_day.close").alias("close_price"),
        F.col("previous_day.close").alias("previous_close"),
        shortfall("execution_price", "same_day.open").alias("open_shortfall_pct"),
        shortfall("execution_price", "same_day.close").alias("close_shortfall_pct"),
        shortfall("execution_price", "previous_day.close").alias(
            "previous_shortfall_pct"
        ),
    )


def execution_price_percentile(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each execution price's volume-weighted percentile within its working interval.

    Volume at the execution price gets half weight. Orders with no trades in their interval are
    excluded.
    """
    columns = [*_INTERVAL_KEYS, "execution_price"]
    volumes = volume_around_price(
        orders.select(*columns), filter_trades(quotes), *columns[1:]
    )
    below = F.col("volume_below")
    equal = F.col("volume_equal")
    above = F.col("volume_above")
    percentile = F.try_divide(100 * (below + equal / 2), below + equal + above)
    all_below = equal + above == 0
    return volumes.withColumn(
        "price_percentile", F.when(all_below, 100.0).otherwise(percentile)
    )


def participation_weighted_price(
    orders: DataFrame, quotes: DataFrame, market_multiple: float = 10
) -> DataFrame:
    """Compute each order's shortfall against the participation-weighted price (PWP).

    The PWP is the VWAP from the order's start until the market has traded ``market_multiple`` times
    the order's size. It is null if that volume is not reached on the day the order started.
    """
    volume_targets = orders.withColumn(
        "needed_volume", market_multiple * F.col("order_size")
    )
    orders_with_pwp = with_volume_reached(
        volume_targets, volume_series(quotes), "order_start_time", "needed_volume"
    )
    return orders_with_pwp.select(
        "security_id",
        "order_start_time",
        "order_size",
        "execution_price",
        F.col("reached_at").alias("done_time"),
        F.col("average_price").alias("pwp_price"),
        shortfall("execution_price", "average_price").alias("shortfall_pct"),
    )


def order_episodes(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge a security's overlapping orders into episodes, each likely a single parent order.

    Shortfall compares each episode's average price with the prevailing mid at its start.
    """
    is_valid_interval = F.col("order_start_time") <= F.col("order_end_time")
    totals_by_start = (
        orders.filter(F.isnotnull("security_id") & is_valid_interval)
        .filter(all_positive("order_size", "execution_price"))
        .groupBy("security_id", "order_start_time")
        .agg(
            F.max("order_end_time").alias("end_time"),
            F.count("*").alias("order_count"),
            F.sum("order_size").alias("total_size"),
            F.sum(notional("execution_price", "order_size")).alias("notional"),
        )
    )
    episodes = checkpoint(
        group_overlapping_intervals(totals_by_start, "order_start_time", "end_time")
        .groupBy("security_id", F.col("chain_start").alias("start_time"))
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_size").alias("total_size"),
            F.try_divide(F.sum("notional"), F.sum("total_size")).alias("average_price"),
        )
    )
    return prevailing_mids(episodes, quotes, {"at_start": "start_time"}).select(
        *episodes.columns,
        F.col("at_start.mid_price").alias("start_mid"),
        shortfall("average_price", "at_start.mid_price").alias("shortfall_pct"),
    )
