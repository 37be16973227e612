"""Compute the volume-weighted average price (VWAP) over the time range of a set of orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null
from fillscope.functions.prices import notional, vwap
from fillscope.functions.times import MICROSECOND, date_of, add_seconds
from fillscope.operators.days import filter_time_range
from fillscope.operators.lookup import lookup_join
from fillscope.operators.slices import BY_SECURITY_DAY
from fillscope.plans.series import with_trade_date, filter_timestamped
from fillscope.scratch import checkpoint


def _horizon_bounds() -> list[Column]:
    return [
        F.min("order_start_time").alias("horizon_start"),
        F.max("order_end_time").alias("horizon_end"),
    ]


def order_horizon(orders: DataFrame) -> DataFrame:
    """Return one row with the orders' earliest start and latest end, or nulls for empty input."""
    return orders.agg(*_horizon_bounds())


def _horizon_subquery(orders: DataFrame) -> Column:
    return (
        order_horizon(orders).select(F.struct("horizon_start", "horizon_end")).scalar()
    )


def order_horizon_filter(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter quotes to the orders' horizon, with both bounds inclusive."""
    horizon = order_horizon(orders)
    return filter_time_range(
        quotes, *(horizon.select(bound).scalar() for bound in horizon.columns)
    )


def horizon_vwap(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each security's VWAP over the horizon of all orders, regardless of condition code."""
    return (
        order_horizon_filter(quotes, orders)
        .groupBy("security_id")
        .agg(F.count("*").alias("quote_count"), vwap().alias("vwap_price"))
        .withColumn("horizon", _horizon_subquery(orders))
        .select("security_id", "horizon.*", "quote_count", "vwap_price")
    )


def vwap_benchmark_join(executions: DataFrame, vwaps: DataFrame) -> DataFrame:
    """Add ``vwap_price``, dropping the executions whose security has no quote in the horizon."""
    return lookup_join(
        executions, vwaps.select("security_id", "vwap_price"), ["security_id"]
    )


def daily_horizon_vwap(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each security's VWAP over the horizon of the orders filled on each ``trade_date``.

    Daily horizons can overlap, so time is split into disjoint segments at each midnight and horizon
    boundary. Quotes are pre-aggregated by segment in one pass, then rolled up to horizons.
    """
    horizons = checkpoint(
        with_trade_date(orders.filter(all_not_null("fulfill_time")), "fulfill_time")
        .groupBy("trade_date")
        .agg(*_horizon_bounds())
    )
    bounds = F.array("horizon_start", add_seconds("horizon_end", MICROSECOND))
    bounds_by_day = (
        horizons.select(F.explode(bounds).alias("cut"))
        .groupBy(date_of("cut").alias("day"))
        .agg(F.collect_set("cut").alias("cuts"))
    )
    time = F.col("timestamp")
    horizon_quotes = order_horizon_filter(
        filter_timestamped(quotes), orders
    ).withColumn("day", date_of(time))
    segments = (
        lookup_join(horizon_quotes, bounds_by_day, ["day"], "left")
        .withColumn(
            "cuts_passed", F.size(F.filter("cuts", lambda bound: bound <= time))
        )
        .groupBy("security_id", "day", "cuts_passed")
        .agg(
            F.min(time).alias("timestamp"),
            F.sum(notional()).alias("notional"),
            F.sum("volume").alias("volume"),
        )
    )
    # There is only one horizon per day, so they all fit in a single array.
    all_horizons = horizons.agg(F.collect_list(F.struct(*horizons.columns))).scalar()
    matching_horizons = F.filter(
        "horizons", lambda h: time.between(h.horizon_start, h.horizon_end)
    )
    return (
        segments.withColumn("horizons", all_horizons)
        .withColumn("trade_date", F.explode(matching_horizons.trade_date))
        .groupBy(*BY_SECURITY_DAY)
        .agg(F.try_divide(F.sum("notional"), F.sum("volume")).alias("vwap_price"))
    )
