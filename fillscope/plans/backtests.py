"""Analyses that compare each trading day of a security with its earlier days.

Quotes are first aggregated to one row per security and day, so a security's history fits in one task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null, all_positive
from fillscope.functions.prices import notional, post_trade_return
from fillscope.operators.lookup import lookup_join
from fillscope.operators.quantiles import exact_quantiles
from fillscope.operators.slices import BY_SECURITY_DAY
from fillscope.plans.series import (
    closing_quote,
    with_trade_date,
    filter_trades,
    filter_two_sided,
)
from fillscope.scratch import checkpoint

_MINUTES_PER_DAY = 1440


def daily_returns(quotes: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute each security's daily ``close`` and log return (``own_return``), and the market return.

    ``market_return`` is the median of the day's returns. ``beta`` is the regression slope of all
    the security's returns on it, or null if there are fewer than ``min_returns`` observations or
    the market return is constant.
    """
    security_window = Window.partitionBy("security_id")
    previous_close = F.lag("close").over(security_window.orderBy("trade_date"))
    returns = checkpoint(
        with_trade_date(filter_two_sided(quotes))
        .groupBy(*BY_SECURITY_DAY)
        .agg(closing_quote().mid_price.alias("close"))
        .withColumn("own_return", F.ln(F.try_divide("close", previous_close)))
        .filter(all_not_null("own_return"))
    )
    market_returns = exact_quantiles(
        returns, ["trade_date"], "own_return", {"market_return": 0.5}
    )
    has_variance = F.min("market_return").over(security_window) < F.max(
        "market_return"
    ).over(security_window)
    slope = F.regr_slope("own_return", "market_return").over(security_window)
    return lookup_join(
        returns, market_returns.drop("value_count"), ["trade_date"]
    ).withColumn(
        "beta",
        F.when(
            (F.count("*").over(security_window) >= min_returns) & has_variance, slope
        ),
    )


def market_adjusted_returns(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each execution's return to the next day's close, net of the beta-scaled market return.

    Orders without a positive price, or whose security has no later return, are excluded.
    """
    fills = with_trade_date(
        orders.filter(all_positive("execution_price") & all_not_null("fulfill_time")),
        "fulfill_time",
    )
    daily_metrics = F.struct(
        F.col("trade_date").alias("next_date"),
        F.col("close").alias("next_close"),
        "market_return",
        "beta",
    )
    # Dates sort descending, with fills before the same day's return, so fills only match later days.
    later_days_window = Window.partitionBy("security_id").orderBy(
        F.desc("trade_date"), all_not_null("figures")
    )
    next_day_metrics = (
        daily_returns(quotes)
        .select(*BY_SECURITY_DAY, daily_metrics.alias("figures"))
        .unionByName(
            fills.select(*BY_SECURITY_DAY).distinct(), allowMissingColumns=True
        )
        .withColumn(
            "following", F.last("figures", ignorenulls=True).over(later_days_window)
        )
        .filter(F.isnull("figures") & all_not_null("following"))
        .select(*BY_SECURITY_DAY, "following.*")
    )
    adjusted_close = F.col("next_close") * F.exp(
        -F.col("beta") * F.col("market_return")
    )
    return lookup_join(fills, next_day_metrics, BY_SECURITY_DAY).select(
        "security_id",
        "mic_exchange",
        "fulfill_time",
        "execution_price",
        *next_day_metrics.drop(*BY_SECURITY_DAY).columns,
        post_trade_return("execution_price", adjusted_close).alias(
            "adjusted_return_pct"
        ),
    )


def vwap_schedule_backtest(
    quotes: DataFrame, history_days: int = 20, slot_minutes: int = 30
) -> DataFrame:
    """Backtest how closely a schedule based on a security's past volume curve tracks daily VWAP.

    Each intraday slot is weighted by its share of volume over the last ``history_days`` days with
    trades. If a slot has no trades on the day, its share is reallocated to the next slot with
    trades, or else to the day's last one; ``moved_share`` is the total share reallocated.
    A security's first day has no history and is excluded.
    """
    slot = F.floor(
        (F.hour("timestamp") * 60 + F.minute("timestamp")) / slot_minutes
    ).cast("int")
    slot_vwap = F.try_divide("notional", "volume").alias("price")
    lookback_window = (
        Window.partitionBy("security_id")
        .orderBy("trade_date")
        .rowsBetween(-history_days, -1)
    )

    def find_execution_slot(planned_slot: Column) -> Column:
        remaining_slots = F.filter("slots", lambda x: x.slot >= planned_slot)
        return F.coalesce(F.get(remaining_slots, 0), F.element_at("slots", -1))

    def compute_weighted_sum(
        value_fn: Callable[[Column, Column], Column | int],
    ) -> Column:
        def add_slot(acc: Column, past_slot: Column) -> Column:
            return acc + past_slot.volume * value_fn(
                past_slot.slot, F.get("traded_in", past_slot.slot)
            )

        return F.aggregate(F.flatten("history"), F.lit(0.0), add_slot)

    all_slots = F.sequence(F.lit(0), F.lit((_MINUTES_PER_DAY - 1) // slot_minutes))
    historical_volume = compute_weighted_sum(lambda *_: 1)
    schedule_notional = compute_weighted_sum(lambda _, actual: actual.price)
    reallocated_volume = compute_weighted_sum(
        lambda planned, actual: (actual.slot != planned).cast("int")
    )
    return (
        with_trade_date(filter_trades(quotes))
        .groupBy(*BY_SECURITY_DAY, slot.alias("slot"))
        .agg(F.sum("volume").alias("volume"), F.sum(notional()).alias("notional"))
        .groupBy(*BY_SECURITY_DAY)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "volume", slot_vwap))).alias(
                "slots"
            ),
            F.try_divide(F.sum("notional"), F.sum("volume")).alias("day_vwap"),
        )
        .withColumn("history", F.collect_list("slots").over(lookback_window))
        .filter(F.array_size("history") > 0)
        .withColumn("traded_in", F.transform(all_slots, find_execution_slot))
        .select(
            *BY_SECURITY_DAY,
            F.array_size("history").alias("history_days"),
            "day_vwap",
            F.try_divide(schedule_notional, historical_volume).alias("schedule_price"),
            F.try_divide(reallocated_volume, historical_volume).alias("moved_share"),
        )
        .withColumn("price_ratio", F.try_divide("schedule_price", "day_vwap"))
    )
