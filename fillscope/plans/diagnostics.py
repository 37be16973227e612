"""Diagnostics for order-to-quote matching and the effect of matching rules on coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, TOLERANCE_SECONDS
from fillscope.functions.columns import all_not_null
from fillscope.functions.prices import mid_price
from fillscope.functions.times import (
    floor_timestamp,
    epoch_second,
    from_epoch_second,
    previous_instant,
    add_seconds,
    time_diff,
)
from fillscope.operators.asof import asof_join
from fillscope.operators.bands import first_timestamp_per_second
from fillscope.operators.lookup import lookup_join
from fillscope.operators.pruning import aggregate_quotes_between, prune_quotes_by_bands
from fillscope.operators.running import accumulate_at, highest, last_seen
from fillscope.plans.arrival import pre_fill_band
from fillscope.plans.conditions import allowed_quotes, mark_allowed
from fillscope.plans.post_trade import horizon_band
from fillscope.plans.series import closing_quote
from fillscope.plans.vwap import horizon_vwap

SWEPT_TOLERANCES = (0, 1, 2, 3, 5, 10, 30, 60, 300)


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def order_match_funnel(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Count each exchange's orders by the first reason they are excluded from the full report."""
    pruned_quotes = prune_quotes_by_bands(
        quotes, orders, pre_fill_band(tolerance), horizon_band(horizon)
    )
    first_timestamps = (
        mark_allowed(pruned_quotes, orders, rules)
        .groupBy(
            "security_id", "is_allowed", floor_timestamp("timestamp", 1).alias("second")
        )
        .agg(F.min("timestamp").alias("timestamp"))
    )
    end_second = epoch_second("order_end_time") + horizon
    orders_with_quote_times = accumulate_at(
        orders,
        first_timestamps,
        {
            "at_fill": "fulfill_time",
            "at_horizon": previous_instant(from_epoch_second(end_second + 1)),
        },
        {
            "latest": highest("timestamp"),
            "latest_allowed": highest(F.when(F.col("is_allowed"), F.col("timestamp"))),
        },
    )

    def is_recent(quote_time: str) -> Column:
        return time_diff("fulfill_time", quote_time) <= tolerance

    outcome = (
        F.when(
            ~all_not_null("security_id", "fulfill_time", "order_end_time"), "incomplete"
        )
        .when(_is_false_or_null(is_recent("at_fill.latest")), "no_recent_quote")
        .when(
            _is_false_or_null(is_recent("at_fill.latest_allowed")),
            "only_dropped_quotes",
        )
        .when(
            _is_false_or_null(epoch_second("at_horizon.latest") == end_second),
            "no_end_quote",
        )
        .when(F.isnull("quote_count"), "no_vwap")
        .otherwise("reported")
    )
    vwap_quote_counts = horizon_vwap(quotes, orders).select(
        "security_id", "quote_count"
    )
    return (
        lookup_join(orders_with_quote_times, vwap_quote_counts, ["security_id"], "left")
        .groupBy("mic_exchange", outcome.alias("outcome"))
        .agg(F.count("*").alias("order_count"))
    )


def match_tolerance_sweep(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerances: Sequence[int] = SWEPT_TOLERANCES,
) -> DataFrame:
    """Compute the fraction of each exchange's orders that match an allowed quote at each tolerance.

    All tolerances are checked against the age of the latest allowed quote, so one join is enough.
    """
    pruned_quotes = prune_quotes_by_bands(
        quotes, orders, pre_fill_band(max(tolerances))
    )
    first_timestamps = first_timestamp_per_second(
        allowed_quotes(pruned_quotes, orders, rules)
    )
    matched = asof_join(
        orders, first_timestamps, {"latest": "fulfill_time"}, tolerance=max(tolerances)
    )
    counts = [
        F.struct(
            F.lit(seconds).alias("tolerance_seconds"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("age") <= seconds).alias("matched_count"),
        )
        for seconds in sorted(set(tolerances))
    ]
    return (
        matched.withColumn("age", time_diff("fulfill_time", "latest.timestamp"))
        .groupBy("mic_exchange")
        .agg(F.array(*counts).alias("counts"))
        .select("mic_exchange", F.inline("counts"))
        .withColumn("match_rate", F.col("matched_count") / F.col("order_count"))
    )


def arrival_method_comparison(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Measure per security how far the prevailing mid deviates from the mids of the closest quotes.

    An order is *ambiguous* if its closest quotes have different mids, and *outside* if its
    prevailing mid is not within their range. The range is a running min and max within each second,
    which avoids materializing order-quote pairs.
    """
    allowed_mid = F.when(F.col("is_allowed"), mid_price())
    # Pass every second of the tolerance as an as-of time so its timestamps aggregate separately.
    aggregated_quotes = aggregate_quotes_between(
        mark_allowed(quotes, orders, rules),
        orders,
        [add_seconds("fulfill_time", -age) for age in range(tolerance + 1)],
        {
            "mid": closing_quote().mid_price,
            "any_allowed": F.bool_or("is_allowed"),
            "high": F.max(allowed_mid),
            "negated_low": F.max(-allowed_mid),
        },
    )

    def key_by_second(value_column: str) -> Column:
        second = epoch_second("timestamp").alias("second")
        return F.when(F.col("any_allowed"), F.struct(second, value_column))

    orders_with_mids = accumulate_at(
        orders,
        aggregated_quotes,
        {"at_fill": "fulfill_time"},
        {
            "prevailing": last_seen(F.struct("mid")),
            "top": highest(key_by_second("high")),
            "bottom": highest(key_by_second("negated_low")),
        },
    )
    prevailing_mid = F.col("at_fill.prevailing.mid")
    low = -F.col("at_fill.bottom.negated_low")
    high = F.col("at_fill.top.high")
    is_recent = epoch_second("fulfill_time") - F.col("at_fill.top.second") <= tolerance
    return (
        orders_with_mids.filter(is_recent & all_not_null(prevailing_mid, low))
        .groupBy("security_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(low < high).alias("ambiguous_count"),
            F.count_if((prevailing_mid < low) | (prevailing_mid > high)).alias(
                "outside_count"
            ),
            F.max(
                F.greatest(F.abs(prevailing_mid - low), F.abs(prevailing_mid - high))
            ).alias("max_gap"),
        )
    )
