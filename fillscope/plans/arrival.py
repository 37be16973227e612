"""Look up the market price at the time an order was filled.

There are several matching methods, and they give different results:

* The *prevailing* quote is the latest one, regardless of condition code or age. Every order
  matches at most one.
* The *closest* quotes are all allowed quotes in the latest second within the tolerance.
* The *touch* is the latest allowed, two-sided quote within the tolerance.
* The *own-exchange* quote is the latest one within the tolerance that the order's exchange allows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.defaults import PERCENT, TOLERANCE_SECONDS
from fillscope.functions.columns import ColumnLike, all_not_null
from fillscope.functions.prices import mid_price, shortfall
from fillscope.functions.times import time_diff
from fillscope.operators.asof import asof_join
from fillscope.operators.bands import (
    TIME_BUCKET,
    Band,
    band_join,
    closest_second_join,
    with_time_bucket,
    explode_to_time_buckets,
)
from fillscope.operators.pruning import aggregate_quotes_between, prune_quotes_by_bands
from fillscope.plans.conditions import allowed_quotes, condition_anti_join
from fillscope.plans.series import (
    INSTANT_KEYS,
    closing_quote,
    touch_series,
    drop_trade_columns,
)
from fillscope.scratch import checkpoint

_FILL_KEYS = ["security_id", "fulfill_time"]
_BY_VENUE = ("security_id", "venue")


def prevailing_mids(
    df: DataFrame, quotes: DataFrame, lookup_times: Mapping[str, ColumnLike]
) -> DataFrame:
    """Add a struct per lookup time with the prevailing quote's ``timestamp`` and ``mid_price``.

    Timestamp ties are broken by the highest mid. If that quote has no mid the price is null:
    there is no fallback to an older quote.
    """
    mids = aggregate_quotes_between(
        quotes, df, lookup_times.values(), {"mid_price": closing_quote().mid_price}
    )
    return asof_join(df, mids, lookup_times)


def prevailing_quote_asof(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each order's prevailing quote as ``quote_time`` and ``pre_trade_price``."""
    return prevailing_mids(orders, quotes, {"arrival": "fulfill_time"}).select(
        *orders.columns,
        F.col("arrival.timestamp").alias("quote_time"),
        F.col("arrival.mid_price").alias("pre_trade_price"),
    )


def arrival_shortfalls(
    orders: DataFrame, quotes: DataFrame, scale: float = PERCENT
) -> DataFrame:
    """Add each order's prevailing quote and the ``arrival_shortfall_bps`` against that quote."""
    return prevailing_quote_asof(orders, quotes).withColumn(
        "arrival_shortfall_bps", shortfall("execution_price", "pre_trade_price", scale)
    )


def pre_fill_band(tolerance: int) -> Band:
    """Return the lookback band of ``tolerance`` seconds that ends at the fill time."""
    return Band("fulfill_time", -tolerance, 0)


def with_closest_quotes(
    orders: DataFrame, quotes: DataFrame, tolerance: int
) -> DataFrame:
    """Join each order to its closest quotes, adding ``quote_time`` and ``pre_trade_price``.

    All quotes in the closest second tie, so an order can produce several rows, or none.
    """
    mids = quotes.select(*INSTANT_KEYS, mid_price().alias("pre_trade_price"))
    return closest_second_join(orders, mids, "fulfill_time", tolerance).select(
        *orders.columns, F.col("timestamp").alias("quote_time"), "pre_trade_price"
    )


def attach_arrival_price(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Join each order to the closest quotes that pass the standard condition code filter."""
    pruned_quotes = prune_quotes_by_bands(
        drop_trade_columns(quotes), orders, pre_fill_band(tolerance), for_reuse=True
    )
    return with_closest_quotes(
        orders, allowed_quotes(pruned_quotes, orders, rules), tolerance
    )


def closest_mid_price(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the mid prices of the closest quotes before each fill.

    Only the first five columns of ``quotes`` and the first three of ``orders`` are required.
    """
    return attach_arrival_price(quotes, orders, rules, tolerance).select(
        *_FILL_KEYS, F.col("pre_trade_price").alias("mid_price")
    )


def fill_candidates(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Join each order to all allowed quotes in the ``tolerance`` seconds up to its fill."""
    band = pre_fill_band(tolerance)
    mids = allowed_quotes(
        prune_quotes_by_bands(quotes, orders, band), orders, rules
    ).select(*INSTANT_KEYS, mid_price().alias("mid_price"), "trade_price")
    fills = orders.select("security_id", "mic_exchange", "fulfill_time")
    return (
        band_join(fills, mids, band)
        .filter(F.col("timestamp") <= F.col("fulfill_time"))
        .withColumn("time_diff", time_diff("fulfill_time", "timestamp"))
    )


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``quote_rank``, the rank by ``time_diff`` within each security and fill time.

    Ranks are derived from counts per ``time_diff``, which avoids sorting all rows of a hot key.
    """
    rank_window = Window.partitionBy(*_FILL_KEYS).orderBy("time_diff")
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        candidates.groupBy(*_FILL_KEYS, "time_diff")
        .count()
        .select(*_FILL_KEYS, "time_diff", rank.cast("int").alias("quote_rank"))
    )
    return candidates.join(ranks, [*_FILL_KEYS, "time_diff"]).select(
        *candidates.columns, "quote_rank"
    )


def quote_band_join(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return each fill's candidate quotes ranked by age, as an audit trail for arrival prices."""
    return rank_candidates(
        checkpoint(fill_candidates(quotes, orders, rules, tolerance))
    )


def rank_closest_quotes(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the rank-1 rows of :func:`quote_band_join` without materializing the other rows."""
    pruned_quotes = prune_quotes_by_bands(
        quotes.drop("volume"), orders, pre_fill_band(tolerance), for_reuse=True
    )
    mids = allowed_quotes(pruned_quotes, orders, rules).select(
        *INSTANT_KEYS, mid_price().alias("mid_price"), "trade_price"
    )
    fills = orders.select("security_id", "mic_exchange", "fulfill_time")
    return closest_second_join(fills, mids, "fulfill_time", tolerance).withColumns(
        {"time_diff": time_diff("fulfill_time", "timestamp"), "quote_rank": F.lit(1)}
    )


def closest_shortfalls(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Compute the shortfall per order and closest quote. Unmatched orders get one row with nulls."""
    pruned_quotes = prune_quotes_by_bands(
        drop_trade_columns(quotes), orders, pre_fill_band(tolerance), for_reuse=True
    )
    fills = orders.select(*_FILL_KEYS).distinct()
    matches = with_closest_quotes(
        fills, allowed_quotes(pruned_quotes, orders, rules), tolerance
    )
    return orders.join(matches, _FILL_KEYS, "left").select(
        "security_id",
        "mic_exchange",
        "fulfill_time",
        "execution_price",
        "quote_time",
        "pre_trade_price",
        shortfall("execution_price", "pre_trade_price").alias("arrival_shortfall_bps"),
    )


def with_touch(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    also_at: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add the ``quote_time``, condition code, bid, ask and mid of the touch at each order's fill.

    They are null if no quote is within the tolerance. ``also_at`` maps output column names to
    additional lookup times. Each of those columns holds the mid of the touch at that time.
    """
    also_at = also_at or {}
    lookup_times = {"touch": "fulfill_time", **also_at}
    pruned_quotes = prune_quotes_by_bands(
        quotes, orders, *(Band(ts, -tolerance, 0) for ts in lookup_times.values())
    )
    touches = touch_series(allowed_quotes(pruned_quotes, orders, rules))
    return asof_join(orders, touches, lookup_times, tolerance=tolerance).select(
        *orders.columns,
        F.col("touch.timestamp").alias("quote_time"),
        "touch.condition_code",
        "touch.bid_price",
        "touch.ask_price",
        mid_price("touch.bid_price", "touch.ask_price").alias("mid_price"),
        *(
            mid_price(f"{name}.bid_price", f"{name}.ask_price").alias(name)
            for name in also_at
        ),
    )


def _with_venue(orders: DataFrame) -> DataFrame:
    # Wrap the exchange in a struct to make the join key null-safe.
    return orders.withColumn("venue", F.struct("mic_exchange"))


def _venue_mids(
    quotes: DataFrame, orders: DataFrame, rules: DataFrame, tolerance: int
) -> DataFrame:
    """Return the mids that each exchange allows, limited to the time buckets its fills can match."""
    band = pre_fill_band(tolerance)
    order_buckets = explode_to_time_buckets(orders, [band], band.width)
    venue_buckets = order_buckets.select(
        "security_id", "mic_exchange", TIME_BUCKET
    ).distinct()
    bucketed_quotes = with_time_bucket(
        prune_quotes_by_bands(quotes, orders, band), band.width
    )
    venue_quotes = bucketed_quotes.join(venue_buckets, ["security_id", TIME_BUCKET])
    return _with_venue(condition_anti_join(venue_quotes, rules)).select(
        *_BY_VENUE, "timestamp", mid_price().alias("mid_price")
    )


def own_exchange_closest_mids(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return each order's closest quotes, applying only its own exchange's exclusion rules.

    This makes each order's result independent of other orders, as live matching requires.
    """
    mids = checkpoint(_venue_mids(quotes, orders, rules, tolerance))
    matches = closest_second_join(
        _with_venue(orders), mids, "fulfill_time", tolerance, _BY_VENUE
    )
    return matches.select(
        "security_id", "mic_exchange", "fulfill_time", "timestamp", "mid_price"
    )


def own_exchange_arrival(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Compute each order's shortfall against the latest mid within tolerance that its exchange allows.

    This is stricter than the standard filter, which accepts a condition code if any of the
    security's exchanges allows it.
    """
    mids = (
        _venue_mids(quotes, orders, rules, tolerance)
        .filter(all_not_null("mid_price"))
        .groupBy(*_BY_VENUE, "timestamp")
        .agg(F.max("mid_price").alias("mid_price"))
    )
    lookup_times = {"arrival": "fulfill_time"}
    matches = asof_join(
        _with_venue(orders), mids, lookup_times, keys=_BY_VENUE, tolerance=tolerance
    )
    return matches.select(
        "security_id",
        "mic_exchange",
        "fulfill_time",
        "execution_price",
        F.col("arrival.timestamp").alias("quote_time"),
        F.col("arrival.mid_price").alias("pre_trade_price"),
        shortfall("execution_price", "arrival.mid_price").alias(
            "arrival_shortfall_bps"
        ),
    )
