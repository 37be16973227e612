"""Post-trade returns and markouts, measured after each order's end time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, PERCENT
from fillscope.functions.columns import zero_if_null, all_positive
from fillscope.functions.prices import (
    implied_side,
    mid_price,
    post_trade_return,
    shortfall,
)
from fillscope.functions.times import duration, time_diff
from fillscope.operators.bands import Band, band_join
from fillscope.operators.pruning import aggregate_quotes_between, prune_quotes_by_bands
from fillscope.operators.running import accumulate_at, highest, lowest, total
from fillscope.plans.arrival import prevailing_mids
from fillscope.plans.series import INSTANT_KEYS
from fillscope.scratch import checkpoint

MARKOUT_HORIZONS = (1, 5, 10, 30, 60, 300)


def horizon_band(horizon: int) -> Band:
    """Return the one-second band for end quotes, ``horizon`` seconds after an order's end."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one second, got {horizon}")
    return Band("order_end_time", horizon, horizon)


def markout_join(
    orders: DataFrame,
    quotes: DataFrame,
    horizon: int = HORIZON_SECONDS,
    scale: float = PERCENT,
) -> DataFrame:
    """Compute markouts against every quote exactly ``horizon`` whole seconds after an order's end.

    Quotes are not filtered by condition code. Each order produces one row per matching quote, so
    unmatched orders are dropped.
    """
    pruned_quotes = prune_quotes_by_bands(quotes, orders, horizon_band(horizon))
    return with_end_quotes(orders, pruned_quotes, horizon, scale)


def with_end_quotes(
    executions: DataFrame, quotes: DataFrame, horizon: int, scale: float
) -> DataFrame:
    """Run the join step of :func:`markout_join` on quotes that have already been pruned."""
    mids = quotes.select(*INSTANT_KEYS, mid_price().alias("end_price"))
    return band_join(executions, mids, horizon_band(horizon)).select(
        *executions.columns,
        "timestamp",
        "end_price",
        shortfall("execution_price", "end_price", scale).alias(
            "settlement_shortfall_bps"
        ),
        post_trade_return("execution_price", "end_price", scale).alias(
            "return_after_execution_bps"
        ),
    )


def post_trade_join(
    orders: DataFrame,
    quotes: DataFrame,
    horizon: int = HORIZON_SECONDS,
    scale: float = PERCENT,
) -> DataFrame:
    """Join each order to every quote from its end through ``horizon`` whole seconds later.

    Without a horizon this would be close to a cross join within each security. To aggregate over
    all later quotes, use :func:`post_trade_summary`.
    """
    band = Band("order_end_time", 0, horizon)
    mids = prune_quotes_by_bands(quotes, orders, band).select(
        *INSTANT_KEYS, mid_price().alias("post_trade_price")
    )
    return (
        band_join(orders, mids, band)
        .filter(F.col("timestamp") >= F.col("order_end_time"))
        .select(
            *orders.columns,
            "timestamp",
            "post_trade_price",
            post_trade_return("execution_price", "post_trade_price", scale).alias(
                "return_bps"
            ),
            time_diff("timestamp", "order_end_time").alias("time_diff"),
        )
    )


def post_trade_path_sorted(
    orders: DataFrame, quotes: DataFrame, horizon: int = HORIZON_SECONDS
) -> DataFrame:
    """Compute each execution's return per quote, sorted by security and seconds since order end."""
    executions = orders.select("security_id", "execution_price", "order_end_time")
    # Checkpoint because a sort samples its input first, which would run the join twice.
    joined = checkpoint(post_trade_join(executions, quotes, horizon))
    # The timestamp gives the sort enough distinct keys to split a skewed security over many tasks.
    return joined.orderBy("security_id", "time_diff", "timestamp")


def post_trade_summary(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarize the returns on each execution over all later quotes of its security.

    The return is monotonic in the mid, so its extremes come from the minimum and maximum later mid.
    A single backward scan computes those for all orders.
    """
    mid = mid_price()
    asof_times = {"later": "order_end_time"}
    sums = {"quotes": F.count("*"), "mids": F.count(mid), "mid_sum": F.sum(mid)}
    aggregated_quotes = aggregate_quotes_between(
        quotes,
        orders,
        asof_times.values(),
        {**sums, "low": F.min(mid), "high": F.max(mid)},
    )
    accumulators = {name: total(name) for name in sums}
    accumulators.update(low=lowest("low"), high=highest("high"))
    return_bounds = [
        post_trade_return("execution_price", mid) for mid in ("later.low", "later.high")
    ]
    return accumulate_at(
        orders, aggregated_quotes, asof_times, accumulators, backward=True
    ).select(
        "security_id",
        "order_end_time",
        "execution_price",
        zero_if_null("later.quotes").alias("later_quotes"),
        F.try_divide("later.mid_sum", "later.mids").alias("mean_mid"),
        F.least(*return_bounds).alias("min_return_bps"),
        F.greatest(*return_bounds).alias("max_return_bps"),
    )


def markout_curve(
    orders: DataFrame, quotes: DataFrame, horizons: Sequence[int] = MARKOUT_HORIZONS
) -> DataFrame:
    """Compute markout statistics per exchange at several horizons after each order's end.

    A markout is the return to the prevailing mid at the horizon, signed by the side that the
    execution price implies. All horizons are looked up in one pass over the quotes.
    """
    horizon = F.explode(F.lit(sorted(set(horizons))))
    asof_times = {
        "arrival": F.col("fulfill_time"),
        "later": F.col("order_end_time") + duration(1) * F.col("horizon_seconds"),
    }
    order_horizons = orders.filter(all_positive("execution_price")).withColumn(
        "horizon_seconds", horizon
    )
    side = implied_side("execution_price", "arrival.mid_price")
    markout = side * post_trade_return("execution_price", "later.mid_price")
    return (
        prevailing_mids(order_horizons, quotes, asof_times)
        .filter(all_positive("arrival.mid_price", "later.mid_price"))
        .groupBy("mic_exchange", "horizon_seconds")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(markout > 0).alias("gain_count"),
            F.avg(markout).alias("mean_markout"),
        )
    )
