"""Measure executions against the quoted spread at fill time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, PERCENT, TOLERANCE_SECONDS
from fillscope.functions.columns import all_not_null, all_positive
from fillscope.functions.prices import absolute_cost, implied_side, spread_pct
from fillscope.functions.times import add_seconds
from fillscope.plans.arrival import with_touch


def quoted_executions(orders_with_touch: DataFrame) -> DataFrame:
    """Filter to orders with a best bid and ask and a positive price, and add spread metrics.

    Takes the result of :func:`with_touch`. ``cost`` and ``spread`` are percentages of the mid, and
    ``is_outside`` flags prices below the bid or above the ask.
    """
    price = F.col("execution_price")
    return orders_with_touch.filter(
        all_not_null("mid_price") & all_positive(price)
    ).withColumns(
        {
            "cost": absolute_cost(price, "mid_price"),
            "spread": spread_pct(),
            "is_outside": _is_outside_spread(),
        }
    )


def _is_outside_spread() -> Column:
    return ~F.col("execution_price").between(F.col("bid_price"), F.col("ask_price"))


def effective_realized_spread(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Decompose each order's effective spread into realized spread and price impact.

    The effective spread is twice the distance from the mid to the execution price. The
    decomposition uses the mid ``horizon`` seconds after the fill.
    """
    markout_times = {"later_mid": add_seconds("fulfill_time", horizon)}
    executions = quoted_executions(
        with_touch(quotes, orders, rules, tolerance, also_at=markout_times)
    )
    side = implied_side("execution_price", "mid_price")

    def signed_spread_pct(from_price: str, to_price: str) -> Column:
        price_diff = F.col(to_price) - F.col(from_price)
        return F.try_divide(2 * PERCENT * side * price_diff, "mid_price")

    return executions.select(
        "security_id",
        "mic_exchange",
        "fulfill_time",
        "execution_price",
        "mid_price",
        "later_mid",
        side.alias("side"),
        signed_spread_pct("mid_price", "execution_price").alias("effective_pct"),
        signed_spread_pct("later_mid", "execution_price").alias("realized_pct"),
        signed_spread_pct("mid_price", "later_mid").alias("impact_pct"),
    )


def price_improvement(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Count each exchange's orders by where they filled relative to the quoted spread.

    ``improvement`` is the total amount saved relative to the nearer side of the quote.
    """
    price = F.col("execution_price")
    bid = F.col("bid_price")
    ask = F.col("ask_price")
    placement = (
        F.when(F.isnull("mid_price"), "no_quote")
        .when(_is_outside_spread(), "outside")
        .when((price == bid) | (price == ask), "at_touch")
        .when(price == F.col("mid_price"), "at_mid")
        .otherwise("inside")
    )
    return (
        with_touch(quotes, orders, rules, tolerance)
        .filter(all_positive(price, "order_size"))
        .groupBy("mic_exchange", placement.alias("placement"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_size").alias("total_size"),
            F.sum(F.col("order_size") * F.least(ask - price, price - bid)).alias(
                "improvement"
            ),
        )
    )
