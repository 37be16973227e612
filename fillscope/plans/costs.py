"""Arrival cost statistics by exchange, security, size and time.

An order's ``cost`` is the absolute difference between its price and the prevailing mid, as a
percentage of the mid. An order is *scored* if both prices are positive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null, zero_if_null, all_positive
from fillscope.functions.prices import absolute_cost, notional
from fillscope.operators.asof import daily_lookup
from fillscope.operators.clipping import sigma_clip
from fillscope.operators.lookup import lookup_join
from fillscope.operators.quantiles import exact_quantiles
from fillscope.operators.ranking import top_with_ties
from fillscope.operators.slices import BY_SECURITY, BY_SECURITY_DAY
from fillscope.plans.arrival import prevailing_quote_asof
from fillscope.plans.series import with_trade_date, filter_trades
from fillscope.scratch import checkpoint

# Exclusive upper bound of each size band, as a fraction of average daily volume (ADV).
SIZE_BANDS = {"small": 0.01, "medium": 0.1, "large": 1.0}


def arrival_costs(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``pre_trade_price``, ``trade_date`` and ``cost``, which is null for unscored orders."""
    price_columns = ("execution_price", "pre_trade_price")
    orders_with_mids = with_trade_date(
        prevailing_quote_asof(orders, quotes), "fulfill_time"
    )
    return orders_with_mids.withColumn(
        "cost", F.when(all_positive(*price_columns), absolute_cost(*price_columns))
    )


def scored_orders(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rows of :func:`arrival_costs` with a non-null cost."""
    return arrival_costs(orders, quotes).filter(all_not_null("cost"))


def exchange_scorecard(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Roll up mean and notional-weighted cost per exchange and day, per exchange, and overall."""
    cost = F.col("cost")
    weight = F.when(
        all_not_null(cost) & all_positive("order_size"),
        notional("execution_price", "order_size"),
    )
    grain = (
        F.when(F.grouping("mic_exchange") == 1, "all")
        .when(F.grouping("trade_date") == 1, "exchange")
        .otherwise("day")
    )
    totals = (
        arrival_costs(orders, quotes)
        .rollup("mic_exchange", "trade_date")
        .agg(
            F.count("*").alias("order_count"),
            F.count(cost).alias("scored_count"),
            F.avg(cost).alias("mean_cost"),
            F.sum(weight).alias("notional"),
            F.try_divide(F.sum(cost * weight), F.sum(weight)).alias("weighted_cost"),
            grain.alias("grain"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)


def cost_by_order_size(
    orders: DataFrame, quotes: DataFrame, usual_days: int = 20
) -> DataFrame:
    """Compute mean and median cost by order size relative to average daily volume (ADV).

    ADV covers the security's last ``usual_days`` days with trades before the fill date.
    """
    adv_window = (
        Window.partitionBy("security_id")
        .orderBy("trade_date")
        .rowsBetween(1 - usual_days, 0)
    )
    rolling_adv = (
        with_trade_date(filter_trades(quotes))
        .groupBy(*BY_SECURITY_DAY)
        .agg(F.sum("volume").alias("volume"))
        .withColumn("volume", F.avg("volume").over(adv_window))
    )
    adv_lookup = daily_lookup(orders, rolling_adv, "fulfill_time").select(
        *BY_SECURITY_DAY, F.col("previous_day.volume").alias("usual_volume")
    )
    adv_fraction = F.when(
        all_positive("order_size"), F.try_divide("order_size", "usual_volume")
    )
    band = F.when(adv_fraction.isNull(), "unknown")
    for name, upper_bound in SIZE_BANDS.items():
        band = band.when(adv_fraction < upper_bound, name)
    orders_with_adv = lookup_join(
        scored_orders(orders, quotes), adv_lookup, BY_SECURITY_DAY, "left"
    )
    banded_costs = checkpoint(
        orders_with_adv.select(band.otherwise("block").alias("size_band"), "cost")
    )
    return (
        banded_costs.groupBy("size_band")
        .agg(F.count("*").alias("order_count"), F.avg("cost").alias("mean_cost"))
        .join(
            exact_quantiles(banded_costs, ["size_band"], "cost", {"median_cost": 0.5}),
            "size_band",
        )
        .drop("value_count")
    )


def worst_executions(
    orders: DataFrame, quotes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each exchange's ``top_n`` executions by monetary cost, including ties."""
    columns = [
        "security_id",
        "fulfill_time",
        "order_size",
        "execution_price",
        "pre_trade_price",
    ]
    money_cost = F.abs(F.col("execution_price") - F.col("pre_trade_price")) * F.col(
        "order_size"
    )
    costs = checkpoint(
        scored_orders(orders, quotes)
        .filter(all_positive("order_size"))
        .select("mic_exchange", *columns, money_cost.alias("money_cost"))
    )
    top_costs = top_with_ties(costs, ["mic_exchange"], "money_cost", top_n, "cost_rank")
    return top_costs.select("mic_exchange", "cost_rank", *columns, "money_cost")


def cost_outliers(
    orders: DataFrame, quotes: DataFrame, mad_threshold: float = 5, min_orders: int = 10
) -> DataFrame:
    """Return executions whose cost is over ``mad_threshold`` MADs above their security's median.

    The median absolute deviation (``mad``) is used because it is robust to outliers.
    """
    columns = ["security_id", "mic_exchange", "fulfill_time", "execution_price", "cost"]
    costs = checkpoint(scored_orders(orders, quotes).select(*columns))
    medians = exact_quantiles(costs, BY_SECURITY, "cost", {"median_cost": 0.5})
    costs_with_median = lookup_join(
        costs, medians.filter(F.col("value_count") >= min_orders), BY_SECURITY
    )
    deviation = F.col("cost") - F.col("median_cost")
    mads = exact_quantiles(
        costs_with_median, BY_SECURITY, F.abs(deviation), {"mad": 0.5}
    ).drop("value_count")
    return (
        lookup_join(costs_with_median, mads.filter(all_positive("mad")), BY_SECURITY)
        .filter(deviation > mad_threshold * F.col("mad"))
        .select(*columns, "median_cost", "mad")
    )


def best_exchange_ranking(
    orders: DataFrame, quotes: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Rank exchanges with at least ``min_orders`` scored orders by median cost, per security."""
    venue_keys = ["security_id", "mic_exchange"]
    costs = checkpoint(scored_orders(orders, quotes).select(*venue_keys, "cost"))
    security_window = Window.partitionBy("security_id")
    return (
        exact_quantiles(costs, venue_keys, "cost", {"median_cost": 0.5})
        .withColumnRenamed("value_count", "order_count")
        .withColumn(
            "order_share",
            F.col("order_count") / F.sum("order_count").over(security_window),
        )
        .filter(all_not_null("mic_exchange") & (F.col("order_count") >= min_orders))
        .withColumn(
            "exchange_rank", F.rank().over(security_window.orderBy("median_cost"))
        )
        .select(
            *venue_keys, "order_count", "median_cost", "exchange_rank", "order_share"
        )
    )


def rolling_cost_trend(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each exchange's mean cost for each day, its trailing week, and the prior week."""
    date_window = Window.partitionBy("mic_exchange").orderBy(F.unix_date("trade_date"))

    def rolling_stats(prefix: str, start_offset: int, end_offset: int) -> list[Column]:
        period_window = date_window.rangeBetween(start_offset, end_offset)
        count = F.sum("order_count").over(period_window)
        mean = F.try_divide(F.sum("cost_sum").over(period_window), count)
        return [
            zero_if_null(count).alias(f"{prefix}_count"),
            mean.alias(f"{prefix}_cost"),
        ]

    return (
        scored_orders(orders, quotes)
        .groupBy("mic_exchange", "trade_date")
        .agg(F.count("*").alias("order_count"), F.sum("cost").alias("cost_sum"))
        .select(
            "mic_exchange",
            "trade_date",
            F.try_divide("cost_sum", "order_count").alias("day_cost"),
            *rolling_stats("week", -6, 0),
            *rolling_stats("prior", -13, -7),
        )
    )


def clipped_cost_stats(
    orders: DataFrame, quotes: DataFrame, sigma_threshold: float = 3
) -> DataFrame:
    """Compute each security's cost statistics after sigma clipping until no outliers remain."""
    clipped = sigma_clip(
        scored_orders(orders, quotes), BY_SECURITY, "cost", sigma_threshold
    )
    return clipped.select(
        "security_id",
        F.col("value_count").alias("order_count"),
        "kept_count",
        F.col("trim_count").alias("round_count"),
        F.col("mean").alias("mean_cost"),
        F.col("high").alias("max_cost"),
    )
