"""Standalone queries for the individual measures in the cost report."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions import prices, times
from fillscope.plans import arrival, post_trade
from fillscope.plans import vwap as vwap_plans
from fillscope.queries.post_trade import MARKOUT_JOIN_SQL
from fillscope.queries.shared_sql import (
    ARRIVALS,
    IN_HORIZON,
    MID,
    VWAP,
    VWAPS,
    percent_above,
)
from fillscope.sources.dataset import Dataset

_MARKED_OUT = ("security_id", "order_end_time", "execution_price", "end_price")


def mid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mid price of each quote."""
    quotes = Dataset(spark, folder).quotes
    return quotes.select(
        "security_id", "timestamp", prices.mid_price().alias("mid_price")
    )


MID_PRICE_SQL = f"SELECT security_id, timestamp, {MID} AS mid_price FROM market_quotes"


def time_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the age of the prevailing quote at each fill, in whole seconds."""
    data = Dataset(spark, folder)
    quote_age = times.time_diff("fulfill_time", "quote_time")
    return arrival.prevailing_quote_asof(data.orders, data.quotes).select(
        "security_id", "fulfill_time", "quote_time", quote_age.alias("time_diff")
    )


TIME_DIFF_SQL = f"""
SELECT security_id, fulfill_time, quote_time,
       date_diff('second', quote_time, fulfill_time) AS time_diff
FROM {ARRIVALS}
"""


def arrival_shortfall_bps(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its shortfall against the prevailing mid price."""
    data = Dataset(spark, folder)
    return arrival.arrival_shortfalls(data.orders, data.quotes)


ARRIVAL_SHORTFALL_BPS_SQL = f"""
SELECT *, {percent_above("execution_price", "pre_trade_price")} AS arrival_shortfall_bps
FROM {ARRIVALS}
"""


def order_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest start time and latest end time across all orders."""
    return vwap_plans.order_horizon(Dataset(spark, folder).orders)


ORDER_HORIZON_SQL = """
SELECT min(order_start_time) AS horizon_start, max(order_end_time) AS horizon_end
FROM executed_orders
"""


def order_horizon_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter quotes to the order horizon, the time range spanned by all orders."""
    data = Dataset(spark, folder)
    return vwap_plans.order_horizon_filter(data.quotes, data.orders)


ORDER_HORIZON_FILTER_SQL = f"SELECT * FROM market_quotes WHERE {IN_HORIZON}"


def vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's volume-weighted average price over the order horizon."""
    data = Dataset(spark, folder)
    return vwap_plans.horizon_vwap(data.quotes, data.orders)


VWAP_SQL = f"""
SELECT security_id, horizon_start, horizon_end, count(*) AS quote_count, {VWAP} AS vwap_price
FROM market_quotes JOIN ({ORDER_HORIZON_SQL}) ON timestamp BETWEEN horizon_start AND horizon_end
GROUP BY ALL
"""


def vwap_benchmark_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to their security's VWAP, dropping those with no quote in the order horizon."""
    return vwap_plans.vwap_benchmark_join(
        Dataset(spark, folder).orders, vwap(spark, folder)
    )


VWAP_BENCHMARK_JOIN_SQL = (
    f"SELECT * FROM executed_orders JOIN {VWAPS} USING (security_id)"
)


def vwap_shortfall_bps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's shortfall against its security's VWAP."""
    return vwap_benchmark_join(spark, folder).withColumn(
        "vwap_shortfall_bps", prices.shortfall("execution_price", "vwap_price")
    )


VWAP_SHORTFALL_BPS_SQL = f"""
SELECT *, {percent_above("execution_price", "vwap_price")} AS vwap_shortfall_bps
FROM ({VWAP_BENCHMARK_JOIN_SQL})
"""


def settlement_shortfall_bps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's shortfall against the mid prices 10 seconds after order end."""
    data = Dataset(spark, folder)
    markouts = post_trade.markout_join(data.orders, data.quotes)
    return markouts.select(*_MARKED_OUT, "settlement_shortfall_bps")


SETTLEMENT_SHORTFALL_BPS_SQL = f"""
SELECT {", ".join(_MARKED_OUT)}, settlement_shortfall_bps FROM ({MARKOUT_JOIN_SQL})
"""


def return_after_execution_bps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return from each execution price to the mid prices 10 seconds after order end."""
    data = Dataset(spark, folder)
    markouts = post_trade.markout_join(data.orders, data.quotes)
    return markouts.select(*_MARKED_OUT, "return_after_execution_bps")


RETURN_AFTER_EXECUTION_BPS_SQL = f"""
SELECT {", ".join(_MARKED_OUT)}, return_after_execution_bps FROM ({MARKOUT_JOIN_SQL})
"""
