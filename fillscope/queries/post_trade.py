"""Post-trade markouts and returns."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import backtests, post_trade
from fillscope.queries.shared_sql import (
    MID,
    MIDS,
    NUMBERED_ORDERS,
    SCORED_ORDERS,
    TWO_SIDED_MIDS,
    percent_above,
)
from fillscope.sources.dataset import Dataset


def markout_join(spark: SparkSession, folder: str) -> DataFrame:
    """Compute markouts by joining each order to the quotes exactly 10 seconds after order end."""
    data = Dataset(spark, folder)
    orders = data.orders.select(
        "security_id", "mic_exchange", "order_end_time", "execution_price"
    )
    return post_trade.markout_join(orders, data.quotes)


MARKOUT_JOIN_SQL = f"""
SELECT security_id, mic_exchange, order_end_time, execution_price, timestamp, {MID} AS end_price,
       {percent_above("execution_price", "end_price")} AS settlement_shortfall_bps,
       {percent_above("end_price", "execution_price")} AS return_after_execution_bps
FROM executed_orders JOIN market_quotes USING (security_id)
WHERE date_trunc('second', timestamp) = date_trunc('second', order_end_time) + INTERVAL 10 SECOND
"""


def post_trade_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to every quote within its post-trade horizon, keeping all order columns."""
    data = Dataset(spark, folder)
    return post_trade.post_trade_join(data.orders, data.quotes)


POST_TRADE_JOIN_SQL = f"""
SELECT o.*, timestamp, {MID} AS post_trade_price,
       {percent_above("post_trade_price", "execution_price")} AS return_bps,
       date_diff('second', order_end_time, timestamp) AS time_diff
FROM executed_orders o JOIN market_quotes USING (security_id)
WHERE timestamp >= order_end_time AND time_diff <= 10
"""


def post_trade_path_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each execution's return per quote, sorted by security and seconds since order end."""
    data = Dataset(spark, folder)
    return post_trade.post_trade_path_sorted(data.orders, data.quotes)


POST_TRADE_PATH_SORTED_SQL = f"""
SELECT security_id, execution_price, order_end_time, timestamp, post_trade_price, return_bps,
       time_diff
FROM ({POST_TRADE_JOIN_SQL}) ORDER BY security_id, time_diff
"""


def post_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each execution's min and max return over all later quotes, with no time limit."""
    data = Dataset(spark, folder)
    return post_trade.post_trade_summary(data.orders, data.quotes)


POST_TRADE_SUMMARY_SQL = f"""
SELECT o.security_id, order_end_time, execution_price, count(timestamp) AS later_quotes,
       avg({MID}) AS mean_mid,
       min({percent_above(MID, "execution_price")}) AS min_return_bps,
       max({percent_above(MID, "execution_price")}) AS max_return_bps
FROM {NUMBERED_ORDERS} o
LEFT JOIN market_quotes q ON q.security_id = o.security_id AND timestamp >= order_end_time
GROUP BY order_no, o.security_id, order_end_time, execution_price
"""


def markout_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each exchange's mean signed markout at horizons from one second to five minutes."""
    data = Dataset(spark, folder)
    return post_trade.markout_curve(data.orders, data.quotes)


MARKOUT_CURVE_SQL = f"""
SELECT mic_exchange, horizon_seconds, count(*) AS order_count,
       count(*) FILTER (markout > 0) AS gain_count, avg(markout) AS mean_markout
FROM (
    SELECT mic_exchange, horizon_seconds, CASE WHEN mid > 0 THEN
           sign(execution_price - pre_trade_price) * {percent_above("mid", "execution_price")}
           END AS markout
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 300]) AS horizon_seconds FROM {SCORED_ORDERS}) o
    ASOF JOIN {MIDS} q ON o.security_id = q.security_id
     AND order_end_time + to_seconds(horizon_seconds) >= timestamp)
WHERE markout IS NOT NULL
GROUP BY ALL
"""


def market_adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each execution's return to the next day's close, net of that day's market move."""
    data = Dataset(spark, folder)
    return backtests.market_adjusted_returns(data.orders, data.quotes)


MARKET_ADJUSTED_RETURNS_SQL = f"""
WITH closes AS (
    SELECT security_id, timestamp::DATE AS next_date, arg_max(mid, timestamp) AS next_close
    FROM {TWO_SIDED_MIDS} GROUP BY ALL
), moves AS (
    SELECT *, ln(next_close / lag(next_close) OVER (PARTITION BY security_id ORDER BY next_date)) r
    FROM closes QUALIFY r IS NOT NULL
), beside_market AS (
    SELECT *, median(r) OVER (PARTITION BY next_date) AS market_return FROM moves
), betas AS (
    SELECT security_id, regr_slope(r, market_return) AS beta FROM beside_market
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT market_return) > 1
)
SELECT o.security_id, mic_exchange, fulfill_time, execution_price, next_date, next_close,
       market_return, beta,
       {percent_above("next_close * exp(-beta * market_return)", "execution_price")}
       AS adjusted_return_pct
FROM executed_orders o
ASOF JOIN beside_market m ON m.security_id = o.security_id AND fulfill_time::DATE < next_date
LEFT JOIN betas b ON b.security_id = o.security_id
WHERE execution_price > 0
"""
