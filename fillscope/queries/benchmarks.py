"""Order execution benchmarks based on each order's interval, size or trading day."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import benchmarks, spreads
from fillscope.queries.shared_sql import (
    ARRIVALS,
    MIDS,
    NUMBERED_ORDERS,
    QUOTED_EXECUTIONS,
    ORDERS_WITH_TOUCH,
    TOUCHES,
    TRADES,
    TWO_SIDED_MIDS,
    VWAP,
    percent_above,
    within_tolerance,
)
from fillscope.sources.dataset import Dataset

_IN_INTERVAL = """t.security_id = o.security_id
    AND t.timestamp BETWEEN o.order_start_time AND o.order_end_time"""


def interval_vwap_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's interval VWAP shortfall and participation rate."""
    data = Dataset(spark, folder)
    return benchmarks.interval_vwap_shortfall(data.orders, data.quotes)


INTERVAL_VWAP_SHORTFALL_SQL = f"""
SELECT o.security_id, order_start_time, order_end_time, order_size, execution_price,
       count(volume) AS trade_count, coalesce(sum(volume), 0) AS market_volume,
       {VWAP} AS interval_vwap,
       {percent_above("execution_price", "interval_vwap")} AS shortfall_pct,
       order_size / sum(volume) AS participation
FROM {NUMBERED_ORDERS} o LEFT JOIN {TRADES} t ON {_IN_INTERVAL}
GROUP BY order_no, o.security_id, order_start_time, order_end_time, order_size, execution_price
"""


def interval_twap_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order's execution price with the time-weighted average mid over its interval."""
    data = Dataset(spark, folder)
    return benchmarks.interval_twap_benchmark(data.orders, data.quotes)


INTERVAL_TWAP_BENCHMARK_SQL = f"""
WITH holds AS (
    SELECT *, lead(timestamp, 1, 'infinity') OVER (PARTITION BY security_id ORDER BY timestamp)
              AS held_until
    FROM {TWO_SIDED_MIDS}
), shares AS (
    SELECT o.*, mid, CASE WHEN mid IS NOT NULL THEN epoch_us(least(held_until, order_end_time))
                          - epoch_us(greatest(timestamp, order_start_time)) END AS micros
    FROM {NUMBERED_ORDERS} o
    LEFT JOIN holds h ON h.security_id = o.security_id AND timestamp < order_end_time
                     AND held_until > order_start_time
)
SELECT security_id, order_start_time, order_end_time, execution_price,
       CASE WHEN order_start_time < order_end_time THEN sum(mid * micros) / sum(micros) END
           AS twap_price,
       execution_price / twap_price AS price_ratio
FROM shares GROUP BY order_no, security_id, order_start_time, order_end_time, execution_price
"""


def implementation_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each order's monetary cost into delay cost and trading cost."""
    data = Dataset(spark, folder)
    return benchmarks.implementation_shortfall(data.orders, data.quotes)


IMPLEMENTATION_SHORTFALL_SQL = f"""
SELECT o.security_id, fulfill_time, order_size, execution_price, q.mid AS decision_mid,
       pre_trade_price AS arrival_mid, sign(execution_price - arrival_mid)::INT AS side,
       side * (arrival_mid - decision_mid) * order_size AS delay_cost,
       side * (execution_price - arrival_mid) * order_size AS trading_cost,
       side * (execution_price - decision_mid) * order_size AS total_cost
FROM {ARRIVALS} o
ASOF JOIN {MIDS} q ON o.security_id = q.security_id AND order_start_time >= timestamp
WHERE decision_mid > 0 AND arrival_mid > 0 AND order_size > 0 AND execution_price > 0
"""


def open_close_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's shortfall against the day's open, close and previous close."""
    data = Dataset(spark, folder)
    return benchmarks.open_close_shortfall(data.orders, data.quotes)


OPEN_CLOSE_SHORTFALL_SQL = f"""
WITH days AS (
    SELECT security_id, timestamp::DATE AS day,
           first(trade_price ORDER BY timestamp, trade_price) AS opening,
           last(trade_price ORDER BY timestamp, trade_price) AS closing
    FROM {TRADES} GROUP BY ALL
)
SELECT o.security_id, fulfill_time, execution_price, today.opening AS open_price,
       today.closing AS close_price, earlier.closing AS previous_close,
       {percent_above("execution_price", "open_price")} AS open_shortfall_pct,
       {percent_above("execution_price", "close_price")} AS close_shortfall_pct,
       {percent_above("execution_price", "previous_close")} AS previous_shortfall_pct
FROM executed_orders o
LEFT JOIN days today ON o.security_id = today.security_id AND fulfill_time::DATE = today.day
ASOF LEFT JOIN days earlier
  ON o.security_id = earlier.security_id AND fulfill_time::DATE > earlier.day
"""


def execution_price_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's volume-weighted price percentile among trades in its interval."""
    data = Dataset(spark, folder)
    return benchmarks.execution_price_percentile(data.orders, data.quotes)


EXECUTION_PRICE_PERCENTILE_SQL = f"""
SELECT o.security_id, order_start_time, order_end_time, execution_price,
       sum(if(trade_price < execution_price, volume, 0)) AS volume_below,
       sum(if(trade_price = execution_price, volume, 0)) AS volume_equal,
       sum(if(trade_price > execution_price, volume, 0)) AS volume_above,
       100 * (volume_below + volume_equal / 2) / sum(volume) AS price_percentile
FROM {NUMBERED_ORDERS} o JOIN {TRADES} t ON {_IN_INTERVAL}
WHERE execution_price IS NOT NULL
GROUP BY order_no, o.security_id, order_start_time, order_end_time, execution_price
"""


def participation_weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each order against the participation-weighted price at 10% from its start time."""
    data = Dataset(spark, folder)
    return benchmarks.participation_weighted_price(data.orders, data.quotes)


PARTICIPATION_WEIGHTED_PRICE_SQL = f"""
WITH numbered AS MATERIALIZED {NUMBERED_ORDERS}, progress AS (
    SELECT order_no, order_size, timestamp, sum(volume) OVER so_far AS volume_so_far,
           sum(trade_price * volume) OVER so_far / volume_so_far AS price_so_far
    FROM numbered o
    JOIN {TRADES} t ON t.security_id = o.security_id AND timestamp >= order_start_time
                   AND timestamp::DATE = order_start_time::DATE
    WINDOW so_far AS (PARTITION BY order_no ORDER BY timestamp)
), done AS (
    SELECT order_no, min(timestamp) AS done_time, arg_min(price_so_far, timestamp) AS pwp_price
    FROM progress WHERE order_size > 0 AND volume_so_far >= 10 * order_size GROUP BY ALL
)
SELECT security_id, order_start_time, order_size, execution_price, done_time, pwp_price,
       {percent_above("execution_price", "pwp_price")} AS shortfall_pct
FROM numbered LEFT JOIN done USING (order_no)
"""


def order_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping orders into episodes and benchmark each against its starting mid price."""
    data = Dataset(spark, folder)
    return benchmarks.order_episodes(data.orders, data.quotes)


ORDER_EPISODES_SQL = f"""
WITH usable AS (
    SELECT * FROM executed_orders
    WHERE order_start_time <= order_end_time AND order_size > 0 AND execution_price > 0
), openings AS (
    SELECT DISTINCT security_id, order_start_time AS start_time FROM usable o
    WHERE NOT EXISTS (
        FROM usable e WHERE e.security_id = o.security_id
        AND e.order_start_time < o.order_start_time AND e.order_end_time >= o.order_start_time)
), episodes AS (
    SELECT o.security_id, start_time, max(order_end_time) AS end_time, count(*) AS order_count,
           sum(order_size) AS total_size,
           sum(order_size * execution_price) / sum(order_size) AS average_price
    FROM usable o
    ASOF JOIN openings s ON o.security_id = s.security_id AND order_start_time >= start_time
    GROUP BY ALL
)
SELECT e.*, mid AS start_mid, {percent_above("average_price", "mid")} AS shortfall_pct
FROM episodes e ASOF LEFT JOIN {MIDS} q ON e.security_id = q.security_id AND start_time >= timestamp
"""


def effective_realized_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each order's effective spread into price impact and realized spread."""
    data = Dataset(spark, folder)
    return spreads.effective_realized_spread(data.quotes, data.orders, data.rules)


EFFECTIVE_REALIZED_SPREAD_SQL = f"""
SELECT o.security_id, mic_exchange, fulfill_time, execution_price, mid_price,
       CASE WHEN {within_tolerance("timestamp", "later")} THEN (q.bid_price + q.ask_price) / 2 END
           AS later_mid,
       sign(execution_price - mid_price)::INT AS side,
       200.0 * side * (execution_price - mid_price) / mid_price AS effective_pct,
       200.0 * side * (execution_price - later_mid) / mid_price AS realized_pct,
       200.0 * side * (later_mid - mid_price) / mid_price AS impact_pct
FROM (SELECT *, fulfill_time + INTERVAL 10 SECOND AS later FROM {QUOTED_EXECUTIONS}) o
ASOF LEFT JOIN {TOUCHES} q ON o.security_id = q.security_id AND later >= timestamp
"""


def price_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Count fills per exchange at the mid, at the touch, and inside or outside the spread."""
    data = Dataset(spark, folder)
    return spreads.price_improvement(data.quotes, data.orders, data.rules)


PRICE_IMPROVEMENT_SQL = f"""
SELECT mic_exchange,
       CASE WHEN has_quote IS NOT TRUE THEN 'no_quote'
            WHEN execution_price < bid_price OR execution_price > ask_price THEN 'outside'
            WHEN execution_price IN (bid_price, ask_price) THEN 'at_touch'
            WHEN execution_price = mid_price THEN 'at_mid'
            ELSE 'inside' END AS placement,
       count(*) AS order_count, sum(order_size) AS total_size,
       sum(order_size * least(ask_price - execution_price, execution_price - bid_price))
           FILTER (has_quote) AS improvement
FROM {ORDERS_WITH_TOUCH} WHERE execution_price > 0 AND order_size > 0 GROUP BY ALL
"""
