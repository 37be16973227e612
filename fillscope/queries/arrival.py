"""Queries that match each fill to its preceding quotes and report on match quality."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import arrival, diagnostics
from fillscope.queries.shared_sql import (
    ALLOWED_QUOTES,
    ARRIVALS,
    CANDIDATES,
    CLOSEST_QUOTES,
    MID,
    MIDS,
    NUMBERED_ORDERS,
    OWN_EXCHANGE_BANS,
    VWAPS,
    mids_subquery,
    percent_above,
    within_tolerance,
)
from fillscope.sources.dataset import Dataset

_IS_CANDIDATE = (
    f"q.security_id = o.security_id AND {within_tolerance('timestamp', 'fulfill_time')}"
)


def prevailing_quote_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each order to the prevailing quote at fill time, regardless of quote age."""
    data = Dataset(spark, folder)
    return arrival.prevailing_quote_asof(data.orders, data.quotes)


PREVAILING_QUOTE_ASOF_SQL = f"SELECT * FROM {ARRIVALS}"


def quote_band_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all allowed quotes in the 3 seconds before each fill, ranked by age."""
    data = Dataset(spark, folder)
    return arrival.quote_band_join(data.quotes, data.orders, data.rules)


QUOTE_BAND_JOIN_SQL = f"""
SELECT security_id, mic_exchange, fulfill_time, timestamp, mid_price, trade_price, time_diff,
       (rank() OVER (PARTITION BY security_id, fulfill_time ORDER BY time_diff))::INT AS quote_rank
FROM {CANDIDATES}
"""


def rank_closest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closest quotes before each fill, including ties."""
    data = Dataset(spark, folder)
    return arrival.rank_closest_quotes(data.quotes, data.orders, data.rules)


RANK_CLOSEST_QUOTES_SQL = f"{QUOTE_BAND_JOIN_SQL} QUALIFY quote_rank = 1"


def attach_arrival_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order columns with the timestamp and mid of each of the order's closest quotes."""
    data = Dataset(spark, folder)
    return arrival.attach_arrival_price(data.quotes, data.orders, data.rules)


ATTACH_ARRIVAL_PRICE_SQL = f"""
SELECT security_id, mic_exchange, fulfill_time, order_start_time, order_end_time, order_size,
       execution_price, timestamp AS quote_time, mid_price AS pre_trade_price
FROM {CLOSEST_QUOTES}
"""


def own_exchange_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's arrival shortfall against one recent quote that its exchange allows."""
    data = Dataset(spark, folder)
    return arrival.own_exchange_arrival(data.quotes, data.orders, data.rules)


OWN_EXCHANGE_ARRIVAL_SQL = f"""
WITH numbered AS MATERIALIZED {NUMBERED_ORDERS}, latest AS (
    SELECT order_no, timestamp AS quote_time, {MID} AS pre_trade_price
    FROM numbered o JOIN market_quotes q ON {_IS_CANDIDATE}
    WHERE pre_trade_price IS NOT NULL AND NOT {OWN_EXCHANGE_BANS}
    QUALIFY row_number() OVER (
        PARTITION BY order_no ORDER BY quote_time DESC, pre_trade_price DESC) = 1
)
SELECT security_id, mic_exchange, fulfill_time, execution_price, quote_time, pre_trade_price,
       {percent_above("execution_price", "pre_trade_price")} AS arrival_shortfall_bps
FROM numbered LEFT JOIN latest USING (order_no)
"""


def order_match_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by exchange and match outcome, showing why the TCA report drops them."""
    data = Dataset(spark, folder)
    return diagnostics.order_match_funnel(data.quotes, data.orders, data.rules)


ORDER_MATCH_FUNNEL_SQL = f"""
SELECT mic_exchange, outcome, count(*) AS order_count
FROM (
    SELECT mic_exchange, CASE
        WHEN security_id IS NULL OR fulfill_time IS NULL OR order_end_time IS NULL THEN 'incomplete'
        WHEN NOT EXISTS (FROM market_quotes q WHERE {_IS_CANDIDATE}) THEN 'no_recent_quote'
        WHEN NOT EXISTS (FROM {ALLOWED_QUOTES} q WHERE {_IS_CANDIDATE}) THEN 'only_dropped_quotes'
        WHEN NOT EXISTS (
            FROM market_quotes q WHERE q.security_id = o.security_id
            AND date_diff('second', order_end_time, timestamp) = 10) THEN 'no_end_quote'
        WHEN NOT EXISTS (FROM {VWAPS} v WHERE v.security_id = o.security_id) THEN 'no_vwap'
        ELSE 'reported' END AS outcome
    FROM executed_orders o)
GROUP BY ALL
"""


def match_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each exchange's order-to-quote match rate for tolerances up to 5 minutes."""
    data = Dataset(spark, folder)
    return diagnostics.match_tolerance_sweep(data.quotes, data.orders, data.rules)


MATCH_TOLERANCE_SWEEP_SQL = f"""
SELECT mic_exchange, tolerance_seconds, count(*) AS order_count,
       count(*) FILTER ({within_tolerance("timestamp", "fulfill_time", "tolerance_seconds")})
           AS matched_count,
       matched_count / order_count AS match_rate
FROM (SELECT *, unnest([0, 1, 2, 3, 5, 10, 30, 60, 300]) AS tolerance_seconds
      FROM executed_orders) o
ASOF LEFT JOIN {mids_subquery(ALLOWED_QUOTES)} q ON o.security_id = q.security_id AND fulfill_time >= timestamp
GROUP BY mic_exchange, tolerance_seconds
"""


def arrival_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the prevailing mid with the mids of the closest quotes, per security."""
    data = Dataset(spark, folder)
    return diagnostics.arrival_method_comparison(data.quotes, data.orders, data.rules)


ARRIVAL_METHOD_COMPARISON_SQL = f"""
SELECT o.security_id, count(*) AS order_count, count(*) FILTER (low < high) AS ambiguous_count,
       count(*) FILTER (mid NOT BETWEEN low AND high) AS outside_count,
       max(greatest(abs(mid - low), abs(mid - high))) AS max_gap
FROM (
    SELECT order_no, security_id, fulfill_time, min(mid_price) AS low, max(mid_price) AS high
    FROM {CLOSEST_QUOTES} GROUP BY ALL) o
ASOF JOIN {MIDS} q ON o.security_id = q.security_id AND fulfill_time >= timestamp
WHERE mid + low IS NOT NULL
GROUP BY ALL
"""
