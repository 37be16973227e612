"""Market data analytics: bars, spreads, volatility and volume."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import backtests, market
from fillscope.queries.shared_sql import MID, TRADES, TWO_SIDED, TWO_SIDED_MIDS, VWAP
from fillscope.sources.dataset import Dataset

_SECURITY_DAY = "PARTITION BY security_id, timestamp::DATE"


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build one-minute OHLCV bars with the day's running VWAP."""
    return market.minute_bars(Dataset(spark, folder).quotes)


MINUTE_BARS_SQL = f"""
SELECT security_id, bar_start, first(trade_price ORDER BY timestamp, trade_price) AS open_price,
       max(trade_price) AS high_price, min(trade_price) AS low_price,
       last(trade_price ORDER BY timestamp, trade_price) AS close_price, count(*) AS trade_count,
       sum(volume) AS total_volume, {VWAP} AS bar_vwap, any_value(running_vwap) AS day_vwap
FROM (
    SELECT *, date_trunc('minute', timestamp) AS bar_start,
           sum(trade_price * volume) OVER so_far / sum(volume) OVER so_far AS running_vwap
    FROM {TRADES} WINDOW so_far AS ({_SECURITY_DAY} ORDER BY date_trunc('minute', timestamp)))
GROUP BY ALL
"""


def mid_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each security's mid price to a regular five-minute grid."""
    return market.mid_price_grid(Dataset(spark, folder).quotes)


MID_PRICE_GRID_SQL = f"""
WITH mids AS {TWO_SIDED_MIDS}, grid AS (
    SELECT security_id, min(timestamp) AS first_time,
           unnest(generate_series(timestamp::DATE, max(timestamp), INTERVAL 5 MINUTE)) AS grid_time
    FROM mids GROUP BY security_id, timestamp::DATE
)
SELECT g.security_id, grid_time, timestamp AS quote_time, mid AS mid_price
FROM grid g ASOF JOIN mids q ON g.security_id = q.security_id AND grid_time >= timestamp
WHERE grid_time >= first_time
"""


def time_weighted_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's daily quoted spread, weighted by quote duration."""
    return market.time_weighted_spread(Dataset(spark, folder).quotes)


TIME_WEIGHTED_SPREAD_SQL = f"""
SELECT security_id, timestamp::DATE AS trade_date, count(*) AS instant_count,
       coalesce(sum(micros), 0) / 1e6 AS quoted_seconds,
       sum(spread * micros) / sum(micros) AS spread_pct
FROM (
    SELECT security_id, timestamp,
           min(200 * (ask_price - bid_price) / (ask_price + bid_price)) AS spread,
           epoch_us(lead(timestamp) OVER ({_SECURITY_DAY} ORDER BY timestamp)) - epoch_us(timestamp)
               AS micros
    FROM market_quotes WHERE {TWO_SIDED} GROUP BY security_id, timestamp)
GROUP BY ALL
"""


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's daily realized volatility from end-of-minute mid prices."""
    return market.realized_volatility(Dataset(spark, folder).quotes)


REALIZED_VOLATILITY_SQL = f"""
WITH closes AS (
    SELECT security_id, max(timestamp) AS timestamp, arg_max(mid, timestamp) AS mid
    FROM {TWO_SIDED_MIDS} GROUP BY security_id, date_trunc('minute', timestamp)
)
SELECT security_id, timestamp::DATE AS trade_date, count(change) AS return_count,
       100 * sqrt(sum(change * change)) AS volatility_pct
FROM (SELECT *, ln(mid / lag(mid) OVER ({_SECURITY_DAY} ORDER BY timestamp)) AS change FROM closes)
GROUP BY ALL
"""


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's intraday volume profile in 30-minute buckets."""
    return market.intraday_volume_profile(Dataset(spark, folder).quotes)


INTRADAY_VOLUME_PROFILE_SQL = f"""
SELECT *, total_volume / sum(total_volume) OVER (PARTITION BY security_id) AS volume_share,
       sum(total_volume) OVER (PARTITION BY security_id ORDER BY slot_minute)
           / sum(total_volume) OVER (PARTITION BY security_id) AS cumulative_share
FROM (
    SELECT security_id, (hour(timestamp) * 60 + minute(timestamp) // 30 * 30)::INT AS slot_minute,
           count(DISTINCT timestamp::DATE) AS day_count, sum(volume) AS total_volume
    FROM {TRADES} GROUP BY ALL)
"""


def trade_sign_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each security's daily buyer- and seller-initiated volume and their imbalance."""
    return market.trade_sign_imbalance(Dataset(spark, folder).quotes)


TRADE_SIGN_IMBALANCE_SQL = f"""
WITH changes AS (
    SELECT *, row_number() OVER in_order AS place,
           nullif(sign(trade_price - lag(trade_price) OVER in_order), 0) AS change
    FROM {TRADES} WINDOW in_order AS ({_SECURITY_DAY} ORDER BY timestamp, trade_price)
), signed AS (
    SELECT *, coalesce(
        CASE WHEN {TWO_SIDED} THEN nullif(sign(trade_price - {MID}), 0) END,
        last_value(change IGNORE NULLS) OVER ({_SECURITY_DAY} ORDER BY place), 0) AS side
    FROM changes
)
SELECT security_id, timestamp::DATE AS trade_date, sum(if(side = 1, volume, 0)) AS buy_volume,
       sum(if(side = -1, volume, 0)) AS sell_volume,
       sum(if(side = 0, volume, 0)) AS unsigned_volume,
       sum(side * volume) / nullif(sum(abs(side) * volume), 0) AS imbalance
FROM signed GROUP BY ALL
"""


def smoothed_mid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smooth each security's mid price with a 30-second half-life."""
    return market.smoothed_mid_price(Dataset(spark, folder).quotes)


SMOOTHED_MID_PRICE_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, lag(timestamp) OVER ({_SECURITY_DAY} ORDER BY timestamp) AS previous_time,
           pow(0.5, (epoch_us(timestamp) - epoch_us(previous_time)) / 30e6) AS weight
    FROM {TWO_SIDED_MIDS}
), smoothed AS (
    SELECT security_id, timestamp, mid AS mid_price, mid AS smoothed_mid
    FROM steps WHERE previous_time IS NULL
    UNION ALL
    SELECT n.security_id, n.timestamp, n.mid, weight * p.smoothed_mid + (1 - weight) * n.mid
    FROM smoothed p JOIN steps n ON n.security_id = p.security_id AND n.previous_time = p.timestamp
)
SELECT * FROM smoothed
"""


def vwap_schedule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a schedule based on each security's historical volume profile against daily VWAP."""
    return backtests.vwap_schedule_backtest(Dataset(spark, folder).quotes)


VWAP_SCHEDULE_BACKTEST_SQL = f"""
WITH slots AS (
    SELECT security_id, timestamp::DATE AS trade_date,
           hour(timestamp) * 2 + minute(timestamp) // 30 AS slot, sum(volume) AS size,
           {VWAP} AS price
    FROM {TRADES} GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY security_id ORDER BY trade_date) AS day_no FROM slots
), days AS (
    SELECT security_id, trade_date, day_no, sum(size * price) / sum(size) AS day_vwap,
           arg_max(price, slot) AS last_price
    FROM numbered GROUP BY ALL
), planned AS (
    SELECT d.*, p.slot, p.size FROM days d JOIN numbered p
      ON p.security_id = d.security_id AND d.day_no - p.day_no BETWEEN 1 AND 20
)
SELECT p.security_id, p.trade_date, least(day_no - 1, 20)::INT AS history_days, day_vwap,
       sum(p.size * coalesce(s.price, last_price)) / sum(p.size) AS schedule_price,
       sum(p.size * (s.slot IS DISTINCT FROM p.slot)::INT) / sum(p.size) AS moved_share,
       schedule_price / day_vwap AS price_ratio
FROM planned p
ASOF LEFT JOIN slots s
  ON s.security_id = p.security_id AND s.trade_date = p.trade_date AND p.slot <= s.slot
GROUP BY 1, 2, 3, 4
"""
