"""Streaming jobs run on a replay of the recorded tables, including a mid-stream restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillscope.queries.shared_sql import (
    ARRIVALS,
    IS_DROPPED,
    MID,
    NUMBERED_ORDERS,
    OWN_EXCHANGE_BANS,
    HAS_SECURITY_AND_TIMESTAMP,
    VWAP,
    percent_above,
    within_tolerance,
)
from fillscope.scratch import new_folder
from fillscope.sources.dataset import Dataset
from fillscope.sources.live_table import LiveTable
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable
from fillscope.streaming import quotes
from fillscope.streaming.alerts import start_cost_alerts
from fillscope.streaming.matching import LiveClosestMids, LiveMarkouts, LiveMatcher
from fillscope.streaming.replay import split_by_arrival, replay
from fillscope.streaming.sessions import FeedSessions

_DISTINCT_ON_TIME = """
SELECT DISTINCT * EXCLUDE received_at FROM quote_feed
WHERE received_at BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND
"""


def _feed_batches(data: Dataset) -> list[DataFrame]:
    return split_by_arrival(data.feed, "received_at")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed rows for watchlist securities into a quote store and return its contents."""
    data = Dataset(spark, folder)
    store = QuoteStore(spark, new_folder(spark, "quote-store"))
    job = partial(quotes.start_ingest, securities=data.watchlist, store=store)
    replay(job, feed=_feed_batches(data))
    return store.read()


STREAM_INGEST_SQL = "SELECT * FROM quote_feed SEMI JOIN watchlist USING (security_id)"


def stream_dedupe_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store the feed's on-time quotes, and quarantine the other rows."""
    store = QuoteStore(spark, new_folder(spark, "quote-store"))
    quarantine = BatchTable(spark, new_folder(spark, "set-aside"))
    job = partial(quotes.start_dedupe, store=store, set_aside=quarantine)
    replay(job, feed=_feed_batches(Dataset(spark, folder)))
    return store.read()


STREAM_DEDUPE_QUOTES_SQL = _DISTINCT_ON_TIME


def stream_filter_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Drop feed quotes with denied condition codes and publish mid prices for the rest."""
    data = Dataset(spark, folder)
    target = BatchTable(spark, new_folder(spark, "live-mids"))
    job = partial(
        quotes.start_filter, orders=data.orders, rules=data.rules, target=target
    )
    replay(job, feed=_feed_batches(data))
    return target.read()


STREAM_FILTER_QUOTES_SQL = f"""
SELECT security_id, timestamp, trade_price, condition_code, volume, {MID} AS mid_price, received_at
FROM quote_feed q WHERE NOT {IS_DROPPED}
"""


def stream_latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest quote per security, seeded from history and updated from the feed."""
    data = Dataset(spark, folder)
    target = BatchTable(spark, new_folder(spark, "quote-board"))
    job = partial(quotes.start_latest_quote, history=data.quotes, board=target)
    replay(job, feed=_feed_batches(data))
    return target.read()


STREAM_LATEST_QUOTE_SQL = f"""
SELECT DISTINCT ON (security_id) security_id, timestamp, bid_price, ask_price, {MID} AS mid_price
FROM (SELECT * FROM market_quotes UNION ALL BY NAME SELECT * FROM quote_feed) WHERE {HAS_SECURITY_AND_TIMESTAMP}
ORDER BY timestamp DESC, mid_price DESC NULLS LAST, bid_price DESC NULLS LAST,
         ask_price DESC NULLS LAST
"""


def stream_trailing_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute VWAP per security from the feed over a 30-second window sliding every 10 seconds."""
    windows = LiveTable(spark, new_folder(spark, "trailing-vwap"), "window_start")
    job = partial(quotes.start_trailing_vwap, windows=windows)
    replay(job, feed=_feed_batches(Dataset(spark, folder)))
    return windows.read()


STREAM_TRAILING_VWAP_SQL = f"""
SELECT security_id, time_bucket(INTERVAL 10 SECOND, timestamp) - to_seconds(back) AS window_start,
       count(*) AS trade_count, sum(volume) AS total_volume, {VWAP} AS vwap_price
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ({_DISTINCT_ON_TIME}))
WHERE security_id IS NOT NULL AND trade_price > 0 AND volume > 0 GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each security's feed rows by arrival time."""
    sessions = FeedSessions(spark, new_folder(spark, "feed-sessions"))
    replay(sessions.start, feed=_feed_batches(Dataset(spark, folder)))
    return sessions.read()


STREAM_FEED_SESSIONS_SQL = """
WITH openings AS (
    SELECT security_id, received_at AS first_received FROM quote_feed
    QUALIFY received_at - INTERVAL 30 SECOND
            > lag(received_at, 1, '-infinity') OVER (PARTITION BY security_id ORDER BY received_at)
)
SELECT f.security_id, first_received, max(received_at) AS last_received, count(*) AS row_count,
       max(timestamp) AS newest_quote
FROM quote_feed f
ASOF JOIN openings s ON f.security_id = s.security_id AND received_at >= first_received
GROUP BY ALL
"""


def _run_matcher(matcher: LiveMatcher, data: Dataset) -> DataFrame:
    replay(
        matcher.start,
        orders=split_by_arrival(data.orders, "order_end_time"),
        quotes=split_by_arrival(data.quotes, "timestamp"),
    )
    return matcher.read()


def stream_closest_mid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Join the order and quote streams to find each fill's closest mid prices within 3 seconds."""
    data = Dataset(spark, folder)
    return _run_matcher(
        LiveClosestMids(data.rules, new_folder(spark, "live-matches")), data
    )


STREAM_CLOSEST_MID_PRICE_SQL = f"""
SELECT security_id, mic_exchange, fulfill_time, timestamp, {MID} AS mid_price
FROM {NUMBERED_ORDERS} o JOIN market_quotes q USING (security_id)
WHERE {within_tolerance("timestamp", "fulfill_time")} AND NOT {OWN_EXCHANGE_BANS}
QUALIFY rank() OVER (PARTITION BY order_no ORDER BY date_trunc('second', timestamp) DESC) = 1
"""


def stream_markout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute markouts 10 seconds after order end as quotes arrive, retaining unmatched orders."""
    return _run_matcher(
        LiveMarkouts(spark, new_folder(spark, "live-markouts")), Dataset(spark, folder)
    )


STREAM_MARKOUT_SQL = f"""
SELECT o.security_id, order_end_time, execution_price, timestamp, {MID} AS end_price,
       {percent_above("end_price", "execution_price")} AS return_after_execution_bps
FROM executed_orders o
LEFT JOIN market_quotes q ON q.security_id = o.security_id
 AND date_trunc('second', timestamp) = date_trunc('second', order_end_time) + INTERVAL 10 SECOND
"""


def stream_cost_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each streamed order filled more than 0.5% from the prevailing mid price."""
    data = Dataset(spark, folder)
    alerts = BatchTable(spark, new_folder(spark, "cost-alerts"))
    job = partial(start_cost_alerts, quotes=data.quotes, alerts=alerts)
    replay(job, orders=split_by_arrival(data.orders, "order_end_time"))
    return alerts.read()


STREAM_COST_ALERTS_SQL = f"""
SELECT security_id, mic_exchange, fulfill_time, execution_price, quote_time, pre_trade_price,
       {percent_above("execution_price", "pre_trade_price")} AS arrival_shortfall_bps
FROM {ARRIVALS} WHERE arrival_shortfall_bps NOT BETWEEN -0.5 AND 0.5
"""
