"""SQL fragments shared by the queries in this package."""

MID = "(bid_price + ask_price) / 2"

HAS_SECURITY_AND_TIMESTAMP = "security_id IS NOT NULL AND timestamp IS NOT NULL"

TWO_SIDED = f"{HAS_SECURITY_AND_TIMESTAMP} AND bid_price > 0 AND bid_price <= ask_price"

VWAP = "sum(trade_price * volume) / nullif(sum(volume), 0)"

IN_HORIZON = """timestamp >= (SELECT min(order_start_time) FROM executed_orders)
    AND timestamp <= (SELECT max(order_end_time) FROM executed_orders)"""


def percent_above(price: str, benchmark: str) -> str:
    """Build a SQL expression for the percentage difference of ``price`` from ``benchmark``."""
    return f"({price} - {benchmark}) / nullif({benchmark}, 0) * 100"


def within_tolerance(quote_time: str, reference_time: str, seconds: str = "3") -> str:
    """Build a predicate for quotes at or up to ``seconds`` before ``reference_time``.

    Quote age is measured in whole seconds.
    """
    return f"{quote_time} <= {reference_time} AND date_diff('second', {quote_time}, {reference_time}) <= {seconds}"


def mids_subquery(quotes: str) -> str:
    """Build a subquery that selects the highest ``mid`` per security and timestamp."""
    return f"""(
    SELECT security_id, timestamp, max({MID}) AS mid FROM {quotes} WHERE {HAS_SECURITY_AND_TIMESTAMP} GROUP BY ALL)"""


MIDS = mids_subquery("market_quotes")

TWO_SIDED_MIDS = mids_subquery(f"(SELECT * FROM market_quotes WHERE {TWO_SIDED})")

TRADES = f"(SELECT * FROM market_quotes WHERE {HAS_SECURITY_AND_TIMESTAMP} AND trade_price > 0 AND volume > 0)"

NUMBERED_ORDERS = "(SELECT *, row_number() OVER () AS order_no FROM executed_orders)"

VENUES = "(SELECT DISTINCT security_id, mic_exchange FROM executed_orders)"

OWN_EXCHANGE_BANS = """EXISTS (
    SELECT 1 FROM condition_filter r
    WHERE r.mic_exchange = o.mic_exchange AND r.condition_code_to_drop = q.condition_code)"""

IS_DROPPED = f"""(
    EXISTS (SELECT 1 FROM {VENUES} o WHERE o.security_id = q.security_id)
    AND NOT EXISTS (
        SELECT 1 FROM {VENUES} o
        WHERE o.security_id = q.security_id AND NOT {OWN_EXCHANGE_BANS}))"""

ALLOWED_QUOTES = f"(SELECT * FROM market_quotes q WHERE NOT {IS_DROPPED})"

VWAPS = f"""(
    SELECT security_id, {VWAP} AS vwap_price FROM market_quotes WHERE {IN_HORIZON} GROUP BY ALL)"""

ARRIVALS = f"""(
    SELECT o.*, q.timestamp AS quote_time, q.mid AS pre_trade_price
    FROM executed_orders o
    ASOF LEFT JOIN {MIDS} q ON o.security_id = q.security_id AND o.fulfill_time >= q.timestamp)"""

COSTS = f"""(
    SELECT *, fulfill_time::DATE AS trade_date,
           CASE WHEN pre_trade_price > 0 AND execution_price > 0
                THEN abs(execution_price - pre_trade_price) / pre_trade_price * 100 END AS cost
    FROM {ARRIVALS})"""

SCORED_ORDERS = f"(SELECT * FROM {COSTS} WHERE cost IS NOT NULL)"

CANDIDATES = f"""(
    SELECT o.*, q.timestamp, {MID} AS mid_price, q.trade_price,
           date_diff('second', q.timestamp, o.fulfill_time) AS time_diff
    FROM {NUMBERED_ORDERS} o
    JOIN {ALLOWED_QUOTES} q
      ON q.security_id = o.security_id AND {within_tolerance("q.timestamp", "o.fulfill_time")})"""

CLOSEST_QUOTES = f"""(
    SELECT * FROM {CANDIDATES} QUALIFY time_diff = min(time_diff) OVER (PARTITION BY order_no))"""

TOUCHES = f"""(
    SELECT * FROM {ALLOWED_QUOTES} WHERE {TWO_SIDED}
    QUALIFY row_number() OVER (
        PARTITION BY security_id, timestamp ORDER BY bid_price DESC, ask_price) = 1)"""

ORDERS_WITH_TOUCH = f"""(
    SELECT o.*, {within_tolerance("q.timestamp", "o.fulfill_time")} AS has_quote,
           q.bid_price, q.ask_price, {MID} AS mid_price
    FROM executed_orders o
    ASOF LEFT JOIN {TOUCHES} q
      ON o.security_id = q.security_id AND o.fulfill_time >= q.timestamp)"""

QUOTED_EXECUTIONS = f"""(
    SELECT *, abs(execution_price - mid_price) / mid_price * 100 AS cost,
           (ask_price - bid_price) / mid_price * 100 AS spread
    FROM {ORDERS_WITH_TOUCH} WHERE has_quote AND execution_price > 0)"""
