"""Quote filtering using the per-exchange deny-list of condition codes."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import conditions
from fillscope.queries.shared_sql import (
    ALLOWED_QUOTES,
    IS_DROPPED,
    MID,
    OWN_EXCHANGE_BANS,
    VENUES,
)
from fillscope.sources.dataset import Dataset


def filter_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Drop quotes whose code is denied by all of the security's exchanges, and add mid prices."""
    data = Dataset(spark, folder)
    return conditions.filter_quotes(data.quotes, data.orders, data.rules)


FILTER_QUOTES_SQL = f"""
SELECT security_id, timestamp, trade_price, condition_code, volume, {MID} AS mid_price
FROM {ALLOWED_QUOTES}
"""


def quote_venue_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each quote to every exchange with orders for its security."""
    data = Dataset(spark, folder)
    return conditions.quote_venue_join(data.quotes, data.orders)


QUOTE_VENUE_JOIN_SQL = """
SELECT q.*, o.mic_exchange, coalesce(o.orders, 0) AS order_count
FROM market_quotes q
LEFT JOIN (SELECT security_id, mic_exchange, count(*) AS orders FROM executed_orders GROUP BY ALL) o
  USING (security_id)
"""


def condition_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Anti join quote-exchange pairs against the deny-list, keeping all quote columns."""
    return conditions.condition_anti_join(
        quote_venue_join(spark, folder), Dataset(spark, folder).rules
    )


CONDITION_ANTI_JOIN_SQL = f"{QUOTE_VENUE_JOIN_SQL} WHERE NOT {OWN_EXCHANGE_BANS}"


def venue_quote_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Build a mid price tape for each exchange, excluding its denied condition codes."""
    data = Dataset(spark, folder)
    return conditions.venue_quote_tape(data.quotes, data.orders, data.rules)


VENUE_QUOTE_TAPE_SQL = f"""
SELECT security_id, mic_exchange, timestamp, condition_code, {MID} AS mid_price, order_count
FROM ({CONDITION_ANTI_JOIN_SQL})
"""


def condition_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the quotes matched by each deny-list rule and how many of them are dropped."""
    data = Dataset(spark, folder)
    return conditions.condition_rule_impact(data.quotes, data.orders, data.rules)


CONDITION_RULE_IMPACT_SQL = f"""
WITH hits AS (
    SELECT mic_exchange, condition_code AS condition_code_to_drop, security_id, dropped
    FROM (SELECT *, {IS_DROPPED} AS dropped FROM market_quotes q) JOIN {VENUES} USING (security_id)
)
SELECT mic_exchange, condition_code_to_drop, count(DISTINCT security_id) AS securities_hit,
       count(security_id) AS quotes_hit, count(*) FILTER (dropped) AS quotes_dropped
FROM (SELECT DISTINCT * FROM condition_filter WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN hits USING (mic_exchange, condition_code_to_drop)
GROUP BY ALL
"""
