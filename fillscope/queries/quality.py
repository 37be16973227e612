"""Data quality checks on the inputs, and jobs that quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.jobs import intake
from fillscope.plans import quality
from fillscope.queries.shared_sql import HAS_SECURITY_AND_TIMESTAMP, TRADES
from fillscope.schemas import ORDERS
from fillscope.scratch import new_folder
from fillscope.sources.dataset import Dataset
from fillscope.sources.tables import BatchTable, ValidatedTable


def load_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported order files and return the validation result for each line."""
    orders = BatchTable(spark, new_folder(spark, "file-orders"))
    quarantine = BatchTable(spark, new_folder(spark, "rejected-lines"))
    return intake.load_order_files(
        Dataset(spark, folder).order_lines, orders, quarantine
    )


LOAD_ORDER_FILES_SQL = r"""
WITH judged AS (
    SELECT file_name, line_no, [nullif(part, '') FOR part IN split(line_text, ',')] AS parts, CASE
        WHEN len(parts) IS DISTINCT FROM 7 THEN 'field_count'
        WHEN len([part FOR part IN parts[3:5] IF part IS NOT NULL AND (
            NOT regexp_full_match(part, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
            OR coalesce(year(try_cast(part AS TIMESTAMP)), 0) < 1)]) > 0 THEN 'bad_time'
        WHEN len([part FOR part IN parts[6:7] IF NOT regexp_full_match(part, '-?\d+(\.\d+)?')]) > 0
            THEN 'bad_number'
        ELSE 'loaded' END AS verdict
    FROM order_file_lines WHERE line_no <> 1
)
SELECT file_name, line_no, verdict, kept[1] AS security_id, kept[2] AS mic_exchange,
       kept[3]::TIMESTAMP AS fulfill_time, kept[4]::TIMESTAMP AS order_start_time,
       kept[5]::TIMESTAMP AS order_end_time, kept[6]::DOUBLE AS order_size,
       kept[7]::DOUBLE AS execution_price
FROM (SELECT *, if(verdict = 'loaded', parts, NULL) AS kept FROM judged)
"""


def validate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid quotes and return counts by security and validation result."""
    target = ValidatedTable(spark, new_folder(spark, "screened-quotes"))
    return intake.validate_quotes(Dataset(spark, folder).quotes, target)


QUOTE_VERDICT = """CASE
    WHEN security_id IS NULL THEN 'no_security'
    WHEN timestamp IS NULL THEN 'no_time'
    WHEN bid_price IS NULL OR ask_price IS NULL THEN 'missing_side'
    WHEN bid_price <= 0 OR ask_price <= 0 OR trade_price <= 0 THEN 'bad_price'
    WHEN bid_price > ask_price THEN 'crossed'
    WHEN volume < 0 OR (volume > 0 AND trade_price IS NULL) THEN 'bad_volume'
    ELSE 'valid' END"""

VALIDATE_QUOTES_SQL = f"""
SELECT security_id, {QUOTE_VERDICT} AS verdict, count(*) AS quote_count
FROM market_quotes GROUP BY ALL
"""


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid orders and return each one with all of its failed checks."""
    dataset = Dataset(spark, folder)
    target = ValidatedTable(spark, new_folder(spark, "screened-orders"))
    return intake.validate_orders(dataset.orders, dataset.quotes, target)


VALIDATE_ORDERS_SQL = f"""
SELECT *, concat_ws(',',
    if({" OR ".join(f"{name} IS NULL" for name in ORDERS.names)}, 'missing', NULL),
    if(order_size <= 0, 'size', NULL),
    if(execution_price <= 0, 'price', NULL),
    if(order_end_time < order_start_time, 'interval', NULL),
    if(fulfill_time < order_start_time OR fulfill_time > order_end_time, 'fill_outside', NULL),
    if(security_id IS NOT NULL
       AND NOT EXISTS (FROM market_quotes q WHERE q.security_id = o.security_id),
       'no_quotes', NULL),
    if(count(*) OVER (PARTITION BY {", ".join(ORDERS.names)}) > 1, 'repeated', NULL)) AS faults
FROM executed_orders o QUALIFY faults <> ''
"""


def bad_tick_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades priced more than 5 percent away from the median of neighbouring trades."""
    return quality.bad_tick_detection(Dataset(spark, folder).quotes)


BAD_TICK_DETECTION_SQL = f"""
SELECT security_id, timestamp, trade_price, volume, list_median(around) AS neighbour_median
FROM (
    SELECT *, list(trade_price) OVER (
        PARTITION BY security_id, timestamp::DATE ORDER BY timestamp, trade_price, volume
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS around
    FROM {TRADES})
WHERE len(around) >= 4 AND 20 * abs(trade_price - neighbour_median) > neighbour_median
"""


def crossed_market_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which a security's market was locked or crossed (bid >= ask)."""
    return quality.crossed_market_spells(Dataset(spark, folder).quotes)


CROSSED_MARKET_SPELLS_SQL = f"""
WITH instants AS (
    SELECT security_id, timestamp, max(bid_price - ask_price) AS overlap FROM market_quotes
    WHERE {HAS_SECURITY_AND_TIMESTAMP} AND bid_price > 0 AND ask_price > 0 GROUP BY ALL
), runs AS (
    SELECT *, lead(timestamp) OVER in_order AS next_time,
           count(*) FILTER (overlap < 0) OVER in_order AS clear_instants
    FROM instants WINDOW in_order AS (PARTITION BY security_id, timestamp::DATE ORDER BY timestamp)
)
SELECT security_id, min(timestamp) AS start_time, max(timestamp) AS last_time,
       last(next_time ORDER BY timestamp) AS cleared_at, count(*) AS instant_count,
       max(overlap) AS max_overlap
FROM runs WHERE overlap >= 0 GROUP BY security_id, timestamp::DATE, clear_instants
"""


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily latency statistics for the quote feed."""
    return quality.feed_latency(Dataset(spark, folder).feed)


FEED_LATENCY_SQL = """
SELECT received_at::DATE AS received_date, count(*) AS row_count,
       count(*) - count(delay) AS untimed_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 30) AS late_count, quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM quote_feed)
GROUP BY ALL
"""
