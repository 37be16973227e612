"""Transaction cost reports and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.jobs import ingest, reporting
from fillscope.jobs.end_of_day import EndOfDayJob
from fillscope.queries.shared_sql import (
    ARRIVALS,
    CLOSEST_QUOTES,
    IS_DROPPED,
    MID,
    NUMBERED_ORDERS,
    HAS_SECURITY_AND_TIMESTAMP,
    VWAP,
    VWAPS,
    mids_subquery,
    percent_above,
    within_tolerance,
)
from fillscope.scratch import new_folder
from fillscope.sources.catalog import TABLE_SCHEMAS, AnalysisTables
from fillscope.sources.dataset import Dataset
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import DailyTable
from fillscope.streaming.replay import split_by_arrival

_ALL_QUOTES = "(SELECT * FROM market_quotes UNION ALL SELECT * EXCLUDE received_at FROM quote_feed)"

_SHORTFALLS = f"""{percent_above("execution_price", "pre_trade_price")} AS arrival_shortfall_bps,
       {percent_above("execution_price", "vwap_price")} AS vwap_shortfall_bps"""


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load quotes, orders and rules into typed tables and return their row and null counts."""
    dataset = Dataset(spark, folder)
    tables_dir = new_folder(spark, "tables")
    with AnalysisTables.temporary(spark) as tables:
        tables.create(tables_dir).load(dataset.quotes, dataset.orders, dataset.rules)
        return tables.create(tables_dir).inventory()


LOAD_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
               count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count
        FROM {table}"""
    for table, schema in TABLE_SCHEMAS.items()
    for position, column in enumerate(schema.names, start=1)
)


def closest_mid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mid prices of the closest allowed quotes within 3 seconds before each fill."""
    with AnalysisTables.temporary(spark) as tables:
        return reporting.get_stored_closest_mids(tables, folder)


CLOSEST_MID_PRICE_SQL = (
    f"SELECT security_id, fulfill_time, mid_price FROM {CLOSEST_QUOTES}"
)


def shortfall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load quotes and orders and compute each order's shortfall vs. the prevailing mid and VWAP."""
    dataset = Dataset(spark, folder)
    tables_dir = new_folder(spark, "tables")
    with AnalysisTables.temporary(spark) as tables:
        return reporting.load_and_score(
            tables, tables_dir, dataset.quotes, dataset.orders
        )


SHORTFALL_METRICS_SQL = f"""
SELECT security_id, execution_price, pre_trade_price, vwap_price, {_SHORTFALLS}
FROM {ARRIVALS} JOIN {VWAPS} USING (security_id)
"""


def tca_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inputs and build the transaction cost analysis (TCA) report.

    The benchmarks are the arrival price, VWAP and the mid price 10 seconds after the order ends.
    """
    dataset = Dataset(spark, folder)
    tables_dir = new_folder(spark, "tables")
    with AnalysisTables.temporary(spark) as tables:
        return reporting.load_and_report(
            tables, tables_dir, dataset.quotes, dataset.orders, dataset.rules
        )


TCA_REPORT_SQL = f"""
SELECT security_id, execution_price, c.mid_price AS pre_trade_price, vwap_price,
       {MID} AS end_price, {_SHORTFALLS},
       {percent_above("execution_price", "end_price")} AS settlement_shortfall_bps,
       {percent_above("end_price", "execution_price")} AS return_after_execution_bps
FROM {CLOSEST_QUOTES} c JOIN {VWAPS} USING (security_id) JOIN market_quotes later USING (security_id)
WHERE date_trunc('second', later.timestamp)
      = date_trunc('second', c.order_end_time) + INTERVAL 10 SECOND
"""


def pull_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest quotes from the logged pulls and benchmark every order against only those quotes."""
    dataset = Dataset(spark, folder)
    store = QuoteStore(spark, new_folder(spark, "quote-store"))
    ingest.land_logged_pulls(dataset.quotes, dataset.pulls, store)
    with AnalysisTables.temporary(spark) as tables:
        tables.create(new_folder(spark, "tables")).load(
            orders=dataset.orders, rules=dataset.rules
        )
        return reporting.score_landed_orders(store, tables)


PULL_AND_SCORE_SQL = f"""
WITH landed AS (
    FROM market_quotes q WHERE NOT {IS_DROPPED} AND EXISTS (
        FROM pull_log p WHERE p.security_id = q.security_id AND status = 'COMPLETE'
        AND timestamp BETWEEN pulled_at - INTERVAL 30 SECOND AND pulled_at)
)
SELECT o.security_id, mic_exchange, fulfill_time, execution_price, timestamp AS quote_time,
       {MID} AS pre_trade_price,
       {percent_above("execution_price", "pre_trade_price")} AS arrival_shortfall_bps
FROM {NUMBERED_ORDERS} o
LEFT JOIN landed q ON q.security_id = o.security_id AND {within_tolerance("timestamp", "fulfill_time")}
QUALIFY rank() OVER (PARTITION BY order_no ORDER BY date_trunc('second', timestamp) DESC) = 1
"""


def daily_shortfall_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write each day's shortfalls to a daily report table and return its contents."""
    dataset = Dataset(spark, folder)
    report = DailyTable(spark, new_folder(spark, "shortfalls"))
    reporting.daily_shortfall_run(dataset.quotes, dataset.orders, report)
    return report.read()


DAILY_SHORTFALL_RUN_SQL = f"""
WITH days AS (
    SELECT fulfill_time::DATE AS trade_date,
           min(order_start_time) AS first_start, max(order_end_time) AS last_end
    FROM executed_orders GROUP BY ALL
), daily_vwaps AS (
    SELECT trade_date, security_id, {VWAP} AS vwap_price
    FROM days JOIN market_quotes ON timestamp BETWEEN first_start AND last_end GROUP BY ALL
)
SELECT trade_date, security_id, execution_price, pre_trade_price, vwap_price, {_SHORTFALLS}
FROM {ARRIVALS} JOIN daily_vwaps USING (security_id) WHERE fulfill_time::DATE = trade_date
"""


def incremental_daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily VWAP table from the quote history, then update it with each feed batch."""
    dataset = Dataset(spark, folder)
    table = DailyTable(spark, new_folder(spark, "daily-vwap"))
    reporting.update_daily_vwap(table, dataset.quotes, "history")
    for batch_index, batch in enumerate(
        split_by_arrival(dataset.feed, "received_at", count=3)
    ):
        reporting.update_daily_vwap(table, batch, f"feed-{batch_index}")
    return table.read().drop("notional")


INCREMENTAL_DAILY_VWAP_SQL = f"""
SELECT security_id, timestamp::DATE AS trade_date, count(*) AS quote_count,
       sum(volume) AS total_volume, {VWAP} AS vwap_price
FROM {_ALL_QUOTES} WHERE {HAS_SECURITY_AND_TIMESTAMP} GROUP BY ALL
"""


def restate_arrival_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Publish arrival shortfalls, restate them with the feed and return the orders that changed."""
    dataset = Dataset(spark, folder)
    report = DailyTable(spark, new_folder(spark, "arrivals"))
    reporting.publish_arrival_report(dataset.quotes, dataset.orders, report)
    return reporting.restate_arrival_report(report, dataset.feed)


RESTATE_ARRIVAL_SHORTFALL_SQL = f"""
SELECT o.security_id, mic_exchange, fulfill_time, execution_price,
       pre_trade_price AS old_price, q.mid AS new_price,
       {percent_above("execution_price", "old_price")} AS old_shortfall_bps,
       {percent_above("execution_price", "new_price")} AS new_shortfall_bps
FROM {ARRIVALS} o
ASOF LEFT JOIN {mids_subquery(_ALL_QUOTES)} q
  ON o.security_id = q.security_id AND o.fulfill_time >= q.timestamp
WHERE old_price IS DISTINCT FROM new_price
"""


def end_of_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-of-day pipeline: order file load, feed merge, validation and full cost report."""
    return EndOfDayJob(Dataset(spark, folder), new_folder(spark, "end-of-day")).run(
        "first-night"
    )
