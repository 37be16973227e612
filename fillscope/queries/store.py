"""Quote store ingestion and maintenance. The quote history acts as the source warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.jobs import ingest, upkeep
from fillscope.plans import pulls, selection
from fillscope.queries.shared_sql import ARRIVALS, within_tolerance
from fillscope.schemas import QUOTES
from fillscope.scratch import new_folder
from fillscope.sources.dataset import Dataset
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable
from fillscope.sources.warehouse import TableSource
from fillscope.streaming.replay import split_by_arrival

# Historical data has no current time, so these queries take an as-of time with this default.
AS_OF = datetime(2024, 3, 29, 16, 30)
CUTOFF = datetime(2024, 3, 1)

IS_WATCHED = "security_id IN (SELECT security_id FROM watchlist)"
IS_RECENT = f"timestamp >= TIMESTAMP '{AS_OF}' - INTERVAL 30 SECOND"

_IN_WINDOW = """q.security_id = p.security_id
    AND q.timestamp BETWEEN p.pulled_at - INTERVAL 30 SECOND AND p.pulled_at"""


def _create_store(spark: SparkSession) -> QuoteStore:
    return QuoteStore(spark, new_folder(spark, "quote-store"))


def _create_populated_store(quotes: DataFrame) -> QuoteStore:
    store = _create_store(quotes.sparkSession)
    store.append(quotes)
    return store


def _watchlist_counts_sql(condition: str) -> str:
    return f"""
SELECT DISTINCT security_id, (
    SELECT count(*) FROM market_quotes q WHERE q.security_id = w.security_id AND {condition}
) AS row_count
FROM watchlist w WHERE security_id IS NOT NULL
"""


def security_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes for securities on the watchlist."""
    dataset = Dataset(spark, folder)
    return selection.security_filter(dataset.quotes, dataset.watchlist)


SECURITY_FILTER_SQL = f"SELECT * FROM market_quotes WHERE {IS_WATCHED}"


def recent_quotes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the quotes from 30 seconds before ``as_of`` onward."""
    return selection.recent_quotes(Dataset(spark, folder).quotes, as_of=as_of)


RECENT_QUOTES_SQL = f"SELECT * FROM market_quotes WHERE {IS_RECENT}"


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 latest quotes for each watchlist security."""
    dataset = Dataset(spark, folder)
    return selection.latest_quotes(dataset.quotes, dataset.watchlist)


LATEST_QUOTES_SQL = f"""
SELECT *, (row_number() OVER (
    PARTITION BY security_id
    ORDER BY timestamp DESC NULLS LAST, condition_code, bid_price, ask_price, trade_price, volume
))::INT AS recency_rank
FROM market_quotes WHERE {IS_WATCHED} QUALIFY recency_rank <= 10
"""


def multi_security_extract(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract the last 30 seconds of quotes for all watchlist securities in a single query."""
    dataset = Dataset(spark, folder)
    since = as_of - timedelta(seconds=LOOKBACK_SECONDS)
    return TableSource(dataset.quotes).extract(
        selection.security_table(spark, dataset.watchlist), since
    )


MULTI_SECURITY_EXTRACT_SQL = (
    f"SELECT * FROM market_quotes WHERE {IS_WATCHED} AND {IS_RECENT}"
)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quote count for each watchlist security, or 0 if it has no quotes."""
    dataset = Dataset(spark, folder)
    return ingest.count_ingested_rows(dataset.quotes, dataset.watchlist)


INGEST_COUNTS_SQL = _watchlist_counts_sql("true")


def ingest_recent_quotes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest the last 30 seconds of quotes for each watchlist security and return row counts."""
    dataset = Dataset(spark, folder)
    return ingest.ingest_recent_quotes(
        TableSource(dataset.quotes),
        dataset.watchlist,
        _create_store(spark),
        as_of=as_of,
    )


INGEST_RECENT_QUOTES_SQL = _watchlist_counts_sql(IS_RECENT)


def create_or_append(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table from the first feed batch, append the remaining batches and read it back."""
    feed = Dataset(spark, folder).feed
    table = BatchTable(spark, new_folder(spark, "landed-feed"))
    for batch in split_by_arrival(feed, "received_at"):
        table.append_if_any(batch)
    return table.read_or_empty(like=feed)


CREATE_OR_APPEND_SQL = "SELECT * FROM quote_feed"


def per_security_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write all quotes to a store sharded by security and read them back."""
    return _create_populated_store(Dataset(spark, folder).quotes).read()


PER_SECURITY_SINK_SQL = "SELECT * FROM market_quotes"


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write all quotes to a store and read back watchlist securities, pruning other shards."""
    dataset = Dataset(spark, folder)
    return _create_populated_store(dataset.quotes).read_securities(dataset.watchlist)


TABLE_SCAN_SQL = SECURITY_FILTER_SQL


def backfill_quote_store(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a store with the full history in two runs and return a summary per security."""
    history = Dataset(spark, folder).quotes
    store = _create_store(spark)
    if ingest.backfill_quote_store(history, store, max_chunks=2):
        ingest.backfill_quote_store(history, store)
    return ingest.summarize_quote_store(store)


BACKFILL_QUOTE_STORE_SQL = """
SELECT security_id, count(*) AS row_count, min(timestamp) AS first_time,
       max(timestamp) AS last_time, sum(volume) AS total_volume
FROM market_quotes GROUP BY ALL
"""


def merge_quote_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a store of historical quotes and return row counts per security."""
    dataset = Dataset(spark, folder)
    return upkeep.merge_quote_feed(
        _create_populated_store(dataset.quotes), dataset.feed
    )


MERGE_QUOTE_FEED_SQL = """
SELECT security_id, count(*) FILTER (origin = 'store') AS rows_before,
       count(*) FILTER (origin = 'feed') AS feed_rows, count(*) FILTER (origin = 'new') AS inserted,
       count(*) FILTER (origin <> 'feed') AS rows_after
FROM (
    SELECT security_id, 'store' AS origin FROM market_quotes
    UNION ALL SELECT security_id, 'feed' FROM quote_feed
    UNION ALL SELECT security_id, 'new'
    FROM (SELECT * EXCLUDE received_at FROM quote_feed EXCEPT SELECT * FROM market_quotes))
GROUP BY ALL
"""


def compact_quote_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a store of historical quotes and return daily row counts before and after."""
    return upkeep.compact_quote_store(
        _create_populated_store(Dataset(spark, folder).quotes)
    )


COMPACT_QUOTE_STORE_SQL = f"""
SELECT timestamp::DATE AS trade_date, count(*) AS rows_before,
       count(DISTINCT ({", ".join(QUOTES.names)})) AS rows_after, max(copies) AS max_copies
FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(QUOTES.names)}) AS copies FROM market_quotes)
GROUP BY ALL
"""


def archive_quote_store(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Archive old quotes not needed to price any order and count all quotes by retention status."""
    dataset = Dataset(spark, folder)
    archive = BatchTable(spark, new_folder(spark, "archive"))
    return upkeep.archive_quote_store(
        _create_populated_store(dataset.quotes), archive, dataset.orders, cutoff
    )


ARCHIVE_QUOTE_STORE_SQL = f"""
SELECT security_id, fate, count(*) AS quote_count, max(timestamp) AS last_time
FROM (
    SELECT *, CASE
        WHEN timestamp IS NULL OR timestamp >= '{CUTOFF}' THEN 'current'
        WHEN EXISTS (
            FROM {ARRIVALS} a WHERE a.security_id = m.security_id AND (
                quote_time = timestamp OR {within_tolerance("timestamp", "fulfill_time")}
                OR date_diff('second', order_end_time, timestamp) = 10)) THEN 'evidence'
        WHEN timestamp = (
            SELECT max(timestamp) FROM market_quotes q
            WHERE q.security_id = m.security_id AND timestamp < '{CUTOFF}') THEN 'last_known'
        ELSE 'archived' END AS fate
    FROM market_quotes m)
GROUP BY ALL
"""


def pull_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each logged pull fetched and how many an earlier pull had already fetched."""
    dataset = Dataset(spark, folder)
    return pulls.pull_overlap_audit(dataset.pulls, dataset.quotes)


PULL_OVERLAP_AUDIT_SQL = f"""
WITH fetches AS (
    SELECT pull_id, rank() OVER (
        PARTITION BY q.security_id, timestamp ORDER BY pulled_at, pull_id) AS turn
    FROM pull_log p JOIN market_quotes q ON {_IN_WINDOW} WHERE status = 'COMPLETE'
)
SELECT pull_id, security_id, pulled_at, count(turn) AS row_count,
       count(*) FILTER (turn > 1) AS refetched
FROM pull_log LEFT JOIN fetches USING (pull_id) GROUP BY ALL
"""


def pull_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals not covered by any completed pull, with their missed quote counts."""
    dataset = Dataset(spark, folder)
    return pulls.pull_coverage_gaps(dataset.pulls, dataset.quotes)


PULL_COVERAGE_GAPS_SQL = """
WITH complete AS (
    SELECT DISTINCT security_id, pulled_at FROM pull_log WHERE status = 'COMPLETE'
), gaps AS (
    SELECT a.security_id, a.pulled_at AS gap_start, b.pulled_at - INTERVAL 30 SECOND AS gap_end
    FROM complete a
    ASOF JOIN complete b ON a.security_id = b.security_id AND a.pulled_at < b.pulled_at
)
SELECT g.*, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       count(timestamp) AS missed_quotes
FROM gaps g
LEFT JOIN market_quotes q
  ON q.security_id = g.security_id AND timestamp > gap_start AND timestamp < gap_end
WHERE gap_start < gap_end GROUP BY ALL
"""


def retry_failed_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the quotes covered only by unsuccessful pulls into a store."""
    dataset = Dataset(spark, folder)
    return upkeep.retry_failed_pulls(
        dataset.quotes, dataset.pulls, _create_store(spark)
    )


RETRY_FAILED_PULLS_SQL = f"""
SELECT (SELECT min(pull_id) FROM pull_log p WHERE {_IN_WINDOW}) AS pull_id, q.*
FROM market_quotes q
WHERE EXISTS (FROM pull_log p WHERE {_IN_WINDOW})
  AND NOT EXISTS (FROM pull_log p WHERE {_IN_WINDOW} AND status = 'COMPLETE')
"""
