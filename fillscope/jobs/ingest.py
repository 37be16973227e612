"""Ingest quotes from the warehouse into the quote store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.times import Day, is_on_days
from fillscope.operators.days import collect_distinct_days
from fillscope.plans.pulls import pulled_quotes
from fillscope.plans.selection import Securities, security_filter, security_table
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.warehouse import QuoteSource

CHUNK_DAYS = 28

_BACKFILL = "backfill"


def count_ingested_rows(batch: DataFrame, securities: Securities) -> DataFrame:
    """Return each requested security's ``row_count`` in ``batch``, or 0 if it has no rows."""
    requested = security_table(batch.sparkSession, securities)
    return _count_quotes_per_security(requested, security_filter(batch, requested))


def _count_quotes_per_security(requested: DataFrame, quotes: DataFrame) -> DataFrame:
    counts = quotes.groupBy("security_id").agg(F.count("*").alias("row_count"))
    return requested.join(counts, "security_id", "left").fillna({"row_count": 0})


def ingest_recent_quotes(
    source: QuoteSource,
    securities: Securities,
    target: QuoteStore,
    lookback: float = LOOKBACK_SECONDS,
    as_of: datetime | None = None,
    *,
    skip_rejected: bool = False,
    batch_name: str | None = None,
) -> DataFrame:
    """Ingest recent quotes for ``securities`` into the store and return row counts per security.

    Args:
        source: The warehouse to read from.
        securities: A watchlist table or a list of ids. Duplicates and nulls are ignored.
        target: The quote store to write to. It is created on the first non-empty pull.
        lookback: Start of the pull window, in seconds before ``as_of``. There is no upper bound.
        as_of: Reference time shared by all securities. Defaults to the source's current time.
        skip_rejected: Report 0 rows for a security that the warehouse rejects, instead of raising.
        batch_name: Idempotency key, so that a rerun writes nothing. Without it every run appends.
    """
    since = (as_of or source.now()) - timedelta(seconds=lookback)
    requested = security_table(source.spark, securities)
    batch = source.pull(requested, since, skip_rejected)
    target.append_if_any(batch, batch_name)
    return _count_quotes_per_security(requested, batch)


def land_logged_pulls(
    warehouse: DataFrame,
    pulls: DataFrame,
    target: QuoteStore,
    lookback: int = LOOKBACK_SECONDS,
    batch_name: str | None = None,
) -> None:
    """Ingest the quotes covered by the completed pulls in a pull log, in a single pass.

    Pull windows use the warehouse clock. A row covered by several pulls is written once.
    """
    target.append(pulled_quotes(pulls, warehouse, lookback), batch_name)


def backfill_quote_store(
    history: DataFrame,
    store: QuoteStore,
    chunk_days: int = CHUNK_DAYS,
    max_chunks: int | None = None,
) -> int:
    """Backfill missing chunks of quote history into the store and return how many remain.

    Each chunk spans ``chunk_days`` days, and rows with a null date form a separate chunk. A run
    copies its chunks in one pass and commits them together, so a rerun resumes with the rest.
    ``max_chunks`` caps a run, to fit an off-peak window or to limit the work lost on failure.
    If the history has a ``trade_date`` column, a run reads only the days it copies.
    """
    prefix = f"{_BACKFILL}-{chunk_days}d-"
    completed = {name for name in store.batch_names() if name.startswith(_BACKFILL)}
    if any(not name.startswith(prefix) for name in completed):
        raise ValueError("Resume the backfill with the chunk length that it began with")

    def get_chunk_name(day: Day) -> str:
        return prefix + ("untimed" if day is None else str(day // chunk_days))

    time_col = "trade_date" if "trade_date" in history.columns else "timestamp"
    chunk_by_day = {
        day: get_chunk_name(day) for day in collect_distinct_days(history, time_col)
    }
    pending = [
        chunk
        for chunk in dict.fromkeys(chunk_by_day.values())
        if chunk not in completed
    ]
    to_copy = set(pending[:max_chunks])
    if to_copy or not store.exists():
        days = [day for day, chunk in chunk_by_day.items() if chunk in to_copy]
        store.append(
            history.filter(is_on_days(time_col, days)).drop("trade_date"),
            *sorted(to_copy),
        )
    return len(pending) - len(to_copy)


def summarize_quote_store(store: QuoteStore) -> DataFrame:
    """Return the row count, time range and total volume for each security in the store."""
    return (
        store.read()
        .groupBy("security_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.sum("volume").alias("total_volume"),
        )
    )
