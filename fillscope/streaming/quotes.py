"""Structured Streaming jobs for the quote feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.prices import mid_price, notional
from fillscope.functions.times import event_time, add_seconds
from fillscope.plans.conditions import filter_quotes
from fillscope.plans.selection import Securities, security_filter
from fillscope.plans.series import last_quotes, filter_trades
from fillscope.schemas import QUOTES
from fillscope.scratch import checkpoint
from fillscope.sources.live_table import LiveTable, collect_daily_spans
from fillscope.sources.manifests import BatchName
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable
from fillscope.streaming.runtime import Progress, with_materialized_batch


def start_ingest(
    feed: DataFrame, securities: Securities, store: QuoteStore, progress: Progress
) -> StreamingQuery:
    """Append all rows for the given securities to the store, including duplicates and late data."""
    return progress.start(security_filter(feed, securities), store.append)


def start_filter(
    feed: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    target: BatchTable,
    progress: Progress,
) -> StreamingQuery:
    """Append quotes that pass the standard condition code filter to ``target``, with mid prices.

    Exclusions are computed from ``orders`` and ``rules`` once, when the job starts.
    """
    return progress.start(filter_quotes(feed, orders, rules), target.append)


def _is_on_time(lookback: int) -> Column:
    within_lookback = F.col("received_at").between(
        F.col("timestamp"), add_seconds("timestamp", lookback)
    )
    return F.coalesce(within_lookback, F.lit(False))


def deduplicate_on_time_quotes(
    feed: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return the distinct quotes received within ``lookback`` seconds of their timestamp.

    Requires update output mode and a feed ordered by ``received_at``. An on-time quote then trails
    the latest one seen by at most the lookback, so state only needs to be retained for that long.

    ``dropDuplicates`` would shuffle all duplicates of a quote to one task, whereas an aggregation
    combines them map-side. A quote is new if its first and latest batch times are equal.
    """
    return (
        feed.filter(_is_on_time(lookback))
        .withColumns(
            {"event_time": event_time("timestamp"), "batch_time": F.current_timestamp()}
        )
        # Spark drops rows exactly at the watermark, so add one second to the delay.
        .withWatermark("event_time", f"{lookback + 1} seconds")
        .groupBy("event_time", *QUOTES.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*QUOTES.names)
    )


def start_dedupe(
    feed: DataFrame,
    store: QuoteStore,
    set_aside: BatchTable,
    progress: Progress,
    lookback: int = LOOKBACK_SECONDS,
) -> StreamingQuery:
    """Store deduplicated on-time quotes. Send late, early and null-time rows to ``set_aside``."""
    flagged_df = (
        deduplicate_on_time_quotes(feed, lookback)
        .withColumn("on_time", F.lit(True))
        .unionByName(feed.filter(~_is_on_time(lookback)), allowMissingColumns=True)
    )

    def write_batch(batch_df: DataFrame, batch_name: BatchName) -> None:
        store.append(batch_df.filter("on_time").select(*QUOTES.names), batch_name)
        set_aside.append(
            batch_df.filter(F.isnull("on_time")).select(*feed.columns), batch_name
        )

    return progress.start(
        flagged_df, with_materialized_batch(write_batch), mode="update"
    )


def _latest_quotes_with_mid(quotes: DataFrame) -> DataFrame:
    return last_quotes(quotes).withColumn("mid_price", mid_price())


def start_latest_quote(
    feed: DataFrame, history: DataFrame, board: BatchTable, progress: Progress
) -> StreamingQuery:
    """Upsert the latest quote per security into ``board``, initializing it from ``history``.

    Quotes are ranked by latest timestamp, with ties broken by highest mid, bid and ask. Arrival
    order is ignored, so late data never overwrites a newer quote.
    """
    if not board.exists():
        board.replace(_latest_quotes_with_mid(history))

    def upsert(batch_df: DataFrame, batch_name: BatchName) -> None:
        board.replace(
            _latest_quotes_with_mid(
                board.read().unionByName(batch_df, allowMissingColumns=True)
            ),
            batch_name,
        )

    return progress.start(feed, upsert)


def start_trailing_vwap(
    feed: DataFrame,
    windows: LiveTable,
    progress: Progress,
    window_seconds: int = 30,
    slide_seconds: int = 10,
    lookback: int = LOOKBACK_SECONDS,
) -> StreamingQuery:
    """Maintain a sliding-window VWAP per security from deduplicated on-time trades.

    ``windows`` uses ``window_start`` as its time column and has one row per security and window.
    The row is inserted on the window's first trade and updated as more trades arrive.
    """
    key_cols = ["security_id", "window_start"]
    window = F.window(
        "timestamp", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )

    def upsert_windows(batch_df: DataFrame, batch_name: BatchName) -> None:
        if windows.has(batch_name):
            return
        new_df = batch_df.select(
            "security_id",
            window.start.alias("window_start"),
            F.lit(1).cast("long").alias("trade_count"),
            F.col("volume").alias("total_volume"),
            F.col("trade_price").alias("vwap_price"),
        )
        existing_df = windows.read_spans(
            collect_daily_spans(batch_df, "timestamp", -window_seconds), like=new_df
        )
        total_notional = F.sum(notional("vwap_price", "total_volume"))
        merged_df = (
            new_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.sum("trade_count").alias("trade_count"),
                F.sum("total_volume").alias("total_volume"),
                F.try_divide(total_notional, F.sum("total_volume")).alias("vwap_price"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        windows.upsert(
            checkpoint(merged_df.filter("is_new").drop("is_new")), key_cols, batch_name
        )

    new_trades_df = deduplicate_on_time_quotes(filter_trades(feed), lookback)
    return progress.start(
        new_trades_df, with_materialized_batch(upsert_windows), mode="update"
    )
