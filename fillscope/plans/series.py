"""Base views of the raw quotes, shared by the analyses.

The ``*_series`` functions return one row per security and timestamp. They break ties and use
partial aggregation to collapse duplicate quotes before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, all_not_null, all_positive
from fillscope.functions.prices import is_two_sided, mid_price, notional
from fillscope.functions.times import date_of

INSTANT_KEYS = ("security_id", "timestamp")


def filter_timestamped(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a non-null security ID and timestamp."""
    return quotes.filter(all_not_null(*INSTANT_KEYS))


def filter_two_sided(quotes: DataFrame) -> DataFrame:
    """Return the timestamped quotes with a positive bid that does not exceed the ask."""
    return filter_timestamped(quotes).filter(is_two_sided())


def filter_trades(quotes: DataFrame) -> DataFrame:
    """Return the timestamped quotes with a positive trade price and volume."""
    return filter_timestamped(quotes).filter(all_positive("trade_price", "volume"))


def drop_trade_columns(quotes: DataFrame) -> DataFrame:
    """Drop the trade columns to reduce the data that later steps store or shuffle."""
    return quotes.drop("trade_price", "volume")


def with_trade_date(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add a ``trade_date`` column derived from ``time_col``."""
    return df.withColumn("trade_date", date_of(time_col))


def closing_quote() -> Column:
    """Aggregate to a struct of the latest ``timestamp`` and its highest ``mid_price``."""
    return F.max(F.struct("timestamp", mid_price().alias("mid_price")))


def last_quotes(quotes: DataFrame, *extra_keys: ColumnLike) -> DataFrame:
    """Return the latest quote's timestamp, bid and ask per security and any ``extra_keys``.

    Ties are broken by the highest mid, then bid, then ask, with nulls sorting lowest.
    """
    sort_key = F.struct("timestamp", mid_price(), "bid_price", "ask_price")
    return (
        filter_timestamped(quotes)
        .groupBy("security_id", *extra_keys)
        .agg(F.max(sort_key).alias("last"))
        .select("security_id", "last.timestamp", "last.bid_price", "last.ask_price")
    )


def two_sided_mid_series(quotes: DataFrame) -> DataFrame:
    """Return the highest ``mid_price`` of the two-sided quotes per security and timestamp."""
    return (
        filter_two_sided(quotes)
        .groupBy(*INSTANT_KEYS)
        .agg(F.max(mid_price()).alias("mid_price"))
    )


def touch_series(quotes: DataFrame) -> DataFrame:
    """Return the best two-sided quote per security and timestamp: highest bid, then lowest ask."""
    quote_cols = ("bid_price", "ask_price", "condition_code")
    sort_key = F.struct("bid_price", -F.col("ask_price"), *quote_cols[1:])
    return (
        filter_two_sided(quotes)
        .groupBy(*INSTANT_KEYS)
        .agg(F.max(sort_key).alias("best"))
        .select(*INSTANT_KEYS, *(f"best.{name}" for name in quote_cols))
    )


def volume_series(quotes: DataFrame) -> DataFrame:
    """Return the total traded ``volume`` and ``notional`` per security and timestamp."""
    return (
        filter_trades(quotes)
        .groupBy(*INSTANT_KEYS)
        .agg(F.sum("volume").alias("volume"), F.sum(notional()).alias("notional"))
    )


def count_series(quotes: DataFrame) -> DataFrame:
    """Return the ``quote_count`` per security and timestamp."""
    return (
        filter_timestamped(quotes)
        .groupBy(*INSTANT_KEYS)
        .agg(F.count("*").alias("quote_count"))
    )
