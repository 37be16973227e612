"""Filter quotes by security and recency."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.times import add_seconds, timestamp_literal
from fillscope.operators.days import filter_time_range
from fillscope.operators.lookup import lookup_join

Securities = DataFrame | Iterable[str | None]

_MAX_IN_LIST_SIZE = 500


def security_table(spark: SparkSession, securities: Securities) -> DataFrame:
    """Return the distinct, non-null ``security_id`` values of a watchlist table or list of IDs."""
    if not isinstance(securities, DataFrame):
        ids = [securities] if isinstance(securities, str) else list(securities)
        securities = spark.createDataFrame(
            pa.table({"security_id": pa.array(ids, pa.string())})
        )
    return securities.select("security_id").dropna().distinct()


def security_filter(quotes: DataFrame, securities: Securities) -> DataFrame:
    """Filter quotes to the given securities by exact match. ``quotes`` may be a stream.

    A short list becomes an IN predicate that is pushed down to the scan. A long one is semi-joined.
    """
    watchlist = security_table(quotes.sparkSession, securities)
    ids = sorted(row.security_id for row in watchlist.take(_MAX_IN_LIST_SIZE + 1))
    if len(ids) > _MAX_IN_LIST_SIZE:
        return lookup_join(quotes, watchlist, ["security_id"], "left_semi").select(
            *quotes.columns
        )
    return quotes.filter(F.col("security_id").isin(ids))


def recent_quotes(
    quotes: DataFrame, lookback: float = LOOKBACK_SECONDS, as_of: datetime | None = None
) -> DataFrame:
    """Return the quotes timestamped at most ``lookback`` seconds before ``as_of`` (default: now).

    There is no upper bound, so quotes with future timestamps due to clock skew are kept. Earlier
    days are pruned if the quotes have a ``trade_date``; otherwise they are scanned and filtered.
    """
    now = F.localtimestamp() if as_of is None else timestamp_literal(as_of)
    return filter_time_range(quotes, add_seconds(now, -lookback), None)


def latest_quotes(
    quotes: DataFrame, securities: Securities, count: int = 10
) -> DataFrame:
    """Return the latest ``count`` quotes for each given security, numbered in ``recency_rank``.

    Timestamp ties are broken by the remaining columns, so the result is deterministic. Each task
    shuffles only its own top ``count`` rows per security.
    """
    tiebreakers = [
        name for name in quotes.columns if name not in ("security_id", "timestamp")
    ]
    recency_window = Window.partitionBy("security_id").orderBy(
        F.desc_nulls_last("timestamp"), *map(F.asc_nulls_last, tiebreakers)
    )
    return (
        security_filter(quotes, securities)
        .withColumn("recency_rank", F.row_number().over(recency_window))
        .filter(F.col("recency_rank") <= count)
    )
