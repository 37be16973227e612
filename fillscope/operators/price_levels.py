"""Volume traded below, at and above a price during an interval of any length.

Cumulative volume by price is precomputed per timeline block, so an interval needs only a few
lookups. Trades outside the intervals and blocks that are never queried are pruned before a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null, zero_if_null
from fillscope.functions.times import previous_instant
from fillscope.operators.pruning import (
    aggregate_quotes_between,
    prefilter_by_keys,
    prune_quotes_by_intervals,
)
from fillscope.operators.segments import BLOCK_KEYS, Segments
from fillscope.scratch import checkpoint

_VOLUME_COLUMNS = ["volume_below", "volume_equal", "volume_above"]


def volume_around_price(
    df: DataFrame, trades: DataFrame, start: str, end: str, price_col: str
) -> DataFrame:
    """Add ``volume_below``, ``volume_equal`` and ``volume_above`` to rows with matching trades.

    The columns sum the security's trade volume in ``[start, end]``, split by how ``trade_price``
    compares with the row's ``price_col``. Rows without a price or a matching trade are dropped.
    """
    query_keys = ["security_id", start, end, price_col]
    queries = df.select(*query_keys).filter(
        all_not_null(*query_keys) & (F.col(start) <= F.col(end))
    )
    queries = checkpoint(queries.distinct())
    bounds = previous_instant(start), F.col(end)
    pruned_trades = prune_quotes_by_intervals(trades, queries, start, end)
    volumes = aggregate_quotes_between(
        pruned_trades, queries, bounds, {"volume": F.sum("volume")}, ["trade_price"]
    )
    segments = Segments(queries, volumes, *bounds, then_by=["trade_price"])

    block_queries = segments.interval_blocks().withColumn(
        "trade_price", F.col(price_col)
    )
    block_trades = segments.in_blocks(segments.timeline.filter(~F.col("is_cut")))
    volume_profiles = _aggregate_volume_by_price(
        prefilter_by_keys(block_trades, block_queries, BLOCK_KEYS), block_queries
    )
    results = (
        block_queries.join(volume_profiles, [*BLOCK_KEYS, "trade_price"])
        .groupBy(F.struct(*query_keys).alias("question"))
        .agg(*(F.sum(name).alias(name) for name in _VOLUME_COLUMNS))
        .filter(F.greatest(*_VOLUME_COLUMNS) > 0)
        .select("question.*", *_VOLUME_COLUMNS)
    )
    return df.join(results, query_keys)


def _aggregate_volume_by_price(
    block_trades: DataFrame, block_queries: DataFrame
) -> DataFrame:
    """Return each block's volume below, at and above every price queried in that block."""
    trade_rows = block_trades.select(
        *BLOCK_KEYS, "trade_price", "volume", F.lit(False).alias("is_read")
    )
    query_rows = block_queries.select(
        *BLOCK_KEYS,
        "trade_price",
        F.lit(0.0).alias("volume"),
        F.lit(True).alias("is_read")
    )

    def sum_preceding_volume(sort_order: Column) -> Column:
        window = (
            Window.partitionBy(*BLOCK_KEYS)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zero_if_null(F.sum("volume_equal").over(window))

    return (
        trade_rows.unionByName(query_rows)
        .groupBy(*BLOCK_KEYS, "trade_price")
        .agg(F.sum("volume").alias("volume_equal"), F.max("is_read").alias("is_read"))
        .withColumn("volume_below", sum_preceding_volume(F.asc("trade_price")))
        .withColumn("volume_above", sum_preceding_volume(F.desc("trade_price")))
        .filter("is_read")
        .drop("is_read")
    )
