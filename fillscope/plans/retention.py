"""Determine which old quotes to retain so that archiving does not change any order's prices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, TOLERANCE_SECONDS
from fillscope.functions.times import (
    date_of,
    epoch_second,
    previous_instant,
    timestamp_literal,
)
from fillscope.operators.days import filter_time_range
from fillscope.operators.lookup import sparse_lookup_join
from fillscope.operators.pruning import aggregate_quotes_between
from fillscope.plans.arrival import pre_fill_band, prevailing_quote_asof
from fillscope.plans.post_trade import horizon_band
from fillscope.scratch import checkpoint

ARCHIVED = "archived"


def with_retention_status(
    quotes: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    tolerance: int = TOLERANCE_SECONDS,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Add a ``fate`` column with the first retention status that applies to each quote.

    * ``current``: its timestamp is null, or at or after ``cutoff``.
    * ``evidence``: it prevails at a fill, is within a fill's tolerance, or is an order's end quote.
    * ``last_known``: it has its security's latest timestamp before the cutoff.
    * ``archived``: it does not need to be retained.
    """
    time = F.col("timestamp")
    cutoff_ts = timestamp_literal(cutoff)
    old = filter_time_range(quotes, None, previous_instant(cutoff_ts))
    current = quotes.filter(time.isNull() | (time >= cutoff_ts))
    if "trade_date" in quotes.columns:
        current = current.filter(
            F.isnull("trade_date") | (F.col("trade_date") >= date_of(cutoff_ts))
        )
    fills = checkpoint(orders.select("security_id", "fulfill_time").distinct())
    end_band = horizon_band(horizon)

    # Each one-second bucket retains all quotes up to a timestamp, or those at an exact timestamp.
    ranges = fills.select(
        "security_id", F.explode(pre_fill_band(tolerance).cells(1)), "fulfill_time"
    )
    ranges = ranges.union(
        orders.select(
            "security_id",
            epoch_second(end_band.start()),
            previous_instant(end_band.end()),
        )
    )
    retained_times = _timestamps_to_retain(old, current, fills)
    retention_lookup = (
        retained_times.withColumn(
            "_second", epoch_second(F.coalesce("quote_time", "last_time"))
        )
        .unionByName(
            ranges.toDF("security_id", "_second", "until"), allowMissingColumns=True
        )
        .filter(F.col("_second") <= epoch_second(cutoff_ts))
        .groupBy("security_id", "_second")
        .agg(
            *(
                F.max(name).alias(f"_{name}")
                for name in ("until", "quote_time", "last_time")
            )
        )
    )
    status = (
        F.when((time <= F.col("_until")) | (time == F.col("_quote_time")), "evidence")
        .when(time == F.col("_last_time"), "last_known")
        .otherwise(ARCHIVED)
    )
    bucketed = old.withColumn("_second", epoch_second(time))
    joined = sparse_lookup_join(bucketed, retention_lookup, ["security_id", "_second"])
    # The status varies only for matched quotes, so filtering on it prunes the other union branches.
    return joined.select(*quotes.columns, status.alias("fate")).union(
        current.select(*quotes.columns, F.lit("current"))
    )


def _timestamps_to_retain(
    old: DataFrame, current: DataFrame, fills: DataFrame
) -> DataFrame:
    """Return ``quote_time`` for old quotes prevailing at a fill, and ``last_time`` per security.

    Both are the last timestamp of a run of quotes between fills, so one pass over the old quotes
    finds them. Only a security's first current quote is needed, as it supersedes all old ones.
    """
    run_ends = checkpoint(aggregate_quotes_between(old, fills, ["fulfill_time"], {}))
    first_current = current.groupBy("security_id").agg(
        F.min("timestamp").alias("timestamp")
    )
    null_prices = dict.fromkeys(["bid_price", "ask_price"], F.lit(None).cast("double"))
    times = run_ends.unionByName(first_current).withColumns(null_prices)
    last_known = run_ends.groupBy("security_id").agg(
        F.max("timestamp").alias("last_time")
    )
    return prevailing_quote_asof(fills, times).unionByName(
        last_known, allowMissingColumns=True
    )
