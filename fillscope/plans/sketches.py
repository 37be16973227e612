"""Approximate statistics over long histories, using small, mergeable sketches.

The ``*_summaries`` functions reduce each day to a few kilobytes. Estimates are computed from those
summaries alone, so adding a day never requires rescanning historical data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null
from fillscope.functions.prices import is_two_sided, spread_pct
from fillscope.functions.times import floor_timestamp
from fillscope.plans.arrival import arrival_shortfalls
from fillscope.plans.series import with_trade_date, filter_timestamped

SPREAD_QUANTILES = {"p50_spread": 0.5, "p90_spread": 0.9, "p99_spread": 0.99}
SHORTFALL_QUANTILES = {
    "p05_shortfall": 0.05,
    "p50_shortfall": 0.5,
    "p95_shortfall": 0.95,
}

# Rank errors: at most 0.1% for the one-pass quantiles, and about 0.1% for the stored KLL sketches.
_QUANTILE_ACCURACY = 1000
_KLL_SIZE = 3000

# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_HLL_LOG_SIZE = 14


def _quantile_columns(array_col: str, levels: Mapping[str, float]) -> list[Column]:
    return [F.col(array_col)[index].alias(name) for index, name in enumerate(levels)]


def approx_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 of each security's quoted spread."""
    levels = list(SPREAD_QUANTILES.values())
    return (
        quotes.filter(all_not_null("security_id") & is_two_sided())
        .groupBy("security_id")
        .agg(
            F.count("*").alias("quote_count"),
            F.percentile_approx(spread_pct(), levels, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "security_id",
            "quote_count",
            *_quantile_columns("quantiles", SPREAD_QUANTILES)
        )
    )


def shortfall_summaries(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of the signed arrival shortfall per exchange and fill date."""
    return (
        with_trade_date(arrival_shortfalls(orders, quotes), "fulfill_time")
        .filter(all_not_null("arrival_shortfall_bps"))
        .groupBy("mic_exchange", "trade_date")
        .agg(
            F.count("*").alias("order_count"),
            F.kll_sketch_agg_double("arrival_shortfall_bps", _KLL_SIZE).alias("sketch"),
        )
    )


def shortfall_quantiles(summaries: DataFrame) -> DataFrame:
    """Merge :func:`shortfall_summaries` across all dates and estimate quantiles per exchange."""
    levels = F.lit(list(SHORTFALL_QUANTILES.values()))
    return (
        summaries.groupBy("mic_exchange")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumn("quantiles", F.kll_sketch_get_quantile_double("sketch", levels))
        .select(
            "mic_exchange",
            "order_count",
            *_quantile_columns("quantiles", SHORTFALL_QUANTILES)
        )
    )


def coverage_summaries(quotes: DataFrame) -> DataFrame:
    """Build daily HLL sketches of the distinct quoted securities and (security, second) pairs."""
    return (
        with_trade_date(filter_timestamped(quotes))
        .withColumn("second", floor_timestamp("timestamp", 1))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("quote_count"),
            F.hll_sketch_agg(F.xxhash64("security_id"), _HLL_LOG_SIZE).alias(
                "securities"
            ),
            F.hll_sketch_agg(F.xxhash64("security_id", "second"), _HLL_LOG_SIZE).alias(
                "seconds"
            ),
        )
    )


def quote_coverage(summaries: DataFrame) -> DataFrame:
    """Merge :func:`coverage_summaries` into estimates per day, per week and overall."""
    period_starts = {
        "day": F.col("trade_date"),
        "week": F.trunc("trade_date", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.hll_sketch_estimate(F.hll_union_agg("securities")).alias(
                "security_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("seconds")).alias("covered_seconds"),
        )
    )


def heavy_securities(quotes: DataFrame, min_share_pct: float = 1) -> DataFrame:
    """Find the heavy hitters: securities with at least ``min_share_pct`` percent of all quotes.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = quotes.filter(all_not_null("security_id")).groupBy("security_id").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "security_id", F.col("count").alias("estimated_rows"), total.alias("total_rows")
    ).filter(100 * F.col("estimated_rows") >= min_share_pct * F.col("total_rows"))
