"""Audit the log of past pulls, each of which requested one security's most recent quotes.

A pull's *window* runs from ``lookback`` seconds before ``pulled_at`` through ``pulled_at``. Only
completed pulls count as having fetched their window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.columns import zero_if_null
from fillscope.functions.times import (
    MICROSECOND,
    previous_instant,
    seconds_between,
    add_seconds,
)
from fillscope.operators.bands import Band
from fillscope.operators.intervals import with_min_over_covering_spans
from fillscope.operators.pruning import prune_quotes_by_bands
from fillscope.operators.ranges import range_sums
from fillscope.operators.running import accumulate, accumulate_at, highest, total
from fillscope.plans.series import count_series
from fillscope.scratch import checkpoint


def _is_complete() -> Column:
    return F.col("status").eqNullSafe("COMPLETE")


def _complete_pull_times(pulls: DataFrame) -> DataFrame:
    """Return each security's completed pull times, with the lowest pull ID and previous time."""
    pull_times = (
        pulls.filter(_is_complete())
        .groupBy("security_id", F.col("pulled_at").alias("timestamp"))
        .agg(F.min("pull_id").alias("first_pull_id"))
    )
    aggregates = {"previous_at": highest("timestamp")}
    with_previous = accumulate(
        pull_times, aggregates, inclusive=False, keep=F.lit(True)
    )
    return checkpoint(with_previous.withColumnRenamed("timestamp", "pulled_at"))


def pull_overlap_audit(
    pulls: DataFrame, quotes: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Count the rows that each pull fetched, and how many an earlier pull had already fetched.

    All windows have the same length, so the overlap with the previous completed pull includes any
    overlap with older ones. Both counts are differences of a single cumulative quote count.
    """
    with_previous = pulls.join(
        _complete_pull_times(pulls), ["security_id", "pulled_at"], "left"
    )
    is_first = F.col("pull_id") == F.col("first_pull_id")
    covered_until = F.when(is_first, F.col("previous_at")).otherwise(F.col("pulled_at"))
    before_window = previous_instant(add_seconds("pulled_at", -lookback))
    bounds = {
        "before": before_window,
        "covered": F.greatest(covered_until, before_window),
        "through": F.col("pulled_at"),
    }
    pruned = prune_quotes_by_bands(
        quotes, pulls.filter(_is_complete()), Band("pulled_at", -lookback, 0)
    )
    counts = accumulate_at(
        with_previous, count_series(pruned), bounds, {"rows": total("quote_count")}
    )

    def count_fetched_until(bound: str) -> Column:
        return zero_if_null(
            F.when(_is_complete(), F.col(f"{bound}.rows") - F.col("before.rows"))
        )

    return counts.select(
        "pull_id",
        "security_id",
        "pulled_at",
        count_fetched_until("through").alias("row_count"),
        count_fetched_until("covered").alias("refetched"),
    )


def pull_coverage_gaps(
    pulls: DataFrame, quotes: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Find the gaps between the windows of completed pulls and count the quotes missed in each."""
    gaps = (
        _complete_pull_times(pulls)
        .select(
            "security_id",
            F.col("previous_at").alias("gap_start"),
            add_seconds("pulled_at", -lookback).alias("gap_end"),
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
    start = add_seconds("gap_start", MICROSECOND)
    end = previous_instant("gap_end")
    return range_sums(gaps, quotes, start, end, {"missed_quotes": F.lit(1)})


def pulled_quotes(
    pulls: DataFrame, quotes: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return the quotes covered by a completed pull, once each even if windows overlap."""
    completed = pulls.filter(_is_complete())
    pruned = prune_quotes_by_bands(
        quotes, completed, Band("pulled_at", -lookback, 0), for_reuse=True
    )
    covered = with_min_over_covering_spans(
        pruned, completed, "pulled_at", lookback, F.col("pull_id"), "pull"
    )
    return covered.filter(F.isnotnull("pull")).select(*quotes.columns)


def missed_quotes(
    pulls: DataFrame, quotes: DataFrame, lookback: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return the quotes covered only by the windows of unsuccessful pulls.

    Each quote appears once, with the smallest ``pull_id`` among the pulls that missed it.
    """
    # Completed pulls sort first, so the minimum is a failed pull only if all covering pulls failed.
    sort_key = F.struct((~_is_complete()).alias("failed"), "pull_id")
    failed = pulls.filter(~_is_complete())
    pruned = prune_quotes_by_bands(
        quotes, failed, Band("pulled_at", -lookback, 0), for_reuse=True
    )
    covered = with_min_over_covering_spans(
        pruned, pulls, "pulled_at", lookback, sort_key, "pull"
    )
    return covered.filter("pull.failed").select("pull.pull_id", *quotes.columns)
