"""Sums and means of a time series over intervals of any length, without a range join.

Each interval sums only its own terms, so values outside it cannot affect its result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import (
    ColumnLike,
    as_column,
    all_not_null,
    zero_if_null,
)
from fillscope.functions.times import previous_instant, micros_between
from fillscope.operators.pruning import aggregate_quotes_between
from fillscope.operators.running import Accumulator, last_seen
from fillscope.operators.segments import BLOCK_KEYS, Segments

_INTERVAL_KEYS = ["security_id", "_opens", "_closes"]


def range_sums(
    df: DataFrame,
    series: DataFrame,
    start: ColumnLike,
    end: ColumnLike,
    terms: Mapping[str, ColumnLike],
) -> DataFrame:
    """Add sums of the security's series over each row's ``[start, end]`` interval.

    ``terms`` maps each output column name to the expression to sum. A null or reversed interval is
    treated as empty and yields zeros.
    """
    bounds = previous_instant(start), as_column(end)
    partial_sums = aggregate_quotes_between(
        series, df, bounds, {name: F.sum(term) for name, term in terms.items()}
    )
    summed = _with_range_sums(
        df, partial_sums, *bounds, {name: F.col(name) for name in terms}
    )
    return summed.select(
        *df.columns, *(zero_if_null(name).alias(name) for name in terms)
    )


def time_weighted_mean(
    df: DataFrame,
    series: DataFrame,
    start: str,
    end: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the time-weighted mean of a series from each row's ``start`` to ``end``.

    ``series`` has one non-null ``value_col`` per ``security_id`` and ``timestamp``, which is
    forward-filled. Time before the first value is excluded, and the mean is null if none remains.
    """
    accumulators = {"since": last_seen("timestamp"), "held": last_seen(value_col)}
    elapsed = micros_between("since", "timestamp")
    duration_micros = F.when(
        all_not_null("held") & (elapsed > 0), elapsed.cast("double")
    )
    terms = {"_micros": duration_micros, "_area": F.col("held") * duration_micros}
    summed = _with_range_sums(df, series, F.col(start), F.col(end), terms, accumulators)
    return summed.select(
        *df.columns, F.try_divide("_area", "_micros").alias(output_col)
    )


def _with_range_sums(
    df: DataFrame,
    series: DataFrame,
    start: Column,
    end: Column,
    terms: Mapping[str, Column],
    accumulators: Mapping[str, Accumulator] | None = None,
) -> DataFrame:
    """Add the sums of ``terms`` over ``(start, end]``, or null if the interval has no terms."""
    df = df.withColumns({"_opens": start, "_closes": end})
    start, end = F.col("_opens"), F.col("_closes")
    intervals = (
        df.select(*_INTERVAL_KEYS)
        .filter(all_not_null("security_id") & (start < end))
        .distinct()
    )
    segments = Segments(intervals, series, start, end, carried=accumulators)
    block_sums = (
        segments.in_blocks(segments.timeline)
        .groupBy(*BLOCK_KEYS)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    interval_sums = (
        segments.interval_blocks()
        .join(block_sums, list(BLOCK_KEYS))
        .groupBy(F.struct(*_INTERVAL_KEYS).alias("interval"))
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    return df.join(interval_sums.select("interval.*", *terms), _INTERVAL_KEYS, "left")
