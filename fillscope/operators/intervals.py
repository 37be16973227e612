"""Time interval operators: group overlapping intervals and query those that cover a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, as_column, all_not_null
from fillscope.functions.times import add_seconds
from fillscope.operators.running import (
    IS_PROBE,
    accumulate,
    join_probe_results,
    highest,
    with_probes,
)
from fillscope.operators.slices import BY_SECURITY, Slices, with_slice_start


def group_overlapping_intervals(
    intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Add ``chain_start``, the earliest start in each group of overlapping intervals.

    A security's intervals are grouped if they overlap or touch, directly or transitively.
    ``intervals`` has one row per ``security_id`` and ``start``.
    """
    keep_all = F.lit(True)
    sliced = with_slice_start(intervals.withColumn("timestamp", F.col(start)))
    with_max_end = accumulate(
        sliced, {"reach": highest(end)}, inclusive=False, keep=keep_all
    )
    is_group_start = F.col("reach").isNull() | (F.col("reach") < F.col(start))
    group_start = highest(F.when(is_group_start, F.col(start)))
    grouped = accumulate(with_max_end, {"chain_start": group_start}, keep=keep_all)
    return grouped.select(*intervals.columns, "chain_start")


def with_min_over_covering_spans(
    df: DataFrame,
    spans: DataFrame,
    end: str,
    span_seconds: int,
    value: ColumnLike,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the minimum ``value`` among the spans covering each row's timestamp.

    A span covers ``[end - span_seconds, end]`` for its security. When time is partitioned into
    slices of the same length, each span covers a suffix of one slice and a prefix of the next.
    Two running minima per slice are therefore enough, however many spans overlap.
    """
    value = as_column(value)
    span_starts = spans.select(
        "security_id",
        add_seconds(end, -span_seconds).alias("timestamp"),
        value.alias("opens"),
    )
    span_ends = spans.select(
        "security_id", F.col(end).alias("timestamp"), value.alias("closes")
    )
    endpoints = (
        span_starts.unionByName(span_ends, allowMissingColumns=True)
        .groupBy("security_id", "timestamp")
        .agg(F.min("opens").alias("opens"), F.min("closes").alias("closes"))
    )
    forward_min = F.min("opens").over(Slices(BY_SECURITY, [IS_PROBE]).so_far)
    backward_min = F.min("closes").over(
        Slices(BY_SECURITY, [IS_PROBE], backward=True).so_far
    )
    lookup_times = {output_col: "timestamp"}
    probes = (
        with_slice_start(with_probes(endpoints, df, lookup_times), span_seconds)
        .withColumn(output_col, F.least(forward_min, backward_min))
        .filter(F.col(IS_PROBE) & all_not_null(output_col))
    )
    return join_probe_results(df, probes, output_col, lookup_times)
