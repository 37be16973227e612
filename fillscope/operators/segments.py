"""Segment tree decomposition of arbitrary intervals on a security's timeline.

A range join of intervals to trades would match each long order with days of trades. Subtracting
running totals would lose precision after years of history or one extreme outlier trade. Instead:

1. The endpoints of a security's intervals split its timeline into numbered segments.
2. Segments are grouped into blocks of 1, 8, 64, ... segments, and each block is aggregated.
3. Any interval is the union of a few blocks of each size, all of which lie inside it.

The cost scales with the number of series rows and intervals, times the logarithm of the longest
interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.operators.running import (
    Accumulator,
    accumulate,
    join_probe_results,
    total,
)
from fillscope.scratch import checkpoint

BLOCK_KEYS = ("security_id", "block_size", "block_no")

_FAN_OUT = 8


class Segments:
    """A series split into segments at the endpoints of the intervals ``(start_time, end_time]``.

    Args:
        intervals: Distinct rows with a ``security_id`` and ``start_time`` before ``end_time``.
        series: Rows totally ordered by ``security_id``, ``timestamp`` and ``then_by``.
        carried: Additional running aggregates to add to each row, over its preceding rows.

    Attributes:
        timeline: The series rows and boundary rows that fall within at least one interval. Each
            has a ``segment`` number, and boundary rows are flagged ``is_cut``.
    """

    def __init__(
        self,
        intervals: DataFrame,
        series: DataFrame,
        start_time: Column,
        end_time: Column,
        then_by: Sequence[str] = (),
        carried: Mapping[str, Accumulator] | None = None,
    ):
        is_boundary = F.col("is_cut")
        counters = {
            "segment": total(is_boundary.cast("long")),
            "open_intervals": total("opened"),
        }
        events = series.withColumn("is_cut", F.lit(False)).unionByName(
            _segment_boundaries(intervals, start_time, end_time),
            allowMissingColumns=True,
        )
        # Rows stay partitioned by slice, and only per-slice summaries are shuffled again. Ordering
        # by every column makes both branches read the same columns, so they share one shuffle.
        value_cols = series.drop("security_id", "timestamp", *then_by).columns
        segmented_df = accumulate(
            events,
            {**counters, **(carried or {})},
            then_by=["is_cut", *then_by, *value_cols],
            inclusive=False,
        )
        is_in_interval = F.col("open_intervals") > 0
        segmented_df = checkpoint(segmented_df.filter(is_boundary | is_in_interval))
        self.timeline = segmented_df.filter(is_in_interval).drop(
            "opened", "open_intervals"
        )

        bounds = {"first_segment": start_time, "end_segment": end_time}
        self._columns = intervals.columns
        self._spans = checkpoint(
            join_probe_results(
                intervals,
                segmented_df.filter(is_boundary),
                F.col("segment") + 1,
                bounds,
            )
        )
        max_span = self._spans.agg(
            F.max(F.col("end_segment") - F.col("first_segment"))
        ).first()[0]
        self._sizes = [1]
        while self._sizes[-1] * _FAN_OUT <= (max_span or 1):
            self._sizes.append(self._sizes[-1] * _FAN_OUT)

    def interval_blocks(self) -> DataFrame:
        """Explode each interval into one row per block in its decomposition."""
        blocks = F.concat(*map(_covering_blocks, self._sizes))
        return self._spans.select(*self._columns, F.inline(blocks))

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per block that contains its ``segment``."""
        blocks = (
            _block_struct(size, F.floor(F.col("segment") / size))
            for size in self._sizes
        )
        return df.select("*", F.inline(F.array(*blocks)))


def _segment_boundaries(
    intervals: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    endpoints = F.array(
        F.struct(start_time.alias("timestamp"), F.lit(1).alias("opened")),
        F.struct(end_time.alias("timestamp"), F.lit(-1).alias("opened")),
    )
    return (
        intervals.select("security_id", F.inline(endpoints))
        .groupBy("security_id", "timestamp")
        .agg(F.sum("opened").alias("opened"), F.lit(True).alias("is_cut"))
    )


def _block_struct(size: int, block_no: Column) -> Column:
    return F.struct(
        F.lit(size).cast("long").alias("block_size"), block_no.alias("block_no")
    )


def _covering_blocks(size: int) -> Column:
    """Return the blocks of ``size`` within a span that no larger block within it covers."""

    def get_block_bounds(block_size: int) -> tuple[Column, Column]:
        start = F.col("first_segment") / block_size
        end = F.col("end_segment") / block_size
        return F.ceil(start), F.floor(end)

    def build_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    start, end = get_block_bounds(size)
    parent_start, parent_end = get_block_bounds(size * _FAN_OUT)
    edge_blocks = F.concat(
        build_range(start, parent_start * _FAN_OUT),
        build_range(parent_end * _FAN_OUT, end),
    )
    block_numbers = F.when(parent_start < parent_end, edge_blocks).otherwise(
        build_range(start, end)
    )
    return F.transform(block_numbers, lambda block_no: _block_struct(size, block_no))
