"""Ordered computations over a time series, partitioned into time slices that run in parallel.

``Window.partitionBy("security_id")`` sorts a whole security in one task, and the busiest security
can hold a third of all quotes. To avoid this skew, each series is split into five-minute slices:

1. Each slice is scanned independently.
2. The last rows of the slices, at most 288 a day for each series, are scanned in order.
3. The state carried over from the preceding slices is attached to each slice's rows.

Callers reduce their input to one row per timestamp first, so duplicates cannot inflate a slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null
from fillscope.functions.times import floor_timestamp

BY_SECURITY = ("security_id",)
BY_SECURITY_DAY = ("security_id", "trade_date")

SLICE_SECONDS = 300
SLICE = "slice_start"
INHERITED = "inherited"

_IS_SLICE_END = "_closes_slice"
_STAYS_IN = "_stays_in_slice"


class Slices:
    """Window specs for scanning series partitioned by ``keys`` and ordered by ``timestamp``.

    Attributes:
        inside: Ordered window over the rows of one slice.
        so_far: ``inside``, framed from the slice's first row through the current row.
        across: Ordered window over the last row of each slice in a series. Only valid in
            :meth:`inherit`.
        earlier: ``across``, framed up to but not including the current slice.
    """

    def __init__(
        self, keys: Sequence[str], then_by: Sequence[str] = (), backward: bool = False
    ):
        sort_order = F.desc if backward else F.asc
        self._slice_keys = [*keys, SLICE]
        self.inside = Window.partitionBy(*keys, SLICE).orderBy(
            sort_order("timestamp"), *then_by
        )
        self.so_far = self.inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.across = Window.partitionBy(*keys, _STAYS_IN).orderBy(sort_order(SLICE))
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

    def inherit(
        self, df: DataFrame, exprs: Mapping[str, Column], keep: Column | None = None
    ) -> DataFrame:
        """Add an ``inherited`` struct to each row, with ``exprs`` evaluated on its slice's last row.

        ``exprs`` can reference other slices through the ``across`` and ``earlier`` windows. With
        ``keep``, rows are filtered right after the scan and the few that remain are shuffled along
        with the last rows. Without it, all rows stay in their partitions and the per-slice values
        are joined to them.
        """
        df = df.filter(all_not_null(*self._slice_keys))
        flagged_df = df.withColumn(
            _IS_SLICE_END, F.lead("timestamp").over(self.inside).isNull()
        )
        # Only the last row of each slice is partitioned by series. The rest stay partitioned by slice.
        flagged_df = flagged_df.withColumn(
            _STAYS_IN, F.when(~F.col(_IS_SLICE_END), F.col(SLICE))
        )
        carry_over = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
        if keep is None:
            slice_states = flagged_df.filter(_IS_SLICE_END).select(
                *self._slice_keys, carry_over.alias(INHERITED)
            )
            return df.join(slice_states, self._slice_keys)
        slice_end_window = Window.partitionBy(*self._slice_keys).orderBy(
            F.desc(_IS_SLICE_END)
        )
        return (
            flagged_df.filter(keep | F.col(_IS_SLICE_END))
            .withColumn(INHERITED, carry_over)
            .withColumn(INHERITED, F.first(INHERITED).over(slice_end_window))
            .filter(keep)
            .drop(_IS_SLICE_END, _STAYS_IN)
        )


def with_slice_start(df: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``slice_start``, each row's timestamp floored to a multiple of ``slice_seconds``."""
    return df.withColumn(SLICE, floor_timestamp("timestamp", slice_seconds))
