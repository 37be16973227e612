"""Running aggregates over a time series, and point-in-time lookups of their values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import (
    ColumnLike,
    as_column,
    all_not_null,
    zero_if_null,
)
from fillscope.operators.slices import (
    BY_SECURITY,
    INHERITED,
    SLICE,
    Slices,
    with_slice_start,
)

IS_PROBE = "is_probe"

_PROBE_TIME = "_moment"


@dataclass(frozen=True)
class Accumulator:
    """An aggregate that can be computed slice by slice.

    Attributes:
        value: The expression to aggregate. Nulls are ignored.
        fold: The aggregate function to apply over a window.
        merge: Combines the aggregate of all preceding slices with the running aggregate of the
            current slice.
    """

    value: ColumnLike
    fold: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnLike) -> Accumulator:
    """Return an accumulator for the running sum, which is zero until the first non-null value."""
    return Accumulator(
        value,
        F.sum,
        lambda previous, current: zero_if_null(previous) + zero_if_null(current),
    )


def lowest(value: ColumnLike) -> Accumulator:
    """Return an accumulator for the running minimum."""
    return Accumulator(value, F.min, F.least)


def highest(value: ColumnLike) -> Accumulator:
    """Return an accumulator for the running maximum."""
    return Accumulator(value, F.max, F.greatest)


def last_seen(value: ColumnLike) -> Accumulator:
    """Return an accumulator for the last non-null value in scan order."""
    last_non_null = partial(F.last, ignorenulls=True)
    return Accumulator(
        value, last_non_null, lambda previous, current: F.coalesce(current, previous)
    )


def accumulate(
    series: DataFrame,
    accumulators: Mapping[str, Accumulator],
    *,
    keys: Sequence[str] = BY_SECURITY,
    then_by: Sequence[str] = (),
    backward: bool = False,
    inclusive: bool = True,
    keep: Column | None = None,
) -> DataFrame:
    """Add one column per accumulator, equivalent to a cumulative window partitioned by ``keys``.

    Args:
        series: Rows with non-null ``keys``, totally ordered by ``timestamp`` and ``then_by``.
            An existing slice column from ``with_slice_start`` is reused and retained, which
            avoids a shuffle on a second pass.
        accumulators: Accumulators keyed by output column name.
        keys: The partition columns that identify a series.
        then_by: Tie-breakers for rows with the same timestamp, always ascending.
        backward: Scan from the latest row to the earliest.
        inclusive: Whether the aggregate includes the current row.
        keep: Filter on the output. Rows that are filtered out are still aggregated.
    """
    slices = Slices(keys, then_by, backward)
    preceding_window = slices.inside.rowsBetween(Window.unboundedPreceding, -1)
    slice_aggs, carry_over_aggs, results = {}, {}, {}
    for name, accumulator in accumulators.items():
        inclusive_col = f"_{name}_through"
        partial_col = inclusive_col if inclusive else f"_{name}_before"
        slice_aggs[inclusive_col] = accumulator.fold(accumulator.value).over(
            slices.so_far
        )
        if not inclusive:
            slice_aggs[partial_col] = accumulator.fold(accumulator.value).over(
                preceding_window
            )
        carry_over_aggs[name] = accumulator.fold(inclusive_col).over(slices.earlier)
        results[name] = accumulator.merge(
            F.col(f"{INHERITED}.{name}"), F.col(partial_col)
        )
    sliced_df = series if SLICE in series.columns else with_slice_start(series)
    return slices.inherit(
        sliced_df.withColumns(slice_aggs), carry_over_aggs, keep
    ).select(
        *(name for name in series.columns if name not in results),
        *(result.alias(name) for name, result in results.items()),
    )


def with_probes(
    series: DataFrame,
    df: DataFrame,
    lookup_times: Mapping[str, ColumnLike],
    keys: Sequence[str] = BY_SECURITY,
) -> DataFrame:
    """Add an empty ``is_probe`` row to ``series`` per distinct key and lookup time in ``df``."""
    probe_time = F.explode(F.array(*lookup_times.values())).alias("timestamp")
    probes = (
        df.select(*keys, probe_time).filter(all_not_null(*keys, "timestamp")).distinct()
    )
    return (
        series.filter(all_not_null(*keys, "timestamp"))
        .withColumn(IS_PROBE, F.lit(False))
        .unionByName(probes.withColumn(IS_PROBE, F.lit(True)), allowMissingColumns=True)
    )


def join_probe_results(
    df: DataFrame,
    probes: DataFrame,
    result_col: ColumnLike,
    lookup_times: Mapping[str, ColumnLike],
    keys: Sequence[str] = BY_SECURITY,
) -> DataFrame:
    """Add one column per lookup time to ``df``, holding the matching probe's ``result_col``.

    Each row matches at most one probe, so many rows that share a lookup time produce an ordinary
    skewed equi-join, which adaptive query execution splits.
    """
    probe_results = probes.select(*keys, "timestamp", result_col)
    for name, lookup_time in lookup_times.items():
        df = (
            df.withColumn(_PROBE_TIME, as_column(lookup_time))
            .join(
                probe_results.toDF(*keys, _PROBE_TIME, name),
                [*keys, _PROBE_TIME],
                "left",
            )
            .select(*df.columns, name)
        )
    return df


def accumulate_at(
    df: DataFrame,
    series: DataFrame,
    lookup_times: Mapping[str, ColumnLike],
    accumulators: Mapping[str, Accumulator],
    *,
    keys: Sequence[str] = BY_SECURITY,
    backward: bool = False,
) -> DataFrame:
    """For each row of ``df``, aggregate ``series`` up to and including each of its lookup times.

    Returns one row per input row, with a struct per lookup time that has a field per accumulator.
    The struct is null if the lookup time or any key is null. With ``backward``, rows at or after
    the lookup time are aggregated instead. The cost is linear because the inputs are unioned and
    scanned in time order rather than range-joined.
    """
    is_probe = F.col(IS_PROBE)
    series_accumulators = {
        name: replace(
            accumulator, value=F.when(~is_probe, as_column(accumulator.value))
        )
        for name, accumulator in accumulators.items()
    }
    probes = accumulate(
        with_probes(series, df, lookup_times, keys),
        series_accumulators,
        keys=keys,
        then_by=[IS_PROBE],
        backward=backward,
        keep=is_probe,
    )
    return join_probe_results(df, probes, F.struct(*accumulators), lookup_times, keys)
