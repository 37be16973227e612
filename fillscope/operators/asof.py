"""As-of joins: look up the latest row of a time series at or before a given time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, all_not_null
from fillscope.functions.times import date_of, epoch_second
from fillscope.operators.running import (
    IS_PROBE,
    accumulate,
    join_probe_results,
    last_seen,
    with_probes,
)
from fillscope.operators.slices import (
    BY_SECURITY,
    BY_SECURITY_DAY,
    SLICE,
    SLICE_SECONDS,
    Slices,
)


def asof_join(
    df: DataFrame,
    series: DataFrame,
    lookup_times: Mapping[str, ColumnLike],
    *,
    keys: Sequence[str] = BY_SECURITY,
    tolerance: int | None = None,
) -> DataFrame:
    """Join every row to the latest row of ``series`` at or before each of its lookup times.

    Args:
        df: The left side. Each row is returned once, with a struct column per lookup time that
            holds the match's ``timestamp`` and value columns, or null if there is no match.
        series: Must be unique on ``keys`` and ``timestamp``. Its other columns are the values.
            A row still matches if its values are null.
        lookup_times: Maps each output column name to the time to look up. All lookups share one
            pass over the series.
        keys: The equi-join keys. Null keys never match.
        tolerance: The maximum age of a match, after truncating both times to whole seconds.
            Unlimited by default.
    """
    timeline = with_probes(series, df, lookup_times, keys)
    value_cols = [name for name in series.columns if name not in keys]
    series_record = F.when(~F.col(IS_PROBE), F.struct(*value_cols))
    if tolerance is None:
        probes = accumulate(
            timeline,
            {"match": last_seen(series_record)},
            keys=keys,
            then_by=[IS_PROBE],
            keep=F.col(IS_PROBE),
        )
        return join_probe_results(df, probes, "match", lookup_times, keys)

    if tolerance < 0:
        raise ValueError(f"The tolerance must not be negative, got {tolerance}")
    # Replicate rows near the end of a slice into the next one, so no state has to cross slices.
    slice_width = max(SLICE_SECONDS, tolerance)
    second = epoch_second("timestamp")
    last_valid_second = second + F.when(F.col(IS_PROBE), 0).otherwise(tolerance)
    slice_ids = F.sequence(
        F.floor(second / slice_width), F.floor(last_valid_second / slice_width)
    )
    probes = (
        timeline.withColumn(SLICE, F.explode(slice_ids))
        .withColumn(
            "match",
            F.last(series_record, ignorenulls=True).over(
                Slices(keys, [IS_PROBE]).so_far
            ),
        )
        .filter(
            F.col(IS_PROBE) & (second - epoch_second("match.timestamp") <= tolerance)
        )
    )
    return join_probe_results(df, probes, "match", lookup_times, keys)


def daily_lookup(df: DataFrame, daily: DataFrame, lookup_time: ColumnLike) -> DataFrame:
    """Look up daily metrics for each distinct security and date in ``df``.

    ``daily`` has one row per ``security_id`` and ``trade_date``. The result has the same keys and
    two structs of its other columns: ``same_day``, and ``previous_day`` from the security's latest
    earlier date, however old. With one row per day, a security's history fits in a single task.
    """
    metrics = F.struct(*(name for name in daily.columns if name not in BY_SECURITY_DAY))
    requested_keys = df.select(
        "security_id", date_of(lookup_time).alias("trade_date")
    ).distinct()
    prior_days_window = (
        Window.partitionBy("security_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.select(*BY_SECURITY_DAY, metrics.alias("same_day"))
        .join(
            requested_keys.withColumn("asked", F.lit(True)),
            list(BY_SECURITY_DAY),
            "full",
        )
        .filter(all_not_null(*BY_SECURITY_DAY))
        .withColumn(
            "previous_day", F.last("same_day", ignorenulls=True).over(prior_days_window)
        )
        .filter("asked")
        .drop("asked")
    )
