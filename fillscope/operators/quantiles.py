"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, as_column, all_not_null
from fillscope.operators.lookup import lookup_join

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values of each group.

    Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here a
    sketch first brackets each quantile of a large group. Values outside the brackets are clamped to
    a bracket boundary, which preserves ranks inside the brackets and lets partial aggregation merge
    them before the shuffle. One task then sorts about ``6 / accuracy`` of a group per quantile.

    ``df`` is read twice. The result has ``keys``, ``value_count`` and a column for each entry of
    ``quantiles``. Null keys form their own groups.
    """
    values = df.select(F.struct(*keys).alias("group"), as_column(value).alias("value"))
    clamped = _collapse_outside_brackets(
        values.filter(all_not_null("value")), sorted(quantiles.values()), accuracy
    )
    running_window = Window.partitionBy("group").orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        clamped.groupBy("group", "value")
        .count()
        .withColumn("last_position", F.sum("count").over(running_window))
        .withColumn("value_count", F.sum("count").over(group_window))
        .groupBy("group", "value_count")
        .agg(
            *(
                _interpolate_quantile(level).alias(name)
                for name, level in quantiles.items()
            )
        )
        .select("group.*", "value_count", *quantiles)
    )


def _collapse_outside_brackets(
    values: DataFrame, levels: Sequence[float], accuracy: int
) -> DataFrame:
    # The sketch's relative rank error is at most 1 / accuracy. In a group of over 2 * accuracy
    # values, the rest of the margin covers the two adjacent values used for interpolation.
    margin = 3 / accuracy
    bound_levels = [
        bound for p in levels for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    brackets = (
        values.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("value", bound_levels, accuracy).alias("edges"),
        )
        .filter(F.col("size") > 2 * accuracy)
    )
    value, bounds = F.col("value"), F.col("edges")
    capped = (
        F.when(value >= bounds[i], F.least(value, bounds[i + 1]))
        for i in range(0, len(bound_levels), 2)
    )
    return lookup_join(values, brackets, ["group"], "left").select(
        "group", F.coalesce(F.greatest(bounds[0], *capped), value).alias("value")
    )


def _interpolate_quantile(level: float) -> Column:
    position = 1 + level * (F.col("value_count") - 1)
    lower, upper = (
        F.min(F.when(F.col("last_position") >= rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
