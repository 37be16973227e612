"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null
from fillscope.operators.lookup import lookup_join
from fillscope.scratch import checkpoint


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Iteratively remove values more than ``num_stddevs`` standard deviations from the group mean.

    The result has a row per group with its ``value_count``, the number of iterations that removed
    values (``trim_count``), and the ``kept_count``, ``mean``, ``stddev``, ``low`` and ``high`` of
    the remaining values. Rows with a null key or value are ignored.

    The remaining values always form a range, so that row is all the state a group needs. Each
    iteration is one aggregation over the unconverged groups, and no group is ever collected.
    """
    if num_stddevs < 1:
        raise ValueError(
            f"Clipping at {num_stddevs} deviations could remove every value"
        )

    def is_outlier(col_name: str) -> Column:
        return F.abs(F.col(col_name) - F.col("mean")) > num_stddevs * F.col("stddev")

    statistics = [
        F.count("*").alias("kept_count"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("stddev"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    ]
    has_outliers = (F.col("low") < F.col("high")) & (
        is_outlier("low") | is_outlier("high")
    )
    values = checkpoint(
        df.select(*keys, value_col).filter(all_not_null(*keys, value_col))
    )
    state = checkpoint(
        values.groupBy(*keys).agg(
            F.count("*").alias("value_count"), F.lit(0).alias("trim_count"), *statistics
        )
    )
    while not state.filter(has_outliers).isEmpty():
        trimmed = (
            lookup_join(values, state.filter(has_outliers), keys)
            .filter(
                F.col(value_col).between(F.col("low"), F.col("high"))
                & ~is_outlier(value_col)
            )
            .groupBy(
                *keys, "value_count", (F.col("trim_count") + 1).alias("trim_count")
            )
            .agg(*statistics)
        )
        state = checkpoint(
            state.filter(~has_outliers).unionByName(trimmed).hint("rebalance")
        )
    return state
