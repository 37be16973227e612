"""Helpers for data skew, where a single hot key may account for a large share of all rows."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike
from fillscope.session import shuffle_partitions

SALT = "lane"

# Fewer salt buckets than this would be distributed unevenly across partitions.
_MIN_SALT_BUCKETS = 64
_BINS_PER_DOUBLING = 8


def with_salt(df: DataFrame, *hash_columns: ColumnLike) -> DataFrame:
    """Add a salt column with at least one bucket per shuffle partition.

    The salt is a hash of ``hash_columns``, which should vary within a key.
    """
    num_buckets = F.lit(max(_MIN_SALT_BUCKETS, shuffle_partitions(df.sparkSession)))
    return df.withColumn(SALT, F.pmod(F.hash(*hash_columns), num_buckets))


def aggregate_salted(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate salted rows by key, and collect each key's distinct salts in ``lanes``."""
    salts = F.collect_set(SALT).alias("lanes")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.groupBy(*keys).agg(salts, *agg_exprs)


def explode_salts(summary: DataFrame) -> DataFrame:
    """Explode a summary to one row per salt in use, so that only repeated keys are replicated."""
    return summary.withColumn(SALT, F.explode("lanes")).drop("lanes")


def salted_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their per-key summary on ``keys`` and the salt."""
    return df.join(explode_salts(summary), [*keys, SALT], how)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count``.

    The cutoff comes from a histogram of the counts, which avoids sorting the rows. Rows with equal
    counts are either all included or all excluded.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    total_rows, predicate = 0, F.lit(False)
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        total_rows += bin_size
        if total_rows > limit:
            break
        predicate = count_bin >= bin_id
    return counts.filter(predicate).toArrow()
