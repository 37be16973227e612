"""Ranking and sampling within groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike
from fillscope.operators.lookup import lookup_join
from fillscope.scratch import checkpoint

_MAX_COPIES_PER_ROW = 10_000
_HASH_BUCKET_BITS = 12


def top_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group by descending ``value_col``, including ties.

    The rank is added as ``rank_col``. Only distinct values are ranked, and each task emits at most
    its local top ``k``, so large numbers of ties do not cause skew.
    ``df`` is read twice. Null keys form their own groups.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    rank_window = Window.partitionBy("_group").orderBy(F.desc(value_col))
    top_values = (
        keyed_df.groupBy("_group", value_col)
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .withColumn(rank_col, F.sum("count").over(rank_window) - F.col("count") + 1)
        .filter(F.col(rank_col) <= k)
        .select("_group", value_col, F.col(rank_col).cast("int"))
    )
    return lookup_join(keyed_df, top_values, ["_group", value_col]).select(
        *df.columns, rank_col
    )


def bucket_offsets(df: DataFrame, group_col: str, bucket_col: str) -> DataFrame:
    """For each bucket of a group, count the rows in the preceding buckets and in the whole group.

    Adding ``rows_before`` to a rank within the bucket gives the rank within the group.
    """
    cumulative_window = Window.partitionBy(group_col).orderBy(bucket_col)
    return (
        df.groupBy(group_col, bucket_col)
        .count()
        .select(
            group_col,
            bucket_col,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(Window.partitionBy(group_col)).alias("group_size"),
        )
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copies``, the count of identical rows, and ``copy_no``, a 1-based index among them.

    Duplicates are aggregated to counts before the shuffle and exploded again after it, in chunks
    that are distributed across tasks.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first_copy")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), copies, F.lit(_MAX_COPIES_PER_ROW))),
        )
        .repartition(*df.columns, "_first_copy")
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _MAX_COPIES_PER_ROW - 1, copies)
                )
            ),
        )
        .drop("_first_copy")
    )


def row_hash(columns: Sequence[ColumnLike]) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def stratified_sample(
    df: DataFrame, keys: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / one_in)`` of each group's ``n`` rows.

    Each row is hashed on the seed, its values and its duplicate index, and the rows with the lowest
    hashes are selected, so the sample is deterministic for a given seed and input. Hashes are first
    bucketed by their leading bits, and only buckets that contribute to the sample are sorted.
    ``sample_weight`` is the number of input rows that each sampled row represents.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    unique_key = [*df.columns, "copy_no"]
    hashed_df = checkpoint(
        number_duplicates(df)
        .withColumn("_group", F.struct(*keys))
        .withColumn("_ticket", row_hash([F.lit(seed).cast("long"), *unique_key]))
        .withColumn("_bucket", F.shiftright("_ticket", 64 - _HASH_BUCKET_BITS))
    )
    selected_buckets = (
        bucket_offsets(hashed_df, "_group", "_bucket")
        .withColumn("quota", F.ceil(F.col("group_size") / one_in))
        .filter(F.col("rows_before") < F.col("quota"))
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy(
        "_ticket", *unique_key
    )
    return (
        lookup_join(hashed_df, selected_buckets, ["_group", "_bucket"])
        .withColumn("_place", F.col("rows_before") + F.row_number().over(bucket_window))
        .filter(F.col("_place") <= F.col("quota"))
        .select(
            *df.columns, (F.col("group_size") / F.col("quota")).alias("sample_weight")
        )
    )
