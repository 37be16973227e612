"""Scan-time pruning and pre-aggregation of quotes for a given set of orders.

There are far fewer orders than quotes, and most analyses need only a few seconds around each order.
Spark cannot infer that from a time predicate, and would shuffle the whole quote history. Instead,
the relevant seconds are hashed into a broadcast bitmap, capped at about two million words. More
orders only cause more hash collisions, and these false positives never change a result.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, all_not_null, zero_if_null
from fillscope.functions.times import epoch_second, from_epoch_second, previous_instant
from fillscope.operators.bands import (
    TIME_BUCKET,
    Band,
    with_time_bucket,
    explode_to_time_buckets,
)
from fillscope.operators.days import filter_time_range
from fillscope.scratch import checkpoint

_WORD_BITS = 64
_BITMAP_WORDS = 2**21

_CELLS_PER_BAND = 4

# Maximum time buckets per interval. They are held in one array, so buckets are widened to fit.
_MOST_CELLS = 2**16

# A Bloom filter block with this many words and keys has a false positive rate of about 1%.
_BLOCK_WORDS = 8
_BLOCK_KEYS = 48


def prune_quotes_by_bands(
    quotes: DataFrame, rows: DataFrame, *bands: Band, for_reuse: bool = False
) -> DataFrame:
    """Keep all quotes within a band of any row for the same security, plus a few false positives.

    The bands' overall time range enables data skipping if quotes have a ``trade_date``, and the
    bitmap filters within that range. The bitmap is skipped if there are enough rows to saturate it.

    With ``for_reuse`` the result is materialized eagerly, so the quotes are scanned once however
    often it is read. If the bitmap is skipped in that case, a semi join on the required time
    buckets replaces it.
    """
    band_starts = (epoch_second(F.min(band.anchor)) + band.first for band in bands)
    band_ends = (epoch_second(F.max(band.anchor)) + band.last for band in bands)
    row_count, earliest, latest = rows.agg(
        F.count("*"),
        F.array_min(F.array(*band_starts)),
        F.array_max(F.array(*band_ends)),
    ).first()
    if earliest is None:
        return quotes.limit(0)

    start, end = (from_epoch_second(F.lit(second)) for second in (earliest, latest + 1))
    pruned = filter_time_range(quotes, start, previous_instant(end))
    bucket_seconds = max(1, max(band.width for band in bands) // _CELLS_PER_BAND)
    buckets_per_row = sum(ceil((band.width - 1) / bucket_seconds) + 1 for band in bands)
    build_df = explode_to_time_buckets(rows, bands, bucket_seconds)
    bucket_keys = ["security_id", TIME_BUCKET]
    if row_count * buckets_per_row <= _WORD_BITS * _BITMAP_WORDS // 2:
        pruned = _with_bitmap_lookup(
            with_time_bucket(pruned, bucket_seconds), build_df, F.hash(*bucket_keys)
        ).filter(_is_bit_set())
    elif for_reuse:
        pruned = with_time_bucket(pruned, bucket_seconds).join(
            build_df.select(*bucket_keys).distinct(), bucket_keys, "left_semi"
        )
    pruned = pruned.select(*quotes.columns)
    return checkpoint(pruned) if for_reuse else pruned


def prune_quotes_by_intervals(
    quotes: DataFrame, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Keep all quotes within any closed interval for the same security, plus a few false positives.

    ``intervals`` are read twice, and none may be null or reversed. Time buckets are sized so that
    an interval covers only a few on average, however long the intervals are.
    """
    start_second = epoch_second(start)
    end_second = epoch_second(end)
    length = end_second - start_second + 1
    mean_length, max_length = intervals.agg(F.avg(length), F.max(length)).first()
    if max_length is None:
        return quotes.limit(0)

    bucket_seconds = ceil(max(mean_length / _CELLS_PER_BAND, max_length / _MOST_CELLS))
    bucket_ids = F.sequence(
        F.floor(start_second / bucket_seconds), F.floor(end_second / bucket_seconds)
    )
    build_df = intervals.withColumn(TIME_BUCKET, F.explode(bucket_ids))
    bucketed = quotes.withColumn(
        TIME_BUCKET, F.floor(epoch_second("timestamp") / bucket_seconds)
    )
    return prefilter_by_keys(bucketed, build_df, ["security_id", TIME_BUCKET]).drop(
        TIME_BUCKET
    )


def prefilter_by_keys(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose ``keys`` occur in ``build_df``, plus a few false positives.

    ``rows`` are not shuffled. Key types must match on both sides. The last key is a non-null
    sequential ID, such as a bucket ID, so that consecutive values occupy few bitmap words.
    """
    *prefix_keys, sequence_key = keys
    word_hash = F.hash(*prefix_keys, F.shiftright(sequence_key, 6)).cast("long")
    with_bits = _with_bitmap_lookup(
        rows, build_df, word_hash * _WORD_BITS + F.pmod(sequence_key, _WORD_BITS)
    )
    return with_bits.filter(_is_bit_set()).select(*rows.columns)


def aggregate_quotes_between(
    quotes: DataFrame,
    rows: DataFrame,
    moments: Iterable[ColumnLike],
    aggregates: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate runs of a security's quotes between the lookup times (``moments``) of ``rows``.

    Each run becomes one row, or one per value of ``group_cols``, with its latest ``timestamp``. No
    run spans a lookup time, so running aggregates at those times are unchanged. Within a second
    that contains a lookup time, each distinct timestamp forms its own run.
    """
    second = F.col("_second")
    # Adjacent seconds share a bitmap word, so the count of its remaining set bits identifies a run.
    block = F.shiftright(second, 6)
    bit_position = F.hash("security_id", block).cast("long") * _WORD_BITS + F.pmod(
        second, _WORD_BITS
    )
    build_df = rows.withColumn(
        "_second", F.explode(F.array(*map(epoch_second, moments)))
    )
    valid_quotes = quotes.filter(all_not_null("security_id", "timestamp"))
    run_id = block * _WORD_BITS + F.bit_count("_bits_ahead")
    exact_timestamp = F.when(_is_bit_set(), F.col("timestamp"))
    return (
        _with_bitmap_lookup(
            valid_quotes.withColumn("_second", epoch_second("timestamp")),
            build_df,
            bit_position,
        )
        .groupBy(
            run_id.alias("_run"),
            "security_id",
            exact_timestamp.alias("_instant"),
            *group_cols,
        )
        .agg(F.max("timestamp"), *aggregates.values())
        .drop("_run", "_instant")
        .toDF("security_id", *group_cols, "timestamp", *aggregates)
    )


def split_by_keys(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` may occur in ``build_df`` and definite non-matches.

    ``rows`` are not shuffled. Key types must match on both sides, and the comparison is null-safe.

    Each build-side key sets a bit in every word of one block of a broadcast Bloom filter. The
    filter grows with ``build_df``, which is read twice, to keep the false positive rate constant.
    It is capped at ``_BITMAP_WORDS`` blocks, enough for a hundred million keys.
    """
    num_blocks = min(build_df.count() // _BLOCK_KEYS + 1, _BITMAP_WORDS)
    digest = F.xxhash64(*keys)
    block_id = F.pmod(F.hash("_digest"), F.lit(num_blocks))
    bit_offsets = {
        f"_word{i}": F.shiftright("_digest", 6 * i)
        .bitwiseAND(_WORD_BITS - 1)
        .cast("int")
        for i in range(_BLOCK_WORDS)
    }
    word_aggs = (
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(word)
        for word, bit in bit_offsets.items()
    )
    # Repartition before aggregating, or every task would shuffle its own copy of nearly all blocks.
    hashes = build_df.select(digest.alias("_digest")).withColumn("_block", block_id)
    bloom_filter = checkpoint(
        hashes.repartition("_block").groupBy("_block").agg(*word_aggs)
    )

    hashed_rows = rows.withColumn("_digest", digest).withColumn("_block", block_id)
    with_bits = hashed_rows.join(F.broadcast(bloom_filter), "_block", "left")
    all_bits_set = reduce(
        and_, (F.bit_get(word, bit).eqNullSafe(1) for word, bit in bit_offsets.items())
    )
    candidates = with_bits.filter(all_bits_set)
    unmatched = with_bits.filter(~all_bits_set)
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def _with_bitmap_lookup(
    quotes: DataFrame, build_df: DataFrame, bit_position: Column
) -> DataFrame:
    """Build a bitmap from each ``build_df`` row's ``bit_position`` and probe it for each quote.

    ``_bits_ahead`` is the quote's bitmap word, shifted right so that its own bit is the lowest.
    """
    index_cols = {
        "_word": F.shiftright(bit_position, 6).bitwiseAND(_BITMAP_WORDS - 1),
        "_bit": bit_position.bitwiseAND(_WORD_BITS - 1).cast("int"),
    }
    bitmap = (
        build_df.withColumns(index_cols)
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    return (
        quotes.withColumns(index_cols)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(
            "_bits_ahead", zero_if_null(F.expr("shiftrightunsigned(_bits, _bit)"))
        )
    )


def _is_bit_set() -> Column:
    return F.col("_bits_ahead").bitwiseAND(1) == 1
