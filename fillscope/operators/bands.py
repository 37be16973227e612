"""Band joins between rows and the quotes within a few whole seconds of them.

Spark would evaluate such a range condition on every pair within a security. Adding a time bucket
to the join key avoids that, and also distributes a heavily quoted security across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike
from fillscope.functions.times import floor_timestamp, epoch_second, from_epoch_second
from fillscope.operators.asof import asof_join
from fillscope.operators.slices import BY_SECURITY

TIME_BUCKET = "_cell"


@dataclass(frozen=True)
class Band:
    """An inclusive range of whole seconds, offset ``first`` to ``last`` from a row's ``anchor``.

    The anchor is truncated to the second. Negative offsets look back.
    """

    anchor: ColumnLike
    first: int
    last: int

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The band from {self.first} to {self.last} seconds is empty"
            )

    @property
    def width(self) -> int:
        """The width of the band in seconds."""
        return self.last - self.first + 1

    def start(self) -> Column:
        """Return the inclusive start timestamp of each row's band."""
        return from_epoch_second(epoch_second(self.anchor) + self.first)

    def end(self) -> Column:
        """Return the exclusive end timestamp of each row's band."""
        return from_epoch_second(epoch_second(self.anchor) + (self.last + 1))

    def cells(self, bucket_seconds: int) -> Column:
        """Return an array of the IDs of the time buckets that the band overlaps.

        A bucket's ID times ``bucket_seconds`` is the epoch second at which it starts.
        """
        second = epoch_second(self.anchor)
        return F.sequence(
            *(
                F.floor((second + offset) / bucket_seconds)
                for offset in (self.first, self.last)
            )
        )


def explode_to_time_buckets(
    df: DataFrame, bands: Sequence[Band], bucket_seconds: int
) -> DataFrame:
    """Explode rows over the buckets their bands overlap, with bucket starts in ``TIME_BUCKET``."""
    bucket_id = F.explode(
        F.concat(*(F.coalesce(band.cells(bucket_seconds), F.array()) for band in bands))
    )
    return df.withColumn(TIME_BUCKET, bucket_id).withColumn(
        TIME_BUCKET, from_epoch_second(F.col(TIME_BUCKET) * bucket_seconds)
    )


def with_time_bucket(quotes: DataFrame, bucket_seconds: int) -> DataFrame:
    """Add the start of each timestamped quote's time bucket as ``TIME_BUCKET``."""
    return quotes.withColumn(TIME_BUCKET, floor_timestamp("timestamp", bucket_seconds))


def band_join(
    df: DataFrame, quotes: DataFrame, band: Band, keys: Sequence[str] = BY_SECURITY
) -> DataFrame:
    """Join each row to the quotes in its band. The two sides must share no columns except ``keys``.

    Time buckets are as wide as the band, so each row is exploded into at most two of them.
    """
    bounded = df.withColumns({"_start": band.start(), "_end": band.end()})
    exploded = explode_to_time_buckets(bounded, [band], band.width)
    joined = exploded.join(with_time_bucket(quotes, band.width), [*keys, TIME_BUCKET])
    if band.width > 1:
        quote_time = F.col("timestamp")
        joined = joined.filter(
            (quote_time >= F.col("_start")) & (quote_time < F.col("_end"))
        )
    return joined.drop("_start", "_end", TIME_BUCKET)


def first_timestamp_per_second(
    quotes: DataFrame, keys: Sequence[str] = BY_SECURITY
) -> DataFrame:
    """Return the earliest quote timestamp per key and whole second.

    This is enough to determine which second holds the latest quote at or before any given time.
    """
    return (
        quotes.groupBy(*keys, floor_timestamp("timestamp", 1).alias("second"))
        .agg(F.min("timestamp").alias("timestamp"))
        .drop("second")
    )


def closest_second_join(
    df: DataFrame,
    quotes: DataFrame,
    anchor: str,
    tolerance: int,
    keys: Sequence[str] = BY_SECURITY,
) -> DataFrame:
    """Join each row to all quotes in the latest second that has a quote at or before ``anchor``.

    Quotes after the anchor are excluded, and the second may be at most ``tolerance`` before the
    anchor's. This is equivalent to ranking a backward band join and keeping rank 1 with ties, but
    finds the second first, so rows are never joined to quotes from other seconds.
    """
    matched = asof_join(
        df,
        first_timestamp_per_second(quotes, keys),
        {"_opening": anchor},
        keys=keys,
        tolerance=tolerance,
    )
    return (
        band_join(matched, quotes, Band("_opening.timestamp", 0, 0), keys)
        .filter(F.col("timestamp") <= F.col(anchor))
        .drop("_opening")
    )
