"""Cluster securities into liquidity tiers, so that costs can be compared among peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import (
    finite_or_null,
    all_not_null,
    zero_if_null,
    all_positive,
)
from fillscope.functions.prices import is_two_sided, spread_pct
from fillscope.scratch import checkpoint

_FEATURE_COLUMNS = ("quote_count", "mean_volume", "mean_spread")

# A log feature with a standard deviation below this is constant apart from rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def liquidity_profiles(quotes: DataFrame, min_quotes: int = 10) -> DataFrame:
    """Return the quote count, mean volume and mean spread of each security."""
    return (
        quotes.filter(
            all_not_null("security_id") & is_two_sided() & all_positive("volume")
        )
        .groupBy("security_id")
        .agg(
            F.count("*").alias("quote_count"),
            F.avg("volume").alias("mean_volume"),
            F.avg(spread_pct()).alias("mean_spread"),
        )
        .filter((F.col("quote_count") >= min_quotes) & all_positive("mean_spread"))
    )


def _standardized_logs(profiles: DataFrame) -> list[Column]:
    """Return the logarithm of each non-constant feature, scaled to mean 0 and variance 1."""
    logs = [finite_or_null(F.ln(column)) for column in _FEATURE_COLUMNS]
    moments = profiles.agg(
        *(F.array(F.avg(log), F.stddev_pop(log)) for log in logs)
    ).first()
    return [
        zero_if_null((log - mean) / stddev)
        for log, (mean, stddev) in zip(logs, moments, strict=True)
        if stddev is not None and stddev > _ZERO_VARIANCE_TOLERANCE
    ]


def liquidity_clusters(quotes: DataFrame, tiers: int = 3, seed: int = 0) -> DataFrame:
    """Assign a ``tier`` to each row of :func:`liquidity_profiles`. Tier 1 has the tightest spreads.

    Tiers are k-means clusters of the standardized logarithms of the three features.
    """
    profiles = checkpoint(
        liquidity_profiles(quotes).sortWithinPartitions("security_id")
    )
    features = _standardized_logs(profiles)
    if not features:
        return profiles.withColumn("tier", F.lit(1))
    assembled = profiles.withColumn("features", array_to_vector(F.array(*features)))
    clustered = (
        KMeans(k=tiers, seed=seed, maxIter=100).fit(assembled).transform(assembled)
    )
    spreads = dict(clustered.groupBy("prediction").agg(F.avg("mean_spread")).collect())
    tier = F.array_position(
        F.lit(sorted(spreads, key=spreads.get)), F.col("prediction")
    )
    return clustered.select(*profiles.columns, tier.cast("int").alias("tier"))
