"""Unsupervised anomaly scoring and ranking of executions.

Each execution has five log-transformed features, centred per security. Its score is the Mahalanobis
distance from the bulk of all executions. This also detects multivariate outliers in which no single
feature is extreme, such as a tiny order that paid a large order's cost.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS
from fillscope.functions.columns import finite_or_null, zero_if_null, all_positive
from fillscope.functions.prices import post_trade_return
from fillscope.functions.times import seconds_between, add_seconds
from fillscope.models.pre_trade import log_pct
from fillscope.operators.lookup import lookup_join
from fillscope.operators.ranking import bucket_offsets
from fillscope.plans.arrival import with_touch
from fillscope.plans.spreads import quoted_executions
from fillscope.scratch import checkpoint

_ORDER_COLUMNS = ("security_id", "mic_exchange", "fulfill_time", "execution_price")
_MEASURES = ("cost", "order_size", "duration_seconds", "spread", "post_trade_move")

# Prior weight, in executions, for shrinking each security's mean towards the global mean. Without
# shrinkage, a security's only execution would always score as normal.
_PRIOR_ORDERS = 5

# The 99th percentile of the squared distance for five Gaussian features (chi-squared).
_INLIER_THRESHOLD = 15.09

_BUCKETS_PER_UNIT = 1000


def execution_anomaly_scores(
    quotes: DataFrame,
    orders: DataFrame,
    rules: DataFrame,
    horizon: int = HORIZON_SECONDS,
) -> DataFrame:
    """Score and rank every execution that has a touch, a positive price and a positive size.

    ``anomaly_rank`` 1 is the most anomalous, and equal scores share a rank. ``main_factor`` names
    the measure with the largest absolute z-score. Missing measures are treated as normal.
    """
    lookup_times = {"later_mid": add_seconds("order_end_time", horizon)}
    executions = quoted_executions(
        with_touch(quotes, orders, rules, also_at=lookup_times)
    )
    measures = executions.filter(all_positive("order_size")).withColumns(
        {
            "duration_seconds": seconds_between("order_start_time", "order_end_time"),
            "post_trade_move": post_trade_return("mid_price", "later_mid"),
        }
    )
    features = _with_features(checkpoint(measures.select(*_ORDER_COLUMNS, *_MEASURES)))

    # Extreme outliers inflate the covariance, which masks them, so refit on the inliers only.
    initial_distance, _ = _fit_mahalanobis(features)
    distance, main_factor = _fit_mahalanobis(
        features.filter(initial_distance <= _INLIER_THRESHOLD**0.5)
    )
    scored = features.select(
        *_ORDER_COLUMNS,
        *_MEASURES,
        distance.alias("anomaly_score"),
        main_factor.alias("main_factor")
    )
    return _with_anomaly_rank(checkpoint(scored))


def _with_features(df: DataFrame) -> DataFrame:
    """Add the feature array ``traits``: each log measure minus the security's shrunk mean."""
    logs = [
        finite_or_null(log)
        for log in (
            log_pct("cost"),
            F.ln("order_size"),
            F.asinh("duration_seconds"),
            log_pct("spread"),
            log_pct("post_trade_move"),
        )
    ]
    global_means = df.agg(*(zero_if_null(F.avg(log)) for log in logs)).first()
    shrunk_means = (
        (zero_if_null(F.sum(log)) + _PRIOR_ORDERS * mean)
        / (F.count(log) + _PRIOR_ORDERS)
        for log, mean in zip(logs, global_means, strict=True)
    )
    baselines = df.groupBy("security_id").agg(F.array(*shrunk_means).alias("usual"))
    features = F.array(
        *(zero_if_null(log - F.col("usual")[i]) for i, log in enumerate(logs))
    )
    return checkpoint(
        lookup_join(df, baselines, ["security_id"]).withColumn("traits", features)
    )


def _fit_mahalanobis(df: DataFrame) -> tuple[Column, Column]:
    """Fit the mean and covariance of ``traits``. Return the distance and most extreme measure."""
    num_features = len(_MEASURES)
    features = [F.col("traits")[i] for i in range(num_features)]
    means, covariances = df.agg(
        F.array(*(zero_if_null(F.avg(feature)) for feature in features)),
        F.array(
            *(zero_if_null(F.covar_pop(*pair)) for pair in product(features, repeat=2))
        ),
    ).first()
    covariance = np.reshape(covariances, (num_features, num_features)) + 1e-6 * np.eye(
        num_features
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()

    centred = [feature - mean for feature, mean in zip(features, means, strict=True)]
    whitened = (
        sum(
            weight * value
            for weight, value in zip(weights, centred, strict=True)
            if weight
        )
        for weights in whitening
    )
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    factors = (
        F.struct(
            (F.abs(value) / stddev).alias("distance"), F.lit(name).alias("measure")
        )
        for name, value, stddev in zip(_MEASURES, centred, stddevs, strict=True)
    )
    return F.sqrt(sum(value**2 for value in whitened)), F.greatest(*factors).measure


def _with_anomaly_rank(scored: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``: the rank within a narrow score bucket plus that bucket's row offset."""
    bucket = F.floor(-F.log1p("anomaly_score") * _BUCKETS_PER_UNIT)
    bucketed = scored.select(
        "anomaly_score", F.lit(0).alias("all"), bucket.alias("bucket")
    )
    rank_window = Window.partitionBy("bucket").orderBy(F.desc("anomaly_score"))
    rank = F.col("rows_before") + F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        bucketed.groupBy("bucket", "anomaly_score")
        .count()
        .join(bucket_offsets(bucketed, "all", "bucket"), "bucket")
        .select("anomaly_score", rank.alias("anomaly_rank"))
    )
    return scored.join(ranks, "anomaly_score").select(*scored.columns, "anomaly_rank")
