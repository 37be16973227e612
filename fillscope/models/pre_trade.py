"""Pre-trade forecasts for orders whose price is not yet known, trained on historical executions.

Both models use only features available before the price: the order's size and exchange, and the top
of book at fill time. They train on executions filled before a cutoff and score the rest.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import finite_or_null, zero_if_null, all_positive
from fillscope.functions.times import seconds_between, timestamp_literal
from fillscope.operators.lookup import lookup_join
from fillscope.scratch import checkpoint

_ORDER_COLUMNS = ("security_id", "mic_exchange", "fulfill_time", "order_size")

# Half a basis point, added to costs and spreads to avoid log(0).
_FLOOR_PCT = 0.005
_NUM_HASH_FEATURES = 512
_RIDGE_PENALTY = 0.01


def log_pct(percent: Column | str) -> Column:
    """Return the log of an absolute cost or spread in percent, offset so it is defined at zero."""
    return F.ln(F.abs(percent) + _FLOOR_PCT)


def _prepare_train_test(
    executions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build the ``features`` vector and split executions into train and test sets at ``cutoff``."""
    numeric_features = {
        "log_spread": log_pct("spread"),
        "is_locked": (F.col("spread") == 0).cast("double"),
        "log_price": F.ln("mid_price"),
        "log_size": F.ln("order_size"),
        "staleness": F.sqrt(seconds_between("quote_time", "fulfill_time")),
    }
    is_train = F.col("fulfill_time") < timestamp_literal(cutoff)
    base_df = checkpoint(
        executions.filter(all_positive("order_size")).select(
            *_ORDER_COLUMNS,
            "condition_code",
            "cost",
            "is_outside",
            *(
                zero_if_null(finite_or_null(expr)).alias(name)
                for name, expr in numeric_features.items()
            ),
        )
    )
    mean_log_sizes = (
        base_df.filter(is_train)
        .groupBy("security_id")
        .agg(F.avg("log_size").alias("usual"))
    )
    relative_size = zero_if_null(F.col("log_size") - F.col("usual"))
    size_features = {
        "relative_size": relative_size,
        "oversize": F.greatest(relative_size, F.lit(0.0)),
    }
    # Include the condition code: some codes mark off-market quotes, which inflate any fill's cost.
    hasher = FeatureHasher(
        inputCols=["mic_exchange", "condition_code"],
        outputCol="codes",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, *size_features, "codes"], outputCol="features"
    )
    enriched_df = lookup_join(
        base_df, mean_log_sizes, ["security_id"], "left"
    ).withColumns(size_features)
    features_df = assembler.transform(hasher.transform(enriched_df))
    return features_df.filter(
        is_train & finite_or_null("cost").isNotNull()
    ), features_df.filter(~is_train)


def pre_trade_cost_forecast(executions: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the ``cost`` of the executions filled at or after ``cutoff``.

    ``executions`` come from ``spreads.quoted_executions``. Costs are heavy-tailed, so a ridge
    regression is fitted to log cost. This estimates the typical cost rather than the mean, and
    trains in a single pass. If the training set is empty, the forecast is 0.
    """
    train_df, test_df = _prepare_train_test(executions, cutoff)
    if train_df.isEmpty():
        return test_df.select(
            *_ORDER_COLUMNS, "cost", F.lit(0.0).alias("predicted_cost")
        )
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = regression.fit(train_df.withColumn("label", log_pct("cost")))
    forecast = F.greatest(F.exp("prediction") - _FLOOR_PCT, F.lit(0.0))
    return model.transform(test_df).select(
        *_ORDER_COLUMNS, "cost", forecast.alias("predicted_cost")
    )


def outside_spread_classifier(executions: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the ``probability`` of an outside-spread fill for executions at or after ``cutoff``.

    ``executions`` come from ``spreads.quoted_executions``. The model is a logistic regression. If
    the training set is empty, the probability is 0.5.
    """
    train_df, test_df = _prepare_train_test(executions, cutoff)
    if train_df.isEmpty():
        return test_df.select(
            *_ORDER_COLUMNS, "is_outside", F.lit(0.5).alias("probability")
        )
    regression = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(
        train_df.withColumn("label", F.col("is_outside").cast("double"))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(test_df).select(
        *_ORDER_COLUMNS, "is_outside", probability.alias("probability")
    )
