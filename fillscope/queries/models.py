"""Execution cost models fitted to the dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fillscope.models import anomalies, liquidity, pre_trade, regression
from fillscope.plans.arrival import with_touch
from fillscope.plans.spreads import quoted_executions
from fillscope.sources.dataset import Dataset

# Default train/test cutoff: forecast models are trained on fills before this timestamp.
CUTOFF = datetime(2024, 3, 11)


def _load_executions(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    return quoted_executions(with_touch(data.quotes, data.orders, data.rules))


def exchange_cost_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each exchange's mean cost, both raw and adjusted for its security mix."""
    return regression.exchange_cost_effects(_load_executions(spark, folder))


def impact_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a square-root market impact model per exchange, regressing cost on spread and size."""
    return regression.fit_impact_model(_load_executions(spark, folder))


def pre_trade_cost_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual and forecast cost of each order filled at or after the cutoff."""
    return pre_trade.pre_trade_cost_forecast(_load_executions(spark, folder), cutoff)


def outside_spread_classifier(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the outside-spread probability and actual label for fills at or after the cutoff."""
    return pre_trade.outside_spread_classifier(_load_executions(spark, folder), cutoff)


def liquidity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster securities into three liquidity tiers."""
    return liquidity.liquidity_clusters(Dataset(spark, folder).quotes)


def execution_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank executions by an anomaly score based on cost, size, duration, spread and price move."""
    data = Dataset(spark, folder)
    return anomalies.execution_anomaly_scores(data.quotes, data.orders, data.rules)
