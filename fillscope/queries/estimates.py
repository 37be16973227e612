"""Approximate aggregates over the full history, computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.plans import sketches
from fillscope.scratch import new_folder
from fillscope.sources.dataset import Dataset
from fillscope.sources.tables import BatchTable


def _write_and_read_back(summaries: DataFrame) -> DataFrame:
    spark = summaries.sparkSession
    table = BatchTable(spark, new_folder(spark, "summaries"))
    table.append(summaries)
    return table.read()


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each security's quoted spread."""
    return sketches.approx_spread_quantiles(Dataset(spark, folder).quotes)


def approx_shortfall_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily shortfall sketches per exchange and merge them to estimate quantiles."""
    data = Dataset(spark, folder)
    summaries = _write_and_read_back(
        sketches.shortfall_summaries(data.orders, data.quotes)
    )
    return sketches.shortfall_quantiles(summaries)


def approx_quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily quote coverage sketches and estimate daily, weekly and overall counts."""
    summaries = _write_and_read_back(
        sketches.coverage_summaries(Dataset(spark, folder).quotes)
    )
    return sketches.quote_coverage(summaries)


def heavy_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: securities that account for at least 1% of all quotes."""
    return sketches.heavy_securities(Dataset(spark, folder).quotes)


HEAVY_SECURITIES_SQL = """
SELECT security_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM market_quotes WHERE security_id IS NOT NULL GROUP BY security_id
QUALIFY 100 * estimated_rows >= total_rows
"""
