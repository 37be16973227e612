"""Test that approximate queries match exact results within their stated error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from fillscope.functions.times import from_epoch_second
from fillscope.plans import sketches
from fillscope.queries import estimates
from fillscope.queries.shared_sql import (
    ARRIVALS,
    HAS_SECURITY_AND_TIMESTAMP,
    percent_above,
)
from fillscope.schemas import QUOTES
from tests.comparing import connect_duckdb, collect_rows
from tests.samples import make_dataframe, make_quote

RANK_ERROR = 0.005


@pytest.fixture(params=["recorded", "awkward"])
def folder(request, data_root, awkward_folder):
    return str(data_root / "sf0.01") if request.param == "recorded" else awkward_folder


def _run_reference_sql(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as conn:
        return conn.sql(sql).fetchall()


def _assert_quantiles(result, sorted_values_by_group: dict, probabilities):
    rows = collect_rows(result)
    assert len(rows) == len(sorted_values_by_group)
    for group, count, *quantiles in rows:
        values = sorted_values_by_group[group]
        assert count == len(values)
        for probability, estimate in zip(probabilities, quantiles, strict=True):
            min_rank = max(floor((probability - RANK_ERROR) * count), 1)
            max_rank = min(ceil((probability + RANK_ERROR) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_spread_quantiles(spark, folder):
    spreads_sql = """
        SELECT security_id, list_sort(list(200 * (ask_price - bid_price) / (ask_price + bid_price)))
        FROM market_quotes
        WHERE security_id IS NOT NULL AND bid_price > 0 AND bid_price <= ask_price GROUP BY ALL"""
    result = estimates.approx_spread_quantiles(spark, folder)
    _assert_quantiles(
        result, dict(_run_reference_sql(folder, spreads_sql)), (0.5, 0.9, 0.99)
    )


def test_shortfall_quantiles(spark, folder):
    shortfall = percent_above("execution_price", "pre_trade_price")
    shortfalls_sql = f"""
        SELECT mic_exchange, list_sort(list({shortfall})) FROM {ARRIVALS}
        WHERE {shortfall} IS NOT NULL GROUP BY ALL"""
    result = estimates.approx_shortfall_quantiles(spark, folder)
    _assert_quantiles(
        result, dict(_run_reference_sql(folder, shortfalls_sql)), (0.05, 0.5, 0.95)
    )


def test_sketches_stay_small_and_accurate_on_high_volume_days(spark):
    num_orders, num_days = 400_000, 4
    orders = spark.range(num_orders).select(
        F.lit("A").alias("security_id"),
        F.lit("XA").alias("mic_exchange"),
        from_epoch_second(1_800_000_000 + F.col("id") % num_days * 86_400).alias(
            "fulfill_time"
        ),
        F.col("id").cast("double").alias("execution_price"),
    )
    summaries = sketches.shortfall_summaries(
        orders, make_dataframe(spark, [make_quote("A", 0)], QUOTES)
    )
    assert all(len(row.sketch) < 80_000 for row in summaries.collect())
    exact = {"XA": range(-100, num_orders - 100)}
    _assert_quantiles(sketches.shortfall_quantiles(summaries), exact, (0.05, 0.5, 0.95))


def test_quote_coverage(spark, folder):
    counts_sql = f"""
        SELECT grain, CASE grain WHEN 'day' THEN timestamp::DATE
                                 WHEN 'week' THEN date_trunc('week', timestamp)::DATE END,
               count(*), count(DISTINCT security_id),
               count(DISTINCT (security_id, date_trunc('second', timestamp)))
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM market_quotes WHERE {HAS_SECURITY_AND_TIMESTAMP})
        GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in _run_reference_sql(folder, counts_sql)}
    coverage = estimates.approx_quote_coverage(spark, folder)
    estimated = {row[:2]: row[2:] for row in collect_rows(coverage)}
    assert estimated.keys() == exact.keys()
    for period, (quote_count, *distinct_counts) in estimated.items():
        assert quote_count == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)
