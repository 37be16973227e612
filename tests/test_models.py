"""Test the models against reference solutions, holdout data and synthetic data with known patterns."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillscope.functions.times import timestamp_literal
from fillscope.models import anomalies, liquidity, pre_trade, regression
from fillscope.plans.arrival import with_touch
from fillscope.plans.spreads import quoted_executions
from fillscope.queries import models
from fillscope.queries.shared_sql import QUOTED_EXECUTIONS
from fillscope.schemas import ORDERS, QUOTES, RULES
from fillscope.scratch import checkpoint
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.samples import make_dataframe, make_order, make_quote

_HOLDOUT_SQL = f"FROM {QUOTED_EXECUTIONS} WHERE order_size > 0 AND fulfill_time >= '{models.CUTOFF}'"
_ORDER_COLUMNS = "security_id, mic_exchange, fulfill_time, order_size"
_FORECAST_QUERIES = (
    pre_trade.pre_trade_cost_forecast,
    pre_trade.outside_spread_classifier,
)


@pytest.fixture
def recorded(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["recorded", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def touched(awkward):
    return checkpoint(with_touch(awkward.quotes, awkward.orders, awkward.rules))


def _load_executions(data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"FROM {QUOTED_EXECUTIONS}").df()


def test_exchange_effects_match_full_penalized_regression(spark, folder):
    executions = _load_executions(folder).dropna(subset="mic_exchange")
    security_dummies, exchange_dummies = (
        pd.get_dummies(executions[column]) for column in ("security_id", "mic_exchange")
    )
    num_exchanges = exchange_dummies.shape[1]
    penalty = np.hstack(
        [np.eye(num_exchanges), np.zeros((num_exchanges, security_dummies.shape[1]))]
    )
    design_matrix = np.vstack(
        [np.hstack([exchange_dummies, security_dummies]), penalty]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.append(executions.cost, np.zeros(num_exchanges))
    )[0]
    expected = [
        (
            exchange,
            len(costs),
            costs.mean(),
            executions.cost.mean()
            + coefficients[exchange_dummies.columns.get_loc(exchange)],
        )
        for exchange, costs in executions.groupby("mic_exchange").cost
    ]
    assert_same_rows(models.exchange_cost_effects(spark, folder), expected)


def test_impact_model_matches_least_squares(spark, folder):
    expected = []
    for exchange, group in (
        _load_executions(folder).query("order_size > 0").groupby("mic_exchange")
    ):
        if len(group) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.spread, np.sqrt(group.order_size)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(design_matrix, group.cost)
            expected.append(
                (exchange, len(group), *coefficients, np.sqrt(sse / len(group)))
            )
    assert expected
    assert_same_rows(models.impact_model_fit(spark, folder), expected)


def test_impact_model_returns_nulls_without_unique_solution(spark):
    rows = [
        *(("same size", 0.1 * n, 300.0, 0.3 * n) for n in range(30)),
        *(("collinear", 0.1 + 0.7 * n, float(n * n), n % 3) for n in range(1, 31)),
        *(("too few", 0.1 * n, 1.0 + n % 4, 1.0) for n in range(29)),
    ]
    schema = "mic_exchange string, spread double, order_size double, cost double"
    assert_same_rows(
        regression.fit_impact_model(make_dataframe(spark, rows, schema)),
        [
            (exchange, 30, None, None, None, None)
            for exchange in ("same size", "collinear")
        ],
    )


def test_cost_forecast_beats_median_baseline_on_holdout(spark, recorded):
    result_df = models.pre_trade_cost_forecast(spark, recorded)
    costs_sql = f"SELECT {_ORDER_COLUMNS}, cost {_HOLDOUT_SQL}"
    assert_matches_sql(result_df.drop("predicted_cost"), costs_sql, recorded)
    executions = _load_executions(recorded).query("order_size > 0")
    train_median = executions[executions.fulfill_time < models.CUTOFF].cost.median()
    actual, predicted = np.array(
        collect_rows(result_df.select("cost", "predicted_cost"))
    ).T
    assert (
        np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - train_median).mean()
    )


def test_classifier_meets_min_auc_on_holdout(spark, recorded):
    result_df = models.outside_spread_classifier(spark, recorded)
    labels_sql = f"SELECT {_ORDER_COLUMNS}, execution_price NOT BETWEEN bid_price AND ask_price AS is_outside"
    assert_matches_sql(
        result_df.drop("probability"), f"{labels_sql} {_HOLDOUT_SQL}", recorded
    )
    is_outside, probability = np.array(
        collect_rows(result_df.select("is_outside", "probability"))
    ).T
    assert ((probability >= 0) & (probability <= 1)).all()
    concordant_pairs = (
        probability[is_outside == 1][:, None] > probability[is_outside == 0]
    )
    assert concordant_pairs.mean() >= 0.65


@pytest.mark.parametrize("forecast", _FORECAST_QUERIES)
def test_forecasts_have_no_target_leakage(touched, forecast):
    is_holdout = F.col("fulfill_time") >= timestamp_literal(models.CUTOFF)
    perturbed_price = F.when(is_holdout, 2).otherwise(1) * F.col("execution_price")
    baseline_df, perturbed_df = (
        forecast(quoted_executions(df), models.CUTOFF).drop("cost", "is_outside")
        for df in (touched, touched.withColumn("execution_price", perturbed_price))
    )
    assert not baseline_df.isEmpty()
    assert_same_rows(baseline_df, perturbed_df)


@pytest.mark.parametrize("forecast", _FORECAST_QUERIES)
@pytest.mark.parametrize("past_rows", [0, 1])
def test_forecasts_are_finite_with_minimal_training_data(touched, forecast, past_rows):
    executions_df = quoted_executions(touched).where(F.col("order_size") > 0)
    cutoff = datetime(2000, 1, 1)
    is_train = F.col("fulfill_time") < timestamp_literal(cutoff)
    input_df = (
        executions_df.where(is_train)
        .limit(past_rows)
        .union(executions_df.where(~is_train))
    )
    predictions = [row[-1] for row in collect_rows(forecast(input_df, cutoff))]
    assert predictions and np.isfinite(predictions).all()


def test_liquidity_tiers_are_compact_clusters_ordered_by_spread(spark, recorded):
    tiers = models.liquidity_clusters(spark, recorded).toArrow().to_pandas()
    log_features = np.log(tiers[["quote_count", "mean_volume", "mean_spread"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(tiers.tier).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3]
    assert tiers.groupby("tier").mean_spread.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == tiers.tier).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.65 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_tier_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        make_quote(f"{cluster}{suffix}", second, ask=100.0 + cluster)
        for cluster in range(kinds)
        for suffix in "ab"
        for second in range(10)
    ]
    rows += [
        make_quote("thin", 1),
        *[make_quote("locked", 1, ask=99.0), make_quote(None, 1)] * 10,
    ]
    tiers_df = liquidity.liquidity_clusters(make_dataframe(spark, rows, QUOTES)).select(
        "security_id", "tier"
    )
    assert_same_rows(
        tiers_df,
        [
            (f"{cluster}{suffix}", cluster + 1)
            for cluster in range(kinds)
            for suffix in "ab"
        ],
    )


def test_injected_anomalies_rank_first_and_report_main_factor(spark):
    rng = random.Random(0)
    injected = {
        10: ("cost", {"price": 140.0}),
        20: ("order_size", {"size": 9e6}),
        30: ("duration_seconds", {"start": -9e6}),
    }
    quotes = []
    orders = [make_order("A", None), make_order(None, 0), make_order("A", 0, size=None)]
    for i in range(300):
        fill_second = 60 * i
        quotes.append(
            make_quote("A", fill_second, bid=99.9, ask=100.1 + rng.random() / 20)
        )
        if i % 9:
            quotes.append(
                make_quote(
                    "A", fill_second + 10, bid=100.2, ask=100.3 + rng.random() / 9
                )
            )
        defaults = {
            "price": 100.1 + rng.random() / 9,
            "size": rng.uniform(100, 300),
            "start": fill_second - rng.uniform(5, 20),
        }
        orders.append(
            make_order(
                "A",
                fill_second,
                end=fill_second,
                **defaults | injected.get(i, ("", {}))[1],
            )
        )
    orders += orders[-1:] * 2

    input_dfs = (
        make_dataframe(spark, quotes, QUOTES),
        make_dataframe(spark, orders, ORDERS),
        make_dataframe(spark, [], RULES),
    )
    scores = anomalies.execution_anomaly_scores(*input_dfs).toArrow().to_pandas()
    assert len(scores) == 302
    assert set(scores.query("anomaly_rank <= 3").main_factor) == {
        factor for factor, _ in injected.values()
    }
    assert (
        scores.anomaly_rank == scores.anomaly_score.rank(method="min", ascending=False)
    ).all()


def test_every_valid_execution_has_finite_anomaly_score(spark, folder):
    scores = collect_rows(
        models.execution_anomaly_scores(spark, folder).select("anomaly_score")
    )
    assert len(scores) == len(_load_executions(folder).query("order_size > 0"))
    assert np.isfinite(scores).all()
