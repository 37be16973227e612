"""Test the operators against naive reference implementations."""

import random
import statistics
from collections import Counter
from datetime import datetime
from math import ceil

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fillscope.functions import times
from fillscope.operators import running
from fillscope.operators.asof import asof_join
from fillscope.operators.bands import Band, band_join, closest_second_join
from fillscope.operators.clipping import sigma_clip
from fillscope.operators.lookup import lookup_join
from fillscope.operators.price_levels import volume_around_price
from fillscope.operators.pruning import aggregate_quotes_between, prune_quotes_by_bands
from fillscope.operators.quantiles import exact_quantiles
from fillscope.operators.ranges import range_sums, time_weighted_mean
from fillscope.operators.ranking import (
    number_duplicates,
    stratified_sample,
    top_with_ties,
)
from fillscope.plans.reports import shortfall_metrics, tca_report
from fillscope.queries.reports import SHORTFALL_METRICS_SQL, TCA_REPORT_SQL
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.samples import at, make_dataframe

SERIES_SCHEMA = "security_id string, timestamp timestamp_ntz, value double"
MOMENTS_SCHEMA = "security_id string, moment timestamp_ntz"

_security_strategy = st.sampled_from(["A", "A", "A", "B", None])
_timestamp_strategy = st.none() | st.builds(
    lambda bucket, second, fraction: at(300 * bucket + second + fraction),
    st.sampled_from([0, 1, 2, 500]),
    st.integers(-4, 4),
    st.sampled_from([0, 1e-6, 0.5, 0.999999]),
)
_security_time_strategy = st.tuples(_security_strategy, _timestamp_strategy)
_series_strategy = st.dictionaries(
    _security_time_strategy, st.none() | st.floats(-9, 9), min_size=30, max_size=60
)
_moments_strategy = st.lists(_security_time_strategy, min_size=30, max_size=60)

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def _whole_seconds_between(start: datetime, end: datetime) -> float:
    return (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()


def _get_security_points(
    series: dict, security_id: str | None, lookup_time: datetime | None
) -> list[tuple]:
    if security_id is None or lookup_time is None:
        return []
    return [
        (ts, value) for (key, ts), value in series.items() if key == security_id and ts
    ]


def _make_dataframes(spark, left_rows, series):
    series_rows = [(*key, value) for key, value in series.items()]
    return make_dataframe(spark, left_rows, MOMENTS_SCHEMA), make_dataframe(
        spark, series_rows, SERIES_SCHEMA
    )


def test_epoch_conversion_ignores_dst_and_floors_before_1970(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    df = make_dataframe(
        spark,
        [("A", in_dst_gap), ("B", before_epoch.replace(microsecond=1))],
        MOMENTS_SCHEMA,
    )
    epoch_second = times.epoch_second("moment")
    is_after_initial_watermark = F.unix_seconds(times.event_time("moment")) > 0
    assert_same_rows(
        df.select(
            epoch_second,
            times.from_epoch_second(epoch_second),
            is_after_initial_watermark,
        ),
        [
            (1_710_037_800, in_dst_gap.replace(microsecond=0), True),
            (-60, before_epoch, True),
        ],
    )


@pytest.mark.parametrize("tolerance", [None, 2, 601])
@few_examples
@given(moments=_moments_strategy, series=_series_strategy)
def test_asof_join_returns_latest_row_without_lookahead(
    spark, tolerance, moments, series
):
    def find_latest_match(security_id, lookup_time):
        max_lag = float("inf") if tolerance is None else tolerance
        candidates = [
            (ts, value)
            for ts, value in _get_security_points(series, security_id, lookup_time)
            if ts <= lookup_time and _whole_seconds_between(ts, lookup_time) <= max_lag
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        *_make_dataframes(spark, moments, series),
        {"found": "moment"},
        tolerance=tolerance,
    )
    assert_same_rows(
        joined_df.select("security_id", "moment", "found.*"),
        [(*row, *find_latest_match(*row)) for row in moments],
    )


@few_examples
@given(
    moments=_moments_strategy,
    series=_series_strategy,
    first=st.integers(-5, 3),
    width=st.integers(1, 310),
)
def test_pruned_band_join_matches_inequality_join(spark, moments, series, first, width):
    band = Band("moment", first, first + width - 1)
    left_df, quotes_df = _make_dataframes(spark, moments, series)
    assert_same_rows(
        band_join(left_df, prune_quotes_by_bands(quotes_df, left_df, band), band),
        [
            (security_id, lookup_time, ts, value)
            for security_id, lookup_time in moments
            for ts, value in _get_security_points(series, security_id, lookup_time)
            if band.first <= _whole_seconds_between(lookup_time, ts) <= band.last
        ],
    )


@few_examples
@given(moments=_moments_strategy, series=_series_strategy)
def test_closest_second_join_returns_top_ranked_candidates(spark, moments, series):
    expected = []
    for security_id, lookup_time in moments:
        candidates = [
            point
            for point in _get_security_points(series, security_id, lookup_time)
            if point[0] <= lookup_time
        ]
        min_lag = min(
            [3, *(_whole_seconds_between(ts, lookup_time) for ts, _ in candidates)]
        )
        closest = [
            point
            for point in candidates
            if _whole_seconds_between(point[0], lookup_time) == min_lag
        ]
        expected += [(security_id, lookup_time, *point) for point in closest]
    assert_same_rows(
        closest_second_join(*_make_dataframes(spark, moments, series), "moment", 3),
        expected,
    )


def test_pruning_drops_quotes_outside_bands(spark):
    quotes_df = make_dataframe(
        spark,
        [(key, at(second), 1.0) for key in "AB" for second in range(999)],
        SERIES_SCHEMA,
    )
    orders_df = make_dataframe(spark, [("A", at(10.5)), ("A", at(900))], MOMENTS_SCHEMA)
    pruned_df = prune_quotes_by_bands(quotes_df, orders_df, Band("moment", -1, 0))
    assert_same_rows(
        pruned_df, [("A", at(second), 1.0) for second in (9, 10, 899, 900)]
    )


def test_quotes_are_aggregated_except_in_lookup_seconds(spark):
    quotes_df = make_dataframe(
        spark, [("A", at(i / 2), 1.0) for i in range(1280)] * 2, SERIES_SCHEMA
    )
    orders_df = make_dataframe(
        spark,
        [("A", at(100.2)), ("A", at(103)), ("B", at(7)), ("A", None)],
        MOMENTS_SCHEMA,
    )
    aggregates = collect_rows(
        aggregate_quotes_between(
            quotes_df, orders_df, ["moment"], {"size": F.count("*")}
        )
    )
    assert len(aggregates) < 20
    for lookup_time in (at(100.2), at(103), at(999)):
        expected_count = 2 * sum(at(i / 2) <= lookup_time for i in range(1280))
        assert (
            sum(count for _, last_ts, count in aggregates if last_ts <= lookup_time)
            == expected_count
        )


@pytest.mark.parametrize("words", [1, 128])
def test_saturated_bitmap_does_not_change_results(awkward, monkeypatch, words):
    monkeypatch.setattr("fillscope.operators.pruning._BITMAP_WORDS", words)
    report_df = tca_report(awkward.quotes, awkward.orders, awkward.rules)
    assert_matches_sql(report_df, TCA_REPORT_SQL, awkward.folder)
    shortfalls_df = shortfall_metrics(awkward.quotes, awkward.orders)
    assert_matches_sql(shortfalls_df, SHORTFALL_METRICS_SQL, awkward.folder)


@pytest.mark.parametrize("keep_all", [False, True])
@pytest.mark.parametrize(("backward", "inclusive"), [(False, True), (True, False)])
def test_accumulate_matches_window_partitioned_by_security(
    spark, backward, inclusive, keep_all
):
    rng = random.Random(0)
    timestamps = map(at, rng.sample(range(4000), 200))
    rows = [
        (rng.choice("AAB"), ts, rng.choice([None, rng.random()])) for ts in timestamps
    ]
    series_df = make_dataframe(spark, rows, SERIES_SCHEMA)
    predicate = F.lit(True) if keep_all else F.col("value") > 0.5
    agg_funcs = (running.total, running.lowest, running.highest, running.last_seen)
    actual_df = running.accumulate(
        series_df,
        {agg_func.__name__: agg_func("value") for agg_func in agg_funcs},
        backward=backward,
        inclusive=inclusive,
        keep=None if keep_all else predicate,
    )
    window = (
        Window.partitionBy("security_id")
        .orderBy(F.desc("timestamp") if backward else "timestamp")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = series_df.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0.0)),
        *(
            agg_expr.over(window)
            for agg_expr in (F.min("value"), F.max("value"), F.last("value", True))
        ),
    )
    assert_same_rows(actual_df, expected_df.filter(predicate))


@pytest.mark.parametrize("absurd", [1e18, 1e300, float("inf"), float("nan")])
def test_extreme_value_does_not_affect_precision_of_later_intervals(spark, absurd):
    values = {0: absurd, 1: 0.8, 899: 0.1, 900: 0.2, 901: 0.4}
    series_df = make_dataframe(
        spark,
        [("A", at(second), value) for second, value in values.items()],
        SERIES_SCHEMA,
    )
    intervals = [
        ("A", at(start), at(end)) for start, end in [(899, 900), (1, 902), (5, 800)]
    ]
    intervals_df = make_dataframe(
        spark, intervals, "security_id string, start timestamp_ntz, end timestamp_ntz"
    )
    sums_df = range_sums(intervals_df, series_df, "start", "end", {"sum": "value"})
    assert_same_rows(sums_df.select("sum"), [(0.3,), (1.5,), (0.0,)])
    means_df = time_weighted_mean(
        intervals_df, series_df, "start", "end", "value", "mean"
    )
    assert_same_rows(
        means_df.select("mean"), [(0.1,), ((898 * 0.8 + 0.7) / 901,), (0.8,)]
    )


def test_volume_around_price_with_hundreds_of_nested_intervals(spark):
    rng = random.Random(0)
    trades = [
        ("A", at(second), rng.randint(1, 9), 1 + second % 3) for second in range(2000)
    ]
    intervals = [
        ("A", *map(at, sorted(rng.sample(range(2000), 2))), n % 11) for n in range(600)
    ]
    trades_df = make_dataframe(
        spark, trades, SERIES_SCHEMA.replace("value", "trade_price") + ", volume double"
    )
    intervals_df = make_dataframe(
        spark,
        intervals,
        "security_id string, a timestamp_ntz, b timestamp_ntz, p double",
    )
    expected = []
    for security_id, start, end, price in intervals:
        volumes = [0.0, 0.0, 0.0]
        for _, ts, trade_price, volume in trades:
            if start <= ts <= end:
                volumes[(trade_price >= price) + (trade_price > price)] += volume
        expected.append((security_id, start, end, float(price), *volumes))
    assert_same_rows(
        volume_around_price(intervals_df, trades_df, "a", "b", "p"), expected
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_when_too_large_to_broadcast(spark, how):
    rows = [(key, n % 50) for key in ("A", "B", None) for n in range(99)]
    left_df = make_dataframe(spark, rows, "k string, n int")
    lookup_df = make_dataframe(
        spark, [("A", 1), ("A", 2), ("C", 3), (None, 4)], "k string, v int"
    )
    joined_df = lookup_join(left_df, lookup_df, ["k"], how)
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(lookup_df, "k", how))


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        "heavy tail": [rng.lognormvariate(0, 3) for _ in range(5000)],
        "few values": [float(rng.randint(-2, 2)) for _ in range(3001)],
        "two clumps": [0.0] * 500 + [1e9] * 500,
        "single": [7.0],
        None: [rng.random() for _ in range(24)],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = make_dataframe(spark, rows, "k string, v double").repartition(7)
    probabilities = {
        "least": 0.0,
        "low": 0.001,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    assert_same_rows(
        exact_quantiles(df, ["k"], "v", probabilities, accuracy),
        [
            (k, len(v), *np.quantile(v, [*probabilities.values()]).tolist())
            for k, v in groups.items()
        ],
    )


def test_sigma_clip_matches_iterative_trimming(spark):
    rng = random.Random(0)
    groups = {
        "tail": [rng.lognormvariate(0, 1) for _ in range(400)],
        "both sides": [-500.0, 90.0, *(rng.gauss(0, 1) for _ in range(60))],
        "equal": [0.1] * 30,
        "single": [5.0],
    }
    expected = []
    for key, values in groups.items():
        value_count, trim_count = len(values), 0
        while len(values) > 1:
            mean, threshold = statistics.mean(values), 3 * statistics.stdev(values)
            inliers = [value for value in values if abs(value - mean) <= threshold]
            if inliers == values:
                break
            values, trim_count = inliers, trim_count + 1
        expected.append(
            (
                key,
                value_count,
                trim_count,
                len(values),
                statistics.mean(values),
                min(values),
                max(values),
            )
        )
    df = make_dataframe(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, v double"
    )
    clipped_df = sigma_clip(df, ["k"], "v", 3)
    columns = ["k", "value_count", "trim_count", "kept_count", "mean", "low", "high"]
    assert_same_rows(clipped_df.select(*columns), expected)


def test_top_with_ties_keeps_all_tied_rows(spark):
    rows = [
        ("A", 9.0),
        *[("A", 8.0)] * 40,
        ("A", 7.0),
        (None, 1.0),
        (None, 2.0),
        (None, 3.0),
    ]
    top_df = top_with_ties(
        make_dataframe(spark, rows, "k string, v double"), ["k"], "v", 2, "rank"
    )
    assert_same_rows(
        top_df, [("A", 9.0, 1), *[("A", 8.0, 2)] * 40, (None, 3.0, 1), (None, 2.0, 2)]
    )


def test_duplicates_are_numbered_across_chunks(spark):
    df = spark.range(25_001).select(F.when(F.col("id") == 0, "lone").alias("k"))
    expected = [("lone", 1, 1), *((None, 25_000, i + 1) for i in range(25_000))]
    assert_same_rows(number_duplicates(df), expected)


@pytest.fixture(scope="module")
def strata(spark):
    rows = [("mixed", n) for n in range(6000)] + [("mixed", None)] * 3000
    rows += [("copies", 1)] * 101 + [(None, n) for n in range(10)] + [("lone", 0)]
    return make_dataframe(spark, rows, "k string, n int")


def test_stratified_sample_has_exact_sizes_and_treats_duplicates_as_separate_rows(
    strata,
):
    sample = collect_rows(stratified_sample(strata, ["k"], 10, seed=1))
    population_counts = Counter(collect_rows(strata))
    for key, stratum_size in Counter(
        key for key, _ in population_counts.elements()
    ).items():
        weights = [weight for row_key, _, weight in sample if row_key == key]
        assert len(weights) == ceil(stratum_size / 10)
        assert sum(weights) == pytest.approx(stratum_size)
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= population_counts
    # Each subset is a third of its stratum, so expect 300 rows, within four standard deviations.
    assert sample_counts["mixed", None] == pytest.approx(300, abs=54)
    assert sum(sample_counts["mixed", n] for n in range(3000)) == pytest.approx(
        300, abs=54
    )


def test_stratified_sample_depends_on_seed_not_partitioning(strata):
    sample = collect_rows(stratified_sample(strata, ["k"], 100, seed=1))
    repartitioned_df = strata.repartition(5).sortWithinPartitions(F.desc("n"))
    assert_same_rows(stratified_sample(repartitioned_df, ["k"], 100, seed=1), sample)
    assert Counter(
        collect_rows(stratified_sample(strata, ["k"], 100, seed=2))
    ) != Counter(sample)
