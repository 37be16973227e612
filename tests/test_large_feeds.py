"""Test that feeds too large to broadcast are merged without shuffling the full quote history."""

import pytest
from pyspark.sql import functions as F

from fillscope.jobs import upkeep
from fillscope.operators import pruning
from fillscope.schemas import QUOTES
from fillscope.sources.quote_store import QuoteStore
from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import make_dataframe, make_quote

pytestmark = pytest.mark.usefixtures("no_broadcasts")

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _uses_broadcast_join_only(plan: str) -> bool:
    return (
        "BroadcastHashJoin" in plan and "LeftSemi" not in plan and "explode" not in plan
    )


def test_history_is_pruned_before_shuffle(awkward):
    new_quotes = upkeep.find_new_quotes(awkward.quotes, awkward.feed)
    assert _uses_broadcast_join_only(get_physical_plan(new_quotes))
    assert_same_rows(
        new_quotes, awkward.feed.select(*QUOTES.names).subtract(awkward.quotes)
    )


def test_merge_is_correct_with_hash_collisions(spark, tmp_path, monkeypatch):
    plans, original_checkpoint = [], upkeep.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(upkeep, "checkpoint", record_plan_and_checkpoint)
    monkeypatch.setattr(pruning, "_BITMAP_WORDS", 1)
    existing_rows = [
        make_quote(None, None),
        make_quote("A", 0),
        *(make_quote("A", n) for n in range(200)),
    ]
    new_rows = [make_quote("A", 1, bid=None), make_quote("A", None), make_quote("B", 1)]
    store = QuoteStore(spark, tmp_path)
    feed = make_dataframe(spark, existing_rows[:40] + 2 * new_rows, QUOTES)
    store.append(make_dataframe(spark, existing_rows, QUOTES))
    assert_same_rows(upkeep.insert_new_quotes(store, feed), new_rows)
    assert _uses_broadcast_join_only(plans[0])
    assert upkeep.insert_new_quotes(store, feed).isEmpty()
    assert_same_rows(store.read(), existing_rows + new_rows)


def test_pruning_has_low_false_positive_rate_with_millions_of_keys(spark):
    df = spark.range(-100_000, 1000)
    keys_df = spark.range(5_000_000)
    candidates, pruned = pruning.split_by_keys(df, keys_df, ["id"])
    false_positives = candidates.filter("id < 0").count()
    assert false_positives < 1500
    assert (candidates.count(), pruned.count()) == (
        1000 + false_positives,
        100_000 - false_positives,
    )


def test_skewed_shard_is_split_into_smaller_files(spark, tmp_path):
    session = spark.newSession()
    original_size = session.conf.get(ADVISORY_PARTITION_SIZE_KEY)
    random_cols = {name: F.rand(seed) for seed, name in enumerate(QUOTES.names[3:])}
    template_df = F.broadcast(make_dataframe(session, [make_quote("A", 0)], QUOTES))
    quotes = (
        session.range(0, 1_200_000, 1, 24)
        .crossJoin(template_df)
        .drop("id")
        .withColumns(random_cols)
    )
    store = QuoteStore(session, tmp_path)
    store.append(quotes)
    rows_per_file = [
        count
        for _, count in store.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 1_200_000
    assert max(rows_per_file) <= 600_000
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == original_size


@pytest.mark.parametrize("given", ["1m", "1g"])
def test_failed_write_restores_advisory_partition_size(spark, tmp_path, given):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, given)
    error_col = F.raise_error("stopped for the test").cast("double")
    quotes = (
        make_dataframe(session, [make_quote("A", 0)], QUOTES)
        .localCheckpoint()
        .withColumn("volume", error_col)
    )
    with pytest.raises(Exception, match="stopped for the test"):
        QuoteStore(session, tmp_path).append(quotes)
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == given


def test_deduplication_is_null_safe_and_compares_numbers_by_value(spark, monkeypatch):
    monkeypatch.setattr(pruning, "_BITMAP_WORDS", 1)
    common_rows = [
        make_quote("A", 1, bid="nan"),
        *(make_quote("B", n) for n in range(1000)),
    ]
    existing_rows = [
        *common_rows,
        make_quote(None, 1),
        make_quote("A", 1, code=""),
        make_quote("A", 1, volume=0.0),
    ]
    new_rows = [
        make_quote("", 1),
        make_quote("A", 1, code=None),
        make_quote("A", 1, volume=None),
    ]
    feed = make_dataframe(
        spark, [*common_rows, *new_rows, make_quote("A", 1, volume=-0.0)], QUOTES
    )
    assert_same_rows(
        upkeep.find_new_quotes(make_dataframe(spark, existing_rows, QUOTES), feed),
        new_rows,
    )
