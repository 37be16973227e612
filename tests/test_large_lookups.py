"""Test that joins limit replication and shuffling when the lookup is too large to broadcast."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fillscope.operators import lookup, pruning
from fillscope.plans.retention import with_retention_status
from fillscope.queries.store import ARCHIVE_QUOTE_STORE_SQL, CUTOFF
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.samples import make_dataframe

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def test_very_large_lookup_uses_single_salt_bucket(spark):
    lookup_df = spark.range(1500).withColumn(
        "text", F.rpad(F.col("id").cast("string"), 100_000, "x")
    )
    joined = lookup.lookup_join(spark.range(0, 2000, 500), lookup_df, ["id"]).select(
        "id"
    )
    salt_counts = re.findall(
        r"pmod\(hash\(.*?\), (\d+)\) AS _salt", get_physical_plan(joined)
    )
    assert salt_counts == ["1"]
    assert_same_rows(joined, [(0,), (500,), (1000,)])


@pytest.mark.parametrize("words", [1, 2**21])
def test_sparse_lookup_matches_left_join_despite_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(pruning, "_BITMAP_WORDS", words)
    df = make_dataframe(
        spark, [(key, n) for key in (None, *range(300)) for n in (0, 0)], "k int, n int"
    )
    lookup_df = make_dataframe(
        spark, [(None, 0), (7, -1), *((7 * n, n) for n in range(50))], "k int, v int"
    )
    assert_same_rows(
        lookup.sparse_lookup_join(df, lookup_df, ["k"]), df.join(lookup_df, "k", "left")
    )


def test_rereading_retention_status_does_not_shuffle_quotes(awkward):
    cutoff = datetime(2024, 3, 10)
    quotes_with_status = with_retention_status(awkward.quotes, awkward.orders, cutoff)
    assert not re.search(r"\) Exchange", get_physical_plan(quotes_with_status))
    status_counts = quotes_with_status.groupBy("security_id", "fate").agg(
        F.count("*").alias("quote_count"), F.max("timestamp").alias("last_time")
    )
    expected_sql = ARCHIVE_QUOTE_STORE_SQL.replace(str(CUTOFF), str(cutoff))
    assert_matches_sql(status_counts, expected_sql, awkward.folder)
