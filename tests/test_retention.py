"""Test that archiving scans each store partition only in the steps that need it."""

from datetime import datetime

import pytest

from fillscope.jobs import upkeep
from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable
from tests.comparing import assert_same_rows, collect_job_metrics
from tests.samples import at, make_dataframe, make_order, make_quote

SECONDS_PER_DAY = 86_400


def _create_tables(
    spark, base_dir, quotes: list[tuple]
) -> tuple[QuoteStore, BatchTable]:
    store = QuoteStore(spark, base_dir / "store")
    store.append(make_dataframe(spark, quotes, QUOTES))
    return store, BatchTable(spark, base_dir / "archive")


@pytest.mark.parametrize(("day", "passes"), [(0, 4), (2, 2)])
def test_scans_expired_partitions_four_times_and_current_partitions_twice(
    spark, tmp_path, day, passes
):
    quotes = [make_quote("A", day * SECONDS_PER_DAY + second) for second in range(2000)]
    tables = _create_tables(spark, tmp_path, quotes)
    orders_df = make_dataframe(spark, [make_order("A", 5)], ORDERS)
    cutoff = datetime(2024, 1, 3)
    metrics = collect_job_metrics(
        spark, lambda: upkeep.archive_quote_store(*tables, orders_df, cutoff)
    )
    assert round(metrics["read"] / len(quotes)) == passes


def test_classifies_edge_case_quotes_with_intraday_cutoff(spark, tmp_path):
    time_offsets = [None, 10, 20, 20, 100, 300]
    quotes = [
        make_quote(key, offset, bid=None)
        for key in ("A", "B", "", None)
        for offset in time_offsets
    ]
    quotes += [make_quote("C", 10), make_quote("C", 20)]
    # The last quote before the cutoff is still the prevailing quote for the A and C fills, but not B.
    fills = [
        ("A", 99.5),
        ("A", 99.5),
        ("B", 100),
        ("C", SECONDS_PER_DAY),
        ("", None),
        (None, 20),
    ]
    orders_df = make_dataframe(
        spark,
        [make_order(key, fill_second, end=None) for key, fill_second in fills],
        ORDERS,
    )
    store, archive = _create_tables(spark, tmp_path, quotes)
    assert_same_rows(
        upkeep.archive_quote_store(store, archive, orders_df, at(50)),
        [
            *((key, "current", 3, at(300)) for key in ("A", "B", "", None)),
            *((key, "archived", 1, at(10)) for key in ("A", "B", "", "C")),
            (None, "archived", 3, at(20)),
            ("A", "evidence", 2, at(20)),
            ("C", "evidence", 1, at(20)),
            ("B", "last_known", 2, at(20)),
            ("", "last_known", 2, at(20)),
        ],
    )
    assert archive.read().count() == 7
    assert_same_rows(store.read().union(archive.read()), quotes)
