"""Streaming jobs produce the same tables regardless of micro-batch boundaries or failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fillscope.queries import live
from fillscope.schemas import FEED, ORDERS, QUOTES, RULES
from fillscope.sources.live_table import LiveTable
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable
from fillscope.streaming import quotes
from fillscope.streaming.alerts import start_cost_alerts
from fillscope.streaming.matching import LiveClosestMids, LiveMarkouts
from fillscope.streaming.replay import split_by_arrival, replay
from fillscope.streaming.runtime import Progress, read_file_stream
from fillscope.streaming.sessions import FeedSessions
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import at, make_dataframe, make_order, make_quote


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, tmp_path / "table")


@pytest.fixture
def store(spark, tmp_path):
    return QuoteStore(spark, tmp_path / "store", shards=2)


@pytest.fixture
def feed_parts(awkward):
    return split_by_arrival(awkward.feed, "received_at", 3)


@pytest.fixture
def replay_with_crash(stop_before_commit):
    """Return a replay function that fails the second batch just before commit, then restarts."""

    def run(start_job, failing_table: BatchTable, **inputs):
        start_calls = []

        def start(**kwargs):
            start_calls.append(kwargs)
            if len(start_calls) == 2:
                stop_before_commit(failing_table)
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start_job(**kwargs).awaitTermination()
            return start_job(**kwargs)

        replay(start, **inputs)
        assert len(start_calls) >= 2

    return run


def _split_out_of_order(df):
    """Split rows into two batches by hash, so that many arrive far out of event-time order."""
    return [
        df.filter(F.pmod(F.hash(*df.columns), F.lit(2)) == bucket) for bucket in (0, 1)
    ]


def test_split_by_arrival_returns_each_row_once_in_arrival_order(awkward):
    batches = [
        collect_rows(batch)
        for batch in split_by_arrival(awkward.quotes, "timestamp", 4)
    ]
    assert len(batches) == 4
    assert_same_rows([row for batch in batches for row in batch], awkward.quotes)
    timestamps = [
        ts for batch in batches for ts in sorted(row[1] for row in batch if row[1])
    ]
    assert timestamps == sorted(timestamps)


def test_ingest_recovers_from_crash(awkward, store, feed_parts, replay_with_crash):
    job = partial(quotes.start_ingest, securities=awkward.watchlist, store=store)
    replay_with_crash(job, store, feed=feed_parts)
    assert_matches_sql(store.read(), live.STREAM_INGEST_SQL, awkward.folder)


def test_batch_ids_of_sequential_queries_do_not_collide(spark, store, tmp_path):
    row = (*make_quote("A", 1), at(2))
    make_dataframe(spark, [row], FEED).write.parquet(str(tmp_path / "landing"))
    feed = read_file_stream(spark, str(tmp_path / "landing"), FEED)
    for job_name in ("first", "second"):
        query = quotes.start_ingest(
            feed, ["A"], store, Progress(str(tmp_path / job_name), 1)
        )
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert collect_rows(store.read()) == [row, row]


def test_dedupe_recovers_from_crash(
    awkward, store, table, feed_parts, replay_with_crash
):
    job = partial(quotes.start_dedupe, store=store, set_aside=table)
    replay_with_crash(job, table, feed=feed_parts)
    assert_matches_sql(store.read(), live.STREAM_DEDUPE_QUOTES_SQL, awkward.folder)
    quarantine_sql = """FROM quote_feed
        WHERE (received_at BETWEEN timestamp AND timestamp + INTERVAL 30 SECOND) IS NOT TRUE"""
    assert_matches_sql(table.read(), quarantine_sql, awkward.folder)


def test_dedupe_keeps_quote_at_lateness_threshold(spark, store, table):
    newest = make_quote("A", 100)
    oldest = make_quote("B", 70)
    batches = [
        make_dataframe(spark, [(*row, at(100))], FEED)
        for row in (newest, oldest, oldest)
    ]
    replay(partial(quotes.start_dedupe, store=store, set_aside=table), feed=batches)
    assert_same_rows(store.read(), [newest, oldest])


def test_dedupe_evicts_expired_state(spark, store, table):
    queries = []

    def start(feed, progress):
        queries.append(quotes.start_dedupe(feed, store, table, progress))
        return queries[-1]

    batches = [
        [(*make_quote("A", s), at(s)) for s in range(first, first + 5)]
        for first in (0, 60)
    ]
    replay(start, feed=[make_dataframe(spark, rows, FEED) for rows in batches])
    assert store.read().count() == 10
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 5


@pytest.mark.usefixtures("no_broadcasts")
def test_filter_recovers_from_crash(awkward, table, feed_parts, replay_with_crash):
    job = partial(
        quotes.start_filter, orders=awkward.orders, rules=awkward.rules, target=table
    )
    replay_with_crash(job, table, feed=feed_parts)
    assert_matches_sql(table.read(), live.STREAM_FILTER_QUOTES_SQL, awkward.folder)


def test_latest_quote_recovers_from_crash(
    awkward, table, feed_parts, replay_with_crash
):
    job = partial(quotes.start_latest_quote, history=awkward.quotes, board=table)
    replay_with_crash(job, table, feed=feed_parts[::-1])
    assert_matches_sql(table.read(), live.STREAM_LATEST_QUOTE_SQL, awkward.folder)


def test_trailing_vwap_recovers_from_crash(
    spark, awkward, tmp_path, feed_parts, replay_with_crash
):
    windows = LiveTable(spark, tmp_path, "window_start")
    job = partial(quotes.start_trailing_vwap, windows=windows)
    replay_with_crash(job, windows, feed=feed_parts)
    assert_matches_sql(windows.read(), live.STREAM_TRAILING_VWAP_SQL, awkward.folder)


def test_late_trade_updates_existing_windows(spark, tmp_path):
    trades = [
        (make_quote("A", 21, trade=10, volume=1), 22),
        (make_quote("A", 19, trade=20, volume=3), 40),
    ]
    windows = LiveTable(spark, tmp_path, "window_start")
    batches = [
        make_dataframe(spark, [(*row, at(received))], FEED) for row, received in trades
    ]
    replay(partial(quotes.start_trailing_vwap, windows=windows), feed=batches)
    two_trade_windows = [("A", at(start), 2, 4.0, 17.5) for start in (0, 10)]
    one_trade_windows = [("A", at(-10), 1, 3.0, 20.0), ("A", at(20), 1, 1.0, 10.0)]
    assert_same_rows(windows.read(), two_trade_windows + one_trade_windows)


def test_feed_sessions_recover_from_crash(
    spark, awkward, tmp_path, feed_parts, replay_with_crash
):
    sessions = FeedSessions(spark, str(tmp_path))
    replay_with_crash(sessions.start, sessions.open, feed=feed_parts)
    assert_matches_sql(sessions.read(), live.STREAM_FEED_SESSIONS_SQL, awkward.folder)


def test_session_stays_open_at_exact_gap_duration(spark, tmp_path):
    arrivals = [[("A", 0), ("B", 30)], [("A", 30), ("B", 60.000001)]]
    batches = [
        [(*make_quote(key, None), at(second)) for key, second in batch]
        for batch in arrivals
    ]
    sessions = FeedSessions(spark, str(tmp_path))
    replay(
        sessions.start, feed=[make_dataframe(spark, batch, FEED) for batch in batches]
    )
    open_session = ("B", at(60.000001), at(60.000001), 1, None)
    closed_sessions = [("A", at(0), at(30), 2, None), ("B", at(30), at(30), 1, None)]
    assert_same_rows(sessions.read(), [*closed_sessions, open_session])
    assert_same_rows(sessions.open.read(), [open_session])


def test_closest_mids_recover_from_crash(awkward, tmp_path, replay_with_crash):
    matcher = LiveClosestMids(awkward.rules, str(tmp_path))
    inputs = {
        "orders": _split_out_of_order(awkward.orders),
        "quotes": _split_out_of_order(awkward.quotes),
    }
    replay_with_crash(matcher.start, matcher.seen_orders, **inputs)
    assert_matches_sql(
        matcher.matches.read(), live.STREAM_CLOSEST_MID_PRICE_SQL, awkward.folder
    )


def test_late_quote_from_previous_day_updates_fill_match(spark, tmp_path):
    midnight = 14.5 * 3600
    matcher = LiveClosestMids(make_dataframe(spark, [], RULES), str(tmp_path))
    replay(
        matcher.start,
        orders=[make_dataframe(spark, [make_order("A", midnight + 1)], ORDERS)],
        quotes=[
            make_dataframe(spark, [make_quote("A", midnight - age)], QUOTES)
            for age in (2, 1)
        ],
    )
    matches = collect_rows(matcher.matches.read())
    assert matches == [("A", "XA", at(midnight + 1), at(midnight - 1), 100.0)]


def test_on_time_orders_are_matched_without_persist_or_upsert(
    spark, tmp_path, monkeypatch
):
    rules = make_dataframe(spark, [], RULES)
    expensive_calls = []
    monkeypatch.setattr(
        type(rules), "persist", lambda *_: expensive_calls.append("persist")
    )
    monkeypatch.setattr(
        LiveTable, "upsert", lambda *_, **__: expensive_calls.append("upsert")
    )
    matcher = LiveClosestMids(rules, str(tmp_path))
    replay(
        matcher.start,
        orders=[
            make_dataframe(spark, [make_order("A", fill)], ORDERS) for fill in (1, 61)
        ],
        quotes=[
            make_dataframe(spark, [make_quote("A", second)], QUOTES)
            for second in (0, 60)
        ],
    )
    assert not expensive_calls
    assert_same_rows(
        matcher.read(), [("A", "XA", at(n + 1), at(n), 100.0) for n in (0, 60)]
    )


def test_duplicate_fills_match_closer_quote_in_large_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fillscope.sources.tables._SMALL_BATCH", -1)
    multi_day_quotes = [make_quote("B", n % 70 * 86_400) for n in range(140)]
    batches = [[make_quote("A", 3), *multi_day_quotes], [make_quote("A", 4)]]
    matcher = LiveClosestMids(make_dataframe(spark, [], RULES), str(tmp_path))
    replay(
        matcher.start,
        orders=[
            make_dataframe(spark, [make_order("A", 5)] * copies, ORDERS)
            for copies in (1, 2)
        ],
        quotes=[make_dataframe(spark, batch, QUOTES).coalesce(1) for batch in batches],
    )
    assert_same_rows(matcher.read(), [("A", "XA", at(5), at(4), 100.0)] * 3)
    assert_same_rows(
        matcher.seen_quotes.read(), [row[:5] for batch in batches for row in batch]
    )


def test_markouts_recover_from_crash(spark, awkward, tmp_path, replay_with_crash):
    matcher = LiveMarkouts(spark, str(tmp_path))
    inputs = {
        "orders": _split_out_of_order(awkward.orders),
        "quotes": _split_out_of_order(awkward.quotes),
    }
    replay_with_crash(matcher.start, matcher.matches, **inputs)
    assert_matches_sql(matcher.read(), live.STREAM_MARKOUT_SQL, awkward.folder)


def test_cost_alerts_recover_from_crash(awkward, table, replay_with_crash):
    job = partial(start_cost_alerts, quotes=awkward.quotes, alerts=table)
    replay_with_crash(
        job, table, orders=split_by_arrival(awkward.orders, "fulfill_time", 3)[::-1]
    )
    assert_matches_sql(table.read(), live.STREAM_COST_ALERTS_SQL, awkward.folder)
