"""Test batch job output, including failure recovery and idempotent reruns."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from fillscope.jobs import ingest, intake, reporting, upkeep
from fillscope.jobs.end_of_day import EndOfDayJob
from fillscope.plans.arrival import arrival_shortfalls
from fillscope.plans.post_trade import markout_join
from fillscope.plans.selection import security_filter
from fillscope.queries import quality, reports
from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.landed import LandedDataset
from fillscope.sources.order_files import read_order_lines
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable, DailyTable, ValidatedTable
from fillscope.sources.warehouse import TableSource
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.samples import MARKET_OPEN, at, make_dataframe, make_order, make_quote

SECONDS_PER_DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return QuoteStore(spark, tmp_path / "store", shards=3)


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(spark, tmp_path / "daily")


def test_ingest_counts_match_stored_rows(spark, store):
    recent = [
        make_quote("A", 5),
        make_quote("A", 5),
        make_quote("A", 99),
        make_quote("B", 20),
    ]
    excluded = [
        make_quote("A", 4.999999),
        make_quote("A", None),
        make_quote("a", 20),
        make_quote(None, 20),
    ]
    source = TableSource(make_dataframe(spark, recent + excluded, QUOTES))
    watchlist = ["A", "B", "B", "Z", None]
    for _ in range(2):
        counts = ingest.ingest_recent_quotes(
            source, watchlist, store, 30, at(35), batch_name="pull"
        )
        assert_same_rows(counts, [("A", 3), ("B", 1), ("Z", 0)])
        assert_same_rows(store.read(), recent)


def test_ingest_defaults_to_current_time_and_skips_empty_writes(spark, store):
    future_offset = (datetime.now() + timedelta(days=2) - MARKET_OPEN).total_seconds()
    source = TableSource(
        make_dataframe(
            spark, [make_quote("OLD", 0), make_quote("AHEAD", future_offset)], QUOTES
        )
    )
    assert collect_rows(ingest.ingest_recent_quotes(source, ["OLD"], store)) == [
        ("OLD", 0)
    ]
    assert not store.exists()
    assert collect_rows(ingest.ingest_recent_quotes(source, ["AHEAD"], store)) == [
        ("AHEAD", 1)
    ]


def test_ingest_lookback_uses_source_time_zone(spark, store):
    now_offset = (
        datetime.now(ZoneInfo("Pacific/Honolulu")).replace(tzinfo=None) - MARKET_OPEN
    ).total_seconds()
    rows = [make_quote("A", now_offset - 3600), make_quote("A", now_offset)]
    source = TableSource(
        make_dataframe(spark, rows, QUOTES), time_zone="Pacific/Honolulu"
    )
    ingest.ingest_recent_quotes(source, ["A"], store, lookback=600)
    assert collect_rows(store.read()) == rows[1:]


def test_security_filter_handles_empty_and_large_watchlists(spark):
    quotes = make_dataframe(
        spark, [make_quote("7", 1), make_quote("07", 1), make_quote(None, 1)], QUOTES
    )
    large_watchlist = spark.range(5000).select(
        F.col("id").cast("string").alias("security_id")
    )
    assert collect_rows(security_filter(quotes, large_watchlist)) == [
        make_quote("7", 1)
    ]
    assert security_filter(quotes, []).isEmpty()


def test_backfill_resumes_after_pause_and_failure(awkward, store, stop_before_commit):
    assert ingest.backfill_quote_store(awkward.quotes, store, max_chunks=1) > 0
    with pytest.raises(ValueError, match="chunk length"):
        ingest.backfill_quote_store(awkward.quotes, store, chunk_days=1)
    stop_before_commit(store)
    with pytest.raises(InterruptedError):
        ingest.backfill_quote_store(awkward.quotes, store)
    for _ in range(2):
        assert ingest.backfill_quote_store(awkward.quotes, store) == 0
    assert_same_rows(store.read(), awkward.quotes)


def test_merge_deduplicates_overlapping_batches(awkward, store):
    store.append(awkward.quotes)
    upkeep.merge_quote_feed(store, awkward.feed.filter(F.second("received_at") < 30))
    upkeep.merge_quote_feed(store, awkward.feed)
    batches_before = store.batch_names()
    rerun_stats = upkeep.merge_quote_feed(store, awkward.feed)
    assert {row.inserted for row in rerun_stats.collect()} == {0}
    assert store.batch_names() == batches_before

    existing_rows = collect_rows(awkward.quotes)
    new_rows = {row[:-1] for row in collect_rows(awkward.feed)} - set(existing_rows)
    assert_same_rows(store.read(), [*existing_rows, *new_rows])


def test_compaction_is_atomic(awkward, store, stop_before_commit):
    store.append(awkward.quotes)
    store.append(awkward.quotes)
    stop_before_commit(store)
    with pytest.raises(InterruptedError):
        upkeep.compact_quote_store(store)
    assert_same_rows(store.read(), collect_rows(awkward.quotes) * 2)

    upkeep.compact_quote_store(store)
    assert {row.max_copies for row in upkeep.compact_quote_store(store).collect()} == {
        1
    }
    assert_same_rows(store.read(), set(collect_rows(awkward.quotes)))


def test_compaction_rewrites_only_changed_date_partitions(spark, store):
    store.append(
        make_dataframe(
            spark,
            [make_quote("A", 1), make_quote("A", 1), make_quote("A", SECONDS_PER_DAY)],
            QUOTES,
        )
    )
    upkeep.compact_quote_store(store)
    first_day_files = store.read_days([min(store.days())]).inputFiles()
    store.append(make_dataframe(spark, [make_quote("A", SECONDS_PER_DAY)] * 2, QUOTES))
    stats = upkeep.compact_quote_store(store)
    assert_same_rows(
        stats, [(at(1).date(), 1, 1, 1), (at(SECONDS_PER_DAY).date(), 3, 1, 3)]
    )
    assert store.read_days([min(store.days())]).inputFiles() == first_day_files


def test_archive_resumes_after_failure_and_preserves_order_prices(
    awkward, store, tmp_path, stop_before_commit
):
    archive = BatchTable(awkward.spark, tmp_path / "archive")
    orders = awkward.orders
    store.append(awkward.quotes)
    stop_before_commit(store)
    with pytest.raises(InterruptedError):
        upkeep.archive_quote_store(store, archive, orders, datetime(2024, 3, 9))
    assert archive.exists()
    for expected_status_count in (4, 3):
        stats = upkeep.archive_quote_store(
            store, archive, orders, datetime(2024, 3, 10)
        )
        assert stats.select("fate").distinct().count() == expected_status_count
        assert_same_rows(store.read().union(archive.read()), awkward.quotes)
    for compute_prices in (arrival_shortfalls, markout_join):
        assert_same_rows(
            compute_prices(orders, store.read()), compute_prices(orders, awkward.quotes)
        )


def test_retry_failed_pulls_is_idempotent(awkward, store):
    recovered = upkeep.retry_failed_pulls(awkward.quotes, awkward.pulls, store)
    assert not recovered.isEmpty()
    assert upkeep.retry_failed_pulls(awkward.quotes, awkward.pulls, store).isEmpty()
    assert_same_rows(store.read(), recovered.drop("pull_id"))


def test_order_files_are_loaded_exactly_once(
    spark, awkward, tmp_path, stop_before_commit
):
    orders, quarantine = (
        BatchTable(spark, tmp_path / name) for name in ("orders", "quarantine")
    )
    lines = awkward.order_lines
    intake.load_order_files(
        lines.filter(F.col("file_name") == "desk0.csv"), orders, quarantine
    )
    stop_before_commit(quarantine)
    with pytest.raises(InterruptedError):
        intake.load_order_files(lines, orders, quarantine)
    verdicts = intake.load_order_files(lines, orders, quarantine)

    is_loaded = F.col("verdict") == "loaded"
    assert_same_rows(
        orders.read(), verdicts.filter(is_loaded).select(orders.read().columns)
    )
    rejected = lines.join(verdicts.filter(~is_loaded), ["file_name", "line_no"])
    assert_same_rows(quarantine.read(), rejected.select(*lines.columns, "verdict"))


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        "short.csv": ["x"],
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_text("".join(f"{text}\r\n" for text in file_lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = read_order_lines(session, str(tmp_path))
    assert_same_rows(
        lines.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        [
            (name, *line)
            for name, file_lines in files.items()
            for line in enumerate(file_lines, start=1)
        ],
    )


def test_validation_accepts_or_quarantines_every_row(spark, awkward, tmp_path):
    quotes, orders = (
        ValidatedTable(spark, tmp_path / name) for name in ("quotes", "orders")
    )
    intake.validate_quotes(awkward.quotes, quotes)
    assert_same_rows(
        quotes.accepted().union(quotes.quarantined()).drop("verdict"), awkward.quotes
    )
    assert collect_rows(quotes.accepted().select("verdict").distinct()) == [("valid",)]
    assert quotes.quarantined().select("verdict").distinct().count() == 6

    intake.validate_orders(awkward.orders, awkward.quotes, orders)
    assert_same_rows(
        orders.accepted().union(orders.quarantined()).drop("faults"), awkward.orders
    )
    assert collect_rows(orders.accepted().select("faults").distinct()) == [(None,)]


def test_daily_vwap_counts_replayed_batch_once(awkward, daily, stop_before_commit):
    reporting.update_daily_vwap(daily, awkward.quotes, "history")
    stop_before_commit(daily)
    with pytest.raises(InterruptedError):
        reporting.update_daily_vwap(daily, awkward.feed, "feed")
    for _ in range(2):
        reporting.update_daily_vwap(daily, awkward.feed, "feed")
    result = daily.read().drop("notional")
    assert_matches_sql(result, reports.INCREMENTAL_DAILY_VWAP_SQL, awkward.folder)


def test_restatement_matches_full_recompute_and_is_idempotent(awkward, daily):
    reporting.publish_arrival_report(awkward.quotes, awkward.orders, daily)
    assert not reporting.restate_arrival_report(daily, awkward.feed).isEmpty()
    batches_before = daily.batch_names()
    assert reporting.restate_arrival_report(daily, awkward.feed).isEmpty()
    assert daily.batch_names() == batches_before

    all_quotes = awkward.quotes.union(awkward.feed.drop("received_at"))
    recomputed = arrival_shortfalls(awkward.orders, all_quotes)
    assert_same_rows(daily.read().drop("trade_date"), recomputed)


def test_daily_shortfall_resumes_and_overwrites_only_requested_days(spark, daily):
    day1, day2, day3 = (date(2024, 1, 2) + timedelta(days=n) for n in range(3))
    quotes = make_dataframe(
        spark,
        [make_quote("A", n * SECONDS_PER_DAY + 7, bid=99.0 + 2 * n) for n in range(3)],
        QUOTES,
    )

    def make_orders(price: float, days=range(3)):
        rows = [
            make_order(
                "A",
                n * SECONDS_PER_DAY + 5,
                price,
                start=n * SECONDS_PER_DAY,
                end=n * SECONDS_PER_DAY + 9,
            )
            for n in days
        ]
        return make_dataframe(spark, rows, ORDERS)

    def run_job(orders, *date_range, **options):
        processed_days = reporting.daily_shortfall_run(
            quotes, orders, daily, *date_range, **options
        )
        return [date(1970, 1, 1) + timedelta(days=day) for day in processed_days]

    def read_prices():
        return daily.read().select("trade_date", "execution_price", "pre_trade_price")

    assert run_job(make_orders(1.0), day1, day1) == [day1]
    assert run_job(make_orders(2.0), resume=True, days_per_batch=1) == [day2, day3]
    assert run_job(make_orders(3.0), resume=True) == []
    assert_same_rows(
        read_prices(), [(day1, 1.0, None), (day2, 2.0, 100.0), (day3, 2.0, 101.0)]
    )

    assert run_job(make_orders(4.0, days=[0, 1]), day2, day3) == [day2, day3]
    assert_same_rows(read_prices(), [(day1, 1.0, None), (day2, 4.0, 100.0)])


def test_daily_shortfall_keeps_committed_days_after_failure(spark, daily, monkeypatch):
    quotes = make_dataframe(
        spark, [make_quote("A", n * SECONDS_PER_DAY) for n in range(12)], QUOTES
    )
    fills = [
        make_order(
            "A",
            n * SECONDS_PER_DAY - 1,
            start=n * SECONDS_PER_DAY,
            end=n * SECONDS_PER_DAY,
        )
        for n in range(12)
    ]
    orders = make_dataframe(spark, fills, ORDERS)
    original_replace_days = daily.replace_days

    def fail_after_first_write(*args):
        if daily.exists():
            raise InterruptedError("stopped for the test")
        original_replace_days(*args)

    monkeypatch.setattr(daily, "replace_days", fail_after_first_write)
    with pytest.raises(InterruptedError):
        reporting.daily_shortfall_run(quotes, orders, daily)
    monkeypatch.undo()
    assert len(reporting.daily_shortfall_run(quotes, orders, daily, resume=True)) == 2
    assert_same_rows(
        daily.read().select("pre_trade_price"), [(None,), *[(100.0,)] * 11]
    )


def _expected_nightly_report(data_dir: str) -> list[tuple]:
    """Compute the expected end-of-day report in SQL, with each step replacing its input view."""
    steps = [
        (
            "market_quotes",
            f"""FROM (FROM market_quotes UNION ALL
                      (SELECT * EXCLUDE received_at FROM quote_feed EXCEPT FROM market_quotes))
                WHERE {quality.QUOTE_VERDICT} = 'valid'""",
        ),
        (
            "executed_orders",
            f"""FROM executed_orders UNION ALL SELECT * EXCLUDE (file_name, line_no, verdict)
                FROM ({quality.LOAD_ORDER_FILES_SQL}) WHERE verdict = 'loaded'""",
        ),
        (
            "executed_orders",
            f"""FROM executed_orders
                EXCEPT SELECT * EXCLUDE faults FROM ({quality.VALIDATE_ORDERS_SQL})""",
        ),
    ]
    with connect_duckdb(data_dir) as conn:
        for index, (table, sql) in enumerate(steps):
            conn.sql(f"CREATE TABLE step_{index} AS {sql}")
            conn.sql(f"CREATE OR REPLACE VIEW {table} AS FROM step_{index}")
        return conn.sql(reports.TCA_REPORT_SQL).fetchall()


def test_end_of_day_job_resumes_after_failure(awkward, tmp_path, stop_before_commit):
    job = EndOfDayJob(awkward, str(tmp_path))
    stop_before_commit(job.screened_orders)
    with pytest.raises(InterruptedError):
        job.run("monday")
    assert not job.report.exists()

    expected = _expected_nightly_report(awkward.folder)
    assert expected
    assert_same_rows(job.run("monday"), expected)
    assert job.feed_quotes.batch_names() == ["monday"]
    assert (
        not job.rejected_quotes.read().isEmpty()
        and not job.rejected_lines.read().isEmpty()
    )
    assert_same_rows(job.run("tuesday"), expected)


def test_end_of_day_job_validates_quotes_incrementally(awkward, store, tmp_path):
    store.append(awkward.quotes)
    job = EndOfDayJob(
        LandedDataset(awkward.spark, awkward.folder, store.path), str(tmp_path)
    )
    assert_same_rows(job.run("monday"), _expected_nightly_report(awkward.folder))
    rejected_before = collect_rows(job.rejected_quotes.read())
    folders_before = job.rejected_quotes.manifest().folders

    crossed_quote = make_quote("NEW", 1, bid=102)
    store.append(
        make_dataframe(awkward.spark, [crossed_quote, make_quote("NEW", 2)], QUOTES)
    )
    job.run("tuesday")
    assert_same_rows(
        job.rejected_quotes.read(), [*rejected_before, (*crossed_quote, "crossed")]
    )
    assert job.rejected_quotes.manifest().folders[:-1] == folders_before
