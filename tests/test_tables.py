"""Tables store each batch exactly once, even when a write is interrupted."""

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillscope.functions.times import epoch_day
from fillscope.queries import reports, store
from fillscope.schemas import ORDERS, QUOTES, RULES
from fillscope.scratch import new_folder, shared_folder
from fillscope.sources.catalog import AnalysisTables, bind_by_position
from fillscope.sources.files import Folder
from fillscope.sources.live_table import LiveTable
from fillscope.sources.manifests import StreamBatch
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable, DailyTable
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_IDS, at, make_dataframe, make_order, make_quote

MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
FIRST = epoch_day(MONDAY)
SECOND = epoch_day(TUESDAY)


def _read_sorted_numbers(table: BatchTable) -> list[int]:
    return sorted(number for (number,) in collect_rows(table.read()))


def test_append_is_idempotent_only_for_named_batches(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table")
    assert table.append(spark.range(2), "night 1.2/ü")
    assert not table.append(spark.range(2), "night 1.2/ü")
    assert table.append(spark.range(1)) and table.append(spark.range(1))
    assert _read_sorted_numbers(table) == [0, 0, 0, 1]


def test_append_if_any_skips_empty_batch(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table")
    assert not table.append_if_any(spark.range(0))
    assert not (tmp_path / "table").exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, stop_before_commit
):
    table = BatchTable(spark, tmp_path / "table")
    table.append(spark.range(2), "first")
    stop_before_commit(table)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5, 6), "second")
    assert _read_sorted_numbers(table) == [0, 1]
    assert len(table.unused_folders()) == 1

    table.replace(spark.range(5, 6), "second")
    assert not table.append(spark.range(2), "first")
    assert _read_sorted_numbers(table) == [5]
    assert len(table.unused_folders()) == 2


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).select(F.col("id").cast("string")))


def test_replace_fails_on_concurrent_append(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, tmp_path / "table")
    table.append(spark.range(1))
    original_create = Folder.create

    def create_after_concurrent_append(folder, *args):
        monkeypatch.undo()
        table.append(spark.range(7, 8))
        original_create(folder, *args)

    monkeypatch.setattr(Folder, "create", create_after_concurrent_append)
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.replace(table.read())
    assert _read_sorted_numbers(table) == [0, 7]


def test_replace_rejects_stale_snapshot(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table")
    table.append(spark.range(1))
    stale_manifest = table.manifest()
    stale_df = table.read()
    table.append(spark.range(7, 8))
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.replace(stale_df, based_on=stale_manifest)
    table.consolidate()
    assert _read_sorted_numbers(table) == [0, 7]


def test_filesystem_calls_per_read_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    table, calls = BatchTable(spark, tmp_path), []
    table.append(spark.range(1))
    manifest = (tmp_path / "_commits/000000/000000001.json").read_text()

    def record_read_calls(num_commits: int) -> list[str]:
        for version in range(2, num_commits + 1):
            subfolder = tmp_path / f"_commits/{version // 1000:06d}"
            subfolder.mkdir(exist_ok=True)
            new_manifest = manifest.replace('"version": 1', f'"version": {version}')
            (subfolder / f"{version:09d}.json").write_text(new_manifest)
        assert table.manifest().version == num_commits
        calls.clear()
        assert _read_sorted_numbers(table) == [0]
        return list(calls)

    for name in ("names", "read"):
        original = getattr(Folder, name)
        monkeypatch.setattr(
            Folder, name, lambda *args, f=original: calls.append(f) or f(*args)
        )
    assert record_read_calls(10) == record_read_calls(2880)


def test_table_tracks_only_latest_batch_id_per_stream(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    appended = [
        table.append(spark.range(n, n + 1), StreamBatch("feed", n))
        for n in (0, 1, 1, 0, 2)
    ]
    assert appended == [True, True, False, False, True]
    assert _read_sorted_numbers(table) == [0, 1, 2] and table.batch_names() == ["feed"]


def test_rollback_preserves_later_batches_and_releases_batch_name(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    for i, batch_name in enumerate(["first", "second"]):
        table.append(spark.range(i, i + 1), batch_name)
    table.take_back("first")
    assert _read_sorted_numbers(table) == [1] and table.batch_names() == ["second"]
    table.consolidate()
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.take_back("second")


def test_upsert_rewrites_only_folders_with_matching_keys(spark, tmp_path):
    table = LiveTable(spark, tmp_path, "time")
    schema = "key string, time timestamp_ntz, n int"
    batches = [
        [("A", at(0), 1)],
        [(None, at(5), 2), ("B", at(5), 3)],
        [(None, at(5), 4)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            make_dataframe(spark, rows, schema),
            ["key", "time"],
            StreamBatch("feed", batch_id),
        )
    assert_same_rows(table.read(), [("A", at(0), 1), ("B", at(5), 3), (None, at(5), 4)])
    (replaced_folder,) = table.unused_folders()
    assert "batch=00000002" in replaced_folder


def test_empty_feed_creates_no_table(spark, empty_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "new_folder", lambda *_: str(tmp_path / "table"))
    assert store.create_or_append(spark, empty_folder).isEmpty()
    assert not (tmp_path / "table").exists()


def test_report_drops_temporary_database(spark, awkward_folder):
    databases_before = spark.catalog.listDatabases()
    report = reports.tca_report(spark, awkward_folder)
    assert spark.catalog.listDatabases() == databases_before
    assert not report.isEmpty()


def test_replace_days_overwrites_or_clears_only_specified_days(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "table")
    schema = "trade_date date, n int"
    table.append(make_dataframe(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema))
    table.replace_days(make_dataframe(spark, [(None, 4)], schema), [SECOND, None])
    assert_same_rows(table.read(), [(MONDAY, 1), (None, 4)])
    assert_same_rows(table.read_days([SECOND]), [])
    assert table.finished_days() == {SECOND, None}

    table.consolidate()
    assert_same_rows(table.read(), [(MONDAY, 1), (None, 4)])
    assert table.finished_days() == {SECOND, None}
    assert len(table.unused_folders()) == 2

    table.append(make_dataframe(spark, [(TUESDAY, 5)], schema))
    assert table.finished_days() == {None}


def test_unused_folders_are_safe_to_delete(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "table")
    for day, rows in [(FIRST, [(MONDAY, 1)]), (FIRST, [(MONDAY, 2)]), (SECOND, [])]:
        table.replace_days(make_dataframe(spark, rows, "trade_date date, n int"), [day])
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    for folder in unused_folders:
        shutil.rmtree(tmp_path / "table" / Path(folder).name)
    assert_same_rows(table.read(), [(MONDAY, 2)])
    assert table.finished_days() == {FIRST, SECOND}


def test_read_securities_prunes_shards_and_preserves_ids(spark, tmp_path):
    rows = [
        make_quote(security, second)
        for security in (*EDGE_CASE_IDS, None)
        for second in (1, None)
    ]
    QuoteStore(spark, tmp_path / "store", shards=5).append(
        make_dataframe(spark, rows, QUOTES)
    )
    reopened = QuoteStore(spark, tmp_path / "store")
    assert reopened.shards == 5
    assert_same_rows(reopened.read(), rows)

    shard_file = (
        reopened.read_securities(["A/B=1"]).select(F.input_file_name()).first()[0]
    )
    for file in Path(tmp_path).rglob("*.parquet"):
        if file.parent.name not in shard_file:
            # Corrupt the other shards so the read fails if it scans any of them.
            file.write_bytes(b"not parquet")
    assert_same_rows(
        reopened.read_securities(["A/B=1"]),
        [make_quote("A/B=1", 1), make_quote("A/B=1", None)],
    )


def test_load_binds_by_position_casts_and_appends(spark, tmp_path):
    tables = AnalysisTables(spark, "loaded_twice").create(tmp_path / "desk's tables")
    string_df = make_dataframe(
        spark, [make_order("A", 1.5), make_order(None, None)], ORDERS
    ).select(*(F.col(name).cast("string").alias("same_name") for name in ORDERS.names))
    tables.load(orders=string_df).create(tmp_path / "elsewhere").load(orders=string_df)
    quotes, orders, _ = tables.read()
    assert orders.schema == ORDERS and quotes.isEmpty()
    assert_same_rows(orders, [make_order("A", 1.5), make_order(None, None)] * 2)


def test_load_writes_nothing_on_column_count_mismatch(spark, tmp_path):
    tables = AnalysisTables(spark, "loaded_never").create(tmp_path)
    quotes = make_dataframe(spark, [make_quote("A", 1)], QUOTES)
    with pytest.raises(ValueError, match="2 columns"):
        tables.load(quotes, rules=quotes)
    assert {row.row_count for row in tables.inventory().collect()} == {0}


def test_pandas_conversion_preserves_nulls_and_naive_timestamps(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [("A", dst_gap_timestamp, "", 0.1 + 0.2, 1e-20, 3.0, None), (None,) * 7]
    assert collect_rows(bind_by_position(spark, pd.DataFrame(rows), QUOTES)) == rows
    assert bind_by_position(spark, pd.DataFrame(columns=["a", "b"]), RULES).isEmpty()


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "label")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
