"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

from pathlib import Path

import pytest

from fillscope.cli import main
from fillscope.queries import measures, reports, store
from fillscope.queries.catalogue import QUERIES
from fillscope.schemas import FEED
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable, DailyTable
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import at, make_dataframe, write_dataset
from tests.test_worked_example import (
    EXPECTED_FULL_REPORT,
    ORDER_ROWS,
    QUOTE_ROWS,
    RULE_ROWS,
    EXPECTED_SHORTFALLS,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads its Parquet output."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_guide_matches_docstrings():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert all(
        f"| `{name}` | {query.__doc__} |" in guide for name, query in QUERIES.items()
    )


def test_query_and_report_commands_match_reference_sql(run, awkward_folder):
    data_args = ("--data", awkward_folder)
    assert_matches_sql(
        run("query", "vwap", *data_args), measures.VWAP_SQL, awkward_folder
    )
    assert_matches_sql(
        run("report", *data_args), reports.TCA_REPORT_SQL, awkward_folder
    )


def test_daily_shortfall_filters_by_date_range(spark, awkward_folder, tmp_path):
    date_args = ["--first-day", "2024-03-09", "--last-day", "2024-03-10"]
    main(
        [
            "daily-shortfall",
            "--data",
            awkward_folder,
            "--table",
            str(tmp_path),
            *date_args,
        ]
    )
    expected_sql = f"{reports.DAILY_SHORTFALL_RUN_SQL} AND trade_date IN ('2024-03-09', '2024-03-10')"
    assert_matches_sql(DailyTable(spark, tmp_path).read(), expected_sql, awkward_folder)


def test_quote_store_lifecycle(spark, run, awkward, tmp_path):
    data_args = ("--data", awkward.folder)
    store_args = ("--store", str(tmp_path), "--shards", "2")
    main(["backfill", *data_args, *store_args])
    latest = run(
        "latest", "--watchlist", f"{awkward.folder}/watchlist.parquet", *store_args
    )
    assert_matches_sql(latest, store.LATEST_QUOTES_SQL, awkward.folder)
    assert run("retry-pulls", *data_args, *store_args).isEmpty()
    run("merge-feed", *data_args, *store_args)
    run("compact", *store_args)
    all_quotes = {
        *collect_rows(awkward.quotes),
        *collect_rows(awkward.feed.drop("received_at")),
    }
    assert_same_rows(QuoteStore(spark, tmp_path).read(), all_quotes)

    run(
        "archive",
        *data_args,
        *store_args,
        "--archive",
        tmp_path / "archive",
        "--cutoff",
        "2024-03-09",
    )
    archived = BatchTable(spark, tmp_path / "archive").read()
    assert not archived.isEmpty()
    assert_same_rows(QuoteStore(spark, tmp_path).read().union(archived), all_quotes)


def test_follow_feed_ingests_all_available_quotes(spark, awkward, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("landing", "store", "progress")}
    awkward.feed.write.parquet(paths["landing"])
    main(
        [
            "follow-feed",
            "--securities",
            "007",
            *(f"--{k}={v}" for k, v in paths.items()),
        ]
    )
    ingested = QuoteStore(spark, paths["store"]).read()
    assert_same_rows(ingested, awkward.feed.filter("security_id = '007'"))


def test_load_orders_accepts_valid_rows_and_rejects_malformed_rows(
    spark, run, tmp_path
):
    (tmp_path / "desk.csv").write_text("any,header\nA,XA,,,,100,9.5\ncut,off\n")
    table_args = (
        "--table",
        tmp_path / "orders",
        "--quarantine",
        tmp_path / "quarantine",
    )
    verdict_counts = run("load-orders", "--files", tmp_path / "desk.csv", *table_args)
    assert_same_rows(
        verdict_counts.drop("file_name"), [("loaded", 1), ("field_count", 1)]
    )
    loaded = BatchTable(spark, tmp_path / "orders").read().drop("file_name")
    assert collect_rows(loaded) == [("A", "XA", None, None, None, 100.0, 9.5, 2)]


def test_reports_use_ingested_quotes_and_orders(spark, run, tmp_path):
    option_names = ("landing", "store", "progress", "orders", "quarantine", "table")
    options = {name: f"--{name}={tmp_path / name}" for name in option_names}
    feed = make_dataframe(spark, [(*row, at(99)) for row in QUOTE_ROWS], FEED)
    feed.write.parquet(str(tmp_path / "landing"))
    securities = sorted({row[0] for row in QUOTE_ROWS})
    main(
        [
            "follow-feed",
            "--securities",
            *securities,
            *map(options.get, option_names[:3]),
        ]
    )
    lines = ["header", *(",".join(map(str, row)) for row in ORDER_ROWS)]
    (tmp_path / "desk.csv").write_text("\n".join(lines))
    load_args = ("--files", tmp_path / "desk.csv", "--table", tmp_path / "orders")
    run("load-orders", *load_args, options["quarantine"])

    source_args = options["store"], options["orders"]
    rules_dir = write_dataset(tmp_path / "rules", condition_filter=RULE_ROWS)
    assert_same_rows(
        run("report", *source_args, "--data", rules_dir), EXPECTED_FULL_REPORT
    )
    main(["daily-shortfall", *source_args, options["table"]])
    assert_same_rows(
        DailyTable(spark, tmp_path / "table").read().drop("trade_date"),
        EXPECTED_SHORTFALLS,
    )


def test_check_settings_does_not_print_password(monkeypatch, capsys):
    # Dummy password used only in this test.
    monkeypatch.setenv("ORACLE_PASSWORD", "made-up")
    settings = [
        "--setting=host=db.example",
        "--setting=port=1600",
        "--setting=sid=TRADES",
    ]
    main(["check-settings", "--db-type", "Oracle", "--user", "ana", *settings])
    assert capsys.readouterr().out == "jdbc:oracle:thin:@db.example:1600:TRADES\n"


def test_missing_store_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["compact", "--store", str(tmp_path / "absent")])
    assert exc_info.value.code == 2
    assert "There is no table at" in capsys.readouterr().err
