"""Transaction cost analysis on Apache Spark: the jobs as commands for a shell or a scheduler."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from fillscope import defaults
from fillscope.jobs import ingest, intake, reporting, upkeep
from fillscope.jobs.end_of_day import EndOfDayJob
from fillscope.plans.reports import tca_report
from fillscope.plans.selection import Securities, latest_quotes
from fillscope.queries.catalogue import QUERIES
from fillscope.schemas import FEED
from fillscope.session import build_session
from fillscope.sources.connections import DATABASE_TYPES, Connection, connection
from fillscope.sources.dataset import Dataset
from fillscope.sources.landed import LandedDataset
from fillscope.sources.order_files import read_order_lines
from fillscope.sources.quote_store import DEFAULT_SHARDS, QuoteStore
from fillscope.sources.remote import read_table
from fillscope.sources.tables import BatchTable, DailyTable
from fillscope.sources.warehouse import DatabaseSource
from fillscope.streaming.quotes import start_ingest
from fillscope.streaming.runtime import Progress, read_file_stream

_MAX_DISPLAY_ROWS = 50


def _open_dataset(options: Namespace) -> Dataset:
    return Dataset(build_session(), options.data)


def _open_landed_dataset(options: Namespace) -> Dataset:
    return LandedDataset(build_session(), options.data, options.store, options.orders)


def _open_quote_store(options: Namespace) -> QuoteStore:
    return QuoteStore(build_session(), options.store, options.shards)


def _build_connection(options: Namespace) -> Connection:
    return connection(options.db_type, options.user, **dict(options.setting))


def _resolve_securities(options: Namespace) -> Securities:
    return options.securities or build_session().read.parquet(options.watchlist)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _queries(options: Namespace) -> None:
    """List the queries that the command "query" can run."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _query(options: Namespace) -> None:
    """Run one of the queries on a dataset."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _report(options: Namespace) -> None:
    """Compute the full cost report from a dataset, or from landed quotes and loaded orders."""
    data = _open_landed_dataset(options)
    scale = defaults.BASIS_POINTS if options.basis_points else defaults.PERCENT
    rules = (options.tolerance, options.horizon, scale)
    _write_or_show(tca_report(data.quotes, data.orders, data.rules, *rules), options)


def _daily_shortfall(options: Namespace) -> None:
    """Write each day's shortfalls to a dated report table."""
    data = _open_landed_dataset(options)
    report = DailyTable(data.spark, options.table)
    span = (options.first_day, options.last_day)
    days = reporting.daily_shortfall_run(
        data.quotes, data.orders, report, *span, resume=options.resume
    )
    print(f"Days written: {len(days)}")


def _end_of_day(options: Namespace) -> None:
    """Run or resume one night, from raw input to the published cost report."""
    _write_or_show(
        EndOfDayJob(_open_landed_dataset(options), options.tables).run(options.night),
        options,
    )


def _load_orders(options: Namespace) -> None:
    """Load exported order files, and count the verdicts of each file."""
    spark = build_session()
    tables = BatchTable(spark, options.table), BatchTable(spark, options.quarantine)
    verdicts = intake.load_order_files(read_order_lines(spark, options.files), *tables)
    _write_or_show(verdicts.groupBy("file_name", "verdict").count(), options)


def _check_settings(options: Namespace) -> None:
    """Check that the settings for a database are complete, and print its URL."""
    print(_build_connection(options).url)


def _fetch_table(options: Namespace) -> None:
    """Read a whole table from a database, in parallel."""
    split = (options.split_by, options.connections)
    _write_or_show(
        read_table(build_session(), _build_connection(options), options.table, *split),
        options,
    )


def _ingest(options: Namespace) -> None:
    """Pull recent quotes from a database into the quote store."""
    source = DatabaseSource(
        build_session(), _build_connection(options), options.table, options.connections
    )
    counts = ingest.ingest_recent_quotes(
        source,
        _resolve_securities(options),
        _open_quote_store(options),
        options.lookback,
        options.as_of,
        skip_rejected=options.skip_rejected,
    )
    _write_or_show(counts, options)


def _follow_feed(options: Namespace) -> None:
    """Land arriving feed files in the quote store."""
    feed = read_file_stream(build_session(), options.landing, FEED)
    progress = Progress(options.progress, options.every)
    start_ingest(
        feed, _resolve_securities(options), _open_quote_store(options), progress
    ).awaitTermination()


def _latest(options: Namespace) -> None:
    """Show the newest stored quotes of some securities."""
    securities = _resolve_securities(options)
    stored = _open_quote_store(options).read_securities(securities)
    _write_or_show(latest_quotes(stored, securities, options.count), options)


def _backfill(options: Namespace) -> None:
    """Copy a dataset's quote history into the quote store, or continue doing so."""
    history = _open_dataset(options).quotes
    store = _open_quote_store(options)
    left = ingest.backfill_quote_store(
        history, store, options.chunk_days, options.max_chunks
    )
    print(f"Chunks left: {left}")


def _merge_feed(options: Namespace) -> None:
    """Add the feed's quotes that the quote store lacks, and count them per security."""
    inserted = upkeep.insert_new_quotes(
        _open_quote_store(options), _open_dataset(options).feed
    )
    _write_or_show(inserted.groupBy("security_id").count(), options)


def _retry_pulls(options: Namespace) -> None:
    """Recover the quotes that only unsuccessful pulls covered."""
    data = _open_dataset(options)
    _write_or_show(
        upkeep.retry_failed_pulls(data.quotes, data.pulls, _open_quote_store(options)),
        options,
    )


def _compact(options: Namespace) -> None:
    """Rewrite the quote store's changed days without their repeated rows."""
    _write_or_show(upkeep.compact_quote_store(_open_quote_store(options)), options)


def _archive(options: Namespace) -> None:
    """Move old quotes that no order's prices rest on from the quote store to an archive."""
    archive = BatchTable(build_session(), options.archive)
    orders = _open_landed_dataset(options).orders
    _write_or_show(
        upkeep.archive_quote_store(
            _open_quote_store(options), archive, orders, options.cutoff
        ),
        options,
    )


def _order_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="the folder of the input tables not given otherwise"
    )
    parser.add_argument(
        "--orders", help='take the orders from the table that "load-orders" fills'
    )


def _input_options(parser: ArgumentParser) -> None:
    _order_options(parser)
    parser.add_argument("--store", help="take the quotes from this quote store")


def _data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )


def _store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the folder of the quote store")
    parser.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="for a new store"
    )


def _security_options(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--securities", nargs="+", metavar="ID")
    either.add_argument(
        "--watchlist", help="a Parquet table with the column security_id"
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--db-type", required=True, type=str.lower, choices=DATABASE_TYPES
    )
    parser.add_argument(
        "--user", required=True, help="the password is read from <TYPE>_PASSWORD"
    )
    parser.add_argument(
        "--setting", action="append", default=[], type=_setting, help="NAME=VALUE"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fillscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], *groups: Callable) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for add_options in groups:
            add_options(subparser)
        return subparser.add_argument

    command(_queries)
    option = command(_query, _data_option, _output_option)
    option("name", choices=QUERIES, metavar="NAME")

    option = command(_report, _input_options, _output_option)
    option(
        "--tolerance",
        type=int,
        default=defaults.TOLERANCE_SECONDS,
        help="whole seconds",
    )
    option(
        "--horizon", type=int, default=defaults.HORIZON_SECONDS, help="whole seconds"
    )
    option("--basis-points", action="store_true", help="instead of percent")

    option = command(_daily_shortfall, _input_options)
    option("--table", required=True, help="the folder of the report table")
    option("--first-day", type=date.fromisoformat)
    option("--last-day", type=date.fromisoformat)
    option(
        "--resume", action="store_true", help="skip the days that are already written"
    )

    option = command(_end_of_day, _input_options, _output_option)
    option("--tables", required=True, help="the folder of the nightly tables")
    option("--night", required=True, help="a name for this night, such as its date")

    option = command(_load_orders, _output_option)
    option("--files", required=True, help="a file, a folder or a pattern")
    option("--table", required=True, help="the folder of the orders table")
    option("--quarantine", required=True, help="the folder of the rejected lines")

    command(_check_settings, _database_options)
    option = command(_fetch_table, _database_options, _output_option)
    option("--table", required=True)
    option("--split-by", required=True, help="a number, date or time column")
    option("--connections", type=int, default=DatabaseSource.connections)

    option = command(
        _ingest, _database_options, _security_options, _store_options, _output_option
    )
    option("--table", default=DatabaseSource.table)
    option("--connections", type=int, default=DatabaseSource.connections)
    option("--lookback", type=float, default=defaults.LOOKBACK_SECONDS, help="seconds")
    option(
        "--as-of", type=datetime.fromisoformat, help="by default the database's clock"
    )
    option(
        "--skip-rejected",
        action="store_true",
        help="count a refused security as 0 rows",
    )

    option = command(_follow_feed, _security_options, _store_options)
    option("--landing", required=True, help="the folder in which feed files arrive")
    option(
        "--progress", required=True, help="the folder of the job's streaming checkpoint"
    )
    option(
        "--every", type=int, help="seconds between batches; else stop once caught up"
    )

    option = command(_latest, _security_options, _store_options, _output_option)
    option("--count", type=int, default=10, help="quotes per security")

    option = command(_backfill, _data_option, _store_options)
    option("--chunk-days", type=int, default=ingest.CHUNK_DAYS)
    option("--max-chunks", type=int, help="stop after this many")

    command(_merge_feed, _data_option, _store_options, _output_option)
    command(_retry_pulls, _data_option, _store_options, _output_option)
    command(_compact, _store_options, _output_option)

    option = command(_archive, _order_options, _store_options, _output_option)
    option("--archive", required=True, help="the folder of the archive table")
    option(
        "--cutoff", required=True, type=datetime.fromisoformat, help="newer quotes stay"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, by default the one given to this process."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))
