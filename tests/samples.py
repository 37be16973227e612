"""Builders for small test datasets. All securities, exchanges and prices are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillscope import schemas

MARKET_OPEN = datetime(2024, 1, 2, 9, 30)

TABLE_SCHEMAS = {
    "market_quotes": schemas.QUOTES,
    "executed_orders": schemas.ORDERS,
    "condition_filter": schemas.RULES,
    "watchlist": schemas.WATCHLIST,
    "quote_feed": schemas.FEED,
    "pull_log": schemas.PULLS,
    "order_file_lines": schemas.ORDER_LINES,
}

EDGE_CASE_IDS = ["HOT", "hot", "HOT ", "O'Q%", "A/B=1", "Å\\é", "007", "", "L" * 300]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after market open, or None if `seconds` is None."""
    return None if seconds is None else MARKET_OPEN + timedelta(seconds=seconds)


def _to_floats(*numbers: float | None) -> list[float | None]:
    return [None if number is None else float(number) for number in numbers]


def make_quote(
    security, seconds, code="R", bid=99.0, ask=101.0, trade=100.0, volume=10.0
) -> tuple:
    """Build a quote row."""
    return (security, at(seconds), code, *_to_floats(bid, ask, trade, volume))


def make_order(
    security, fill, price=100.0, exchange="XA", start=0, end=10, size=100.0
) -> tuple:
    """Build an order row."""
    return (security, exchange, at(fill), at(start), at(end), *_to_floats(size, price))


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate random tables that concentrate on time-series edge cases.

    Timestamps cluster around second, time-slice and day boundaries, in the daylight saving gap,
    and on both sides of the Unix epoch. The data is skewed, with a third of the rows on one
    security. Some rows are heavily duplicated, and every column has nulls. Prices are in cent
    increments, so their floating-point sums are not exact.
    """

    _CENTRES = (
        datetime(1970, 1, 1),
        datetime(2024, 3, 8, 10, 5),
        datetime(2024, 3, 8, 10, 10),
        datetime(2024, 3, 9),
        datetime(2024, 3, 10, 2, 0),
        datetime(2024, 3, 10, 3, 0),
        datetime(2024, 3, 29, 16, 29, 30),
    )
    _CODES = ("R", "R", "R", "X", "Y", "x", "", "X,Y")
    _EXCHANGES = ("XA", "XB", "XC", "xa")

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def build(self, quote_count: int = 2500) -> dict[str, list[tuple]]:
        """Generate the rows of every table, keyed by table name."""
        quotes = self._with_copies([self._quote() for _ in range(quote_count)])
        orders = self._with_copies([self._order() for _ in range(quote_count // 5)])
        feed_quotes = [self._quote() for _ in range(quote_count // 4)] + quotes[
            : quote_count // 20
        ]
        sentinel_quotes, sentinel_orders = self._placeholder_rows()
        rules = [
            ("XA", "X"),
            ("XA", "X"),
            ("XB", "X"),
            ("XA", "Y"),
            ("XC", ""),
            ("XZ", "R"),
        ]
        return {
            "market_quotes": quotes + sentinel_quotes,
            "executed_orders": orders + sentinel_orders,
            "condition_filter": [*rules, (None, "R"), ("XB", None)],
            "watchlist": [
                (security,)
                for security in (*EDGE_CASE_IDS[2:], "HOT", "HOT", "ZZ%", None)
            ],
            "quote_feed": sorted(
                map(self._landed, self._with_copies(feed_quotes)), key=lambda r: r[-1]
            ),
            "pull_log": [
                self._pull(pull_id) for pull_id in self._random.sample(range(9999), 200)
            ],
            "order_file_lines": self._lines([self._order() for _ in range(40)]),
        }

    def _maybe(self, value):
        return None if self._random.random() < 0.03 else value

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _security(self) -> str:
        return self._pick("HOT", "HOT", "HOT", *EDGE_CASE_IDS)

    def _placeholder_rows(self) -> tuple[list[tuple], list[tuple]]:
        """Build quotes and orders with sentinel timestamps some systems use for "unknown" or "never"."""
        timestamps = (datetime.min, self._time(), datetime.max)
        quotes = [
            ("HOT", timestamp, "R", 99.0, 101.0, 100.0, 10.0)
            for timestamp in timestamps
        ]
        orders = [
            ("HOT", "XA", fill, fill, end, 1.0, 99.5)
            for fill in timestamps
            for end in timestamps
        ]
        return quotes, orders

    def _time(self) -> datetime:
        max_offset = self._pick(2, 15, 15, 45, 700, 5000)
        seconds = self._pick(
            self._random.randint(-max_offset, max_offset),
            self._random.randint(-4, 4) * 10,
        )
        micros = self._pick(
            0, 0, 0, 1, 500_000, 999_999, self._random.randrange(1_000_000)
        )
        return self._pick(*self._CENTRES) + timedelta(
            seconds=seconds, microseconds=micros
        )

    def _price(self) -> float:
        base_price = self._random.randint(9990, 10010) / 100
        return (
            self._pick(0.0, -base_price, base_price * 10)
            if self._random.random() < 0.05
            else base_price
        )

    def _quantity(self) -> float:
        return float(self._pick(0, -5, 1, 10, 10, 20, 100, 100, 500))

    def _quote(self) -> tuple:
        bid = self._price()
        ask = bid + self._pick(-0.125, 0, 0.125, 0.25, 0.25, 0.5)
        trade = self._pick(self._price(), (bid + ask) / 2, 100.0, 100.0, None)
        values = (
            self._security(),
            self._time(),
            self._pick(*self._CODES),
            bid,
            ask,
            trade,
        )
        return tuple(map(self._maybe, (*values, self._quantity())))

    def _order(self) -> tuple:
        security = self._pick("UNQUOTED", *(self._security() for _ in range(15)))
        exchanges = {"HOT": ("XA", "XB"), "007": ("XA",), "": ("XC",)}
        exchange = self._pick(*exchanges.get(security, (*self._EXCHANGES, None)))
        fill = self._time()
        start = fill - timedelta(seconds=self._pick(0, 0, 1e-6, 1, 10, 300, 90_000, -2))
        end = fill + timedelta(seconds=self._pick(0, 0, 0.5, 10, 300, 200_000, -10))
        values = (fill, start, end, self._quantity(), self._price())
        return (
            None if security == "hot" else security,
            exchange,
            *map(self._maybe, values),
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        duplicates = [
            row for row in rows[:60] for _ in range(self._pick(1, 1, 2, 5, 14))
        ]
        return self._random.sample(rows + duplicates, len(rows) + len(duplicates))

    def _landed(self, row: tuple) -> tuple:
        delay = self._pick(0, 0, 1, 10, 29, 30, 30.000001, -1e-6, 4000)
        return (*row, (row[1] or self._time()) + timedelta(seconds=delay))

    def _pull(self, pull_id: int) -> tuple:
        status = self._pick(
            "COMPLETE", "COMPLETE", "FAILED", "REJECTED", "complete", None
        )
        return (pull_id, self._security(), self._time(), status, None)

    def _lines(self, orders: list[tuple]) -> list[tuple]:
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in orders
        ]
        valid_line = "A,XA,2024-02-29 23:59:59.5,,2024-01-01 00:00:00,-1,2.50"
        # Each (old, new) pair intentionally corrupts the valid line to simulate one export error.
        corruptions = [
            ("02-29", "02-30"),
            ("23:59:59", "24:00:00"),
            ("59.5", "60"),
            ("59.5", "59.1234567"),
            ("59.5", "59."),
            ("29 23", "29T23"),
            ("2024-01-01", "2024-1-1"),
            ("2.50", "2,50"),
            ("2.50", "2."),
            ("2.50", "2.50\n"),
            ("2.50", "1e3"),
            ("2.50", "٣"),
            (",-1,", ",+1,"),
            (",-1,", ", 1,"),
            (",-1,", ",NaN,"),
        ]
        lines += [
            valid_line,
            valid_line,
            "",
            ",,,,,,",
            None,
            *(valid_line.replace(*pair) for pair in corruptions),
        ]
        return [(f"desk{n % 3}.csv", n // 3 + 1, line) for n, line in enumerate(lines)]
