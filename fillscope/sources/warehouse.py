"""Warehouse sources for extracting recent quotes."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from math import ceil
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.times import from_epoch_micros
from fillscope.operators.lookup import lookup_join
from fillscope.plans.selection import recent_quotes, security_filter, security_table
from fillscope.schemas import QUOTES
from fillscope.scratch import checkpoint
from fillscope.sources.connections import Connection
from fillscope.sources.remote import is_rejection, quoted, read_pieces, read_query

log = logging.getLogger(__name__)

# Well below the 1,000 entries that Oracle accepts in an IN list.
_IDS_PER_STATEMENT = 500


class QuoteSource(Protocol):
    """Interface for fetching recent quotes for a set of securities."""

    spark: SparkSession

    def now(self) -> datetime:
        """Return the current time on the clock the source uses to timestamp quotes."""

    def pull(
        self, securities: DataFrame, since: datetime, skip_rejected: bool
    ) -> DataFrame:
        """Fetch the quotes for ``securities`` with a timestamp at or after ``since``.

        The source is read once, and the result is a snapshot unaffected by later changes. Failures
        raise, except that with ``skip_rejected``, securities the source rejects are skipped.
        """


@dataclass(frozen=True)
class TableSource:
    """A warehouse whose quote table Spark reads directly. It never rejects a security.

    ``time_zone`` is the time zone of the quote timestamps, and defaults to the session time zone.
    """

    quotes: DataFrame
    time_zone: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The quote table's SparkSession."""
        return self.quotes.sparkSession

    def now(self) -> datetime:
        """Return the current time in the table's time zone."""
        zone = F.lit(self.time_zone) if self.time_zone else F.current_timezone()
        utc = from_epoch_micros(F.unix_micros(F.current_timestamp()))
        return (
            self.spark.range(1)
            .select(F.convert_timezone(F.lit("UTC"), zone, utc))
            .first()[0]
        )

    def pull(
        self, securities: DataFrame, since: datetime, skip_rejected: bool
    ) -> DataFrame:
        """Scan the table once, in parallel, for all securities."""
        return checkpoint(self.extract(securities, since))

    def extract(self, securities: DataFrame, since: datetime) -> DataFrame:
        """Return a lazy DataFrame of the quotes for ``securities`` at or after ``since``."""
        return security_filter(
            recent_quotes(self.quotes, lookback=0, as_of=since), securities
        )


@dataclass(frozen=True)
class DatabaseSource:
    """A warehouse queried over JDBC with at most ``connections`` concurrent statements.

    The table must have ``security_id`` and ``timestamp`` columns (case-insensitive). All columns
    are returned, with lowercase names.
    """

    spark: SparkSession
    connection: Connection
    table: str = "quotes"
    connections: int = 16

    def now(self) -> datetime:
        """Return the database server's current time."""
        clock_query = self.connection.database_type.clock_query
        return read_query(self.spark, self.connection, clock_query).first()[0]

    def pull(
        self, securities: DataFrame, since: datetime, skip_rejected: bool
    ) -> DataFrame:
        """Fetch all securities at once. With ``skip_rejected``, bisect to isolate rejected IDs."""
        ids = _collect_security_ids(securities) if skip_rejected else None
        if not ids:
            return checkpoint(self.extract(securities, since))
        if _read_unless_rejected(self._remote_columns):
            dfs = self._accepted_parts(ids, since)
        else:
            log.warning("The warehouse rejected the table %r", self.table)
            dfs = []
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], QUOTES)
        )

    def extract(self, securities: DataFrame, since: datetime) -> DataFrame:
        """Return a lazy DataFrame of the quotes for ``securities`` at or after ``since``.

        Each statement queries at most 500 securities. If there are more statements than
        connections, each connection runs several sequentially.
        """
        columns = {name.lower(): quoted(name) for name in self._remote_columns()}
        time_filter = f"{columns['timestamp']} >= {self.connection.literal(since)}"
        chunks = self._shares(_collect_security_ids(securities))
        in_lists = (", ".join(map(self.connection.literal, chunk)) for chunk in chunks)
        predicates = [
            f"{columns['security_id']} IN ({ids}) AND {time_filter}" for ids in in_lists
        ]
        df = self._read(predicates or ["1 = 0"]).coalesce(self.connections)
        # Some databases ignore case or trailing spaces, so filter again on exact IDs in Spark.
        return lookup_join(df, securities, ["security_id"], "left_semi").select(
            *df.columns
        )

    def _shares(self, ids: Sequence[str]) -> list[list[str]]:
        """Split IDs into one chunk per statement, grouping those a database may treat as equal."""
        equivalent_ids = defaultdict(list)
        for security_id in ids:
            equivalent_ids[security_id.rstrip().casefold()].append(security_id)
        chunks = []
        chunk_size = min(_IDS_PER_STATEMENT, ceil(len(ids) / self.connections))
        for group in equivalent_ids.values():
            if not chunks or len(chunks[-1]) + len(group) > chunk_size:
                chunks.append([])
            chunks[-1] += group
        return chunks

    def _remote_columns(self) -> list[str]:
        return read_pieces(self.spark, self.connection, self.table, ["1 = 0"]).columns

    def _read(self, predicates: Sequence[str]) -> DataFrame:
        df = read_pieces(self.spark, self.connection, self.table, predicates)
        return df.toDF(*(name.lower() for name in df.columns))

    def _accepted_parts(self, ids: list[str], since: datetime) -> list[DataFrame]:
        securities = security_table(self.spark, ids)
        df = _read_unless_rejected(lambda: checkpoint(self.extract(securities, since)))
        if df is not None:
            return [df]
        if len(ids) == 1:
            log.warning("The warehouse rejected the pull of %r", ids[0])
            return []
        half = len(ids) // 2
        return self._accepted_parts(ids[:half], since) + self._accepted_parts(
            ids[half:], since
        )


def _collect_security_ids(securities: DataFrame) -> list[str]:
    """Collect the security IDs to the driver, where they are needed to build SQL statements."""
    return sorted(row.security_id for row in securities.collect())


def _read_unless_rejected[T](read: Callable[[], T]) -> T | None:
    try:
        return read()
    except Py4JJavaError as error:
        if not is_rejection(error):
            raise
    return None
