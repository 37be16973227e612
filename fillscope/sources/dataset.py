"""Input tables stored as Parquet files or folders under a common parent folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fillscope import schemas


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset at ``folder``."""
    return f"{folder}/{name}.parquet"


@dataclass(frozen=True)
class Dataset:
    """The tables in a folder, read with their declared schemas. Only those used need to exist."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))

    @property
    def quotes(self) -> DataFrame:
        """The quote history. A row holds a bid and an ask, and often a trade."""
        return self._read("market_quotes", schemas.QUOTES)

    @property
    def orders(self) -> DataFrame:
        """The executed orders."""
        return self._read("executed_orders", schemas.ORDERS)

    @property
    def rules(self) -> DataFrame:
        """The condition codes to exclude for each exchange."""
        return self._read("condition_filter", schemas.RULES)

    @property
    def watchlist(self) -> DataFrame:
        """The securities to ingest quotes for."""
        return self._read("watchlist", schemas.WATCHLIST)

    @property
    def feed(self) -> DataFrame:
        """The raw quote feed, including duplicates and late-arriving rows."""
        return self._read("quote_feed", schemas.FEED)

    @property
    def pulls(self) -> DataFrame:
        """The log of past attempts to pull a security's recent quotes."""
        return self._read("pull_log", schemas.PULLS)

    @property
    def order_lines(self) -> DataFrame:
        """The raw lines of the order files exported by trading desks."""
        return self._read("order_file_lines", schemas.ORDER_LINES)
