"""The output of the ingest jobs, exposed as an input dataset for the reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.dataset import Dataset
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable


@dataclass(frozen=True)
class LandedDataset(Dataset):
    """A dataset backed by ingested quotes or orders. Other tables are read from ``folder``.

    Attributes:
        store: Path to the quote store populated by an ingest job, feed or backfill.
        orders_table: Path to the table that order files are loaded into.
    """

    store: str | None = None
    orders_table: str | None = None

    @property
    def quotes(self) -> DataFrame:
        """The stored quotes, with ``trade_date`` so that time filters can prune partitions."""
        if not self.store:
            return super().quotes
        typed_columns = (F.col(field.name).cast(field.dataType) for field in QUOTES)
        return (
            QuoteStore(self.spark, self.store)
            .read_dated()
            .select(*typed_columns, "trade_date")
        )

    @property
    def orders(self) -> DataFrame:
        """The loaded orders."""
        if not self.orders_table:
            return super().orders
        return BatchTable(self.spark, self.orders_table).read().select(*ORDERS.names)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not self.folder:
            raise ValueError(
                f"This job needs the folder of a dataset with the table {name}"
            )
        return super()._read(name, schema)
