"""The end-of-day pipeline, from raw input to the published cost report."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.jobs.intake import load_order_files, validate_orders
from fillscope.jobs.upkeep import find_new_quotes
from fillscope.plans.quality import VALID, quote_validation_status
from fillscope.plans.reports import tca_report
from fillscope.schemas import ORDERS, QUOTES
from fillscope.sources.catalog import bind_by_position
from fillscope.sources.dataset import Dataset
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable, ValidatedTable


class EndOfDayJob:
    """Nightly job that populates the end-of-day tables under ``base_dir``.

    The quote history is never copied. Feed quotes missing from it are stored separately. Quote
    validation is row-level, so the valid quotes are just a filter over the union of both sources.
    """

    def __init__(self, inputs: Dataset, base_dir: str):
        spark = inputs.spark
        self.inputs = inputs
        self.file_orders = BatchTable(spark, f"{base_dir}/file_orders")
        self.rejected_lines = BatchTable(spark, f"{base_dir}/rejected_lines")
        self.feed_quotes = QuoteStore(spark, f"{base_dir}/feed_quotes")
        self.rejected_quotes = BatchTable(spark, f"{base_dir}/rejected_quotes")
        self.screened_files = BatchTable(spark, f"{base_dir}/screened_files")
        self.screened_orders = ValidatedTable(spark, f"{base_dir}/screened_orders")
        self.report = BatchTable(spark, f"{base_dir}/report")

    def run(self, batch_name: str) -> DataFrame:
        """Load order files, merge the feed, quarantine invalid rows and publish the report.

        ``batch_name`` identifies the run. Each step commits under it, so rerunning with the same
        name resumes after the last completed step. The previous report is readable until replaced.
        """
        load_order_files(self.inputs.order_lines, self.file_orders, self.rejected_lines)
        if not self.feed_quotes.has(batch_name):
            self.feed_quotes.append(
                find_new_quotes(self.quotes(), self.inputs.feed), batch_name
            )

        if not self.rejected_quotes.has(batch_name):
            self._quarantine_new_quotes(batch_name)
        valid_quotes = self.quotes().filter(quote_validation_status() == VALID)
        if not self.screened_orders.has(batch_name):
            validate_orders(
                self.orders(), valid_quotes, self.screened_orders, batch_name
            )

        if not self.report.has(batch_name):
            valid_orders = self.screened_orders.accepted().drop("faults")
            self.report.replace(
                tca_report(valid_quotes, valid_orders, self.inputs.rules), batch_name
            )
        return self.report.read()

    def quotes(self) -> DataFrame:
        """Return the union of the quote history and the feed quotes merged so far."""
        history = self.inputs.quotes
        if not self.feed_quotes.exists():
            return history
        return history.union(self.feed_quotes.read_dated().select(*history.columns))

    def orders(self) -> DataFrame:
        """Return the union of the executed orders and the orders loaded from files so far."""
        return self.inputs.orders.unionByName(
            self.file_orders.read().select(*ORDERS.names)
        )

    def _quarantine_new_quotes(self, batch_name: str) -> None:
        """Validate unprocessed quote files and append their invalid rows to the quarantine table.

        If a processed file is missing, the history was rewritten, so the table is fully rebuilt.
        """
        spark, quotes = self.inputs.spark, self.quotes()
        files = set(quotes.inputFiles())
        processed_files = self._screened_files()
        write = self.rejected_quotes.replace
        if processed_files and processed_files <= files:
            write = self.rejected_quotes.append
            quotes = self._quotes_in(files - processed_files)
        validated = quotes.select(
            *QUOTES.names, quote_validation_status().alias("verdict")
        )

        # The file list takes effect only once the quarantine manifest references its version, so a
        # failure between the two writes is safe.
        self.screened_files.replace(
            spark.createDataFrame(
                pa.table({"path": pa.array(sorted(files), pa.string())})
            )
        )
        version = self.screened_files.manifest().version
        write(
            validated.filter(F.col("verdict") != VALID),
            batch_name,
            screened_files=version,
        )

    def _quotes_in(self, files: set[str]) -> DataFrame:
        """Read quotes from ``files``. History and feed are read separately, as types may differ."""
        spark = self.inputs.spark
        dfs = [spark.createDataFrame([], QUOTES).limit(0)]
        for source in (self.inputs.quotes, self.feed_quotes.read()):
            if paths := sorted(files.intersection(source.inputFiles())):
                df = spark.read.parquet(*paths, recursiveFileLookup=True).select(
                    *QUOTES.names
                )
                dfs.append(bind_by_position(spark, df, QUOTES))
        return reduce(DataFrame.union, dfs)

    def _screened_files(self) -> set[str]:
        version = self.rejected_quotes.manifest().notes.get("screened_files")
        if version is None:
            return set()
        return set(self.screened_files.read(version).toArrow()["path"].to_pylist())
