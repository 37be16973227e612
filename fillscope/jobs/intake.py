"""Load and validate orders and quotes, quarantining invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.operators.lookup import lookup_join
from fillscope.plans.quality import VALID, with_order_errors, quote_validation_status
from fillscope.schemas import ORDER_LINES, ORDERS
from fillscope.scratch import checkpoint
from fillscope.sources.order_files import LOADED, parse_order_lines
from fillscope.sources.tables import BatchTable, ValidatedTable


def load_order_files(
    lines: DataFrame, orders: BatchTable, quarantine: BatchTable
) -> DataFrame:
    """Append successfully parsed lines to ``orders`` and the rest to ``quarantine``.

    Both tables record each row's file name and line number, and skip files they already contain.
    The load is therefore idempotent, even after a failure between the two writes. Returns the parse
    status and parsed values of every non-header line.
    """
    parsed = checkpoint(parse_order_lines(lines))
    is_loaded = F.col("verdict") == LOADED
    _append_new_files(
        orders, parsed.filter(is_loaded).select(*ORDERS.names, "file_name", "line_no")
    )
    _append_new_files(
        quarantine, parsed.filter(~is_loaded).select(*ORDER_LINES.names, "verdict")
    )
    return parsed.drop("line_text")


def _append_new_files(table: BatchTable, df: DataFrame) -> None:
    if table.exists():
        loaded_files = table.read().select("file_name").distinct()
        table.append_if_any(lookup_join(df, loaded_files, ["file_name"], "left_anti"))
    else:
        table.append(df)


def validate_quotes(quotes: DataFrame, target: ValidatedTable) -> DataFrame:
    """Write valid quotes, quarantine the rest, and return counts by security and status."""
    target.publish(
        quotes.withColumn("verdict", quote_validation_status()),
        F.col("verdict") == VALID,
    )
    return (
        target.read()
        .groupBy("security_id", "verdict")
        .agg(F.count("*").alias("quote_count"))
    )


def validate_orders(
    orders: DataFrame,
    quotes: DataFrame,
    target: ValidatedTable,
    batch_name: str | None = None,
) -> DataFrame:
    """Write valid orders, quarantine the rest, and return the invalid orders with their errors."""
    target.publish(
        checkpoint(with_order_errors(orders, quotes)), F.isnull("faults"), batch_name
    )
    return target.quarantined()
