"""Read and parse order files exported by trading desks.

Each file has a header line, followed by records of seven positional, comma-separated fields.
Fields are neither quoted nor trimmed, and empty fields are read as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, TimestampNTZType

from fillscope.operators.lookup import lookup_join
from fillscope.schemas import ORDERS
from fillscope.scratch import checkpoint

LOADED = "loaded"

# Spark's casts are far more lenient than the file format, so fields are validated before casting.
_PATTERNS = {
    TimestampNTZType(): r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z",
    DoubleType(): r"\A-?\d+(\.\d+)?\z",
}
_PARSE_ERROR_CODES = {TimestampNTZType(): "bad_time", DoubleType(): "bad_number"}


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, ``line_no`` and ``line_text``.

    A large file is split across tasks. Lines are numbered within each split, then offset by the
    line counts of the preceding splits. ``file_name`` is the full path, as desks may reuse names.
    """
    split_keys = ["file_name", "split_start"]
    lines = checkpoint(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("count"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (cumulative_count - F.col("last_serial")).alias("offset"))
    )
    return lookup_join(lines, offsets, split_keys).select(
        "file_name", (F.col("serial") + F.col("offset")).alias("line_no"), "line_text"
    )


def _parse_field(text: Column, dtype: DataType) -> Column:
    return (
        F.when(text.rlike(_PATTERNS[dtype]), text.try_cast(dtype))
        if dtype in _PATTERNS
        else text
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``verdict`` and, if that is ``loaded``, typed columns.

    The error verdicts, in the order they are checked, are ``field_count``, ``bad_time`` and
    ``bad_number``.
    """
    raw_values = [
        F.nullif(F.get("fields", index), F.lit("")) for index in range(len(ORDERS))
    ]
    fields = list(zip(ORDERS, raw_values, strict=True))

    verdict = F.when(
        F.isnull("fields") | (F.size("fields") != len(ORDERS)), "field_count"
    )
    for dtype, error_code in _PARSE_ERROR_CODES.items():
        for field, text in fields:
            if field.dataType == dtype:
                verdict = verdict.when(
                    text.isNotNull() & F.isnull(field.name), error_code
                )

    is_loaded = F.col("verdict") == LOADED
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("fields", F.split("line_text", ",", len(ORDERS) + 1))
        .withColumns(
            {field.name: _parse_field(text, field.dataType) for field, text in fields}
        )
        .withColumn("verdict", verdict.otherwise(LOADED))
        .select(
            *lines.columns,
            "verdict",
            *(F.when(is_loaded, F.col(name)).alias(name) for name in ORDERS.names),
        )
    )
