"""Schemas of the input tables. Every column is nullable and no table has a primary key."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


QUOTES = _build_schema(
    security_id=StringType(),
    timestamp=TimestampNTZType(),
    condition_code=StringType(),
    bid_price=DoubleType(),
    ask_price=DoubleType(),
    trade_price=DoubleType(),
    volume=DoubleType(),
)

ORDERS = _build_schema(
    security_id=StringType(),
    mic_exchange=StringType(),
    fulfill_time=TimestampNTZType(),
    order_start_time=TimestampNTZType(),
    order_end_time=TimestampNTZType(),
    order_size=DoubleType(),
    execution_price=DoubleType(),
)

RULES = _build_schema(mic_exchange=StringType(), condition_code_to_drop=StringType())

WATCHLIST = _build_schema(security_id=StringType())

FEED = StructType([*QUOTES, StructField("received_at", TimestampNTZType())])

PULLS = _build_schema(
    pull_id=LongType(),
    security_id=StringType(),
    pulled_at=TimestampNTZType(),
    status=StringType(),
    error_text=StringType(),
)

ORDER_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
