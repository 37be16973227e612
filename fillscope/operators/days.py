"""Date-based filtering, which enables data skipping for time filters.

Spark lists a ``TIMESTAMP_NTZ`` predicate among a scan's pushed filters, but its Parquet reader
ignores it and reads every row. Pushdown does work for dates. So when quotes have a ``trade_date``
(the date of their timestamp), time filters are also applied to that column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike
from fillscope.functions.times import Day, date_of, to_epoch_day


def collect_distinct_days(
    df: DataFrame, time_col: ColumnLike = "trade_date"
) -> list[Day]:
    """Collect the sorted distinct epoch days of a time or date column, with any None first."""
    days = (day for (day,) in df.select(to_epoch_day(time_col)).distinct().collect())
    return sorted(days, key=lambda day: (day is not None, day))


def filter_time_range(
    quotes: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    """Filter quotes to timestamps in ``[start, end]``. A bound of None is ignored."""
    filter_cols = [(F.col("timestamp"), lambda bound: bound)]
    if "trade_date" in quotes.columns:
        filter_cols.append((F.col("trade_date"), date_of))
    for column, convert_bound in filter_cols:
        if start is not None:
            quotes = quotes.filter(column >= convert_bound(start))
        if end is not None:
            quotes = quotes.filter(column <= convert_bound(end))
    return quotes
