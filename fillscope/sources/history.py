"""A static quote history, optimized for jobs that repeatedly read a few days at a time."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.times import Day, to_epoch_day, is_on_days
from fillscope.plans.series import last_quotes, filter_timestamped
from fillscope.sources.tables import BatchTable, DailyTable, rebalance_for_write

_MAX_EPOCH_DAY = 2**31 - 1


class QuoteHistory:
    """Date-partitioned quotes and each security's daily closing quote, stored under ``folder``.

    A prevailing quote can be arbitrarily old, but one from an earlier day is always that day's
    close. The two tables therefore support as-of lookups on any day without scanning earlier days.
    Quotes with a ``trade_date`` column, such as a quote store's, are already partitioned by date
    and are not copied. Data written to the folder by a previous run is reused.
    """

    def __init__(self, quotes: DataFrame, folder: str):
        spark = quotes.sparkSession
        if "trade_date" not in quotes.columns:
            quotes_table = DailyTable(spark, f"{folder}/quotes", "timestamp")
            quotes_table.append(filter_timestamped(quotes), "history")
            quotes = quotes_table.read_dated()
        self.quotes = quotes

        security_window = Window.partitionBy("security_id").orderBy("day")
        next_close_day = F.lead("day", 1, _MAX_EPOCH_DAY).over(security_window)
        closes = last_quotes(quotes, "trade_date").withColumn(
            "day", to_epoch_day("timestamp")
        )
        closes = rebalance_for_write(
            closes.withColumn("until", next_close_day), "until"
        )
        closes_table = BatchTable(spark, f"{folder}/closes")
        closes_table.append(closes.sortWithinPartitions("until", "day"), "history")
        self._closes = closes_table.read()

    def in_force_on(self, days: Collection[Day]) -> DataFrame:
        """Return the timestamp, bid and ask for a superset of the quotes prevailing on ``days``."""
        days = [day for day in days if day is not None]
        is_carried_forward = (F.col("day") < max(days, default=None)) & (
            F.col("until") >= min(days, default=None)
        )
        closes = self._closes.filter(is_carried_forward).drop("day", "until")
        return closes.union(
            self.quotes.filter(is_on_days("trade_date", days)).select(*closes.columns)
        )
