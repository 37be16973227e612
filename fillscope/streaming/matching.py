"""Join an order stream with a quote stream, allowing arbitrarily late data on either side.

Quotes can arrive days late and must not be dropped. A stream-stream join would need either a
watermark, which drops late rows, or unbounded state. Instead, both streams are stored in tables
partitioned by day, and each micro-batch reads only the time ranges that its rows can match.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.defaults import HORIZON_SECONDS, TOLERANCE_SECONDS
from fillscope.functions.times import epoch_second
from fillscope.plans.arrival import own_exchange_closest_mids
from fillscope.plans.post_trade import markout_join
from fillscope.plans.series import filter_timestamped
from fillscope.scratch import checkpoint
from fillscope.sources.live_table import (
    OPEN_FILES_SETTING,
    ArrivalTable,
    LiveTable,
    collect_daily_spans,
)
from fillscope.sources.manifests import BatchName
from fillscope.streaming.runtime import Progress

# A task that writes more day partitions than this falls back to sorting its remaining rows by day.
_MAX_OPEN_FILES = 64


class LiveMatcher(ABC):
    """Matches each order with each quote in its time window exactly once, when both have arrived.

    The window runs from ``first`` to ``last`` whole seconds after the order's ``anchor`` time.
    """

    anchor: str
    order_columns: tuple[str, ...]
    quote_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, first: int, last: int):
        self.first, self.last = first, last
        self.seen_orders = LiveTable(spark, f"{folder}/orders", self.anchor)
        self.seen_quotes = ArrivalTable(spark, f"{folder}/quotes", "timestamp")
        self.matches = LiveTable(spark, f"{folder}/matches", self.anchor)

    @abstractmethod
    def match(self, orders: DataFrame, quotes: DataFrame) -> DataFrame:
        """Join ``orders`` with ``quotes`` and return the matches to store."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results for all orders and quotes received so far."""

    def start(
        self, orders: DataFrame, quotes: DataFrame, progress: Progress
    ) -> StreamingQuery:
        """Start a streaming query over the union of both streams."""
        events = orders.select(
            *self.order_columns, F.lit(True).alias("is_order")
        ).unionByName(
            filter_timestamped(quotes).select(
                *self.quote_columns, F.lit(False).alias("is_order")
            ),
            allowMissingColumns=True,
        )
        return progress.start(events, self._take_in)

    def _take_in(self, batch: DataFrame, name: BatchName) -> None:
        # A streaming query runs in a cloned session, so the caller's config is unaffected.
        batch.sparkSession.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        # Checkpoint the orders, which are few and reused. Quotes are cheaper to reread than cache.
        orders = checkpoint(batch.filter("is_order").select(*self.order_columns))
        quotes = batch.filter(~F.col("is_order")).select(*self.quote_columns)
        # Commit matches first, so that matching never finds the current batch in the seen tables.
        if not self.matches.has(name):
            self._match_batch(orders, quotes, name)
        self.seen_quotes.append(quotes, name)
        self.seen_orders.append(orders, name)

    def _match_batch(
        self, orders: DataFrame, quotes: DataFrame, name: BatchName
    ) -> None:
        """Match the new orders with all quotes, and earlier orders with the new quotes."""
        if not self.seen_orders.exists():
            self.matches.append(self.match(orders, quotes), name)
            return
        quote_spans = collect_daily_spans(orders, self.anchor, self.first, self.last)
        order_spans = collect_daily_spans(quotes, "timestamp", -self.last, -self.first)
        earlier_quotes = self.seen_quotes.read_spans(quote_spans, like=quotes)
        earlier_orders = self.seen_orders.read_spans(order_spans, like=orders)
        new_order_matches = self.match(orders, quotes.unionByName(earlier_quotes))
        self._record(new_order_matches, self.match(earlier_orders, quotes), name)

    def _record(
        self, new_order_matches: DataFrame, late_matches: DataFrame, name: BatchName
    ) -> None:
        self.matches.append(new_order_matches.unionByName(late_matches), name)


class LiveClosestMids(LiveMatcher):
    """Matches each fill with the closest quotes that are eligible under its exchange's rules.

    Each micro-batch stores the closest quotes seen so far. If closer quotes arrive later, they are
    upserted into the ``matches`` table.
    """

    anchor = "fulfill_time"
    order_columns = ("security_id", "mic_exchange", "fulfill_time")
    quote_columns = (
        "security_id",
        "timestamp",
        "condition_code",
        "bid_price",
        "ask_price",
    )

    def __init__(
        self, rules: DataFrame, folder: str, tolerance: int = TOLERANCE_SECONDS
    ):
        super().__init__(rules.sparkSession, folder, -tolerance, 0)
        self.rules = rules

    def match(self, orders: DataFrame, quotes: DataFrame) -> DataFrame:
        """Find the closest eligible quotes for each order."""
        return own_exchange_closest_mids(quotes, orders, self.rules, -self.first)

    def read(self) -> DataFrame:
        """Read the matches table."""
        return self.matches.read()

    def _record(
        self, new_order_matches: DataFrame, late_matches: DataFrame, name: BatchName
    ) -> None:
        """Merge late matches with stored ones, keeping each fill's quotes from the latest second.

        New orders were already matched against all quotes so far, so their matches are appended.
        """
        updates = checkpoint(late_matches)
        fill_key = F.struct(*self.order_columns)
        if updates.isEmpty():
            self.matches.append(new_order_matches, name)
            return
        existing = self.matches.read_spans(
            collect_daily_spans(updates, self.anchor), like=updates
        )
        candidates = (
            updates.withColumn("is_new", F.lit(True))
            .unionByName(existing, allowMissingColumns=True)
            .withColumns({"fill": fill_key, "second": epoch_second("timestamp")})
        )
        closest = candidates.groupBy("fill").agg(F.max("second"), F.bool_or("is_new"))
        affected = closest.toDF("fill", "second", "is_new").filter("is_new")
        merged = candidates.join(affected, ["fill", "second"], "left_semi").select(
            *updates.columns
        )
        self.matches.upsert(
            checkpoint(merged), self.order_columns, name, added=new_order_matches
        )


class LiveMarkouts(LiveMatcher):
    """Computes markouts against quotes exactly ``horizon`` whole seconds after each order ends."""

    anchor = "order_end_time"
    order_columns = ("security_id", "order_end_time", "execution_price")
    quote_columns = ("security_id", "timestamp", "bid_price", "ask_price")

    def __init__(
        self, spark: SparkSession, folder: str, horizon: int = HORIZON_SECONDS
    ):
        super().__init__(spark, folder, horizon, horizon)

    def match(self, orders: DataFrame, quotes: DataFrame) -> DataFrame:
        """Compute the markouts of ``orders`` against ``quotes``."""
        markouts = markout_join(orders.select(*self.order_columns), quotes, self.last)
        return markouts.drop("settlement_shortfall_bps")

    def unscored(self) -> DataFrame:
        """Return the orders that have no matching quote yet. One may never arrive."""
        join_keys = ["security_id", "order_end_time"]
        matched = (
            self.matches.read()
            .select(*self.order_columns)
            .distinct()
            .select(*join_keys)
        )
        return (
            self.seen_orders.read()
            .join(matched, join_keys, "left_anti")
            .select(*self.order_columns)
        )

    def read(self) -> DataFrame:
        """Read the markouts, plus one row with null quote columns for each unmatched order."""
        return self.matches.read().unionByName(
            self.unscored(), allowMissingColumns=True
        )
