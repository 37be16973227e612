"""Sessionize the streaming feed to detect gaps.

Spark's session windows emit a session only after later rows have closed it, and shuffle all of a
security's rows to one task. Monitoring also needs the open sessions, so they are stored in a
table, and each micro-batch is pre-aggregated into short intervals before being merged with them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.columns import all_not_null
from fillscope.functions.times import floor_timestamp, add_seconds
from fillscope.scratch import checkpoint
from fillscope.sources.manifests import BatchName
from fillscope.sources.tables import BatchTable
from fillscope.streaming.runtime import Progress


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("row_count").alias("row_count"),
        F.max("newest_quote").alias("newest_quote"),
    ]


class FeedSessions:
    """Per-security feed sessions, stored in open and closed session tables under ``folder``.

    An inactivity gap longer than ``gap_seconds`` closes a session. The feed must be ordered by
    ``received_at``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = LOOKBACK_SECONDS
    ):
        self.gap_seconds = gap_seconds
        self.closed = BatchTable(spark, f"{folder}/closed")
        self.open = BatchTable(spark, f"{folder}/open")

    def start(self, feed: DataFrame, progress: Progress) -> StreamingQuery:
        """Start the streaming query that updates the session tables from the feed."""
        arrivals_df = feed.filter(all_not_null("security_id")).select(
            "security_id",
            F.col("received_at").alias("first_received"),
            F.col("received_at").alias("last_received"),
            F.lit(1).alias("row_count"),
            F.col("timestamp").alias("newest_quote"),
        )
        return progress.start(arrivals_df, self._extend)

    def read(self) -> DataFrame:
        """Return all closed and open sessions."""
        closed_df = self.closed.read()
        join_keys = ["security_id", "first_received"]
        # Between a batch's two commits, a session that has just closed is in both tables.
        return closed_df.unionByName(
            self.open.read().join(closed_df, join_keys, "left_anti")
        )

    def _extend(self, batch_df: DataFrame, batch_name: BatchName) -> None:
        if self.open.has(batch_name):
            return
        # Time buckets are one gap wide, so rows in the same bucket always share a session.
        time_bucket = floor_timestamp("first_received", self.gap_seconds).alias("cell")
        intervals_df = (
            batch_df.groupBy("security_id", time_bucket)
            .agg(*_session_merge_aggregates())
            .drop("cell")
        )
        sessions_df = checkpoint(
            self._chained(
                intervals_df.unionByName(self.open.read_or_empty(like=intervals_df))
            )
        )
        latest_received = sessions_df.agg(F.max("last_received")).scalar()
        is_closed = add_seconds("last_received", self.gap_seconds) < latest_received
        self.closed.append(sessions_df.filter(is_closed), batch_name)
        self.open.replace(sessions_df.filter(~is_closed), batch_name)

    def _chained(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("security_id").orderBy(
            "first_received", "last_received"
        )
        session_expiry = add_seconds(
            F.lag("last_received").over(window_spec), self.gap_seconds
        )
        return (
            intervals_df.withColumn(
                "follows_silence", F.col("first_received") > session_expiry
            )
            .withColumn("session_no", F.count_if("follows_silence").over(window_spec))
            .groupBy("security_id", "session_no")
            .agg(*_session_merge_aggregates())
            .drop("session_no")
        )
