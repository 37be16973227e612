"""Shared streaming utilities: file sources, batch handlers, checkpoints and triggers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fillscope.sources.manifests import BatchName, StreamBatch

BatchHandler = Callable[[DataFrame, BatchName], object]


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest file first.

    ``options`` are passed to Spark's file source. Set ``maxBytesPerTrigger`` to process a backlog
    incrementally.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so each micro-batch is fully materialized and cached while it runs.

    Use this for handlers that read their batch several times, and for stateful streams, where
    every partition must run to commit its state even if the handler has nothing left to write.
    """

    def wrapper(batch_df: DataFrame, batch_name: BatchName) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            handler(batch_df, batch_name)
        finally:
            batch_df.unpersist()

    return wrapper


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming job.

    Attributes:
        folder: Checkpoint location on shared storage, unique to the job.
        every_seconds: Trigger interval. If unset, the job processes the available data and stops,
            which suits scheduled runs.
    """

    folder: str
    every_seconds: int | None = None

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its batch name.

        A batch retried after a restart has the same rows and name, so a handler that commits to
        tables under that name gets exactly-once semantics.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, StreamBatch(query_id, batch_id))

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.folder
        )
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        return writer.foreachBatch(handle_batch).start()
