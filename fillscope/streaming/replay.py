"""Replay historical data through a streaming job to backtest it or rebuild its tables."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.functions.times import epoch_second
from fillscope.scratch import new_folder
from fillscope.streaming.runtime import Progress, read_file_stream

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A time range covers few input splits, so writing one file per split would leave most cores idle.
_ROWS_PER_FILE = 500_000


def split_by_arrival(
    df: DataFrame, arrival_col: str, count: int | None = None
) -> list[DataFrame]:
    """Split a DataFrame into about ``count`` equal chunks by ``arrival_col``, earliest first.

    Rows with a null arrival time go in the last chunk. By default there are at least two chunks,
    and enough for the cluster to read each in one wave of tasks, which bounds the job's state.
    Reading all chunks takes at most two scans of the data, regardless of their number.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    count = count or max(2, df.rdd.getNumPartitions() // parallelism)
    percentiles = [i / count for i in range(1, count)]
    arrival_second = epoch_second(arrival_col)
    boundaries = (
        percentiles
        and df.agg(
            F.percentile_approx(arrival_second, percentiles, 50 * count)
        ).first()[0]
    )
    if not boundaries:
        return [df]
    boundaries = sorted(set(boundaries))
    chunk_id = _part_number(arrival_second, boundaries)
    chunk_ids = range(len(boundaries) + 1)
    if len(chunk_ids) == 2:
        return [df.filter(chunk_id == i) for i in chunk_ids]
    spark = df.sparkSession
    folder = new_folder(spark, "deliveries")
    chunked_df = df.withColumn("part", chunk_id)
    chunked_df.write.parquet(folder, partitionBy="part")
    staged_df = spark.read.schema(chunked_df.schema).parquet(folder)
    return [staged_df.filter(F.col("part") == i).drop("part") for i in chunk_ids]


def _part_number(
    arrival_second: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Count the sorted boundaries below ``arrival_second`` by binary search. Nulls sort last."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = _part_number(arrival_second, boundaries[:mid], offset)
    right = _part_number(arrival_second, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(arrival_second <= boundaries[mid], left).otherwise(right)


def replay(start_job: Callable[..., StreamingQuery], **inputs: list[DataFrame]) -> None:
    """Write the inputs to files one chunk at a time, running a streaming job after each round.

    ``start_job`` receives one stream per input as a keyword argument, plus ``progress``. The job
    stops between chunks and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = _create_replay_session([chunks[0] for chunks in inputs.values()])
    folder = new_folder(spark, "replay")
    for chunks in zip_longest(*inputs.values()):
        for name, chunk_df in zip(inputs, chunks, strict=True):
            if chunk_df is not None:
                writer = chunk_df.write.mode("append").option(
                    "maxRecordsPerFile", _ROWS_PER_FILE
                )
                writer.parquet(f"{folder}/landing/{name}")
        streams = {
            name: read_file_stream(
                spark, f"{folder}/landing/{name}", input_chunks[0].schema
            )
            for name, input_chunks in inputs.items()
        }
        start_job(**streams, progress=Progress(f"{folder}/progress")).awaitTermination()


def _create_replay_session(input_dfs: list[DataFrame]) -> SparkSession:
    """Clone the inputs' session, capping the number of state partitions based on input size.

    AQE cannot coalesce state partitions, and each one writes its own files in every micro-batch.
    """
    source_session = input_dfs[0].sparkSession
    session = source_session.newSession()
    for key, value in source_session.conf.getAll.items():
        if source_session.conf.isModifiable(key) or key.startswith("spark.fillscope."):
            session.conf.set(key, value)
    num_splits = sum(df.rdd.getNumPartitions() for df in input_dfs)
    max_partitions = max(num_splits, session.sparkContext.defaultParallelism)
    session.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        min(max_partitions, int(session.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
    )
    return session
