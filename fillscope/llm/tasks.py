"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillscope.llm.ragged import batch_by_size
from fillscope.scratch import new_folder
from fillscope.sources.files import Folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

SLICE_SIZE = 2 * 1024 * 1024

# A batch (64 MB by default in Spark) is buffered several times, in the JVM and each Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_SIZE

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "fillscope-modules.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_folder(spark, "modules"))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def map_batches(
    df: DataFrame,
    compute: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``compute`` on each partition. It must yield the columns of ``schema`` for each batch.

    Sets a low Arrow batch size limit on the session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        # Sharing one allocator lets NumPy and Arrow reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker outlives the task, and may sit idle while other stages need the memory.
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
    alike: bool = False,
) -> DataFrame:
    """Add the columns of ``schema``, computed row-wise from the Arrow arrays of ``inputs``.

    Slice size is measured on the first input. With ``alike``, each batch is sorted first so that
    slices contain rows of similar size. As in ``withColumns``, a new column replaces an existing
    column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    input_aliases = [aliases[df.columns.index(name)] for name in inputs]

    def append_columns(batches: Batches) -> Iterator[Columns]:
        batches = sort_batches_by_size(batches, input_aliases[0]) if alike else batches
        for batch in slice_batches(batches, input_aliases[0], slice_size):
            yield [
                *batch.select(passthrough_indices).columns,
                *compute(*batch.select(input_aliases).columns),
            ]

    # Use positional aliases, since Spark would parse a dot in a column name as struct field access.
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )
    return map_batches(df.toDF(*aliases), append_columns, output_schema)


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` has at most ``size`` bytes or elements, or a single row."""
    for batch in batches:
        for row_slice in batch_by_size(_sizes(batch[column]), size):
            yield batch[row_slice]


def sort_batches_by_size(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Sort each batch by the length of ``column``. Similar lengths need fewer vectorized steps."""
    return (
        batch.take(np.argsort(_sizes(batch[column]), kind="stable"))
        for batch in batches
    )


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
