"""Parquet tables with atomic commits and idempotent writes, so that jobs can be retried safely.

Retrying a plain Parquet append duplicates rows, and a failed overwrite loses them. Here, each write
goes to its own folder and becomes visible only once a manifest lists it::

    <table>/batch=00000003-<token>/part-*.parquet
    <table>/_commits/000000/000000003.json

A batch whose name is already committed is skipped, and a partial write is never read. If two
writers race, one fails. Nothing is ever deleted: see :meth:`BatchTable.unused_folders`.

Days are represented as epoch days (days since 1970), because a corrupt timestamp can fall outside
Python's date range. None represents the null partition.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillscope.functions.times import Day, to_epoch_day
from fillscope.sources.files import Folder
from fillscope.sources.manifests import (
    BatchName,
    Manifest,
    applied_entries,
    concurrent_write_error,
)

DAY = "epoch_day"

_SMALL_BATCH = 32 * 1024 * 1024

# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_adaptive(df: DataFrame) -> bool:
    """Return whether adaptive execution is enabled for ``df``. Stateful streams run without it."""
    return df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"


def is_small(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough for a single task."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= _SMALL_BATCH


def rebalance_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` so that each output partition gets a few evenly sized files.

    Adaptive execution coalesces small partitions and splits large ones. However, it would coalesce
    a small batch into a single task, which would then write many output partitions sequentially.
    """
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return (
        df.hint("rebalance", *columns) if is_adaptive(df) else df.repartition(*columns)
    )


class BatchTable:
    """A table written in atomic, named batches. The first batch defines the schema."""

    partition_columns: tuple[str, ...] = ()

    # Internal columns for the storage layout. They are added on write and dropped on read.
    _layout_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def manifest(self) -> Manifest:
        """Load the table's latest manifest."""
        return Manifest.latest(self._folder)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.manifest().version > 0

    def batch_names(self) -> list[str]:
        """Return the names of all committed named batches and streams, oldest first."""
        return list(self.manifest().applied)

    def has(self, name: BatchName) -> bool:
        """Return whether the named batch has been committed."""
        return self.manifest().has(name)

    def append(self, df: DataFrame, *names: BatchName | None, **notes) -> bool:
        """Append ``df``, creating the table if needed.

        Returns False without writing if any of ``names`` is already committed. ``notes`` are
        committed with the data and stay in the manifest until overwritten.
        """
        base = self.manifest()
        return self._commit(base, base.folders, [df], names, notes)

    def append_if_any(self, df: DataFrame, name: BatchName | None = None) -> bool:
        """Like :meth:`append`, but skip the commit if ``df`` is empty. Evaluates ``df`` twice."""
        return not df.isEmpty() and self.append(df, name)

    def replace(
        self,
        df: DataFrame,
        name: BatchName | None = None,
        based_on: Manifest | None = None,
        **notes,
    ) -> bool:
        """Overwrite the table with ``df``.

        If ``df`` is derived from this table, capture :meth:`manifest` before reading and pass it as
        ``based_on``. A concurrent commit then raises an error instead of being lost.
        """
        return self._commit(self._still_current(based_on), [], [df], [name], notes)

    def consolidate(self) -> None:
        """Compact the table into a single batch, since many small batches slow down reads."""
        base = self.manifest()
        self._commit(base, [], [self._rows(base, base.folders)], [], {})

    def take_back(self, name: str) -> None:
        """Roll back the named append. Raises if its rows have since been rewritten."""
        current = after = self.manifest()
        while (before := Manifest.numbered(self._folder, after.version - 1)).has(name):
            after = before
        batch_folders = set(after.folders) - set(before.folders)
        if not current.has(name) or not batch_folders <= set(current.folders):
            raise concurrent_write_error(self._folder)
        replace(
            current,
            version=current.version + 1,
            folders=[
                folder for folder in current.folders if folder not in batch_folders
            ],
            applied={
                key: number for key, number in current.applied.items() if key != name
            },
        ).commit(self._folder)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table at ``version``, by default the latest as of this call."""
        manifest = (
            self.manifest()
            if version is None
            else Manifest.numbered(self._folder, version)
        )
        return self._rows(manifest, manifest.folders)

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``like``'s schema if it is missing."""
        return self.read() if self.exists() else like.limit(0)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by replaced batches and failed writes.

        A retention job can safely delete them while no writer and no reader of an older snapshot
        is running.
        """
        referenced = {folder.split("/")[0] for folder in self.manifest().folders}
        batch_folders = (
            name for name in self._folder.names("") if name.startswith("batch=")
        )
        return [
            f"{self.path}/{name}" for name in batch_folders if name not in referenced
        ]

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Subclasses add their layout columns here."""
        return df

    def _write(self, df: DataFrame, path: str) -> None:
        """Write a prepared DataFrame to its new batch folder."""
        df.write.parquet(path, partitionBy=list(self.partition_columns))

    def _folders_of(self, batch: str) -> list[str]:
        """List the folders of a written batch that can be replaced independently."""
        return [batch]

    def _still_current(self, based_on: Manifest | None) -> Manifest:
        current = self.manifest()
        if based_on not in (None, current):
            raise concurrent_write_error(self._folder)
        return current

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, including the layout columns and the ``batch`` column."""
        if not manifest.version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(manifest.schema).add("batch", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _rows(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        return self._visible(self._scan(manifest, folders))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.drop("batch", *self._layout_columns)

    def _commit(
        self,
        base: Manifest,
        retained_folders: Iterable[str],
        batches: Sequence[DataFrame],
        names: Sequence[BatchName | None],
        notes: dict,
    ) -> bool:
        """Write ``batches`` and commit them with ``retained_folders`` on top of ``base``."""
        if any(map(base.has, names)):
            return False
        schema = base.schema
        folders = list(retained_folders)
        for df in map(self._arranged, batches):
            schema = schema or df.schema.jsonValue()
            fields = StructType.fromJson(schema)
            expected_dtypes = {
                field.name: field.dataType.simpleString() for field in fields
            }
            if dict(df.dtypes) != expected_dtypes:
                raise ValueError(
                    f"{self.path} holds {expected_dtypes}, not {dict(df.dtypes)}"
                )
            batch = f"batch={base.version + 1:08d}-{uuid.uuid4().hex[:12]}"
            self._write(df, f"{self.path}/{batch}")
            folders += self._folders_of(batch)
        applied = base.applied | applied_entries(*names)
        notes = base.notes | notes
        Manifest(base.version + 1, schema, folders, applied, notes).commit(self._folder)
        return True


class DailyTable(BatchTable):
    """A table partitioned by the day of ``time_column``, with per-day reads and overwrites."""

    partition_columns = _layout_columns = (DAY,)

    def __init__(
        self, spark: SparkSession, path: str | PathLike, time_column: str = "trade_date"
    ):
        super().__init__(spark, path)
        self.time_column = time_column

    def days(self) -> list[Day]:
        """List the days that contain data."""
        return list(dict.fromkeys(map(day_of_folder, self.manifest().folders)))

    def read_days(
        self, days: Iterable[Day], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the partitions for ``days``.

        If the table is missing and ``like`` is given, return an empty DataFrame with its schema.
        """
        manifest = self.manifest()
        if like is not None and not manifest.version:
            return like.limit(0)
        return self._rows(manifest, folders_for_days(manifest, days))

    def read_dated(self) -> DataFrame:
        """Read all rows with a ``trade_date`` column that supports partition pruning."""
        manifest = self.manifest()
        df = self._scan(manifest, manifest.folders)
        return self._visible(df.withColumn("trade_date", F.date_from_unix_date(DAY)))

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[Day],
        name: BatchName | None = None,
        based_on: Manifest | None = None,
        finished: bool = True,
    ) -> bool:
        """Atomically overwrite the partitions for ``days`` with ``df``, leaving others unchanged.

        If ``finished`` is true, the days are included in :meth:`finished_days`.
        """
        base, days = self._still_current(based_on), set(days)
        retained = [
            folder for folder in base.folders if day_of_folder(folder) not in days
        ]
        finished_versions = {
            day: version
            for day, version in base.notes.get("finished", [])
            if day not in days
        }
        finished_versions |= dict.fromkeys(days if finished else [], base.version + 1)
        return self._commit(
            base, retained, [df], [name], {"finished": list(finished_versions.items())}
        )

    def finished_days(self) -> set[Day]:
        """Return the days that were written in full, even if empty, and not appended to since."""
        manifest = self.manifest()
        finished_versions = dict(manifest.notes.get("finished", []))
        writes = (
            (day_of_folder(folder), _parse_version(folder))
            for folder in manifest.folders
        )
        return finished_versions.keys() - {
            day for day, version in writes if version > finished_versions.get(day, 0)
        }

    def consolidate(self) -> None:
        """Compact the table into a single batch, preserving which days are marked finished."""
        base = self.manifest()
        finished_versions = [[day, base.version + 1] for day in self.finished_days()]
        self._commit(
            base,
            [],
            [self._rows(base, base.folders)],
            [],
            {"finished": finished_versions},
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return rebalance_for_write(
            df.withColumn(DAY, to_epoch_day(self.time_column)), DAY
        )

    def _folders_of(self, batch: str) -> list[str]:
        return [
            f"{batch}/{name}"
            for name in self._folder.names(batch)
            if name.startswith(DAY)
        ]


def day_of_folder(folder: str) -> Day:
    """Parse the epoch day from a daily table's partition path."""
    partition_value = folder.rpartition("=")[2]
    return None if partition_value == _NULL_PARTITION else int(partition_value)


def folders_for_days(manifest: Manifest, days: Iterable[Day]) -> list[str]:
    """List a daily table's partition folders for ``days``."""
    requested_days = set(days)
    return [
        folder for folder in manifest.folders if day_of_folder(folder) in requested_days
    ]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("batch=").partition("-")[0])


class ValidatedTable(BatchTable):
    """Accepted and quarantined rows, stored in separate partitions but committed atomically."""

    partition_columns = ("screening",)

    def publish(
        self, df: DataFrame, is_valid: Column, name: BatchName | None = None
    ) -> bool:
        """Overwrite both partitions with ``df``, split by the ``is_valid`` condition.

        ``df`` is evaluated once for each partition.
        """
        screening = F.when(is_valid, "accepted").otherwise("quarantined")
        return self.replace(df.withColumn("screening", screening), name)

    def accepted(self) -> DataFrame:
        """Read the rows that passed validation."""
        return self.read().filter(F.col("screening") == "accepted").drop("screening")

    def quarantined(self) -> DataFrame:
        """Read the rows that failed validation."""
        return self.read().filter(F.col("screening") == "quarantined").drop("screening")

    def _write(self, df: DataFrame, path: str) -> None:
        """Write each partition separately, since ``partitionBy`` would sort each task's rows."""
        is_valid = F.col("screening").eqNullSafe("accepted")
        for partition, condition in (
            ("accepted", is_valid),
            ("quarantined", ~is_valid),
        ):
            df.filter(condition).drop("screening").write.parquet(
                f"{path}/screening={partition}"
            )
