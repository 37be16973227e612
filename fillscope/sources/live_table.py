"""Tables that support time-range reads and upserts for streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.times import SECONDS_PER_DAY, to_epoch_day, epoch_second
from fillscope.sources.manifests import BatchName, Manifest
from fillscope.sources.tables import (
    DAY,
    DailyTable,
    day_of_folder,
    folders_for_days,
    is_small,
)

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_SECOND = "epoch_second"

Spans = Sequence[tuple[int, int]]


def collect_daily_spans(
    df: DataFrame, time_column: str, first: int = 0, last: int = 0
) -> Spans:
    """Return each day's min and max epoch second, offset by ``first`` and ``last`` respectively."""
    second = epoch_second(time_column)
    bounds = (
        df.groupBy(to_epoch_day(time_column))
        .agg(F.min(second), F.max(second))
        .dropna()
        .collect()
    )
    return sorted((low + first, high + last) for _, low, high in bounds)


class LiveTable(DailyTable):
    """A daily table that also stores each row's timestamp as integer epoch seconds.

    Parquet can skip row groups on an integer column, but not on a ``TIMESTAMP_NTZ``. This lets a
    batch read only the files that overlap its time range instead of the whole day's partition.
    """

    _layout_columns = (DAY, _SECOND)

    def read_spans(self, spans: Spans, like: DataFrame) -> DataFrame:
        """Read a superset of the rows within ``spans``.

        If the table does not exist, return an empty DataFrame with the schema of ``like``.
        """
        candidates = self._near(self.manifest(), spans)
        return like.limit(0) if candidates is None else self._visible(candidates)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        name: BatchName,
        added: DataFrame | None = None,
    ) -> bool:
        """Upsert ``df``, matching stored rows on ``keys`` with null-safe equality.

        ``keys`` must include the time column. Only folders with a matching row are rewritten, and
        separately from the new rows, so that no folder grows without bound. ``df`` is evaluated
        several times. ``added`` rows are appended in the same commit without replacing any rows.
        """
        base = self.manifest()
        key = F.struct(*keys).alias("_key")
        candidates = self._near(base, collect_daily_spans(df, self.time_column))
        new_keys = df.select(key)
        affected = set()
        if candidates is not None:
            matched = candidates.select("batch", DAY, key).join(
                new_keys, "_key", "left_semi"
            )
            affected = {
                tuple(row) for row in matched.select("batch", DAY).distinct().collect()
            }
        stale = [
            folder
            for folder in base.folders
            if (_parse_batch_id(folder), day_of_folder(folder)) in affected
        ]
        batches = [df if added is None else df.unionByName(added)]
        if stale:
            unmatched = (
                self._rows(base, stale)
                .select("*", key)
                .join(new_keys, "_key", "left_anti")
            )
            batches.append(unmatched.drop("_key"))
        return self._commit(
            base, sorted({*base.folders} - {*stale}), batches, [name], {}
        )

    def _near(self, manifest: Manifest, spans: Spans) -> DataFrame | None:
        """Scan the spans' days, filtered to the latest span and one range covering the rest."""
        days = (
            range(low // SECONDS_PER_DAY, high // SECONDS_PER_DAY + 1)
            for low, high in spans
        )
        folders = folders_for_days(manifest, set().union(*days))
        if not folders:
            return None
        second, (*earlier, latest) = F.col(_SECOND), spans
        in_range = second.between(*latest)
        if earlier:
            in_range |= second.between(earlier[0][0], earlier[-1][1])
        return self._scan(manifest, folders).filter(in_range)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df.withColumn(_SECOND, epoch_second(self.time_column)))


class ArrivalTable(LiveTable):
    """A live table for raw stream input, where each task's rows span only a few days.

    If the session allows concurrent output file writers, a large batch is written with its existing
    partitioning, avoiding a shuffle and a sort.
    """

    def _arranged(self, df: DataFrame) -> DataFrame:
        if is_small(df) or int(df.sparkSession.conf.get(OPEN_FILES_SETTING)) < 2:
            return super()._arranged(df)
        time_column = self.time_column
        return df.withColumns(
            {_SECOND: epoch_second(time_column), DAY: to_epoch_day(time_column)}
        )


def _parse_batch_id(folder: str) -> str:
    return folder.removeprefix("batch=").partition("/")[0]
