"""Storage for ingested quotes, partitioned for efficient reads by day and by security."""

from collections.abc import Iterable, Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.functions.times import to_epoch_day
from fillscope.plans.selection import Securities, security_filter, security_table
from fillscope.session import shuffle_partitions, sized_for_sorting
from fillscope.sources.manifests import BatchName, Manifest
from fillscope.sources.tables import DAY, DailyTable, is_adaptive, rebalance_for_write

DEFAULT_SHARDS = 4


class QuoteStore(DailyTable):
    """Quotes partitioned by day and by a hash of the security ID, sorted by security and time.

    Reading one security scans one shard per day, and Parquet statistics skip unrelated row groups.
    Partitioning by security would create thousands of tiny files for each small batch, and IDs that
    contain slashes, use mixed case or are very long are not safe as folder names.

    ``shards`` applies only when the store is created. An existing store keeps its shard count.
    """

    partition_columns = _layout_columns = (DAY, "shard")

    def __init__(
        self, spark: SparkSession, path: str | PathLike, shards: int = DEFAULT_SHARDS
    ):
        super().__init__(spark, path, "timestamp")
        self._initial_shards = shards

    @property
    def shards(self) -> int:
        """The number of shards per day."""
        return self.manifest().notes.get("shards", self._initial_shards)

    def read_securities(self, securities: Securities) -> DataFrame:
        """Read the quotes for ``securities``, scanning only the shards that contain them."""
        requested = security_table(self.spark, securities)
        manifest = self.manifest()
        shards = (
            requested.select(_shard_id(F.col("security_id"), self.shards))
            .distinct()
            .collect()
        )
        shard_filter = F.col("shard").isin([row[0] for row in shards])
        pruned = self._scan(manifest, manifest.folders).filter(shard_filter)
        return security_filter(self._visible(pruned), requested)

    def _arranged(self, df: DataFrame) -> DataFrame:
        shards = self.shards
        # Adaptive execution splits skewed shards by size. Without it, salt every shard.
        num_salts = (
            1
            if is_adaptive(df)
            else max(1, shuffle_partitions(df.sparkSession) // shards)
        )
        salted = df.withColumns(
            {
                DAY: to_epoch_day("timestamp"),
                "shard": _shard_id(F.col("security_id"), shards),
                "_lane": F.pmod(F.hash("timestamp"), F.lit(num_salts)),
            }
        )
        rebalanced = rebalance_for_write(salted, DAY, "shard", "_lane").drop("_lane")
        return rebalanced.sortWithinPartitions(DAY, "shard", "security_id", "timestamp")

    def _write(self, df: DataFrame, path: str) -> None:
        with sized_for_sorting(df.sparkSession):
            super()._write(df, path)

    def _commit(
        self,
        base: Manifest,
        retained_folders: Iterable[str],
        batches: Sequence[DataFrame],
        names: Sequence[BatchName | None],
        notes: dict,
    ) -> bool:
        return super()._commit(
            base, retained_folders, batches, names, notes | {"shards": self.shards}
        )


def _shard_id(security_id: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(security_id), F.lit(shards))
