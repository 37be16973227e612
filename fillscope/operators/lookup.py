"""Joins between a large, skewed table and a derived table whose size is not known in advance."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import zero_if_null
from fillscope.operators.pruning import split_by_keys
from fillscope.scratch import checkpoint, store
from fillscope.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.fillscope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Size limit for all replicas of a salted lookup. Applies when Spark can split skewed keys itself.
_REPLICATION_BUDGET_BYTES = 128 * 1024 * 1024
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast."""
    return _size(df) <= _get_broadcast_limit(df)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _size(df: DataFrame) -> int:
    """Return the size of ``df`` as JSON in bytes, accounting for long strings and nested values."""
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.agg(zero_if_null(F.sum(F.octet_length(row_json)))).first()[0]


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if it fits. Intended for joins without skew."""
    lookup = checkpoint(lookup)
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, such as one per security.

    Spark cannot estimate the size of an aggregate, so it would shuffle ``df`` by the join key and
    send the hottest key to one task. Instead, the lookup is eagerly materialized and measured. A
    small lookup is broadcast, so ``df`` is not shuffled. Otherwise the key is salted with a row
    hash, which is deterministic across task retries. The lookup is replicated per salt, so larger
    lookups get fewer salts (at least one), and adaptive query execution handles remaining skew.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``df`` may be streaming.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}")
    return _join_materialized(df, checkpoint(lookup), keys, how)


def sparse_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` optimized for a low match rate. Key types must be equal.

    Only rows that may have a match are joined, eagerly and once. The rest are never shuffled,
    regardless of the lookup's size or how often the result is read.
    """
    lookup = checkpoint(lookup)
    candidates, unmatched = split_by_keys(df, lookup, keys)
    joined = store(_join_materialized(candidates, lookup, keys, "left"), "looked-up")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _join_materialized(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    spark = df.sparkSession
    lookup_bytes = _size(lookup)
    if lookup_bytes <= _get_broadcast_limit(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    # More salts reduce skew but increase replication of the lookup. This balances the two.
    num_salts = 2 * isqrt(shuffle_partitions(spark))
    skew_join_enabled = all(
        spark.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS
    )
    if (
        skew_join_enabled
        and not df.isStreaming
        and num_salts * lookup_bytes > _REPLICATION_BUDGET_BYTES
    ):
        num_salts = max(1, _REPLICATION_BUDGET_BYTES // lookup_bytes)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
