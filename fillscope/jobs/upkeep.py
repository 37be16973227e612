"""Quote store maintenance: ingestion, deduplication of overlapping pulls, archival and backfill.

Quotes have no primary key. Two quotes are duplicates if all columns match under null-safe equality.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.times import is_on_days
from fillscope.operators.days import collect_distinct_days
from fillscope.operators.lookup import lookup_join
from fillscope.operators.pruning import split_by_keys
from fillscope.plans.pulls import missed_quotes
from fillscope.plans.retention import ARCHIVED, with_retention_status
from fillscope.plans.series import with_trade_date
from fillscope.schemas import QUOTES
from fillscope.scratch import checkpoint
from fillscope.session import sized_for_sorting
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import BatchTable


def anti_join_stored(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` rows not in ``stored``. Scans ``candidates`` more than once.

    The history is far larger than a batch, so it is filtered before the shuffle: first by the
    batch's dates, which prunes partitions if it has a ``trade_date`` column, and then by a Bloom
    filter of the batch's row hashes, which is small enough to broadcast for any batch size.
    """
    time_col = "trade_date" if "trade_date" in stored.columns else "timestamp"
    pruned = stored.filter(
        is_on_days(time_col, collect_distinct_days(candidates, "timestamp"))
    )

    bloom_matches, _ = split_by_keys(
        pruned.select(*QUOTES.names), candidates, QUOTES.names
    )
    existing = bloom_matches.distinct().toDF(
        *(f"_stored_{name}" for name in QUOTES.names)
    )
    # Put the timestamp first: it is the most selective key, which speeds up the join's sort.
    join_keys = sorted(QUOTES.names, key=lambda name: name != "timestamp")
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in join_keys
    ]
    return candidates.join(existing, join_condition, "left_anti")


def find_new_quotes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct quotes in ``feed`` that are not already in ``stored``."""
    return anti_join_stored(stored, feed.select(*QUOTES.names)).distinct()


def insert_new_quotes(store: QuoteStore, feed: DataFrame) -> DataFrame:
    """Append the feed's new quotes to the store, deduplicated, and return the inserted rows.

    Reads only the partitions for dates present in the feed. Existing rows are not modified, and
    the operation is idempotent.
    """
    stored = store.read_days(
        collect_distinct_days(feed, "timestamp"), like=feed.select(*QUOTES.names)
    )
    with sized_for_sorting(feed.sparkSession):
        inserted = checkpoint(find_new_quotes(stored, feed))
    store.append_if_any(inserted)
    return inserted


def merge_quote_feed(store: QuoteStore, feed: DataFrame) -> DataFrame:
    """Insert the feed's new quotes and return before and after row counts per security.

    The counts are lazy. Evaluating them takes one scan of the stored security ids.
    """
    before = store.read_or_empty(like=feed)
    inserted = insert_new_quotes(store, feed)
    counts = _count_by_security(rows_before=before, feed_rows=feed, inserted=inserted)
    return counts.withColumn("rows_after", F.col("rows_before") + F.col("inserted"))


def _count_by_security(**tables: DataFrame) -> DataFrame:
    tagged = (
        df.select("security_id", F.lit(name).alias("of")) for name, df in tables.items()
    )
    counts = (F.count_if(F.col("of") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy("security_id").agg(*counts)


def compact_quote_store(store: QuoteStore) -> DataFrame:
    """Deduplicate and rewrite the date partitions that changed since their last compaction.

    Only row hashes are shuffled to find candidate duplicates, and only those rows are compared.
    Readers see the old partitions until all new ones are written. The returned summary covers
    every date and takes its row counts from the file footers.
    """
    manifest = store.manifest()
    before = store.read_dated()
    days = set(store.days()) - store.finished_days()
    changed = store.read_days(days)
    hashed = changed.withColumn("_digest", F.xxhash64(*changed.columns))
    dup_hashes = (
        hashed.groupBy("_digest").count().filter("count > 1").toDF("_digest", "_times")
    )
    joined = lookup_join(hashed, dup_hashes, ["_digest"], "left")
    maybe_dup = F.isnotnull("_times")
    deduplicated = checkpoint(
        joined.filter(maybe_dup)
        .groupBy(*changed.columns)
        .agg(F.count("*").alias("copies"))
    )
    if days:
        unique_rows = joined.filter(~maybe_dup).select(*changed.columns)
        store.replace_days(
            unique_rows.union(deduplicated.drop("copies")), days, based_on=manifest
        )
    summary_inputs = (
        before.select("trade_date", F.lit(1).alias("before")),
        store.read_dated().select("trade_date", F.lit(1).alias("after")),
        with_trade_date(deduplicated).select("trade_date", "copies"),
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            summary_inputs,
        )
        .groupBy("trade_date")
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            F.coalesce(F.max("copies"), F.lit(1)).alias("max_copies"),
        )
    )


def archive_quote_store(
    store: QuoteStore, archive: BatchTable, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Move quotes older than ``cutoff`` to ``archive``, unless an order's prices depend on them.

    Returns the quote count and latest timestamp per security and retention status (``fate``). Only
    partitions with archived rows are rewritten. Rows are archived before they are deleted from the
    store. If a run fails in between, the next run rolls back the archive batch and starts over.
    """
    manifest = store.manifest()
    prefix = f"move from {store.path} no. "
    batch_id = f"{prefix}{sum(name.startswith(prefix) for name in manifest.applied)}"
    if archive.has(batch_id):
        archive.take_back(batch_id)
    classified = with_retention_status(store.read_dated(), orders, cutoff)
    daily_stats = checkpoint(
        classified.groupBy("security_id", "fate", "trade_date").agg(
            F.count("*").alias("quote_count"), F.max("timestamp").alias("last_time")
        )
    )
    should_archive = F.col("fate") == ARCHIVED
    if days := collect_distinct_days(daily_stats.filter(should_archive)):
        affected = classified.filter(is_on_days("trade_date", days))
        archive.append(
            affected.filter(should_archive).drop("fate", "trade_date"), batch_id
        )
        retained = affected.filter(~should_archive).drop("fate", "trade_date")
        store.replace_days(retained, days, batch_id, based_on=manifest, finished=False)
    return daily_stats.groupBy("security_id", "fate").agg(
        F.sum("quote_count").alias("quote_count"), F.max("last_time").alias("last_time")
    )


def retry_failed_pulls(
    warehouse: DataFrame,
    pulls: DataFrame,
    store: QuoteStore,
    lookback: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Backfill the store with quotes covered only by failed pulls, and return those quotes.

    Quotes already in the store are skipped, so the operation is idempotent.
    """
    recovered = checkpoint(missed_quotes(pulls, warehouse, lookback))
    if store.exists():
        stored = store.read_days(collect_distinct_days(recovered, "timestamp"))
        recovered = checkpoint(anti_join_stored(stored, recovered))
    store.append_if_any(recovered.drop("pull_id"))
    return recovered
