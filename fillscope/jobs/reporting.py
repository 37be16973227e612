"""Publish cost reports and update them incrementally as new quotes arrive."""

from datetime import date
from itertools import batched
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.defaults import HORIZON_SECONDS, PERCENT, TOLERANCE_SECONDS
from fillscope.functions.prices import notional, shortfall
from fillscope.functions.times import epoch_day, is_on_days
from fillscope.operators.days import collect_distinct_days
from fillscope.operators.slices import BY_SECURITY_DAY
from fillscope.plans import reports
from fillscope.plans.arrival import (
    arrival_shortfalls,
    closest_mid_price,
    closest_shortfalls,
    prevailing_mids,
)
from fillscope.plans.series import with_trade_date, filter_timestamped
from fillscope.scratch import checkpoint, new_folder
from fillscope.sources.catalog import AnalysisTables, Frame
from fillscope.sources.history import QuoteHistory
from fillscope.sources.quote_store import QuoteStore
from fillscope.sources.tables import DailyTable


def score_landed_orders(
    store: QuoteStore, tables: AnalysisTables, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute shortfalls for loaded orders from the quote store, without querying the warehouse."""
    _, orders, rules = tables.read()
    return closest_shortfalls(store.read_dated(), orders, rules, tolerance)


def get_stored_closest_mids(
    tables: AnalysisTables, base_dir: str, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Create the tables in ``base_dir`` if needed and return each fill's closest mid prices."""
    return closest_mid_price(*tables.create(base_dir).read(), tolerance)


def load_and_score(
    tables: AnalysisTables,
    base_dir: str,
    quotes: Frame,
    orders: Frame,
    scale: float = PERCENT,
) -> DataFrame:
    """Create the tables in ``base_dir``, append the inputs, and score all stored orders."""
    stored_quotes, stored_orders, _ = (
        tables.create(base_dir).load(quotes, orders).read()
    )
    return reports.shortfall_metrics(stored_quotes, stored_orders, scale)


def load_and_report(
    tables: AnalysisTables,
    base_dir: str,
    quotes: Frame,
    orders: Frame,
    rules: Frame,
    tolerance: int = TOLERANCE_SECONDS,
    horizon: int = HORIZON_SECONDS,
    scale: float = PERCENT,
) -> DataFrame:
    """Create the tables in ``base_dir``, append the inputs, and return the full cost report."""
    stored_dfs = tables.create(base_dir).load(quotes, orders, rules).read()
    return reports.tca_report(*stored_dfs, tolerance, horizon, scale)


def daily_shortfall_run(
    quotes: DataFrame,
    orders: DataFrame,
    report: DailyTable,
    first_day: date | None = None,
    last_day: date | None = None,
    *,
    resume: bool = False,
    days_per_batch: int = 10,
) -> list[int]:
    """Write shortfalls to ``report``, partitioned by fill date, and return the epoch days written.

    Rerunning a day overwrites only that partition. With ``resume``, days already in the report are
    skipped instead. Days are computed and committed ``days_per_batch`` at a time, so a failure
    loses at most one batch. When there are multiple batches, the quotes are first partitioned by
    day so that each batch reads only the days it needs.
    """
    min_day = epoch_day(first_day) if first_day else -inf
    max_day = epoch_day(last_day) if last_day else inf
    fill_days = set(collect_distinct_days(orders, "fulfill_time"))
    written_days = report.finished_days()
    candidate_days = fill_days - written_days if resume else fill_days | written_days
    pending_days = sorted(
        day for day in candidate_days - {None} if min_day <= day <= max_day
    )
    history = None
    if len(pending_days) > days_per_batch:
        history = QuoteHistory(quotes, new_folder(quotes.sparkSession, "history"))
        quotes = history.quotes
    for days in batched(pending_days, days_per_batch):
        fills = orders.filter(is_on_days("fulfill_time", days))
        prevailing_quotes = None
        if history:
            prevailing_quotes = history.in_force_on(days)
        report.replace_days(
            reports.daily_shortfall_metrics(quotes, fills, in_force=prevailing_quotes),
            days,
        )
    if not report.exists():
        report.append(reports.daily_shortfall_metrics(quotes.limit(0), orders.limit(0)))
    return pending_days


def update_daily_vwap(table: DailyTable, quotes: DataFrame, batch_name: str) -> None:
    """Merge a batch of new or late-arriving quotes into the per-security daily VWAP table.

    The table stores running totals for each VWAP, so only the batch and the affected date
    partitions are read. Replaying a batch under the same name is a no-op.
    """
    manifest = table.manifest()
    if manifest.has(batch_name):
        return
    sum_cols = ["quote_count", "total_volume", "notional"]
    batch_totals = checkpoint(
        with_trade_date(filter_timestamped(quotes))
        .groupBy(*BY_SECURITY_DAY)
        .agg(F.count("*"), F.sum("volume"), F.sum(notional()))
        .toDF(*BY_SECURITY_DAY, *sum_cols)
    )
    days = collect_distinct_days(batch_totals)
    merged = (
        batch_totals.unionByName(
            table.read_days(days, like=batch_totals).select(*batch_totals.columns)
        )
        .groupBy(*BY_SECURITY_DAY)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("vwap_price", F.try_divide("notional", "total_volume"))
    )
    table.replace_days(merged, days, batch_name, based_on=manifest)


def publish_arrival_report(
    quotes: DataFrame, orders: DataFrame, report: DailyTable
) -> None:
    """Write each order's prevailing quote and arrival shortfall, partitioned by fill date."""
    report.replace(with_trade_date(arrival_shortfalls(orders, quotes), "fulfill_time"))


def restate_arrival_report(report: DailyTable, late_quotes: DataFrame) -> DataFrame:
    """Apply late quotes to a published arrival report and return the orders whose price changed.

    The report stores the quote used for each order. A late quote matters only if it supersedes that
    quote, so the history is not rescanned. Only date partitions with changed rows are rewritten.
    """
    manifest = report.manifest()
    published = report.read()
    stored_quote = F.struct(
        F.col("quote_time").alias("timestamp"),
        F.col("pre_trade_price").alias("mid_price"),
    )
    comparison = checkpoint(
        prevailing_mids(published, late_quotes, {"late": "fulfill_time"})
        .withColumn("old", stored_quote)
        .withColumn("new", F.greatest("old", "late"))
    )
    new_shortfall = shortfall("execution_price", "new.mid_price")
    if days := collect_distinct_days(comparison.filter(F.col("new") != F.col("old"))):
        restated = comparison.filter(is_on_days("trade_date", days)).withColumns(
            {
                "quote_time": F.col("new.timestamp"),
                "pre_trade_price": F.col("new.mid_price"),
                "arrival_shortfall_bps": new_shortfall,
            }
        )
        report.replace_days(
            restated.select(*published.columns), days, based_on=manifest
        )
    return comparison.filter(
        ~F.col("new.mid_price").eqNullSafe(F.col("old.mid_price"))
    ).select(
        "security_id",
        "mic_exchange",
        "fulfill_time",
        "execution_price",
        F.col("old.mid_price").alias("old_price"),
        F.col("new.mid_price").alias("new_price"),
        F.col("arrival_shortfall_bps").alias("old_shortfall_bps"),
        new_shortfall.alias("new_shortfall_bps"),
    )
