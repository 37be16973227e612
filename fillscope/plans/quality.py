"""Detect data quality issues in quotes, orders and the live feed that would distort cost reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillscope.defaults import LOOKBACK_SECONDS
from fillscope.functions.columns import all_not_null, all_positive
from fillscope.functions.times import date_of, seconds_between
from fillscope.operators.lookup import lookup_join
from fillscope.operators.quantiles import exact_quantiles
from fillscope.operators.ranking import number_duplicates
from fillscope.operators.running import accumulate, lowest
from fillscope.operators.slices import BY_SECURITY_DAY, Slices, with_slice_start
from fillscope.plans.series import (
    INSTANT_KEYS,
    with_trade_date,
    filter_timestamped,
    filter_trades,
)
from fillscope.schemas import ORDERS
from fillscope.scratch import checkpoint

VALID = "valid"


def quote_validation_status() -> Column:
    """Return the name of the first validation check that a quote fails, or ``valid``."""
    bid = F.col("bid_price")
    ask = F.col("ask_price")
    volume = F.col("volume")
    return (
        F.when(F.isnull("security_id"), "no_security")
        .when(F.isnull("timestamp"), "no_time")
        .when(~all_not_null(bid, ask), "missing_side")
        .when(F.least(bid, ask, "trade_price") <= 0, "bad_price")
        .when(bid > ask, "crossed")
        .when((volume < 0) | ((volume > 0) & F.isnull("trade_price")), "bad_volume")
        .otherwise(VALID)
    )


def with_order_errors(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``faults``, each order's comma-separated validation errors, or null if it has none."""
    start = F.col("order_start_time")
    end = F.col("order_end_time")
    fill = F.col("fulfill_time")
    checks = {
        "missing": ~all_not_null(*ORDERS.names),
        "size": F.col("order_size") <= 0,
        "price": F.col("execution_price") <= 0,
        "interval": end < start,
        "fill_outside": (fill < start) | (fill > end),
        "no_quotes": all_not_null("security_id") & F.isnull("is_quoted"),
        "repeated": F.col("copies") > 1,
    }
    errors = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    quoted_ids = (
        quotes.select("security_id").distinct().withColumn("is_quoted", F.lit(True))
    )
    with_duplicate_counts = number_duplicates(orders.select(*ORDERS.names))
    return lookup_join(
        with_duplicate_counts, quoted_ids, ["security_id"], "left"
    ).select(*ORDERS.names, F.nullif(errors, F.lit("")).alias("faults"))


def bad_tick_detection(
    quotes: DataFrame, reach: int = 5, min_neighbours: int = 4, threshold_pct: float = 5
) -> DataFrame:
    """Find trades priced more than ``threshold_pct`` percent from their neighbours' median.

    The neighbours are up to ``reach`` trades on either side, within the same security and day. For
    most trades they all lie in the same time slice. Trades near a slice boundary are evaluated in
    a second window that contains only the boundary rows of the day's slices.
    """
    trade_cols = [*INSTANT_KEYS, "trade_price", "volume"]
    # Cap duplicates: one with `reach` copies on each side equals its median, so more add nothing.
    copy_numbers = F.sequence(F.lit(1), F.least("count", F.lit(2 * reach + 1)))
    trades = (
        filter_trades(quotes)
        .groupBy(*trade_cols)
        .count()
        .withColumn("copy_no", F.explode(copy_numbers))
    )

    sort_cols = ["timestamp", "trade_price", "volume", "copy_no"]
    slice_window = Slices(BY_SECURITY_DAY, sort_cols[1:]).inside
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    edge_distance = F.col("from_edge")
    sliced_trades = with_slice_start(with_trade_date(trades)).withColumn(
        "from_edge",
        F.least(row_number - 1, F.count("*").over(full_window) - row_number),
    )
    offsets = {f"neighbour_{n}": n - reach for n in range(2 * reach + 1) if n != reach}

    def get_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead("trade_price", n).over(window) for name, n in offsets.items()
        }

    interior_rows = sliced_trades.withColumns(
        get_neighbour_prices(slice_window)
    ).filter(edge_distance >= reach)
    boundary_rows = (
        sliced_trades.filter(edge_distance < 2 * reach)
        .withColumns(
            get_neighbour_prices(
                Window.partitionBy(*BY_SECURITY_DAY).orderBy(*sort_cols)
            )
        )
        .filter(edge_distance < reach)
    )

    def deviates_from(price: Column) -> Column:
        return 100 * F.abs(F.col("trade_price") - price) > threshold_pct * price

    # The min and max bound the median, so compute it only for the few trades far from either.
    candidates = interior_rows.unionByName(boundary_rows).filter(
        deviates_from(F.least(*offsets)) | deviates_from(F.greatest(*offsets))
    )
    count = F.size("around")
    lower, upper = (F.get("around", F.shiftright(n, 1)) for n in (count - 1, count))
    medians = checkpoint(
        candidates.withColumn(
            "around", F.sort_array(F.array_compact(F.array(*offsets)))
        )
        .withColumn(
            "neighbour_median", F.when(count >= min_neighbours, (lower + upper) / 2)
        )
        .select(*trade_cols, "neighbour_median")
    )
    return medians.filter(deviates_from(F.col("neighbour_median")))


def crossed_market_spells(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive timestamps at which a security is locked or crossed (bid >= ask).

    All rows in a run share the same next uncrossed timestamp, which serves as the grouping key.
    A run never continues past midnight.
    """
    overlaps = (
        filter_timestamped(quotes)
        .filter(all_positive("bid_price", "ask_price"))
        .groupBy(*INSTANT_KEYS)
        .agg(F.max(F.col("bid_price") - F.col("ask_price")).alias("overlap"))
    )
    is_crossed = F.col("overlap") >= 0
    crossed = accumulate(
        with_trade_date(overlaps),
        {"cleared_at": lowest(F.when(~is_crossed, F.col("timestamp")))},
        keys=BY_SECURITY_DAY,
        backward=True,
        keep=is_crossed,
    )
    runs = crossed.groupBy(*BY_SECURITY_DAY, "cleared_at").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("last_time"),
        F.count("*").alias("instant_count"),
        F.max("overlap").alias("max_overlap"),
    )
    return runs.select(
        "security_id",
        "start_time",
        "last_time",
        "cleared_at",
        "instant_count",
        "max_overlap",
    )


def feed_latency(feed: DataFrame, lookback: float = LOOKBACK_SECONDS) -> DataFrame:
    """Summarize daily feed latency and count the quotes too late for a pull's lookback window."""
    delay = F.col("delay")
    delays = feed.select(
        date_of("received_at").alias("received_date"),
        seconds_between("timestamp", "received_at").alias("delay"),
    )
    counts = {
        "row_count": F.count("*"),
        "untimed_count": F.count_if(delay.isNull()),
        "early_count": F.count_if(delay < 0),
        "late_count": F.count_if(delay > lookback),
    }
    levels = {"median_delay": 0.5, "p99_delay": 0.99}
    return (
        delays.groupBy("received_date")
        .agg(
            F.max(delay).alias("max_delay"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
        .join(
            exact_quantiles(delays, ["received_date"], delay, levels),
            "received_date",
            "left",
        )
        .select("received_date", *counts, *levels, "max_delay")
    )
