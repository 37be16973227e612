"""Market statistics that provide context for evaluating executions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillscope.defaults import PERCENT
from fillscope.functions.columns import zero_if_null
from fillscope.functions.prices import (
    implied_side,
    is_two_sided,
    mid_price,
    notional,
    spread_pct,
)
from fillscope.functions.times import (
    floor_timestamp,
    duration,
    previous_instant,
    micros_between,
    seconds_between,
    add_seconds,
)
from fillscope.operators.slices import (
    BY_SECURITY_DAY,
    SLICE,
    SLICE_SECONDS,
    Slices,
    with_slice_start,
)
from fillscope.plans.series import (
    INSTANT_KEYS,
    closing_quote,
    with_trade_date,
    filter_trades,
    filter_two_sided,
    two_sided_mid_series,
)


def _intraday_window(order_by: str) -> WindowSpec:
    """Return an ordered window partitioned by security and day.

    Pre-aggregate the input to one row per minute or slice to keep partitions small.
    """
    return Window.partitionBy(*BY_SECURITY_DAY).orderBy(order_by)


def minute_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate trades into one-minute OHLCV bars, each with the day's cumulative VWAP."""
    sort_key = F.struct("timestamp", "trade_price")
    bars = (
        filter_trades(quotes)
        .groupBy("security_id", floor_timestamp("timestamp", 60).alias("bar_start"))
        .agg(
            F.min(sort_key).trade_price.alias("open_price"),
            F.max("trade_price").alias("high_price"),
            F.min("trade_price").alias("low_price"),
            F.max(sort_key).trade_price.alias("close_price"),
            F.count("*").alias("trade_count"),
            F.sum("volume").alias("total_volume"),
            F.sum(notional()).alias("notional"),
        )
    )
    day_window = _intraday_window("bar_start")
    day_vwap = F.try_divide(
        F.sum("notional").over(day_window), F.sum("total_volume").over(day_window)
    )
    return (
        with_trade_date(bars, "bar_start")
        .withColumns(
            {"bar_vwap": F.try_divide("notional", "total_volume"), "day_vwap": day_vwap}
        )
        .drop("notional", "trade_date")
    )


def mid_price_grid(quotes: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Resample two-sided mids onto a regular grid, between each day's first and last quote.

    Each grid point uses the latest quote at or before it. Gaps are forward-filled, but never past
    midnight.
    """
    buckets = (
        with_trade_date(filter_two_sided(quotes))
        .withColumn(
            "previous_point",
            floor_timestamp(previous_instant("timestamp"), step_seconds),
        )
        .groupBy(*BY_SECURITY_DAY, "previous_point")
        .agg(closing_quote().alias("closing"))
    )
    first_point = F.col("first_point")
    last_point = F.col("last_point")
    next_bucket_start = F.lead("previous_point").over(
        _intraday_window("previous_point")
    )
    points = F.sequence(first_point, last_point, duration(step_seconds))
    return (
        buckets.withColumn("first_point", add_seconds("previous_point", step_seconds))
        .withColumn("last_point", F.coalesce(next_bucket_start, "closing.timestamp"))
        .select(
            "security_id",
            F.explode(F.when(first_point <= last_point, points)).alias("grid_time"),
            F.col("closing.timestamp").alias("quote_time"),
            "closing.mid_price",
        )
    )


def time_weighted_spread(quotes: DataFrame) -> DataFrame:
    """Compute each security's daily time-weighted spread from the tightest spread per timestamp."""
    min_spreads = (
        filter_two_sided(quotes)
        .groupBy(*INSTANT_KEYS)
        .agg(F.min(spread_pct()).alias("spread"))
    )
    next_timestamp = F.lead("timestamp").over(Slices(BY_SECURITY_DAY).inside)
    slice_stats = (
        with_slice_start(with_trade_date(min_spreads))
        .withColumn(
            "area", F.col("spread") * micros_between("timestamp", next_timestamp)
        )
        .groupBy(*BY_SECURITY_DAY, SLICE)
        .agg(
            F.count("*").alias("instant_count"),
            F.sum("area").alias("area"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.max_by("spread", "timestamp").alias("last_spread"),
        )
    )
    gap_micros = micros_between(
        "last_time", F.lead("first_time").over(_intraday_window(SLICE))
    )
    time_bounds = (F.min("first_time"), F.max("last_time"))
    return (
        slice_stats.withColumn(
            "area",
            zero_if_null("area") + zero_if_null(F.col("last_spread") * gap_micros),
        )
        .groupBy(*BY_SECURITY_DAY)
        .agg(
            F.sum("instant_count").alias("instant_count"),
            seconds_between(*time_bounds).alias("quoted_seconds"),
            F.try_divide(F.sum("area"), micros_between(*time_bounds)).alias(
                "spread_pct"
            ),
        )
    )


def realized_volatility(quotes: DataFrame) -> DataFrame:
    """Compute each security's daily volatility in percent, from log returns of minute-end mids."""
    minute_closes = (
        filter_two_sided(quotes)
        .groupBy("security_id", floor_timestamp("timestamp", 60).alias("minute"))
        .agg(closing_quote().alias("closing"))
    )
    previous_mid = F.lag("closing.mid_price").over(_intraday_window("minute"))
    log_return = F.col("log_return")
    return (
        with_trade_date(minute_closes, "minute")
        .withColumn("log_return", F.ln(F.try_divide("closing.mid_price", previous_mid)))
        .groupBy(*BY_SECURITY_DAY)
        .agg(
            F.count(log_return).alias("return_count"),
            (PERCENT * F.sqrt(F.sum(log_return * log_return))).alias("volatility_pct"),
        )
    )


def intraday_volume_profile(quotes: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each security's volume by time of day, the schedule that a VWAP order follows."""
    minute = 60 * F.hour("timestamp") + F.minute("timestamp")
    cumulative_window = Window.partitionBy("security_id").orderBy("slot_minute")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    security_volume = F.sum("total_volume").over(full_window)
    return (
        with_trade_date(filter_trades(quotes))
        .groupBy("security_id", (minute - minute % slot_minutes).alias("slot_minute"))
        .agg(
            F.count_distinct("trade_date").alias("day_count"),
            F.sum("volume").alias("total_volume"),
        )
        .withColumns(
            {
                "volume_share": F.try_divide("total_volume", security_volume),
                "cumulative_share": F.try_divide(
                    F.sum("total_volume").over(cumulative_window), security_volume
                ),
            }
        )
    )


def _tick_sign(price: Column, reference_price: Column) -> Column:
    """Return 1 if ``price`` is above ``reference_price``, -1 if below, and null otherwise."""
    return F.when(price != reference_price, implied_side(price, reference_price))


def _volume_for_sign(
    sign_column: str, target_sign: int | None, volume_column: str
) -> Column:
    return F.when(
        F.col(sign_column).eqNullSafe(target_sign), F.col(volume_column)
    ).otherwise(0.0)


def trade_sign_imbalance(quotes: DataFrame) -> DataFrame:
    """Compute each security's daily volume by aggressor side, following Lee and Ready (1991).

    A trade above its own row's mid is a buy, and one below it is a sell (quote rule). Other trades
    take the direction of the day's latest price change (tick test), and stay unsigned if the price
    has not changed yet.
    """
    day_window = _intraday_window(SLICE)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    entry_change = _tick_sign(
        F.col("first_price"), F.lag("last_price").over(day_window)
    )
    last_change = F.last(
        F.coalesce("last_tick", "entry_change"), ignorenulls=True
    ).over(preceding_window)
    buy = F.col("buy_volume")
    sell = F.col("sell_volume")
    return (
        _signed_volume_by_slice(quotes)
        .withColumn("entry_change", entry_change)
        .withColumn("entry_tick", F.coalesce("entry_change", last_change))
        .groupBy(*BY_SECURITY_DAY)
        .agg(
            F.sum(
                F.col("bought") + _volume_for_sign("entry_tick", 1, "undecided")
            ).alias("buy_volume"),
            F.sum(
                F.col("sold") + _volume_for_sign("entry_tick", -1, "undecided")
            ).alias("sell_volume"),
            F.sum(_volume_for_sign("entry_tick", None, "undecided")).alias(
                "unsigned_volume"
            ),
        )
        .withColumn("imbalance", F.try_divide(buy - sell, buy + sell))
    )


def _signed_volume_by_slice(quotes: DataFrame) -> DataFrame:
    """Aggregate each slice's volume by trade sign.

    Trades that need the tick test but precede the slice's first price change stay ``undecided``.
    """
    price = F.col("trade_price")
    trade_volumes = (
        filter_trades(quotes)
        .withColumn(
            "quote_sign", F.when(is_two_sided(), _tick_sign(price, mid_price()))
        )
        .groupBy(*INSTANT_KEYS, "trade_price")
        .agg(
            F.sum(_volume_for_sign("quote_sign", 1, "volume")).alias("bought"),
            F.sum(_volume_for_sign("quote_sign", -1, "volume")).alias("sold"),
            F.sum(_volume_for_sign("quote_sign", None, "volume")).alias("undecided"),
        )
    )
    slices = Slices(BY_SECURITY_DAY, ["trade_price"])
    return (
        with_slice_start(with_trade_date(trade_volumes))
        .withColumn("place", F.row_number().over(slices.inside))
        .withColumn("change", _tick_sign(price, F.lag(price).over(slices.inside)))
        .withColumn("tick", F.last("change", ignorenulls=True).over(slices.so_far))
        .groupBy(*BY_SECURITY_DAY, SLICE)
        .agg(
            F.sum(F.col("bought") + _volume_for_sign("tick", 1, "undecided")).alias(
                "bought"
            ),
            F.sum(F.col("sold") + _volume_for_sign("tick", -1, "undecided")).alias(
                "sold"
            ),
            F.sum(_volume_for_sign("tick", None, "undecided")).alias("undecided"),
            F.min_by(price, "place").alias("first_price"),
            F.max_by(price, "place").alias("last_price"),
            F.max_by("tick", "place").alias("last_tick"),
        )
    )


def smoothed_mid_price(quotes: DataFrame, half_life: float = 30) -> DataFrame:
    """Compute a time-based exponential moving average (EMA) of two-sided mids per security and day.

    The EMA lags the mid by the sum of all earlier price changes, each decayed by its age. This
    turns the recurrence into a running sum that each slice computes independently. A slice's
    initial offset comes from a fold over the day's earlier slices, of which there are under 288.
    """
    if half_life < SLICE_SECONDS / 500:
        raise ValueError(
            f"A half-life of {half_life} seconds is too short for double precision"
        )

    def decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life)

    slices = Slices(BY_SECURITY_DAY)
    mid = F.col("mid_price")
    negated_change = F.lag(mid).over(slices.inside) - mid
    decay_factor = F.col("decayed")
    mids_with_offsets = (
        with_slice_start(with_trade_date(two_sided_mid_series(quotes)))
        .withColumn("first_time", F.first("timestamp").over(slices.so_far))
        .withColumn("first_mid", F.first(mid).over(slices.so_far))
        .withColumn("decayed", decay("first_time", "timestamp"))
        .withColumn(
            "move",
            F.try_divide(negated_change, F.lag(decay_factor).over(slices.inside)),
        )
        .withColumn(
            "trail", decay_factor * zero_if_null(F.sum("move").over(slices.so_far))
        )
    )

    # Each slice carries over its offset and the change to the next slice's first mid, both as of
    # its last timestamp.
    def lag_slice(column: Column | str) -> Column:
        return F.lag(column).over(slices.across)

    carryover = F.struct(
        lag_slice("timestamp").alias("time"),
        (lag_slice("trail") + (lag_slice(mid) - F.col("first_mid"))).alias("trail"),
    )
    cumulative_window = slices.across.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    initial_offset = F.aggregate(
        F.collect_list(carryover).over(cumulative_window),
        F.lit(0.0),
        lambda acc, x: acc + zero_if_null(x.trail * decay(x.time, "first_time")),
    )
    ema = mid + F.col("trail") + decay_factor * F.col("inherited.entry_trail")
    return slices.inherit(mids_with_offsets, {"entry_trail": initial_offset}).select(
        *INSTANT_KEYS, "mid_price", ema.alias("smoothed_mid")
    )
