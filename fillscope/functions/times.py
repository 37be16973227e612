"""Date and time arithmetic on ``TIMESTAMP_NTZ`` columns.

Quote and order timestamps share one wall clock with no time zone. Spark built-ins such as
``unix_seconds`` and ``date_trunc`` first convert through the session time zone, which shifts values
around daylight-saving transitions. These helpers are independent of the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, as_column

MICROSECOND = 1e-6
SECONDS_PER_DAY = 86_400

# Days since the Unix epoch, or None for rows with a null date.
Day = int | None

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())
_EVENT_TIME_OFFSET_MICROS = (_EPOCH.replace(year=3970) - _EPOCH) // timedelta(
    microseconds=1
)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``TIMESTAMP_NTZ`` literal, discarding any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def duration(seconds: float) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:.6f}' SECOND")


def add_seconds(time: ColumnLike, seconds: float) -> Column:
    """Add ``seconds``, which may be negative, to ``time``."""
    return as_column(time) + duration(seconds)


def previous_instant(time: ColumnLike) -> Column:
    """Return the last representable timestamp before ``time``."""
    return add_seconds(time, -MICROSECOND)


def date_of(time: ColumnLike) -> Column:
    """Return the calendar date of ``time``."""
    return as_column(time).cast("date")


def to_epoch_day(time: ColumnLike) -> Column:
    """Convert a timestamp or date column to days since the Unix epoch."""
    return F.unix_date(date_of(time))


def epoch_day(day: date) -> int:
    """Convert a Python date to days since the Unix epoch."""
    return (day - _EPOCH.date()).days


def is_on_days(time: ColumnLike, days: Collection[Day]) -> Column:
    """Return true where a timestamp or date falls on one of ``days``. ``None`` matches nulls."""
    matches_day = to_epoch_day(time).isin([day for day in days if day is not None])
    return matches_day | as_column(time).isNull() if None in days else matches_day


def epoch_second(time: ColumnLike) -> Column:
    """Convert ``time`` to whole seconds since the Unix epoch, rounding down."""
    # The cast truncates toward zero. Measuring from year 1 makes it floor pre-1970 timestamps too.
    since_year_one = as_column(time) - timestamp_literal(datetime.min)
    return since_year_one.cast("long") - _SECONDS_BEFORE_EPOCH


def from_epoch_second(seconds: ColumnLike) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + duration(1) * as_column(seconds)


def epoch_micros(time: ColumnLike) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), time)


def from_epoch_micros(micros: ColumnLike) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + duration(MICROSECOND) * as_column(micros)


def floor_timestamp(time: ColumnLike, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds``.

    Uses a tumbling window, the cheapest way to truncate a timestamp, so Spark's window rules apply:
    rows with a null timestamp are dropped, and each ``select`` or ``groupBy`` allows only one.
    """
    return F.window(time, f"{seconds} seconds").start


def time_diff(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the absolute difference between two timestamps, each floored to whole seconds."""
    return F.abs(epoch_second(left) - epoch_second(right))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), duration(MICROSECOND)
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / 1_000_000


def event_time(time: ColumnLike) -> Column:
    """Convert ``time`` to the time-zone-aware type that streaming watermarks require.

    Spark's initial watermark is the Unix epoch, and rows at or before it are dropped. To avoid
    this, timestamps are shifted forward by 2,000 years, after which the calendar repeats exactly.
    """
    return F.timestamp_micros(epoch_micros(time) + _EVENT_TIME_OFFSET_MICROS)
