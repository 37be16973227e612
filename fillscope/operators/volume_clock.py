"""Find when the cumulative market volume since a given start time reaches a target.

Trades are rolled up into a tree of time cells: timestamps, seconds, five-minute slices and days.
A search ascends from its start time, accumulating the later cells of each level, until one of them
would reach the target. It then descends into that cell. Volume is only summed from the start time
onward, so earlier trades cannot affect the result, and each step scans only one cell's children.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null, all_positive
from fillscope.functions.times import SECONDS_PER_DAY, epoch_micros, from_epoch_micros
from fillscope.operators.slices import SLICE_SECONDS
from fillscope.scratch import checkpoint

_SUM_COLUMNS = ("volume", "notional")

# Cell widths in microseconds, from a single timestamp to a full day.
_CELL_WIDTHS_MICROS = (
    1,
    *(seconds * 1_000_000 for seconds in (1, SLICE_SECONDS, SECONDS_PER_DAY)),
)


def with_volume_reached(
    df: DataFrame, series: DataFrame, start_col: str, target_col: str
) -> DataFrame:
    """Add ``reached_at``, when the volume traded since ``start_col`` first reaches ``target_col``.

    ``average_price`` is the VWAP of those trades, including all volume at the final timestamp. Both
    are null if the target is not positive or is not reached on the start date. ``series`` must have
    a positive ``volume`` and a ``notional`` for each security and timestamp.
    """
    search_keys = ["security_id", start_col, target_col]
    zero_sums = _sums_struct(*(F.lit(0.0) for _ in _SUM_COLUMNS))
    searches = (
        df.select(*search_keys)
        .filter(all_not_null(*search_keys) & all_positive(target_col))
        .distinct()
        .withColumn(
            "search", _search_state(epoch_micros(start_col), None, zero_sums, zero_sums)
        )
    )
    levels = []
    cells = series.withColumn("begins", epoch_micros("timestamp"))
    for child_width, width in pairwise(_CELL_WIDTHS_MICROS):
        cells = checkpoint(_aggregate_parent_cells(cells, width))
        levels.append((cells, width, child_width))
    for level in levels:
        searches = _advance_searches(searches, *level, F.col(target_col), climbing=True)
    for level in reversed(levels[:-1]):
        searches = _advance_searches(
            searches, *level, F.col(target_col), climbing=False
        )

    results = searches.select(
        *search_keys,
        F.when(all_not_null("search.width"), from_epoch_micros("search.begins")).alias(
            "reached_at"
        ),
        F.try_divide("search.through.notional", "search.through.volume").alias(
            "average_price"
        ),
    )
    return df.join(results, search_keys, "left")


def _sums_struct(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for value, name in zip(values, _SUM_COLUMNS, strict=True))
    )


def _search_state(
    start_micros: Column,
    width: int | None,
    exclusive_sums: Column,
    inclusive_sums: Column,
) -> Column:
    """Build the struct that holds the state of a search.

    Once a cell is known to reach the target volume, the fields hold its start and width, and the
    cumulative sums from the search's start, excluding and including that cell. Until then
    ``begins`` is the search's start and ``width`` is null.
    """
    fields = start_micros, F.lit(width).cast("long"), exclusive_sums, inclusive_sums
    names = "begins", "width", "before", "through"
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _cell_start(micros_col: str, width: int) -> Column:
    return F.col(micros_col) - F.pmod(micros_col, F.lit(width))


def _aggregate_parent_cells(cells: DataFrame, width: int) -> DataFrame:
    """Roll cells up into parent cells, each with its sums and its ``children`` sorted by time."""
    return (
        cells.groupBy("security_id", _cell_start("begins", width).alias("parent"))
        .agg(
            F.sort_array(F.collect_list(F.struct("begins", *_SUM_COLUMNS))).alias(
                "children"
            ),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .withColumnRenamed("parent", "begins")
    )


def _advance_searches(
    searches: DataFrame,
    cells: DataFrame,
    width: int,
    child_width: int,
    target_volume: Column,
    climbing: bool,
) -> DataFrame:
    """Advance each search that is active at this level by scanning its current cell's children."""
    search = F.col("search")
    children = F.col("children")
    if climbing:
        # Include the start timestamp itself. Wider cells containing it were scanned one level down.
        min_start = search.begins if child_width == 1 else search.begins + 1
        candidates = F.when(
            search.width.isNull(),
            F.filter(children, lambda child: child.begins >= min_start),
        )
        fallback_start = F.lit(None)
    else:
        candidates = F.when(search.width == width, children)
        # The parent reaches the target, so use its last child if rounding leaves the sum short.
        fallback_start = F.element_at(children, -1).begins

    def update_state(state: Column, child: Column) -> Column:
        updated_sums = _sums_struct(
            *(state.before[name] + child[name] for name in _SUM_COLUMNS)
        )
        reaches_target = (updated_sums.volume >= target_volume) | (
            child.begins == fallback_start
        )
        return (
            F.when(state.width == child_width, state)
            .when(
                reaches_target,
                _search_state(child.begins, child_width, state.before, updated_sums),
            )
            .otherwise(state.withField("before", updated_sums))
        )

    return (
        searches.withColumn("begins", _cell_start("search.begins", width))
        .join(
            cells.select("security_id", "begins", "children"),
            ["security_id", "begins"],
            "left",
        )
        .withColumn(
            "search", F.coalesce(F.aggregate(candidates, search, update_state), search)
        )
        .select(*searches.columns)
    )
