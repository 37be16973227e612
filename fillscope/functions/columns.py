"""Small helpers shared by the other column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column`` if needed, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true where all columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def all_positive(*columns: ColumnLike) -> Column:
    """Return true where all columns are greater than zero."""
    return reduce(and_, (as_column(column) > 0 for column in columns))


def zero_if_null(column: ColumnLike) -> Column:
    """Replace nulls with zero."""
    return F.coalesce(column, F.lit(0))


def finite_or_null(column: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), as_column(column))
