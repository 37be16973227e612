"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike

ASCII_SPACE = " \t\n\v\f\r"


def empty_if_null(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def fold(key: ColumnLike, num_folds: int) -> Column:
    """Assign a held-out evaluation fold: the CRC-32 of the key as text, modulo ``num_folds``."""
    return F.crc32(F.concat_ws("", key).cast("binary")) % num_folds
