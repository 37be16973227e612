"""Small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ha", "ju"),
    "bb": ("str", "ung", "ach", "ein", "pf", "ör", "ge", "zu", "bl", "eß"),
    "ru": ("да", "но", "ли", "ве", "ст", "ку", "ро", "ми", "жа", "ть"),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row score count lane lanes key size doc text_hash words lines keep hub set_id part Position"
    " payload record_id rank query_id shingles a.b"
).split()


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, language))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with operator columns."""
    df = make_dataframe(spark, rows, schema)
    extra_cols = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_cols).repartition(3)
