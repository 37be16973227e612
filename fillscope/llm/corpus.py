"""Input tables and tokenizer paths for the corpus queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fillscope.sources.dataset import table_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return Path(folder, name)
