"""Sample and decode SentencePiece segmentations for subword regularization (Kudo, 2018).

Forward filtering and backward sampling draw from all segmentations of a text. Sampling is seeded by
the row key, so results are deterministic across runs, partitionings and task retries. Text is not
normalized, and decoding restores it byte for byte.

Both operators work row by row without a shuffle. They preserve all rows and columns, except that an
existing column with the same name as an output column is replaced. Nulls propagate, and empty text
yields no pieces.
"""

from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from fillscope.llm.piece_lattice import LATTICE_BATCH_BYTES, PieceLattice
from fillscope.llm.tasks import Columns, with_computed_columns
from fillscope.llm.words import raw_bytes


def sample_pieces(
    docs: DataFrame,
    model_file: str | PathLike,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of ``text`` seeded by ``key_col`` and ``seed``.

    With ``alpha=0`` all segmentations are equally likely; larger values increasingly favor the most
    probable one. Use a different ``seed`` for each training epoch. Rows with the same key and text
    get the same pieces, and null keys are treated like any other key.

    If ``verify`` is set, also decode the pieces and add a ``lossless`` column indicating whether
    the result matches the original text.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    model_bc = _broadcast_model(docs, model_file)

    def sample(texts: pa.Array, keys: pa.Array) -> Columns:
        encoded_keys = raw_bytes(keys.cast(pa.string()))
        seeds = np.array(
            [xxh64_intdigest(key, seed) for key in encoded_keys], np.uint64
        )
        lattice = _load_lattice(model_bc.value, alpha)
        piece_ids = lattice.sample(texts, seeds.view(np.int64))
        if not verify:
            return [piece_ids]
        return [raw_bytes(lattice.spell(piece_ids)) == raw_bytes(texts), piece_ids]

    schema = (
        "lossless boolean, piece_ids array<int>" if verify else "piece_ids array<int>"
    )
    return with_computed_columns(
        docs, ["text", key_col], sample, schema, LATTICE_BATCH_BYTES
    )


def decode_pieces(df: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    Control pieces decode to the empty string. Lists with a null or out-of-range id decode to null.
    """
    model_bc = _broadcast_model(df, model_file)

    def decode(piece_ids: pa.Array) -> Columns:
        return [_load_lattice(model_bc.value, 1.0).spell(piece_ids).view(pa.string())]

    return with_computed_columns(
        df, ["piece_ids"], decode, "text string", LATTICE_BATCH_BYTES
    )


def _broadcast_model(df: DataFrame, model_file: str | PathLike) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


@lru_cache(maxsize=2)
def _load_lattice(model: bytes, alpha: float) -> PieceLattice:
    return PieceLattice(model, alpha)
