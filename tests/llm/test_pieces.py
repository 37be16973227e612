"""Tests for subword sampling against exhaustive enumeration, and for lossless round trips."""

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fillscope.llm.corpus import PIECE_MODEL, get_tokenizer_path
from fillscope.llm.piece_lattice import PieceLattice
from fillscope.llm.pieces import decode_pieces, sample_pieces
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def lattice(model_file):
    return PieceLattice(model_file.read_bytes(), alpha=0.2)


@pytest.fixture(scope="module")
def processor(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def _enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *rest)
                for rest in _enumerate_segmentations(processor, text[length:])
            )


def test_sampled_segmentations_match_exact_distribution(lattice, processor):
    weights = {
        pieces: math.exp(lattice.log_weights[list(pieces)].sum())
        for pieces in _enumerate_segmentations(processor, "▁über▁▁to▁to")
    }
    n_samples = 100_000
    total_weight = sum(weights.values())
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    samples = lattice.sample(pa.array(["über  to to"] * n_samples), seeds)
    observed = Counter(map(tuple, samples.to_pylist()))
    assert observed.keys() <= weights.keys() and len(observed) > 100
    for pieces, weight in weights.items():
        expected = n_samples * weight / total_weight
        assert abs(observed[pieces] - expected) < 5 * math.sqrt(expected) + 3


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\n\x00a梦🙂<s>"), min_size=1))
def test_round_trip_is_lossless(lattice, texts):
    pieces = lattice.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert lattice.spell(pieces).cast(pa.string()).to_pylist() == texts


def test_sentencepiece_decodes_sampled_ids(lattice, processor):
    text = "Zwölf  Boxer,\n12 𓀀 <s> tabs\t."
    (pieces,) = lattice.sample(pa.array([text]), np.array([1])).to_pylist()
    assert processor.decode(pieces) == text
    assert sum(map(processor.is_byte, pieces)) == len("\n𓀀\t".encode())


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_file):
    text = random_text(random.Random(0), 200)
    docs = table(spark, [(n, text) for n in (1, 2, 3, None)])

    def collect_samples(df, seed: int = 0) -> dict:
        pieces = sample_pieces(df, model_file, seed=seed).select("doc_id", "piece_ids")
        return {doc_id: tuple(ids) for doc_id, ids in collect_rows(pieces)}

    baseline = collect_samples(docs)
    assert collect_samples(docs.filter("doc_id = 2").coalesce(1)) == {2: baseline[2]}
    assert len({*baseline.values(), *collect_samples(docs, seed=1).values()}) == 8


def test_round_trip_preserves_edge_case_rows_and_columns(spark, model_file):
    texts = [
        None,
        "",
        " ",
        "▁",
        random_text(random.Random(0), 250_000),
        "a" * 20_000,
        "twice",
        "twice",
    ]
    docs = table(spark, [(None if text == "" else 1, text) for text in texts])
    decoded = decode_pieces(sample_pieces(docs, model_file).drop("text"), model_file)
    assert_same_rows(decoded.select(*(f"`{name}`" for name in docs.columns)), docs)
    assert decode_pieces(sample_pieces(docs.limit(0), model_file), model_file).isEmpty()


def test_invalid_ids_decode_to_null_and_control_pieces_are_skipped(
    spark, model_file, processor
):
    id_lists = [[1, processor.piece_to_id("▁the"), 2], [32_000], [-1], [None], None]
    df = table(spark, enumerate(id_lists), "n long, piece_ids array<int>")
    decoded = decode_pieces(df, model_file).select("text")
    assert_same_rows(decoded, [("the",), *[(None,)] * 4])
