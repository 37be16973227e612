"""Tests for the hidden Markov model against path enumeration, and the language model built on it."""

import random
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillscope.llm import lm_scoring
from fillscope.llm.hmm import HiddenMarkovModel
from fillscope.llm.lm_scoring import fit_language_model, score_texts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import random_text, table

SEQUENCES = [[2], [0, 1, 3, 3, 0], [3, 2], [1, 1, 0, 2, 3], [0]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))


@pytest.fixture
def chain() -> HiddenMarkovModel:
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3))
    )


def _path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * prod(hmm.emission[pair] for pair in zip(symbols, path))
        for path in product(range(len(hmm.initial)), repeat=len(symbols))
    }


def test_likelihood_equals_sum_over_all_paths(chain):
    expected = [
        log10(sum(_path_probabilities(chain, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior(chain):
    expected = np.zeros((8, 3))
    for symbols in SEQUENCES:
        paths = _path_probabilities(chain, symbols)
        for path, probability in paths.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (row_indices, path * 2), probability / sum(paths.values())
            )
    assert chain.expected_counts(*FLATTENED_SEQUENCES) == pytest.approx(expected)


def test_distributed_training_matches_single_batch(spark):
    docs = table(spark, enumerate(["a b A a", "b a x", None, "y a b", "a b A a"]))
    initial, trained = (
        fit_language_model(docs, 2, steps, common_words=2).chain for steps in (0, 2)
    )
    sequences = [[2, 3, 2, 2, 0], [3, 2, 1, 0], [0], [1, 2, 3, 0], [2, 3, 2, 2, 0]]
    flattened = (np.concatenate(sequences), np.array(list(map(len, sequences))))
    expected = initial
    for _ in range(2):
        expected = HiddenMarkovModel.from_counts(expected.expected_counts(*flattened))
    assert trained.emission == pytest.approx(expected.emission)
    assert trained.transition == pytest.approx(expected.transition)
    assert (
        trained.log10_likelihoods(*flattened).sum()
        > initial.log10_likelihoods(*flattened).sum()
    )


@pytest.mark.parametrize("lexicon_words", [1, 100])
def test_edge_case_scores_match_hand_computed_values(spark, lexicon_words):
    training = table(spark, [(1, "a A\ta b"), (2, "b É")])
    model = fit_language_model(
        training, 2, 1, common_words=1, lexicon_words=lexicon_words
    )
    rows = [(1, "A b é"), (1, "A b é"), (None, "É É"), (2, None), (3, " \n")]

    def compute_scores(counts: list[int], symbols: list[int]) -> tuple[float, float]:
        # The training data has 8 tokens of 4 types. Rare tokens have weights 3 and 2, or 1 if unseen.
        within_rare_prob = prod(
            (c + 1) / 6 for c, symbol in zip(counts, symbols) if symbol == 1
        )
        base_score = sum(log10((count + 1) / 13) for count in counts)
        return base_score, log10(
            sum(_path_probabilities(model.chain, symbols).values()) * within_rare_prob
        )

    expected = [(1, 4, 3, *compute_scores([3, 2, 0, 2], [2, 1, 1, 0]))] * 2
    expected += [(None, 3, 3, *compute_scores([1, 1, 2], [1, 1, 0]))]
    expected += [(doc_id, 1, 1, *compute_scores([2], [0])) for doc_id in (2, 3)]
    assert_same_rows(
        score_texts(table(spark, rows), model).drop("perplexity"), expected
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_texts_of_any_length(spark):
    rng = random.Random(0)
    docs = [(n, random_text(rng, 200, ("aa", "ru")[n % 2])) for n in range(120)]
    model = fit_language_model(table(spark, docs[:100]), states=4, common_words=220)
    scored = score_texts(
        table(spark, [*docs[100:], (999, random_text(rng, 100_000))]), model
    )
    gain = (F.col("score") - F.col("base_score")) / F.col("n_tokens")
    assert scored.agg(F.min(gain)).first()[0] > 0.05


def test_every_frequent_word_has_its_own_emission_row(spark):
    text = " ".join(f"word{n}" for n in range(5000))
    model = fit_language_model(
        table(spark, enumerate([text] * 40 + ["seldom"])), iterations=0
    )
    assert model.lexicon.common == 5000 and len(model.chain.emission) == 5002


@pytest.mark.parametrize("lexicon_words", [0, 30])
def test_joined_and_broadcast_emissions_produce_same_scores(
    spark, no_broadcasts, lexicon_words
):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 5 * n, ("aa", "ru")[n % 2])) for n in range(30)]
    rows += [rows[9], (None, "once"), (40, None)]
    training = table(spark, rows)
    docs = table(spark, [*rows, (50, random_text(rng, 300))])
    broadcast = fit_language_model(training, 3, 2, min_count=2)
    joined = fit_language_model(
        training, 3, 2, min_count=2, lexicon_words=lexicon_words
    )
    assert broadcast.joined is None
    assert (
        joined.joined.shares.count()
        == broadcast.lexicon.common - joined.lexicon.common
        > 100
    )
    assert_same_rows(score_texts(docs, joined), score_texts(docs, broadcast))


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_language_model(table(spark, []), iterations=1)
    assert score_texts(table(spark, []), model).isEmpty()
    ((*counts, score, _),) = collect_rows(
        score_texts(table(spark, [(1, "a b")]), model)
    )
    assert counts == [1, 3, 0, 0.0] and score == pytest.approx(3 * log10(0.5))


def test_small_partitions_are_merged_before_shuffling_counts(spark, monkeypatch):
    session = spark.newSession()
    partition_counts = []
    reestimate = lm_scoring._reestimate
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    cores = session.sparkContext.defaultParallelism
    docs = session.range(3 * cores, numPartitions=3 * cores).select(
        F.lit("a b a").alias("text")
    )

    def spy_reestimate(hmm, sequences):
        partition_counts.append(sequences.rdd.getNumPartitions())
        return reestimate(hmm, sequences)

    monkeypatch.setattr(lm_scoring, "_reestimate", spy_reestimate)
    assert fit_language_model(docs, 2, 1, min_count=1).n_texts == 3 * cores
    assert partition_counts == [cores]


def test_expected_counts_accumulate_in_place(chain):
    counts = np.ones((8, 3))
    chain.expected_counts(*FLATTENED_SEQUENCES, counts)
    assert counts == pytest.approx(1 + chain.expected_counts(*FLATTENED_SEQUENCES))
