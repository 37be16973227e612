"""Tests for Viterbi decoding against brute force, and span detection on synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from fillscope.llm.language import viterbi_decode, fit_profiles, identify_languages
from fillscope.llm.ragged import lengths_to_offsets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import SYLLABLES, random_text, table

LABELLED = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [(random_text(rng, 300, lang), lang) for lang in SYLLABLES for _ in range(9)]
    return fit_profiles(
        table(spark, [*rows, (None, "aa"), ("", "bb"), ("xyz", None)], LABELLED)
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 99.0])
def test_viterbi_finds_optimal_label_sequence(penalty):
    lengths = np.array([5, 0, 1, 7, 3, 7])
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    labels = viterbi_decode(scores, lengths, penalty)
    for start, stop in pairwise(lengths_to_offsets(lengths)):
        path_scores = {
            path: scores[list(path), range(start, stop)].sum()
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_identifies_language_of_unseen_texts_of_any_length(spark, profiles):
    rng = random.Random(1)
    rows = [
        (random_text(rng, n, lang), lang)
        for lang in SYLLABLES
        for n in (1, 2, 5, 40, 30_000)
    ]
    identified = identify_languages(table(spark, rows, LABELLED), profiles)
    assert identified.filter("lang_pred = lang AND lang_score > 0.9").count() == len(
        rows
    )


def test_splits_mixed_text_into_spans_ignoring_loanwords(spark, profiles):
    rng = random.Random(2)
    first = f"🙂 {random_text(rng, 30)} einpf {random_text(rng, 29)}"
    second = random_text(rng, 37, "bb").upper()
    third = random_text(rng, 3, "ru")
    text = f"{first}. 42 {second}\n{third}!"
    (row,) = identify_languages(table(spark, [(1, text)]), profiles).collect()
    spans = [(text[span.start : span.end], span.lang) for span in row.lang_spans]
    assert spans == [(first[2:], "aa"), (second, "bb"), (third, "ru")]
    assert (row.lang_pred, row.lang_score) == ("aa", pytest.approx(0.6))


def test_preserves_edge_case_rows_and_input_columns(spark, profiles):
    rows = [(1, None), (2, ""), (None, "12 - 3́"), (4, "αβγ"), (4, "αβγ")]
    docs = table(spark, rows)
    identified = identify_languages(docs.withColumn("lang_pred", docs.doc_id), profiles)
    assert_same_rows(identified.drop("lang_pred", "lang_score", "lang_spans"), docs)
    expected = [
        (key, "und" if key != 4 else profiles.languages[0], 0.0) for key, _ in rows
    ]
    assert_same_rows(identified.select("doc_id", "lang_pred", "lang_score"), expected)
    assert (
        identify_languages(table(spark, [(1, "42")]), profiles).first().lang_spans == []
    )


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_profiles(table(spark, [], LABELLED))
    assert identify_languages(table(spark, []), untrained).isEmpty()
    identified = identify_languages(table(spark, [(1, "kalo")]), untrained)
    assert collect_rows(identified.select("lang_pred", "lang_score")) == [("und", 0.0)]
