"""Span-level language identification.

Each word's script restricts the candidates to the languages that use that script. The word is
scored against each candidate using character n-grams. Viterbi decoding then finds the label
sequence with the highest total score, less a penalty for each language switch. As a result, a
loanword takes the language of its sentence, while a quoted paragraph gets its own span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.llm.ragged import (
    TimeMajorLayout,
    to_list_array,
    lengths_to_segment_ids,
    run_starts,
)
from fillscope.llm.scripts import NO_LETTER, SCRIPT_COUNT, lookup_scripts
from fillscope.llm.tasks import (
    SLICE_SIZE,
    Batches,
    Columns,
    slice_batches,
    map_batches,
    with_computed_columns,
)
from fillscope.llm.words import code_points, tokenize_alphanumeric

UNDETERMINED = "und"

# Given the fixed bucket count, this caps the model size at 64 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_SIZE = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Interpolation weight of the cross-language average in each language's n-gram frequencies.
_SMOOTHING = 0.01
# Minimum fraction of a language's letters in a script to make it a candidate for that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e4

_PREDICTION_SCHEMA = """lang_pred string, lang_score double,
    lang_spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language model parameters, in descending order of training data size.

    ``weights[bucket, language]`` is the log frequency of hashed n-grams, padded with a final row of
    zeros. ``written_in[script, language]`` is a mask of the candidate languages for each script.
    """

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit profiles from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Rows are not deduplicated, and other columns are ignored.
    """
    labelled = docs.select("lang", "text").filter(F.isnotnull("lang"))
    languages = (
        labelled.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .toArrow()["lang"]
        .sort()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    partial_counts = map_batches(
        labelled, _count_features, "lang string, feature long, count double"
    )
    labels, features, sums = (
        partial_counts.groupBy("lang", "feature").sum("count").toArrow()
    )
    counts = np.zeros((_BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[features.to_numpy(), pc.index_in(labels, languages).to_numpy()] = (
        sums.to_numpy()
    )

    order = np.argsort(-counts.sum(axis=0), kind="stable")
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts[:, order], [_BUCKETS])
    )
    mean_freqs = (ngram_freqs.sum(axis=1, keepdims=True) + 1 / _BUCKETS) / (
        len(languages) + 1
    )
    # Scale down because each letter occurs in n-grams of every length, which are highly correlated.
    weights = (
        np.log((1 - _SMOOTHING) * ngram_freqs / mean_freqs + _SMOOTHING)
        / _MAX_NGRAM_SIZE
    )
    return LanguageProfiles(
        languages.take(order).to_pylist(),
        np.pad(weights, ((0, 1), (0, 0))).astype(np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 40.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, computed from ``text`` only.

    Each span has ``start`` and ``end`` code point offsets and a ``lang``. The prediction is the
    language whose spans contain the most words; ties go to the language with more training data.
    The score, from 0 to 1, is its fraction of the words times its probability given those words.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles``
    has no languages. Words in an unknown script are merged into the surrounding span but lower the
    score. All rows and columns are preserved, but columns with the output names are overwritten.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(texts: pa.Array) -> Columns:
        return _identify_batch(texts, profiles_bc.value, switch_penalty)

    slice_size = 4 * SLICE_SIZE // max(4, len(profiles.languages))
    return with_computed_columns(
        docs, ["text"], identify, _PREDICTION_SCHEMA, slice_size, alike=True
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path through ``scores[label, word]`` for each word sequence."""
    layout = TimeMajorLayout(lengths)
    path_scores = scores.take(layout.pack(np.arange(scores.shape[1])), axis=1)
    path_scores[:, layout.first] -= path_scores[:, layout.first].max(axis=0)
    # Scores are relative to the best path, so switching from that path costs only the penalty.
    for prev_step, step in layout.steps():
        step_scores = path_scores[:, step]
        step_scores += np.maximum(path_scores[:, prev_step], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
    labels = path_scores.argmax(axis=0)
    slots = np.arange(path_scores.shape[1])
    keep_label = path_scores >= -penalty
    for prev_step, step in layout.steps(backward=True):
        np.copyto(
            labels[prev_step],
            labels[step],
            where=keep_label[labels[step], slots[prev_step]],
        )
    return labels[layout.slots]


class _PaddedWords:
    """Distinct words concatenated into one code point array, with a space on both sides of each."""

    def __init__(self, words: list[str]):
        self.points = code_points(" ".join(["", *words, " " * _MAX_NGRAM_SIZE]))
        bounds = np.flatnonzero(self.points == ord(" "))[: len(words) + 1]
        self.starts = bounds[:-1]
        self.lengths = np.diff(bounds)
        self.size = bounds[-1]
        self.scripts = lookup_scripts(self.points[: self.size])

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each n, yield the n-gram hash bucket at each position, or ``_BUCKETS`` if invalid."""
        in_word = self.points != ord(" ")
        hashes = np.zeros(self.size, np.uint32)
        is_valid = np.ones(self.size, bool)
        for shift in range(_MAX_NGRAM_SIZE):
            window = slice(shift, shift + self.size)
            hashes = (hashes + self.points[window]) * _HASH_FACTOR
            hashes ^= hashes >> 15
            yield np.where(
                is_valid if shift else in_word[window], hashes % _BUCKETS, _BUCKETS
            )
            if shift:
                is_valid &= in_word[window]


def _count_features(batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + SCRIPT_COUNT))
    for batch in slice_batches(batches, "text"):
        for lang in batch["lang"].unique():
            words = tokenize_alphanumeric(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            padded = _PaddedWords(words.vocabulary)
            char_counts = np.repeat(np.bincount(words.codes), padded.lengths).astype(
                np.float64
            )
            ngram_counts, script_counts = np.split(counts[lang.as_py()], [_BUCKETS])
            for buckets in padded.ngrams():
                ngram_counts += np.bincount(buckets, char_counts, _BUCKETS + 1)[:-1]
            letter_counts = char_counts * (padded.scripts != NO_LETTER)
            script_counts += np.bincount(padded.scripts, letter_counts, SCRIPT_COUNT)
    for lang, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield [lang] * len(feature_ids), feature_ids, feature_counts[feature_ids]


def _score_words(
    words: list[str], profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``scores[language, word]`` matrix and the script of each word."""
    padded = _PaddedWords(words)
    position_scores = sum(
        profiles.weights.take(buckets, axis=0) for buckets in padded.ngrams()
    )
    scores = np.add.reduceat(position_scores.T, padded.starts, axis=1)
    scripts = np.maximum.reduceat(padded.scripts, padded.starts)
    is_candidate = profiles.written_in.T.take(scripts, axis=1)
    return np.where(is_candidate, scores, scores.min(axis=0) + _EXCLUDED_SCORE), scripts


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> Columns:
    n_texts = len(texts)
    n_langs = len(profiles.languages)
    words = tokenize_alphanumeric(texts)
    if not n_langs or not words.vocabulary:
        return [UNDETERMINED] * n_texts, [0.0] * n_texts, [[]] * n_texts
    word_scores, scripts = _score_words(words.vocabulary, profiles)
    word_idx = np.flatnonzero((scripts != NO_LETTER)[words.codes])
    codes = words.codes[word_idx]
    rows = lengths_to_segment_ids(words.lengths)[word_idx]
    lengths = np.bincount(rows, minlength=n_texts)
    scores = word_scores.take(codes, axis=1)
    labels = viterbi_decode(scores, lengths, penalty)

    has_known_script = profiles.written_in.any(axis=1)[scripts][codes]
    votes = np.bincount(
        rows * n_langs + labels, has_known_script, n_texts * n_langs
    ).reshape(n_texts, n_langs)
    predictions = votes.argmax(axis=1)
    is_predicted = labels == predictions[rows]
    logits = np.column_stack(
        [np.bincount(rows, score * is_predicted, n_texts) for score in scores]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(n_texts), predictions] / odds.sum(axis=1)

    languages = pa.array([*profiles.languages, UNDETERMINED])
    is_span_start = run_starts(rows) | run_starts(labels)
    first_idx = np.flatnonzero(is_span_start)
    last_idx = np.flatnonzero(np.roll(is_span_start, -1))
    spans = pa.StructArray.from_arrays(
        [
            words.starts[word_idx[first_idx]],
            words.ends[word_idx[last_idx]],
            languages.take(labels[first_idx]),
        ],
        ["start", "end", "lang"],
    )
    return (
        languages.take(np.where(lengths > 0, predictions, n_langs)),
        confidence * votes.max(axis=1) / np.maximum(lengths, 1),
        to_list_array(spans, np.bincount(rows[first_idx], minlength=n_texts)),
    )
