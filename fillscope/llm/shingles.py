"""Hashed word shingle sets for texts, and their exact intersection sizes."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fillscope.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    sorted_distinct,
)
from fillscope.llm.words import WhitespaceTokens, raw_bytes

HASH_BITS = 56

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POSTING_LISTS_PER_BATCH = 2048


def build_shingle_sets(
    words: WhitespaceTokens,
    width: int,
    word_counts: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes of ``HASH_BITS`` bits.

    A shorter text yields one shingle of all its words, and a text without words yields none. If
    ``word_counts`` is given, it maps word hashes to counts, and the bits above each hash encode the
    frequency of the shingle's words so that shingles of rare words sort first.
    """
    word_hashes = hash_words(words.vocabulary)
    remaining_words = -concat_ranges(-words.lengths, words.lengths)
    same_text_masks = [remaining_words[:-shift] > shift for shift in range(1, width)]

    def rolling_polynomial(values: np.ndarray, factor: np.integer) -> np.ndarray:
        totals = values.copy()
        for shift, mask in enumerate(same_text_masks, start=1):
            np.copyto(
                totals[:-shift], totals[:-shift] * factor + values[shift:], where=mask
            )
        return totals

    hashes = rolling_polynomial(word_hashes.view(np.uint64)[words.codes], _HASH_FACTOR)
    shingles = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    if word_counts:
        log_counts = (
            (3 * np.log2(word_counts(word_hashes))).clip(max=127).astype(np.int32)
        )
        mean_log_counts = (
            rolling_polynomial(log_counts[words.codes], np.int32(1)) // width
        )
        shingles |= mean_log_counts.astype(np.int64) << HASH_BITS
    counts = np.maximum(
        words.lengths - width + 1, np.minimum(words.lengths, 1)
    ).tolist()
    starts = lengths_to_offsets(words.lengths).tolist()
    return [
        sorted_distinct(shingles[start : start + n]) for start, n in zip(starts, counts)
    ]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, raw_bytes(words)), np.uint64).view(
        np.int64
    )


def fingerprint_sets(sets: Sequence[np.ndarray]) -> list[bytes]:
    """Return an order-independent 128-bit fingerprint of each shingle set."""
    return [
        xxh3_128_digest(np.sort(shingles & (2**HASH_BITS - 1)).tobytes())
        for shingles in sets
    ]


def intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``shingles``.

    Builds an inverted index, then uses matrix products to count co-occurrences in the posting lists
    that contain more than one set.
    """
    order = np.argsort(shingles)
    is_list_start = run_starts(shingles[order])
    is_shared = ~(is_list_start & np.roll(is_list_start, -1))
    set_ids = lengths_to_segment_ids(sizes)[order[is_shared]]
    list_ids = np.cumsum(is_list_start[is_shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, list_ids.max(initial=-1) + 1, _POSTING_LISTS_PER_BATCH):
        batch = slice(
            *np.searchsorted(list_ids, [start, start + _POSTING_LISTS_PER_BATCH])
        )
        incidence = np.zeros((len(sizes), list_ids[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], list_ids[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
