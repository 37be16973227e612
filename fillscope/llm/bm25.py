"""A BM25 index that uses block-max WAND to retrieve every entry scoring above a threshold.

Scores are normalized: an entry's BM25 score for a query is divided by its score for its own text,
so a single threshold works for both short and long entries.

Posting lists are split into blocks at fixed entry ids (Dimopoulos et al., 2013), so blocks are
aligned across lists and can be pruned by summing their maxima. Retrieval has three steps, none of
which produces false negatives:

1. An entry's most frequent terms account for nearly all postings, but cannot reach the threshold
   alone. They are assumed to match, and only the short posting lists of the other terms are read.
2. The frequent terms are then looked up in the remaining candidate blocks.
3. WAND cursors traverse the blocks whose upper bound still reaches the threshold, all in lockstep.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from fillscope.llm.ragged import (
    batch_by_size,
    isin_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)

_K1, _B = 1.2, 0.75
_BOUNDS_PER_BATCH = 2**17
# Also a bit mask: a posting packs its entry id into these bits and its term id into the high bits.
_END_SENTINEL = 2**32 - 1
_ROUNDING_TOLERANCE = 1e-9
# Upper bounds are differences of long cumulative sums, so they are less precise than scores.
_BOUND_MARGIN = 1e-6

# Terms that are assumed to match contribute at most this fraction of the threshold.
_GRANTED_SHARE = 0.6


@dataclass(frozen=True)
class Collection:
    """Collection statistics: entry count, mean entry length and document frequency per term."""

    size: int
    mean_length: float
    spread: Mapping[str, int]

    @classmethod
    def of(cls, entries: Sequence[Sequence[str]]) -> "Collection":
        """Compute collection statistics from in-memory entries."""
        doc_freqs = Counter(word for words in entries for word in set(words))
        return cls(len(entries), sum(map(len, entries)) / len(entries), doc_freqs)


class BlockMaxIndex:
    """An inverted index of entries, each a non-empty list of words.

    If the entries are a subset of a larger ``collection``, its statistics are used for term
    weighting, so scores match those of an index over the full collection.
    """

    def __init__(
        self,
        entries: Sequence[Sequence[str]],
        block_size: int = 4,
        collection: Collection | None = None,
    ):
        collection = collection or Collection.of(entries)
        self.terms: dict[str, int] = {}
        postings = [
            (self.terms.setdefault(word, len(self.terms)), entry_id, count)
            for entry_id, words in enumerate(entries)
            for word, count in Counter(words).items()
        ]
        terms, entry_ids, term_freqs = np.array(sorted(postings)).T
        doc_freqs = np.array([collection.spread[word] for word in self.terms])
        idf = np.log1p((collection.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        lengths = np.array([len(words) for words in entries])
        length_norms = _K1 * (1 - _B + _B * lengths / collection.mean_length)
        weights = (
            idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norms[entry_ids])
        )

        self._postings = terms << 32 | entry_ids
        self._impacts = weights / np.bincount(entry_ids, weights)[entry_ids]

        # From here on, a "list" is the slice of one term's postings that falls in one block.
        starts = np.flatnonzero(run_starts(terms) | run_starts(entry_ids // block_size))
        self._posting_offsets = np.append(starts, len(terms))
        self._terms = terms[starts]
        self._blocks = entry_ids[starts] // block_size
        self._maxima = np.maximum.reduceat(self._impacts, starts)
        cumulative_impacts = _grouped_cumsum(self._impacts, entry_ids, idf[terms])
        self._with_commoner = np.maximum.reduceat(cumulative_impacts, starts)
        self._lists_by_block = np.argsort(self._blocks, kind="stable")
        self._lists_per_block = np.bincount(self._blocks)
        self._block_offsets = lengths_to_offsets(self._lists_per_block)

    def retrieve(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query ids, entry ids, scores) for all pairs that reach ``threshold``.

        ``terms`` concatenates the distinct term ids of each query, with ``lengths[i]`` terms for
        query ``i``.
        """
        threshold -= _ROUNDING_TOLERANCE
        query_keys = np.sort(lengths_to_segment_ids(lengths) << 32 | terms)
        for queries, blocks in self._promising_blocks(terms, lengths, threshold):
            list_counts = self._lists_per_block[blocks]
            lists = self._lists_by_block[
                concat_ranges(self._block_offsets[blocks], list_counts)
            ]
            lookup_keys = np.repeat(queries << 32, list_counts) | self._terms[lists]
            in_query = isin_sorted(lookup_keys, query_keys)
            lists = lists[in_query]
            pairs = lengths_to_segment_ids(list_counts)[in_query]
            active = (
                np.bincount(pairs, self._maxima[lists]) >= threshold - _BOUND_MARGIN
            )[pairs]
            for matched, entries, scores in self._wand(
                lists[active], pairs[active], threshold
            ):
                yield queries[matched], entries, scores

    def best_score(self, terms: np.ndarray, start: int, stop: int) -> float:
        """Return the top score for distinct ``terms`` in entries [start, stop), unthresholded."""
        starts, stops = (
            np.searchsorted(self._postings, terms << 32 | i) for i in (start, stop)
        )
        hits = concat_ranges(starts, stops - starts)
        scores = np.bincount(
            (self._postings[hits] & _END_SENTINEL) - start, self._impacts[hits], 1
        )
        return min(float(scores.max()), 1.0)

    def telling_lists(self, threshold: float) -> np.ndarray:
        """Return the essential lists: those needed to find every entry reaching ``threshold``."""
        return np.flatnonzero(self._with_commoner > _GRANTED_SHARE * threshold)

    def _promising_blocks(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, block) candidates, pruned using the essential lists."""
        essential_lists = self.telling_lists(threshold)
        n_blocks = len(self._lists_per_block)
        blocks = self._blocks[essential_lists]
        maxima = self._maxima[essential_lists]
        lists_per_term = np.bincount(
            self._terms[essential_lists], minlength=len(self.terms)
        )
        starts = lengths_to_offsets(lists_per_term)[terms]
        counts = lists_per_term[terms]
        offsets = lengths_to_offsets(lengths)
        queries = lengths_to_segment_ids(lengths)
        min_bound = max((1 - _GRANTED_SHARE) * threshold - _BOUND_MARGIN, 0)
        for batch in batch_by_size(
            np.diff(lengths_to_offsets(counts)[offsets]) + n_blocks, _BOUNDS_PER_BATCH
        ):
            span = slice(offsets[batch.start], offsets[batch.stop])
            lists = concat_ranges(starts[span], counts[span])
            keys = (
                np.repeat((queries[span] - batch.start) * n_blocks, counts[span])
                + blocks[lists]
            )
            candidates = np.flatnonzero(np.bincount(keys, maxima[lists]) > min_bound)
            query_ids, block_ids = np.divmod(candidates, n_blocks)
            for chunk in batch_by_size(
                self._lists_per_block[block_ids], _BOUNDS_PER_BATCH
            ):
                yield batch.start + query_ids[chunk], block_ids[chunk]

    def _wand(
        self, lists: np.ndarray, pairs: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Advance a cursor through each list, scoring only entries that could reach ``threshold``.

        ``pairs`` maps each list to its (query, block) pair. A pair's pivot is the first entry at
        which the sum of its cursors' maxima reaches the threshold. Cursors skip to the pivot, which
        is scored once no cursor is behind it.
        """
        cursors = self._posting_offsets[lists]
        while len(lists):
            entries = self._postings[cursors] & _END_SENTINEL
            n_pairs = pairs[-1] + 1
            bounds = _grouped_cumsum(self._maxima[lists], pairs, entries)
            eligible = bounds >= threshold - _BOUND_MARGIN
            pivots = np.full(n_pairs, _END_SENTINEL)
            np.minimum.at(pivots, pairs[eligible], entries[eligible])
            aligned = np.bincount(pairs, entries < pivots[pairs]) == 0
            scores = np.bincount(
                pairs, self._impacts[cursors] * (entries == pivots[pairs])
            )
            if len(
                matched := np.flatnonzero(
                    aligned & (scores >= threshold) & (scores > 0)
                )
            ):
                yield matched, pivots[matched], scores[matched].clip(max=1.0)
            targets = (self._terms[lists] << 32) + (pivots + aligned)[pairs]
            cursors = np.maximum(cursors, np.searchsorted(self._postings, targets))
            active = cursors < self._posting_offsets[lists + 1]
            lists = lists[active]
            pairs = pairs[active]
            cursors = cursors[active]


def _grouped_cumsum(
    values: np.ndarray, group_ids: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Return the inclusive cumulative sum of ``values`` per group, accumulated by ``sort_keys``."""
    order = np.lexsort((sort_keys, group_ids))
    sizes = np.bincount(group_ids)
    totals = np.append(0, np.cumsum(values[order]))
    sums = np.empty_like(values)
    sums[order] = totals[1:] - np.repeat(totals[lengths_to_offsets(sizes)[:-1]], sizes)
    return sums
