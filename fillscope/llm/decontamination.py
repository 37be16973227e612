"""Detect and remove training documents that contain benchmark items.

Items are indexed with BM25, and long items are split into chunks. Each document is split into
overlapping passages, so that any quoted chunk fits entirely in one passage, and each passage is
used as a query. BM25 ignores word order, so each retrieved item is then verified by measuring the
word 4-gram overlap of its question and answer with the text around the passage. Matching ignores
case, punctuation and line breaks.

A real leak can still have a low BM25 score, so each text's n-grams are also matched against the
item n-grams. Where the matches could amount to a leak, the surrounding passages are verified
regardless of score.

A null text, question or answer is treated as empty, and an item with no words matches nothing.
Items are deduplicated, while duplicate documents each produce their own rows. Other columns are
ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.llm.bm25 import BlockMaxIndex, Collection
from fillscope.llm.expressions import empty_if_null
from fillscope.llm.ragged import (
    batch_by_size,
    isin_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    sorted_distinct,
)
from fillscope.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    with_computed_columns,
)
from fillscope.llm.words import tokenize_alphanumeric
from fillscope.operators.lookup import broadcast_if_small
from fillscope.scratch import store

SHARD_BYTES = 8 * 1024 * 1024

# Maximum number of words in an item chunk. A passage holds up to twice as many.
_STRIDE = 64
_MIN_PIECE_WORDS = 16
_NGRAM_SIZE = 4
_NGRAMS_PER_BATCH = 2**18
_HASH_FACTOR = 0x1E3779B97F4A7C15
# Round scores so that floating-point summation order does not affect tie-breaking.
_SCORE_DECIMALS = 12
_LEAKS_SCHEMA = """doc_id long, text_hash long, item_id long, first_word long, bm25 double, overlap double,
    question_overlap double, answer_overlap double"""


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage retrieves an item if its score is at least ``min_bm25`` times the item's self-score.
    Lower-scoring leaks are found by n-gram matching, so this does not affect which are detected.
    An item has leaked if the matched words cover ``min_overlap`` of the item, or
    ``min_part_overlap`` of its question or answer. At least ``min_words`` words must match, or the
    whole item if it is shorter. It has also leaked if ``min_run`` consecutive words match verbatim,
    regardless of the overlap ratio.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8
    min_words: int = 8
    min_run: int = 13

    def __post_init__(self):
        if self.min_run < _NGRAM_SIZE:
            raise ValueError(f"min_run must be at least {_NGRAM_SIZE}")

    def met_by_share(self, match_counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return whether any overlap threshold is met. The last axis is (item, question, answer)."""
        thresholds = np.array(
            [self.min_overlap, self.min_part_overlap, self.min_part_overlap]
        )
        min_matches = np.maximum(1, np.minimum(self.min_words, sizes[..., :1]))
        return (match_counts >= np.maximum(min_matches, thresholds * sizes)).any(
            axis=-1
        )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``, keeping ``item_id``.

    If the text has multiple sentences, the last one is the answer.
    """
    text = empty_if_null("text")
    question = F.regexp_extract(text, r"(?s)^(.*(?:[.?!]\s|\n))\s*\S", 1)
    split_pos = F.coalesce(F.nullif(F.length(question), F.lit(0)), F.length(text))
    parts = F.left(text, split_pos).alias("question"), F.substr(
        text, split_pos + 1
    ).alias("answer")
    return benchmark.select("item_id", *parts)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. The result has ``doc_id``,
    ``text_hash``, ``item_id``, the ``first_word`` and relative ``bm25`` score of the best passage,
    and the ratios ``overlap``, ``question_overlap`` and ``answer_overlap``. The ratio is null for
    an empty question or answer.

    The index is broadcast, so documents are not shuffled. A benchmark larger than ``shard_bytes``
    is indexed in shards of about that size, each requiring one pass over the documents. Term
    weights are computed over the whole benchmark, so sharding does not affect the result.
    """
    return _find_leaks_in_shards(
        docs, list(_broadcast_shard_indexes(items, rule, shard_bytes)), rule
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that leak no benchmark item, preserving all columns.

    The first benchmark shard, usually the only one, is applied as a filter without a shuffle. Leaks
    from any remaining shards are removed with an anti join.
    """
    shards = list(_broadcast_shard_indexes(items, rule, shard_bytes))
    if len(shards) > 1:
        leaks = _find_leaks_in_shards(docs, shards[1:], rule).select(
            F.concat_ws(" ", "doc_id", "text_hash")
        )
        keyed_docs = docs.select(
            F.struct("*"), F.concat_ws(" ", "doc_id", F.xxhash64("text"))
        )
        leak_keys = broadcast_if_small(leaks.toDF("key").distinct())
        docs = (
            keyed_docs.toDF("doc", "key")
            .join(leak_keys, "key", "left_anti")
            .select("doc.*")
        )
    return _drop_contaminated_rows(docs, shards[0], rule) if shards else docs


@dataclass(frozen=True)
class _Item:
    item_id: int | None
    question: list[str]
    answer: list[str]

    def pieces(self, rule: LeakRule) -> Iterator[list[str]]:
        """Yield the chunks to index.

        The question and answer are each indexed if long enough to count as a leak on their own. If
        a non-empty part is too short, the whole item is indexed as well.
        """
        parts = [
            part for part in (self.question, self.answer) if len(part) >= rule.min_words
        ]
        all_words = self.question + self.answer
        for words in (
            parts if sum(map(len, parts)) == len(all_words) else [*parts, all_words]
        ):
            bounds = np.linspace(0, len(words), ceil(len(words) / _STRIDE) + 1).astype(
                int
            )
            yield from (words[start:stop] for start, stop in pairwise(bounds))

    def verify(self, context: list[str], rule: LeakRule) -> tuple | None:
        """Return the item, question and answer overlap ratios, or None if there is no leak."""
        words = self.question + self.answer
        width = min(_NGRAM_SIZE, len(words))
        context_ngrams = set(_runs(context, width))
        matched = [False] * len(words)
        for start, ngram in enumerate(_runs(words, width)):
            if ngram in context_ngrams:
                matched[start : start + width] = [True] * width
        parts = matched, matched[: len(self.question)], matched[len(self.question) :]
        meets_overlap = rule.met_by_share(
            *np.array([(sum(part), len(part)) for part in parts]).T
        )
        if meets_overlap or not set(_runs(words, rule.min_run)).isdisjoint(
            _runs(context, rule.min_run)
        ):
            return tuple(sum(part) / len(part) if part else None for part in parts)
        return None


class _BenchmarkIndex:
    """Benchmark items with a BM25 index of their chunks and a hash index of their n-grams."""

    def __init__(
        self, items: list[_Item], rule: LeakRule, collection: Collection | None = None
    ):
        chunks = [
            (item_idx, chunk)
            for item_idx, item in enumerate(items)
            for chunk in item.pieces(rule)
        ]
        self._items = items
        self._item_of_entry = np.array([item_idx for item_idx, _ in chunks])
        self._index = BlockMaxIndex(
            [chunk for _, chunk in chunks], collection=collection
        )
        part_lengths = np.array(
            [(len(item.question), len(item.answer)) for item in items]
        )
        self._lengths = part_lengths.sum(axis=1)
        self._sizes = np.column_stack([self._lengths, part_lengths])
        self._offsets = lengths_to_offsets(self._lengths)
        words = [word for item in items for word in item.question + item.answer]
        self._runs = _hash_ngrams(self._terms(words))

        # Build an inverted index from n-gram hash to start positions.
        positions = concat_ranges(
            self._offsets[:-1], np.maximum(self._lengths - _NGRAM_SIZE + 1, 0)
        )
        hashes = self._runs[positions]
        self._places = positions[np.argsort(hashes)]
        self._distinct_runs, self._places_per_run = np.unique(
            hashes, return_counts=True
        )
        self._place_offsets = lengths_to_offsets(self._places_per_run)

    def leaks(self, texts: pa.Array, rule: LeakRule) -> list[tuple]:
        """Return the row index, item ID and best passage's metrics for each leaking text-item pair.

        Passages are ranked by highest overlap, then highest score, then earliest position.
        """
        words = tokenize_alphanumeric(texts)
        terms = self._terms(words.vocabulary)[words.codes]
        offsets = lengths_to_offsets(words.lengths)
        ngrams, best_matches = _hash_ngrams(terms), {}
        overlap_bounds = dict(self._ceilings(terms, ngrams, words.lengths, rule))

        def is_better_match(row: int, item_idx: int, *rank_key: float) -> bool:
            return (row, item_idx) not in best_matches or rank_key > best_matches[
                row, item_idx
            ][0]

        def verify_candidate(row: int, item_idx: int, start: int, score: float) -> None:
            if not is_better_match(
                row, item_idx, overlap_bounds.get((row, item_idx), 1.0), score, -start
            ):
                return
            item = self._items[item_idx]
            margin = self._lengths[item_idx]
            text_codes = words.codes[offsets[row] : offsets[row + 1]]
            context_codes = text_codes[
                max(0, start - margin) : start + 2 * _STRIDE + margin
            ].tolist()
            overlaps = item.verify(
                [words.vocabulary[code] for code in context_codes], rule
            )
            if overlaps and is_better_match(
                row, item_idx, *(rank_key := (overlaps[0], score, -start))
            ):
                best_matches[row, item_idx] = rank_key, (
                    row,
                    item.item_id,
                    start,
                    score,
                    *overlaps,
                )

        for candidate in self._suspects(terms, words.lengths, rule):
            verify_candidate(*candidate)
        # Passages that BM25 did not retrieve score lower, so they need more overlap to rank first.
        for (row, item_idx), max_overlap in overlap_bounds.items():
            if is_better_match(row, item_idx, max_overlap):
                text_slice = slice(offsets[row], offsets[row + 1])
                for start, score in self._passages_near(
                    item_idx, terms[text_slice], ngrams[text_slice]
                ):
                    verify_candidate(row, item_idx, start, score)
        return [leak for _, leak in best_matches.values()]

    def _terms(self, words: list[str]) -> np.ndarray:
        """Map each word to its term ID, or -1 if it is not indexed."""
        return np.fromiter(map(self._index.terms.get, words, repeat(-1)), np.int64)

    def _shared_runs(
        self, terms: np.ndarray, ngrams: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted n-gram matches, packed as ``text row << 32 | item n-gram position``.

        Matches are yielded in size-bounded batches that never split a text.
        """
        if not len(self._places):
            return
        starts = np.flatnonzero(terms >= 0)
        for shift in range(1, _NGRAM_SIZE):
            starts = starts[terms.take(starts + shift, mode="clip") >= 0]
        starts = starts[isin_sorted(ngrams[starts], self._distinct_runs)]
        rows = np.searchsorted(lengths_to_offsets(lengths), starts, "right") - 1
        pairs = sorted_distinct(
            rows << 32 | np.searchsorted(self._distinct_runs, ngrams[starts])
        )
        rows, ngram_ids = pairs >> 32, pairs & 0xFFFFFFFF
        counts = self._places_per_run[ngram_ids]
        bounds = np.append(np.flatnonzero(run_starts(rows)), len(rows))
        for group in batch_by_size(
            np.diff(lengths_to_offsets(counts)[bounds]), _NGRAMS_PER_BATCH
        ):
            batch = slice(bounds[group.start], bounds[group.stop])
            positions = self._places[
                concat_ranges(self._place_offsets[ngram_ids[batch]], counts[batch])
            ]
            yield np.sort(np.repeat(rows[batch] << 32, counts[batch]) | positions)

    def _ceilings(
        self, terms: np.ndarray, ngrams: np.ndarray, lengths: np.ndarray, rule: LeakRule
    ) -> Iterator[tuple]:
        """Yield text-item pairs whose shared n-grams may be a leak, with an overlap upper bound."""
        extra_ngrams = rule.min_run - _NGRAM_SIZE
        for matches in self._shared_runs(terms, ngrams, lengths):
            rows = matches >> 32
            positions = matches & 0xFFFFFFFF
            item_indices = np.searchsorted(self._offsets, positions, "right") - 1
            pair_starts = np.flatnonzero(run_starts(rows) | run_starts(item_indices))
            # Count each n-gram's words only up to the start of the next to avoid double counting.
            covered = np.diff(matches, append=matches[-1] + _NGRAM_SIZE).clip(
                max=_NGRAM_SIZE
            )
            in_question = (
                self._offsets[item_indices] + self._sizes[item_indices, 1] - positions
            ).clip(0, covered)
            match_counts = np.add.reduceat(
                np.column_stack([covered, in_question, covered - in_question]),
                pair_starts,
            )
            window_counts = np.searchsorted(
                matches, matches + extra_ngrams, "right"
            ) - np.arange(len(matches))
            rows = rows[pair_starts]
            item_indices = item_indices[pair_starts]
            is_candidate = np.logical_or.reduceat(
                window_counts > extra_ngrams, pair_starts
            )
            is_candidate |= rule.met_by_share(match_counts, self._sizes[item_indices])
            pairs = zip(
                rows[is_candidate].tolist(), item_indices[is_candidate].tolist()
            )
            yield from zip(
                pairs,
                (match_counts[:, 0] / self._lengths[item_indices])[
                    is_candidate
                ].tolist(),
            )

    def _passages_near(
        self, item_idx: int, terms: np.ndarray, ngrams: np.ndarray
    ) -> list[tuple]:
        """Return (start, score) for a text's passages near an item's n-grams, best score first."""
        margin = self._lengths[item_idx]
        item_ngrams = self._runs[
            self._offsets[item_idx] : self._offsets[item_idx + 1] - _NGRAM_SIZE + 1
        ]
        match_positions = np.flatnonzero(isin_sorted(ngrams, np.sort(item_ngrams)))
        starts = np.arange(_count_passages(len(terms))) * _STRIDE
        lo, hi = np.searchsorted(
            match_positions, [starts - margin, starts + 2 * _STRIDE + margin]
        )
        entry_range = np.searchsorted(self._item_of_entry, [item_idx, item_idx + 1])
        scored = []
        for start in starts[hi > lo].tolist():
            query = sorted_distinct(terms[start : start + 2 * _STRIDE])
            score = self._index.best_score(query[query >= 0], *entry_range)
            scored.append((start, round(score, _SCORE_DECIMALS)))
        return sorted(scored, key=lambda passage: -passage[1])

    def _suspects(
        self, terms: np.ndarray, lengths: np.ndarray, rule: LeakRule
    ) -> Iterator[tuple]:
        """Yield (text row, item index, passage start, score) for each BM25 candidate to verify.

        Many passages retrieve an item made of common words. Candidates are pruned if none of the
        item's n-grams occurs in the text, since their overlap would be zero.
        """
        passage_counts = _count_passages(lengths)
        passage_rows = lengths_to_segment_ids(passage_counts)
        passage_starts = concat_ranges(0, passage_counts) * _STRIDE
        text_keys = np.sort(_hash_ngrams(terms) + lengths_to_segment_ids(lengths))
        queries = _extract_passage_terms(terms, lengths, passage_counts)
        for passage_ids, entries, scores in self._index.retrieve(
            *queries, rule.min_bm25
        ):
            rows = passage_rows[passage_ids]
            item_indices = self._item_of_entry[entries]
            ngram_counts = np.maximum(self._lengths[item_indices] - _NGRAM_SIZE + 1, 0)
            should_verify = ngram_counts == 0
            for batch in batch_by_size(ngram_counts, _NGRAMS_PER_BATCH):
                hit_indices = batch.start + lengths_to_segment_ids(ngram_counts[batch])
                item_keys = (
                    self._runs[
                        concat_ranges(
                            self._offsets[item_indices[batch]], ngram_counts[batch]
                        )
                    ]
                    + rows[hit_indices]
                )
                should_verify[hit_indices[isin_sorted(item_keys, text_keys)]] = True
            columns = (
                rows,
                item_indices,
                passage_starts[passage_ids],
                scores.round(_SCORE_DECIMALS),
            )
            yield from zip(*(column[should_verify].tolist() for column in columns))


def _count_passages(lengths: np.ndarray | int) -> np.ndarray:
    return np.maximum(1, (lengths - 1) // _STRIDE)


def _extract_passage_terms(
    terms: np.ndarray, lengths: np.ndarray, passage_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct indexed terms, concatenated, and the count per passage."""
    positions = np.flatnonzero(terms >= 0)
    rows, terms = lengths_to_segment_ids(lengths)[positions], terms[positions]
    stride_indices = (positions - lengths_to_offsets(lengths)[rows]) // _STRIDE
    # A word belongs to the passage that starts at its stride and to the previous passage.
    first = lengths_to_offsets(passage_counts)[rows]
    last = passage_counts[rows] - 1
    passage_ids = (first + np.clip(stride_indices - shift, 0, last) for shift in (0, 1))
    pairs = sorted_distinct(np.concatenate([ids << 32 | terms for ids in passage_ids]))
    return pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=passage_counts.sum())


def _hash_ngrams(terms: np.ndarray) -> np.ndarray:
    """Return the hash of the n-gram starting at each position."""
    padded = np.pad(terms, (0, _NGRAM_SIZE))
    hashes = np.zeros_like(terms)
    for shift in range(_NGRAM_SIZE):
        hashes = (hashes + padded[shift : shift + len(terms)]) * _HASH_FACTOR
    return hashes


def _runs(words: list[str], width: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[shift:] for shift in range(width)))


def _tokenize_texts(texts: pa.Array) -> list[list[str]]:
    words = tokenize_alphanumeric(texts)
    tokens = [words.vocabulary[code] for code in words.codes]
    return [
        tokens[start:stop]
        for start, stop in pairwise(lengths_to_offsets(words.lengths))
    ]


def _parse_items(batch: pa.RecordBatch) -> list[_Item]:
    parts = map(_tokenize_texts, (batch["question"], batch["answer"]))
    return [_Item(*row) for row in zip(batch["item_id"].to_pylist(), *parts)]


def _iter_collection_stats(
    items: DataFrame, rule: LeakRule, num_shards: int
) -> Iterator[Collection]:
    """Yield benchmark-wide chunk statistics for each shard, restricted to its vocabulary."""

    def chunk_items(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "question"):
            sharded_items = zip(batch["shard"].to_pylist(), _parse_items(batch))
            if chunks := [
                (shard, chunk)
                for shard, item in sharded_items
                for chunk in item.pieces(rule)
            ]:
                yield list(zip(*chunks))

    chunks = map_batches(
        items.coalesce(num_shards), chunk_items, "shard int, words array<string>"
    )
    chunks = store(chunks, "item-pieces")
    num_chunks, mean_length = chunks.agg(
        F.count("*"), F.avg(F.array_size("words"))
    ).first()
    doc_freqs = (
        chunks.select("shard", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("pieces"), F.collect_set("shard").alias("shards"))
    )
    for shard_id in range(num_shards):
        shard_freqs = doc_freqs.filter(F.array_contains("shards", shard_id)).select(
            "word", "pieces"
        )
        yield Collection(
            num_chunks,
            mean_length,
            dict(zip(*shard_freqs.toArrow().to_pydict().values())),
        )


def _broadcast_shard_indexes(
    items: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[Broadcast]:
    """Shard the items by serialized size, then build and broadcast one shard's index at a time."""
    texts = (empty_if_null(name).alias(name) for name in ("question", "answer"))
    items = items.select(F.col("item_id").cast("long"), *texts).distinct()
    total_bytes = items.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    num_shards = max(1, ceil((total_bytes or 0) / shard_bytes))
    items = items.withColumn("shard", F.pmod(F.hash(*items.columns), F.lit(num_shards)))
    for shard_id, collection in enumerate(
        _iter_collection_stats(items, rule, num_shards)
    ):
        batches = items.filter(F.col("shard") == shard_id).toArrow().to_batches()
        parsed_items = chain.from_iterable(
            map(_parse_items, slice_batches(batches, "question"))
        )
        if nonempty_items := [
            item for item in parsed_items if item.question or item.answer
        ]:
            yield items.sparkSession.sparkContext.broadcast(
                _BenchmarkIndex(nonempty_items, rule, collection)
            )


def _find_leaks_in_shards(
    docs: DataFrame, shards: list[Broadcast], rule: LeakRule
) -> DataFrame:
    if not shards:
        return docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    shard_leaks = (_scan(docs, benchmark, rule) for benchmark in shards)
    return reduce(lambda acc, df: acc.union(df), shard_leaks)


def _drop_contaminated_rows(
    docs: DataFrame, benchmark: Broadcast, rule: LeakRule
) -> DataFrame:
    def flag_contaminated(texts: pa.Array) -> Columns:
        contaminated_rows = [row for row, *_ in benchmark.value.leaks(texts, rule)]
        return [np.isin(np.arange(len(texts)), contaminated_rows)]

    # Make the name longer than any existing column name to avoid a collision.
    flag_col = "leaks".ljust(1 + max(map(len, docs.columns)), "_")
    return (
        with_computed_columns(docs, ["text"], flag_contaminated, f"{flag_col} boolean")
        .filter(~F.col(flag_col))
        .drop(flag_col)
    )


def _scan(docs: DataFrame, benchmark: Broadcast, rule: LeakRule) -> DataFrame:
    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            if leaks := benchmark.value.leaks(batch["text"], rule):
                rows, *leak_columns = zip(*leaks)
                yield [
                    *batch.select(["doc_id", "text_hash"]).take(list(rows)).columns,
                    *leak_columns,
                ]

    return map_batches(docs, scan_batches, _LEAKS_SCHEMA)
