"""Size-aware candidate generation for the Jaccard similarity join (after Deng, Tao and Li, 2018).

Shingles are globally ordered by ascending frequency. If two sets meet the similarity threshold,
their first shared shingle is in both prefixes, and their second is at most one position past them.
A small set therefore uses the shingle pairs in its prefix as signatures, and only matches sets with
a common signature. A large set would generate too many pairs, so it scans the posting list of each
prefix shingle instead. The size boundary between the two strategies is based on estimated cost.

Counting every shingle would shuffle more data than the corpus itself. Only the most frequent are
counted, and they sort last; the rest are ordered by word frequency. A suboptimal order affects
performance but not recall.

The scan counts the short posting lists that two sets share to prune incidental matches. Long lists
are never expanded into pairs. Candidates are assigned to the cell of their list's hub (its most
central set), so the many lists shared by near-duplicates are merged and each set is in few cells.

The first shingle shared by two similar sets occurs early in the smaller set's prefix. A set that is
assigned to a cell only through later shingles is a fringe member, and two fringe members never need
to be compared. This keeps the cost linear for pages that share a long template but fall below the
threshold.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.llm.ragged import lengths_to_offsets
from fillscope.llm.shingles import (
    HASH_BITS,
    fingerprint_sets,
    build_shingle_sets,
    hash_words,
)
from fillscope.llm.skew import (
    salted_join,
    collect_most_frequent,
    aggregate_salted,
    with_salt,
)
from fillscope.llm.tasks import Batches, Columns, slice_batches, map_batches
from fillscope.llm.words import tokenize_whitespace
from fillscope.scratch import store

# Upper bounds on the number of frequency counts to broadcast.
_FREQUENT_SHINGLES = 2**20
_MAX_FREQUENT_WORDS = 2**18
_SHINGLES_PER_COUNT = 2**21

# Approximate cost of shuffling one signature, measured in posting list entries scanned.
_SIGNATURE_COST = 4
_MAX_SIZE_BOUNDARY = 4096

# Posting lists up to this length are expanded into candidate pairs.
_SHORT_POSTING_LIST_SIZE = 16


def compute_set_prefixes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and ``prefix`` of each row's shingle set.

    ``prefix`` includes one extra shingle. The first ``n_rare`` shingles of the set are infrequent.
    ``scan_cost`` estimates the entries read when scanning the prefix's posting lists. Long lists
    are not scanned, so their cost is capped at the maximum length of a short list.
    """
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        _count_frequent(docs.select("text"), width)
    )

    def compute_prefixes(batches: Batches) -> Iterator[Columns]:
        word_counts, shingle_counts = counts_bc.value
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(
                tokenize_whitespace(batch["text"]), width, word_counts
            )
            sizes = np.array([len(shingles) for shingles in sets])
            batch_freqs = shingle_counts(np.concatenate(sets) & (2**HASH_BITS - 1))
            prefixes, n_rare, costs = [], [], []
            for shingles, freqs in zip(
                sets, np.split(batch_freqs, lengths_to_offsets(sizes)[1:-1])
            ):
                prefix_idx = freqs.argsort(kind="stable")[
                    : _prefix_length(len(freqs), threshold) + 1
                ]
                prefixes.append(shingles[prefix_idx])
                n_rare.append(np.count_nonzero(freqs == 1))
                costs.append(
                    np.minimum(freqs[prefix_idx[:-1]], _SHORT_POSTING_LIST_SIZE).sum()
                )
            yield *batch.columns[:2], sizes, fingerprint_sets(
                sets
            ), prefixes, n_rare, costs

    schema = """doc_id long, text_hash long, size int, fingerprint binary, prefix array<long>,
        n_rare int, scan_cost long"""
    return map_batches(
        docs.select("doc_id", F.xxhash64("text"), "text"), compute_prefixes, schema
    )


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the maximum set size to treat as small, based on estimated cost."""
    eligible = sets.where(F.col("size") <= _MAX_SIZE_BOUNDARY)
    costs = eligible.groupBy("size").agg(
        F.count("*"), F.sum(F.col("scan_cost").cast("double"))
    )
    return find_min_cost_boundary(costs.collect(), threshold)


def find_min_cost_boundary(
    costs: Iterable[tuple[int, int, float]], threshold: Fraction
) -> int:
    """Return the lowest-cost size boundary, given (size, set count, total scan cost) tuples."""
    boundary, max_savings, savings = 0, 0.0, 0.0
    for size, n_sets, scan_cost in sorted(costs):
        prefix_len = _prefix_length(size, threshold)
        savings += scan_cost - _SIGNATURE_COST * n_sets * (
            comb(prefix_len + 1, 2) - prefix_len
        )
        if savings > max_savings:
            boundary, max_savings = size, savings
    return boundary


def generate_candidate_cells(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Assign sets to candidate cells, returning ``hub``, ``set_id``, ``size`` and ``fringe``.

    Any two similar sets share a hub where at least one of them is not a fringe member.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.col("size").cast("long")
    other_size = F.col("other.size").cast("long")
    max_size = F.greatest(size, other_size)
    in_long_list = F.isnull("other")

    def meets_threshold(overlap: Column, candidate_size: Column) -> Column:
        return (
            overlap * (numerator + denominator) >= (size + candidate_size) * numerator
        )

    # Enough shingles must remain, starting at the first shared one, to match the smallest candidate.
    position_filter = meets_threshold(size - F.col("position"), F.col("least_size"))
    needs_smaller_candidate = ~meets_threshold(size - F.col("position"), size)
    length_filter = meets_threshold(F.least(size, other_size), other_size)
    # The overlap is at most the counted co-occurrences plus the long posting lists and the suffix.
    suffix_len = F.call_function("div", max_size * numerator - 1, F.lit(denominator))
    count_filter = meets_threshold(
        F.col("meetings") + F.col("long_lists") + suffix_len, other_size
    )
    return (
        _find_shared_postings(_postings(sets, threshold, boundary))
        .withColumn(
            "long_lists",
            F.count_if(F.isnull("others")).over(Window.partitionBy("set_id")),
        )
        .withColumn("other", F.explode_outer("others"))
        .where(F.when(in_long_list, position_filter).otherwise(length_filter))
        .where(~F.col("set_id").eqNullSafe(F.col("other.set_id")))
        .groupBy(
            "set_id", "size", "long_lists", "other", F.when(in_long_list, F.col("hub"))
        )
        .agg(
            F.count("*").alias("meetings"),
            F.min("hub").alias("hub"),
            F.bool_and(needs_smaller_candidate).alias("fringe"),
        )
        .where(in_long_list | (max_size <= boundary) | count_filter)
        .groupBy("hub", "set_id", "size")
        .agg(F.bool_and("fringe").alias("fringe"))
    )


def _find_shared_postings(postings: DataFrame) -> DataFrame:
    """Return postings that share a signature, with their list's hub and, for short lists, its sets.

    A rare signature's posting list is collected in a single task. A frequent signature's list may
    contain a large fraction of all sets, so only its aggregates are computed.
    """
    # The earlier a shared shingle occurs in a set, the fewer shingles are unique to that set.
    hub_rank = F.shiftleft(F.col("position").cast("long"), 32) + F.hash("set_id")
    aggs = {"least_size": F.min("size"), "hub": F.min_by("set_id", hub_rank)}
    by_signature = Window.partitionBy("signature")
    is_short = F.col("members") <= _SHORT_POSTING_LIST_SIZE
    member_sets = F.collect_list(F.when(is_short, F.struct("set_id", "size"))).over(
        by_signature
    )
    shared_rare = (
        postings.where("is_rare")
        .withColumn("members", F.count("*").over(by_signature))
        .where("members > 1")
        .withColumns({name: agg.over(by_signature) for name, agg in aggs.items()})
        .withColumn("others", F.when(is_short, member_sets))
    )
    salted = with_salt(postings.where("NOT is_rare"), "set_id")
    list_stats = aggregate_salted(
        salted, ["signature"], {"members": F.count("*"), **aggs}
    )
    shared_frequent = salted_join(
        salted, list_stats.where("members > 1"), ["signature"]
    )
    return shared_rare.unionByName(shared_frequent, allowMissingColumns=True)


def _prefix_length(size: int, threshold: Fraction) -> int:
    numerator, denominator = threshold.as_integer_ratio()
    return size * (denominator - numerator) // denominator + 1


class _FrequencyLookup:
    """Lookup table of counts for the most frequent hashes. All other hashes default to 1."""

    def __init__(self, counts: DataFrame, limit: int):
        frequent = collect_most_frequent(counts, limit)
        self._hashes = pd.Index(frequent["hash"].to_numpy())
        self._counts = np.append(frequent["count"].to_numpy(), 1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self._counts[self._hashes.get_indexer(hashes)]


def _count_frequent(
    texts: DataFrame, width: int
) -> tuple[_FrequencyLookup, _FrequencyLookup]:
    """Estimate term frequencies for the top words and document frequencies for the top shingles.

    Each task emits only the shingles that repeat within a buffer of about two million. This drops
    nearly all shingles but cannot miss one that occurs in a large fraction of the texts.
    """

    def count_repeated_shingles(buffer: list[np.ndarray]) -> Columns:
        shingles = np.concatenate(buffer)
        shingles.sort()
        repeated, n_repeats = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return np.zeros(len(repeated), bool), repeated, n_repeats + 1

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            words = tokenize_whitespace(batch["text"])
            word_counts = np.bincount(words.codes)
            frequent_codes = np.flatnonzero(word_counts > 2)
            hashes = hash_words(words.vocabulary.take(frequent_codes))
            yield np.ones(len(frequent_codes), bool), hashes, word_counts[
                frequent_codes
            ]
            buffer.append(np.concatenate(build_shingle_sets(words, width)))
            if sum(map(len, buffer)) >= _SHINGLES_PER_COUNT:
                yield count_repeated_shingles(buffer)
                buffer = []
        if buffer:
            yield count_repeated_shingles(buffer)

    partial_counts = map_batches(
        texts, count_partition, "is_word boolean, hash long, count long"
    )
    counts = store(
        partial_counts.groupBy("is_word", "hash").agg(F.sum("count").alias("count")),
        "counts",
    )
    return (
        _FrequencyLookup(counts.where("is_word"), _MAX_FREQUENT_WORDS),
        _FrequencyLookup(counts.where("NOT is_word"), _FREQUENT_SHINGLES),
    )


def _postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Generate each set's signatures, with the position of each signature's first shingle.

    A small set is also indexed by single shingles if it could match a large set, or if it is so
    small that one shared shingle could meet the threshold.
    """
    size, position = F.col("size"), F.col("position")
    needs_singletons = (size >= ceil(threshold * (boundary + 1))) | (
        size <= int(1 / threshold)
    )
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = position.cast("long") * denominator <= size.cast("long") * (
        denominator - numerator
    )

    def array_or_empty(condition: Column, values: Column) -> Column:
        return F.when(condition, values).otherwise(F.array().cast("array<long>"))

    null_partner = array_or_empty(needs_singletons, F.array(F.lit(None).cast("long")))
    partners = F.concat(
        null_partner, F.slice("pairable", position + 2, F.array_size("pairable"))
    )
    return (
        sets.withColumn("pairable", array_or_empty(size <= boundary, F.col("prefix")))
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .where(in_prefix)
        .withColumn("partner", F.explode(partners))
        .select(
            F.xxhash64("shingle", "partner").alias("signature"),
            "set_id",
            size,
            position,
            (position < F.col("n_rare")).alias("is_rare"),
        )
    )
