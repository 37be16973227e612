"""Exact top-k search over integer vectors, pruned by segment statistics.

Split two vectors into segments of length ``l``. Their squared distance is at least the sum over the
segments of ``l * (mean_difference**2 + stddev_difference**2)`` (Hwang et al., 2012), and the bound
tightens as segments get shorter. Given the norms, it also yields an upper bound on the inner
product. A candidate is pruned at the coarsest level at which it cannot beat a query's k-th best
score, and only the remaining candidates are scored exactly.

Pruning is most effective when adjacent components are similar or norms differ. On isotropic vectors
it removes little, and the search costs a few times a brute-force scan. Results are always exact.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import ColumnLike, finite_or_null
from fillscope.llm.tasks import ship_package

METRICS = ("inner_product", "euclidean")

_LONG = np.iinfo(np.int64)
_QUERIES_AT_ONCE = 128
_CANDIDATES_AT_ONCE = 1024
# A dense matrix product is cheaper than gathering rows once this fraction of all pairs is selected.
_DENSE_SHARE = 1 / 32
_ROUNDING = 1e-9


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null or not finite."""
    is_valid = F.forall(vector, lambda component: finite_or_null(component).isNotNull())
    return F.when(
        is_valid,
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = False,
    block_values: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integers. The score is the inner product, or
    for ``euclidean`` the negated squared distance, clamped to the range of a long. Higher scores
    rank first, and ties go to the smaller id. Each side is hash-partitioned into blocks of about
    ``block_values`` components, and a task searches one vector block for one query block.

    Rows with a null id, vector or component are dropped. Shorter vectors are padded with zeros.
    Queries are deduplicated, while duplicate vectors each get their own rank. Other columns are
    ignored.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive, and metric one of {METRICS}")
    spark = vectors.sparkSession
    ship_package(spark)
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_hash", F.xxhash64("vector"))
    )
    vectors = _filter_valid_vectors(vectors)
    vector_blocks = _count_blocks(vectors, block_values)
    min_query_blocks = ceil(spark.sparkContext.defaultParallelism / vector_blocks)
    query_blocks = max(_count_blocks(queries, block_values), min_query_blocks)

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_block(query_table, vector_table, k, metric, skip_own_id)

    tile_keys = ("query_block", "vector_block")
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        _replicate_to_tiles(queries, tile_keys, query_blocks, vector_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_to_tiles(
                vectors, tile_keys[::-1], vector_blocks, query_blocks
            ).groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile, "query_id long, query_hash long, vec_id long, score long"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def segment_statistics(matrix: np.ndarray, length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled to preserve the row's norm.

    The distance between two rows of the result is a lower bound on that between the vectors.
    """
    padded = np.pad(matrix.astype(np.float64), ((0, 0), (0, -matrix.shape[1] % length)))
    segments = padded.reshape(len(matrix), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    has_no_nulls = F.forall("vector", lambda component: component.isNotNull())
    return typed.toDF("vec_id", "vector").filter(F.isnotnull("vec_id") & has_no_nulls)


def _count_blocks(rows: DataFrame, block_values: int) -> int:
    count, width = rows.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    return max(1, ceil(count * (width or 1) / block_values))


def _replicate_to_tiles(
    rows: DataFrame, names: tuple[str, str], num_blocks: int, num_replicas: int
) -> DataFrame:
    """Hash each row to a block on its own side, and replicate it per block of the other side."""
    return rows.withColumn(
        names[0], F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
    ).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))))


@dataclass(frozen=True)
class _Vectors:
    """A batch of vectors with their squared norms and segment statistics, from coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "_Vectors":
        vectors = rows["vector"].combine_chunks()
        values = np.zeros((len(rows), width), np.int64)
        value_mask = (
            np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        values[value_mask] = vectors.flatten().to_numpy()
        lengths = [length for length in (256, 64, 16, 4) if length < width]
        levels = [segment_statistics(values, length) for length in (width, *lengths)]
        return cls(
            rows["vec_id"].to_numpy(), values, (levels[0] ** 2).sum(axis=1), levels
        )


class _TopKCandidates:
    """The running top-k candidates and score threshold for each query in a batch."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.to_beat = np.full(queries, _LONG.min)
        self.entries = np.empty((3, 0), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. They must arrive in id order, as a tie never evicts."""
        above_threshold = scores > self.to_beat[queries]
        entries = np.hstack(
            [
                self.entries,
                [
                    queries[above_threshold],
                    ids[above_threshold],
                    scores[above_threshold],
                ],
            ]
        )
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = np.arange(1, entries.shape[1] + 1) - np.searchsorted(
            entries[0], entries[0]
        )
        self.entries = entries[:, ranks <= self.k]
        query_idx, _, kth_scores = entries[:, ranks == self.k]
        self.to_beat[query_idx] = kth_scores


def _search_block(
    queries: pa.Table, vectors: pa.Table, k: int, metric: str, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(vectors):
        widths = (
            pc.max(pc.list_value_length(table["vector"]))
            for table in (queries, vectors)
        )
        width = max(1, *(width.as_py() for width in widths))
        vectors = vectors.sort_by("vec_id")
        # A small first batch initializes the score thresholds cheaply.
        offsets = [0, *range(4 * k, len(vectors), _CANDIDATES_AT_ONCE), len(vectors)]
        candidate_batches = [
            _Vectors.of(vectors[start:stop], width) for start, stop in pairwise(offsets)
        ]
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            rows = queries[start : start + _QUERIES_AT_ONCE]
            query_batch = _Vectors.of(rows, width)
            top_candidates = _TopKCandidates(len(rows), k)
            for batch in candidate_batches:
                mask = _candidate_mask(
                    query_batch, batch, top_candidates.to_beat, metric, skip_own_id
                )
                query_idx, candidate_idx = np.nonzero(mask)
                top_candidates.offer(
                    query_idx,
                    batch.ids[candidate_idx],
                    _exact_scores(query_batch, batch, mask, metric),
                )
            query_idx, ids, scores = top_candidates.entries
            results.append(
                [
                    query_batch.ids[query_idx],
                    rows["query_hash"].to_numpy()[query_idx],
                    ids,
                    scores,
                ]
            )
    return pa.table(
        list(np.hstack(results)), names=["query_id", "query_hash", "vec_id", "score"]
    )


def _candidate_mask(
    queries: _Vectors,
    run: _Vectors,
    thresholds: np.ndarray,
    metric: str,
    skip_own_id: bool,
) -> np.ndarray:
    """Return a mask of the query-candidate pairs that pass the bound at every level."""
    mask = (queries.ids[:, None] != run.ids) | (not skip_own_id)
    min_products = np.where(thresholds == _LONG.min, -np.inf, thresholds + 1.0)[:, None]
    if metric == "euclidean":
        min_products = (min_products + queries.squares[:, None] + run.squares) / 2
    min_products -= _ROUNDING * (queries.squares.max() + run.squares.max())
    for query_level, candidate_level in zip(queries.levels, run.levels):
        mask &= _inner_products(query_level, candidate_level, mask) >= min_products
    return mask


def _exact_scores(
    queries: _Vectors, run: _Vectors, pairs: np.ndarray, metric: str
) -> np.ndarray:
    """Score the selected pairs, using the fastest dtype that represents the scores exactly."""
    max_magnitude = 2 * (queries.squares.max() + run.squares.max())
    dtype = (
        np.float64
        if max_magnitude < 2**52
        else np.int64 if max_magnitude < 2**62 else object
    )
    left = queries.values.astype(dtype)
    right = run.values.astype(dtype)
    scores = _inner_products(left, right, pairs)
    if metric == "euclidean":
        scores = (
            2 * scores
            - (left * left).sum(axis=1)[:, None]
            - (right * right).sum(axis=1)
        )
    return scores[pairs].clip(-_LONG.max, _LONG.max).astype(np.int64)


def _inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return pairwise inner products of rows. Entries where ``mask`` is false may be left zero."""
    if np.count_nonzero(mask) >= _DENSE_SHARE * mask.size:
        return left @ right.T
    rows, columns = np.nonzero(mask)
    products = np.zeros(mask.shape, left.dtype)
    products[rows, columns] = (left[rows] * right[columns]).sum(axis=1)
    return products
