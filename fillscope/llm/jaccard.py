"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces a single shingle of all its words. Documents with identical shingle sets form an
equivalence class, and only one representative per class is joined. Candidate generation groups the
classes into cells. Each cell is split into size-bounded blocks, and a task computes exact
intersection sizes for at most two blocks at a time.

A text that is null or has no words has an empty set and matches nothing. Rows with a null ID also
match nothing. Each row is compared using its own text, even if its ID is duplicated. Other columns
are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillscope.functions.columns import zero_if_null
from fillscope.llm.components import connected_components
from fillscope.llm.jaccard_candidates import (
    generate_candidate_cells,
    compute_set_prefixes,
    choose_size_boundary,
)
from fillscope.llm.shingles import (
    fingerprint_sets,
    intersection_sizes,
    build_shingle_sets,
)
from fillscope.llm.skew import salted_join, aggregate_salted, with_salt
from fillscope.llm.tasks import Batches, Columns, slice_batches, map_batches
from fillscope.llm.words import tokenize_whitespace
from fillscope.operators.lookup import broadcast_if_small, lookup_join
from fillscope.scratch import store

# When sizing blocks, each set counts as at least this many shingles.
_MIN_WEIGHT = 512

# For cells with more sets than this, it is cheaper to compare each set with the hub first.
_CROWDED = 32

# Bit flags for a cell member's kind. Two sets are compared only if they have no flag in common.
_ATTACHED, _FRINGE = 1, 2
_KINDS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    The other two settings affect performance but not the result. ``boundary`` overrides the maximum
    size of a small set, and ``block_shingles`` is the block size in shingles.
    """

    width: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the class membership of each row.

    A class is identified by its smallest ``doc_id``. Pairs have ``left_id``, ``right_id`` and
    ``jaccard``, with ``left_id <= right_id``. The membership table has one row per input row, with
    ``doc_id``, ``n_shingles``, ``class_id`` and ``text_hash``. A cluster of near-duplicates
    produces a quadratic number of pairs, which ``assign_components`` avoids materializing.
    """
    join = _SimilarityJoin(docs, similarity)
    class_ids = join.classes.select("set_id", "class_id")
    pairs = (
        join.verified(join.cells.withColumn("attached", F.lit(False)), _find_all_edges)
        .distinct()
        .join(class_ids.toDF("left", "one"), "left")
        .join(class_ids.toDF("right", "other"), "right")
        .select(F.least("one", "other"), F.greatest("one", "other"), "jaccard")
    )
    return pairs.toDF("left_id", "right_id", "jaccard"), join.members(
        join.classes, "class_id"
    )


def assign_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``class_id``, ``text_hash``.

    ``component_id`` is the smallest ID in the connected component, and ``class_id`` is the smallest
    ID with an identical set. In large cells, each set is first compared with the hub. Sets that
    match the hub need not be compared with each other, so a cluster of near-duplicates of one text
    takes linear time.
    """
    join = _SimilarityJoin(docs, similarity)
    cells = join.attach_to_hubs()
    edges = join.verified(cells, _find_spanning_edges).select("left", "right")
    roots = connected_components(
        edges.union(cells.filter("attached").select("hub", "set_id"))
    )
    class_roots = with_salt(
        join.classes.join(roots.toDF("set_id", "root"), "set_id", "left"), "set_id"
    ).withColumn("root", F.coalesce("root", "set_id"))
    component_ids = aggregate_salted(
        class_roots, ["root"], {"component_id": F.min("class_id")}
    )
    return join.members(
        salted_join(class_roots, component_ids, ["root"]), "component_id", "class_id"
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component, preserving all columns.

    Rows with the same ID and text are deduplicated. Rows that match nothing are always kept.
    """
    duplicates = (
        assign_components(docs, similarity)
        .filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
        .groupBy("doc_id", "text_hash")
        .agg(F.expr("any(doc_id = component_id) AS stays"), F.count("*").alias("times"))
        .filter("NOT stays OR times > 1")
        .drop("times")
    )
    duplicates = store(duplicates, "duplicates")
    join_keys = ["doc_id", "text_hash"]
    keyed_docs = docs.select(F.struct("*"), "doc_id", F.xxhash64("text")).toDF(
        "doc", *join_keys
    )
    retained_docs = keyed_docs.join(
        broadcast_if_small(duplicates.select(*join_keys)), join_keys, "left_anti"
    )
    repeated_keys = duplicates.filter("stays").select(*join_keys)
    if not repeated_keys.isEmpty():
        deduplicated = keyed_docs.join(
            broadcast_if_small(repeated_keys), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        retained_docs = retained_docs.unionByName(deduplicated)
    return retained_docs.select("doc.*")


class _SimilarityJoin:
    """Intermediate results for pairs and components, materialized in the shared scratch directory.

    Attributes:
        rows: The size, fingerprint and prefix of each document's shingle set.
        classes: One row per distinct set, with the ``set_id`` of its representative row.
        cells: The ``hub``, ``set_id`` and ``size`` of each member of cells with multiple members.
            The ``fringe`` flag is set only in large cells.
        sets: The ``shingles`` of those members. No other sets are materialized in full.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        prefixes = compute_set_prefixes(docs, similarity.width, similarity.ratio)
        sets_with_ids = store(
            prefixes.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )
        is_eligible = (F.col("size") > 0) & F.isnotnull("doc_id")
        self.rows = with_salt(sets_with_ids, "set_id").withColumn(
            "fingerprint", F.when(is_eligible, F.col("fingerprint"))
        )
        aggregations = {name: F.min(name) for name in ("set_id", "size", "scan_cost")}
        aggregations["class_id"] = F.min("doc_id")
        classes = aggregate_salted(
            self.rows.filter(is_eligible), ["fingerprint"], aggregations
        )
        self.classes = store(classes, "classes")
        self.cells = store(self._find_cells(), "cells")
        self.sets = store(self._read_sets(docs), "whole-sets")

    def members(self, classes: DataFrame, *labels: str) -> DataFrame:
        """Join the given class labels onto each row, falling back to its ID if it has no class."""
        class_labels = classes.select("fingerprint", "lanes", *labels)
        return salted_join(self.rows, class_labels, ["fingerprint"], "left").select(
            "doc_id",
            F.col("size").cast("long").alias("n_shingles"),
            *(F.coalesce(label, "doc_id").alias(label) for label in labels),
            "text_hash",
        )

    def attach_to_hubs(self) -> DataFrame:
        """Return the cells, flagging sets in large cells that match the hub as ``attached``."""
        cells = self.cells
        large_cells = cells.groupBy("hub").count().filter(F.col("count") > _CROWDED)
        if large_cells.isEmpty():
            return cells.withColumn("attached", F.lit(False))
        members = broadcast_if_small(
            lookup_join(cells, large_cells, ["hub"], "left_semi")
        )
        member_sets = self.sets.join(members, "set_id")
        hubs = member_sets.filter("set_id = hub").select(
            "hub", F.col("shingles").alias("hub_shingles")
        )
        numerator, denominator = self.similarity.ratio.as_integer_ratio()
        intersection = F.array_size(F.array_intersect("shingles", "hub_shingles")).cast(
            "long"
        )
        total_size = F.col("size").cast("long") + F.array_size("hub_shingles")
        hub_matches = (
            lookup_join(member_sets, hubs.dropDuplicates(["hub"]), ["hub"])
            .groupBy("hub", "set_id")
            .agg(
                F.bool_or(
                    intersection * (numerator + denominator) >= total_size * numerator
                ).alias("attached")
            )
        )
        return store(
            cells.join(hub_matches, ["hub", "set_id"], "left").fillna(False), "attached"
        )

    def verified(self, cells: DataFrame, select_edges: Callable) -> DataFrame:
        """Compare sets of compatible kinds in each cell and return edges from ``select_edges``."""
        numerator, denominator = self.similarity.ratio.as_integer_ratio()

        def compare_tile(tile: pa.StructArray) -> tuple[np.ndarray, ...]:
            ids = tile.field("set_id").to_numpy()
            sets = tile.field("shingles")
            sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
            intersection = intersection_sizes(sets.flatten().to_numpy(), sizes)
            union = sizes[:, None] + sizes - intersection
            left, right = select_edges(
                intersection * denominator >= union * numerator,
                tile.field("block").to_numpy(),
            )
            endpoints = np.sort([ids[left], ids[right]], axis=0)
            return *endpoints, intersection[left, right] / union[left, right]

        def verify_batches(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "tile", 1024):
                edges = [compare_tile(tile.values) for tile in batch["tile"]]
                yield [np.concatenate(column) for column in zip(*edges)]

        return map_batches(
            self.tiles(cells), verify_batches, "left long, right long, jaccard double"
        )

    def _find_cells(self) -> DataFrame:
        ratio = self.similarity.ratio
        boundary = self.similarity.boundary
        if boundary is None:
            boundary = choose_size_boundary(self.classes, ratio)
        excluded_ids = self.rows.select("set_id").join(
            self.classes, "set_id", "left_anti"
        )
        representatives = self.rows.join(
            broadcast_if_small(excluded_ids), "set_id", "left_anti"
        )
        candidates = store(
            generate_candidate_cells(representatives, ratio, boundary), "candidates"
        )
        members = with_salt(candidates, "set_id")
        cells = aggregate_salted(members, ["hub"], {"members": F.count("*")}).filter(
            "members > 1"
        )
        fringe = (F.col("fringe") & (F.col("members") > _CROWDED)).alias("fringe")
        return salted_join(members, cells, ["hub"]).select(
            "hub", "set_id", "size", fringe
        )

    def _read_sets(self, docs: DataFrame) -> DataFrame:
        width = self.similarity.width

        def build_sets(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                sets = build_shingle_sets(tokenize_whitespace(batch["text"]), width)
                # Check the fingerprint because different texts may share a doc_id.
                is_match = pc.equal(
                    pa.array(fingerprint_sets(sets)), batch["fingerprint"]
                )
                yield batch["set_id"].filter(is_match), pa.array(sets).filter(is_match)

        candidate_classes = self.classes.join(self.cells, "set_id", "left_semi").select(
            F.col("class_id").alias("doc_id"), "set_id", "fingerprint"
        )
        texts = docs.join(broadcast_if_small(candidate_classes), "doc_id")
        return map_batches(texts, build_sets, "set_id long, shingles array<long>")

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by sets matching ``condition``."""
        weight = F.sum(F.when(condition, F.greatest("size", F.lit(_MIN_WEIGHT))))
        num_blocks = F.ceil(zero_if_null(weight) / self.similarity.block_shingles)
        return F.least(num_blocks, F.count_if(condition)).cast("int")

    def tiles(self, cells: DataFrame) -> DataFrame:
        """Collect the sets into one tile per pair of blocks to compare within a cell.

        Each block holds sets of a single kind, encoded as ``block % _KINDS``.
        """
        kind, blocks, block, partner = map(
            F.col, ("kind", "blocks", "block", "partner")
        )
        flags = _ATTACHED * F.col("attached").cast("int") + _FRINGE * F.col(
            "fringe"
        ).cast("int")
        cells = cells.withColumn("kind", flags)
        default_blocks = F.lit([1] + [0] * (_KINDS - 1))
        split_cells = (
            cells.groupBy("hub")
            .agg(
                F.array(
                    *(self._blocks(kind == kind_id) for kind_id in range(_KINDS))
                ).alias("blocks")
            )
            .filter(blocks != default_blocks)
        )

        def get_partner_blocks(num_blocks: Column, other_kind: Column) -> Column:
            block_ids = F.sequence(other_kind, _KINDS * num_blocks - 1, F.lit(_KINDS))
            should_compare = (num_blocks > 0) & (kind.bitwiseAND(other_kind) == 0)
            return F.when(should_compare, block_ids).otherwise(F.array())

        return (
            lookup_join(cells, split_cells, ["hub"], "left")
            .withColumn("blocks", F.coalesce(blocks, default_blocks))
            .withColumn(
                "block", _KINDS * F.pmod(F.hash("set_id"), F.get(blocks, kind)) + kind
            )
            .withColumn("partners", F.flatten(F.transform(blocks, get_partner_blocks)))
            .filter(F.array_size("partners") > 0)
            .join(self.sets.dropDuplicates(["set_id"]), "set_id")
            .withColumn("partner", F.explode("partners"))
            .groupBy("hub", F.least(block, partner), F.greatest(block, partner))
            .agg(F.collect_list(F.struct("set_id", "block", "shingles")).alias("tile"))
            .select("tile")
        )


def _find_all_edges(linked: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the edges between a tile's two blocks, or within the block if there is only one."""
    cross_block = blocks[:, None] != blocks
    return np.nonzero(np.triu(linked & cross_block if cross_block.any() else linked, 1))


def _find_spanning_edges(
    linked: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the edges of a breadth-first spanning forest of the tile's similarity graph."""
    parents = np.arange(len(blocks))
    unvisited = np.count_nonzero(linked, axis=1) > 1
    while unvisited.any():
        queue = [unvisited.argmax()]
        unvisited[queue] = False
        for node in queue:
            neighbors = np.flatnonzero(linked[node] & unvisited)
            parents[neighbors], unvisited[neighbors] = node, False
            queue.extend(neighbors)
    children = np.flatnonzero(parents != np.arange(len(blocks)))
    return parents[children], children
