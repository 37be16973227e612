"""A lattice of all possible segmentations of a text under a SentencePiece model.

Text is matched as UTF-8 bytes, with a space representing the model's word boundary marker.
Characters not covered by any piece, including a literal marker, fall back to byte pieces. Pieces
never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and
forward filtering runs only once per distinct word in a batch.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fillscope.llm.ragged import (
    TimeMajorLayout,
    to_list_array,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from fillscope.llm.words import raw_bytes

LATTICE_BATCH_BYTES = 512 * 1024

_WORD_MARK = "▁"
_SPACE = ord(" ")

# Low enough that a byte piece is sampled only when no other piece matches.
_BYTE_LOG_WEIGHT = -1000.0


class _Edges(NamedTuple):
    """Each node's incoming edges, shortest piece first, with their sampling probabilities.

    There is a node after each byte of each distinct word. ``first[node]`` indexes its first edge.
    """

    first: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class PieceLattice:
    """A model's pieces, weighted by their probabilities raised to the power ``alpha``.

    Unigram model scores are log probabilities. BPE models only rank their pieces, so probabilities
    are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model)
        surfaces, normal_ids = [b""] * len(processor), []
        self._byte_pieces = np.full(256, -1, np.int32)
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes([int(piece[1:-1], 16)])
                self._byte_pieces[surfaces[piece_id][0]] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                surfaces[piece_id] = piece.replace(_WORD_MARK, " ").encode()
                normal_ids.append(piece_id)
        if (self._byte_pieces < 0).any():
            raise ValueError("Lossless encoding needs a model with byte fallback")
        if any(re.search(b"[^ ] ", surface) for surface in surfaces):
            raise ValueError("The model has pieces that span several words")

        self._spellings = pa.array(surfaces, pa.binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self.log_weights = np.full(len(processor), _BYTE_LOG_WEIGHT * max(alpha, 1))
        self.log_weights[normal_ids] = alpha * _log_probabilities(processor, normal_ids)
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample each text's piece ids with probability proportional to the segmentation's weight.

        Sampling is deterministic for a given text and seed. As in SentencePiece, non-empty text is
        prefixed with a space.
        """
        prefixed_texts = [b" " + text if text else text for text in raw_bytes(texts)]
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in prefixed_texts])
        )
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        sampled_ids = np.full(len(data), -1, np.int32)
        words_per_text = np.diff(np.searchsorted(word_offsets, text_offsets))
        rng_offsets = np.repeat(seeds - text_offsets[:-1], words_per_text)
        for word_slice in batch_by_size(np.diff(word_offsets), LATTICE_BATCH_BYTES):
            batch_offsets = word_offsets[word_slice.start : word_slice.stop + 1]
            for positions, piece_ids in self._sample_words(
                data, batch_offsets, rng_offsets[word_slice]
            ):
                sampled_ids[positions] = piece_ids
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        id_lists = to_list_array(
            sampled_ids[piece_ends], np.diff(np.searchsorted(piece_ends, text_offsets))
        )
        return (
            pc.if_else(texts.is_valid(), id_lists, None)
            if texts.null_count
            else id_lists
        )

    def spell(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-range id."""
        flat_ids = piece_ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        lengths = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        surfaces = to_list_array(
            self._spellings.take(pc.if_else(in_range, flat_ids, None)), lengths
        )
        decoded = pc.if_else(piece_ids.is_valid(), pc.binary_join(surfaces, b""), None)
        without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        """Build a trie of the reversed pieces. Branch ``n`` leads to node ``n + 1``."""
        nodes, terminals = {}, {}
        for surface, piece_id in vocab.items():
            node = 0
            for byte in reversed(surface):
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            terminals[node] = piece_id
            if len(surface) == 1:
                self._byte_pieces[surface[0]] = piece_id
        self._branches = pd.Index(list(nodes), np.int64)
        self._piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def _matches(
        self, data: np.ndarray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the end positions and ids of the matching pieces for each piece length."""
        positions = np.arange(len(data), dtype=np.int32)
        yield positions, self._byte_pieces[data]
        nodes = self._branches.get_indexer(np.arange(256))[data] + 1
        lookback = 1
        while (
            active := np.flatnonzero((nodes > 0) & (depths[positions] >= lookback))
        ).size:
            positions = positions[active]
            nodes = (
                self._branches.get_indexer(
                    nodes[active] << 8 | data[positions - lookback]
                )
                + 1
            )
            matched = np.flatnonzero(self._piece_at[nodes] >= 0)
            yield positions[matched], self._piece_at[nodes[matched]]
            lookback += 1

    def _filter_forward(self, data: np.ndarray, lengths: np.ndarray) -> _Edges:
        """Sum the path weights into each node and normalize them into edge probabilities."""
        layout = TimeMajorLayout(lengths)
        depths = concat_ranges(0, lengths)
        matches = list(self._matches(data, depths))
        in_degrees = np.zeros(len(data), np.int64)
        for positions, _ in matches:
            in_degrees[positions] += 1
        in_degrees = layout.pack(in_degrees)
        offsets = lengths_to_offsets(in_degrees)

        # Edges are grouped by node in time-major order. The extra last node is every word's start.
        first_edge = offsets[layout.slots]
        next_edge, piece_ids, sources = first_edge.copy(), *np.empty(
            (2, offsets[-1]), np.int32
        )
        for length, (positions, matched_ids) in enumerate(matches, start=1):
            edges = next_edge[positions]
            piece_ids[edges] = matched_ids
            sources[edges] = np.where(
                depths[positions] >= length, layout.slots[positions - length], -1
            )
            next_edge[positions] = edges + 1

        log_forward = np.zeros(len(data) + 1)
        edge_probs = np.empty(offsets[-1])
        for nodes in (layout.first, *(current for _, current in layout.steps())):
            edges = slice(offsets[nodes.start], offsets[nodes.stop])
            starts = offsets[nodes] - edges.start
            counts = in_degrees[nodes]
            log_scores = (
                log_forward[sources[edges]] + self.log_weights[piece_ids[edges]]
            )
            max_scores = np.maximum.reduceat(log_scores, starts)
            weights = np.exp(log_scores - max_scores.repeat(counts))
            sums = np.add.reduceat(weights, starts)
            log_forward[nodes], edge_probs[edges] = max_scores + np.log(
                sums
            ), weights / sums.repeat(counts)
        # Each node's last edge absorbs any floating-point rounding error.
        edge_probs[offsets[1:] - 1] = np.inf
        return _Edges(first_edge, piece_ids, edge_probs)

    def _sample_words(
        self, data: np.ndarray, word_offsets: np.ndarray, rng_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run backward sampling on all words at once, yielding end positions and piece ids."""
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(rng_offsets), buffers
        ).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy()
        distinct_word_bytes = np.frombuffer(
            words.dictionary.buffers()[2], np.uint8, lengths.sum()
        )
        edges = self._filter_forward(distinct_word_bytes, lengths)

        # Adding a word's remaining length to its bases gives its node, position and RNG counter.
        node_bases = lengths_to_offsets(lengths)[words.indices.to_numpy()] - 1
        bases = np.stack(
            [node_bases, word_offsets[:-1] - 1, rng_offsets + word_offsets[:-1]]
        )
        remaining = np.diff(word_offsets)
        while len(remaining):
            nodes, positions, counters = bases + remaining
            piece_ids = edges.pieces[
                _sample_edges(edges, nodes, _splitmix64_uniform(counters))
            ]
            yield positions, piece_ids
            remaining = remaining - self._lengths[piece_ids]
            active = np.flatnonzero(remaining)
            bases = bases.take(active, axis=1)
            remaining = remaining[active]


def _log_probabilities(
    processor: SentencePieceProcessor, piece_ids: list[int]
) -> np.ndarray:
    scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
    if (scores != scores.round()).any():
        return scores
    zipf = 1 / np.arange(1, len(piece_ids) + 1)
    return np.log(zipf / zipf.sum())


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Return uniform values in [0, 1) at the given positions of the SplitMix64 sequence."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53


def _sample_edges(edges: _Edges, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Select one incoming edge per node by inverse transform sampling."""
    sampled_edges = edges.first[nodes]
    pending = np.arange(len(nodes))
    candidates = sampled_edges
    while len(pending):
        uniform = uniform - edges.chances[candidates]
        active = np.flatnonzero(uniform >= 0)
        pending = pending[active]
        candidates = candidates[active] + 1
        uniform = uniform[active]
        sampled_edges[pending] = candidates
    return sampled_edges
