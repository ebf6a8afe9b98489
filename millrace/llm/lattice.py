"""Forward filtering and backward sampling over the lattice of a SentencePiece vocabulary (Kudo, 2018).

A byte pair that occurs in no piece is always a piece boundary, so the lattice of a text splits into independent
*units*, roughly its words. The forward pass runs once per distinct unit and the backward pass once per occurrence.
Both are vectorised across all units in a batch of texts.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import (
    to_binary_array,
    concat_text_bytes,
    to_list_array,
    lengths_to_offsets,
)

# Longer units, such as a page of one repeated letter, get a forced piece boundary at roughly this interval.
UNIT_BYTES = 2**12

# Low enough that a byte fallback piece is sampled only where no other piece matches.
_BYTE_LOG_WEIGHT = -1000.0
_RANDOM_BIT_WIDTH = 32
# The constants of the SplitMix64 generator.
_STRIDE, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces as bytes, with the whitespace marker replaced by a space, and a trie of the reversed pieces."""

    pieces: pa.Array
    log_chances: np.ndarray
    is_byte: np.ndarray
    are_neighbours: np.ndarray
    # The transition ``256 * parent + byte`` at index n leads to trie node n + 1. Node 0 is the root.
    trie_steps: pa.Array
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a SentencePiece model. Byte fallback is required so that every text can be encoded.

        A unigram model's scores are log probabilities. A BPE model has only its merge order, which follows
        frequency, so its probabilities are estimated with Zipf's law over that order.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        is_byte = np.array(model.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text without loss"
            )
        is_text = ~(
            is_byte
            | model.is_control(ids)
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte[piece_id]
                else piece.replace("▁", " ").encode() * int(is_text[piece_id])
            )
            for piece_id, piece in enumerate(model.id_to_piece(ids))
        ]
        log_probs = np.array(model.get_score(ids))
        if (log_probs == log_probs.round()).all():
            frequencies = 1 / np.maximum(np.cumsum(is_text), 1)
            log_probs = np.log(frequencies / frequencies[is_text].sum())

        are_neighbours = np.zeros((256, 256), bool)
        transitions = {}
        terminals = {}
        for piece_id in [*np.flatnonzero(is_byte), *np.flatnonzero(is_text)]:
            node = 0
            for byte in reversed(pieces[piece_id]):
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminals[node] = piece_id
            for pair in pairwise(pieces[piece_id]):
                are_neighbours[pair] = True
        trie_pieces = np.array(
            [terminals.get(node, -1) for node in range(len(transitions) + 1)], np.int32
        )
        trie_steps = pa.array(list(transitions), pa.int64())
        return cls(
            pa.array(pieces, pa.binary()),
            log_probs,
            is_byte,
            are_neighbours,
            trie_steps,
            trie_pieces,
        )

    def unit_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.are_neighbours.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        long_units = np.flatnonzero(np.diff(offsets) > UNIT_BYTES)
        for unit in long_units:
            for position in range(
                offsets[unit] + UNIT_BYTES, offsets[unit + 1], UNIT_BYTES
            ):
                while data[position] & 0xC0 == 0x80:
                    position -= 1
                is_boundary[position] = True
        return np.flatnonzero(is_boundary) if len(long_units) else offsets

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, in proportion to its probability to the power of ``alpha``."""
        data, text_offsets = concat_text_bytes(
            texts.filter(pc.not_equal(texts, "")), before=b" "
        )
        has_text = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        unit_offsets = self.unit_offsets(data, text_offsets)
        units = to_binary_array(data, unit_offsets).dictionary_encode()
        lattice = _Lattice(self, *concat_text_bytes(units.dictionary), alpha)

        # The random value at a byte depends only on its text's seed and its position in that text.
        counter_bases = (
            seeds[has_text].view(np.uint64)
            - text_offsets[:-1].view(np.uint64) * _STRIDE
        )
        counter_bases = np.repeat(
            counter_bases, np.diff(np.searchsorted(unit_offsets, text_offsets))
        )
        positions = unit_offsets[1:] - 1
        nodes = lattice.last_nodes[units.indices.to_numpy()]
        piece_ids_by_end = np.full(len(data), -1, np.int32)
        while len(nodes):
            edges = lattice.draw(
                nodes, _random_bits(counter_bases + positions.view(np.uint64) * _STRIDE)
            )
            piece_ids_by_end[positions] = lattice.pieces[edges]
            nodes = lattice.sources[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            counter_bases = counter_bases[active]
            positions = positions[active] - lattice.lengths[edges[active]]
        ends = np.flatnonzero(piece_ids_by_end >= 0)
        return to_list_array(
            piece_ids_by_end[ends],
            np.searchsorted(ends, text_offsets)[lengths_to_offsets(has_text)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.pieces))
        )
        parts = self.pieces.take(pc.if_else(is_valid, flat_ids, None)).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(
                parts,
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


def _random_bits(counters: np.ndarray) -> np.ndarray:
    mixed = (counters ^ counters >> 30) * _MIX_1
    return ((mixed ^ mixed >> 27) * _MIX_2 >> 64 - _RANDOM_BIT_WIDTH).view(np.int64)


class _Lattice:
    """Forward-filtered lattice for a batch of units, with a node per byte and an edge per piece that ends there.

    Nodes are sorted by their depth in the unit and edges by their node, so each depth is a contiguous slice of both.
    An edge from the start of its unit has the source -1.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ) -> None:
        depths = (
            np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        ).astype(np.uint16)
        positions = np.argsort(depths, kind="stable")
        node_by_position = np.empty(len(data), np.int32)
        node_by_position[positions] = np.arange(len(data))
        self.last_nodes = node_by_position[offsets[1:] - 1]
        depths = depths[positions]

        matches = self._matches(vocabulary, data, positions, depths)
        edge_counts = np.zeros(len(data), np.int64)
        for nodes, _ in matches:
            edge_counts[nodes] += 1
        self._first_edges = lengths_to_offsets(edge_counts)
        self.pieces, self.lengths, self.sources = np.empty(
            (3, self._first_edges[-1]), np.int32
        )
        # Store longer pieces first, since they are more likely to be sampled.
        write_offsets = self._first_edges[1:].copy()
        for length, (nodes, piece_ids) in enumerate(matches, 1):
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.pieces[edges], self.lengths[edges] = piece_ids, length
            self.sources[edges] = np.where(
                depths[nodes] >= length, node_by_position[positions[nodes] - length], -1
            )
        log_weights = np.where(
            vocabulary.is_byte, _BYTE_LOG_WEIGHT, alpha * vocabulary.log_chances
        )
        self._limits = self._filter_forward(
            log_weights, lengths_to_offsets(np.bincount(depths)), edge_counts
        )

    @staticmethod
    def _matches(
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        positions: np.ndarray,
        depths: np.ndarray,
    ) -> list:
        """Return the end nodes and ids of the matching pieces for each piece length, starting at 1."""
        matches = []
        nodes = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        while len(nodes):
            transitions = 256 * trie_nodes + data[positions[nodes] - len(matches)]
            trie_nodes = (
                pc.index_in(transitions, vocabulary.trie_steps)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
                + 1
            )
            piece_ids = vocabulary.trie_pieces[trie_nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes[matched], piece_ids[matched]))
            active = np.flatnonzero((trie_nodes > 0) & (depths[nodes] >= len(matches)))
            nodes = nodes[active]
            trie_nodes = trie_nodes[active]
        return matches

    def _filter_forward(
        self,
        log_weights: np.ndarray,
        depth_offsets: np.ndarray,
        edge_counts: np.ndarray,
    ) -> np.ndarray:
        """Return each edge's cumulative sampling probability within its node, as a fixed-point integer.

        Integer sums are exact, so a unit's results don't depend on the other units in the batch.
        """
        log_totals = np.zeros(len(edge_counts) + 1)
        probs = np.empty(len(self.pieces), np.int64)
        for start, stop in pairwise(depth_offsets):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            edge_offsets = self._first_edges[start:stop] - edges.start
            sizes = edge_counts[start:stop]
            path_scores = (
                log_totals[self.sources[edges]] + log_weights[self.pieces[edges]]
            )
            max_scores = np.maximum.reduceat(path_scores, edge_offsets)
            weights = np.exp(path_scores - np.repeat(max_scores, sizes))
            totals = np.add.reduceat(weights, edge_offsets)
            log_totals[start:stop] = max_scores + np.log(totals)
            probs[edges] = weights * np.repeat(2**_RANDOM_BIT_WIDTH / totals, sizes)
        prefix_sums = lengths_to_offsets(probs)
        # Assign the rounding remainder to each node's first edge with non-zero probability.
        cdf = prefix_sums[1:] - np.repeat(
            prefix_sums[self._first_edges[:-1]], edge_counts
        )
        remainders = 2**_RANDOM_BIT_WIDTH - cdf[self._first_edges[1:] - 1]
        return cdf + np.repeat(remainders, edge_counts) * (cdf > 0)

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample an incoming edge for each node using ``random_bits``."""
        edges = self._first_edges[nodes]
        active = np.flatnonzero(random_bits >= self._limits[edges])
        while len(active):
            edges[active] += 1
            active = active[random_bits[active] >= self._limits[edges[active]]]
        return edges
