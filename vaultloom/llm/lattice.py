"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vaultloom.llm.arrays import expand_ranges
from vaultloom.llm.words import to_flat_bytes

# Longer words are split into parts of this size. Piece weights are scaled by BYTE_SCALE per byte, which keeps the
# sums over a part within the range of a double as long as every piece has a probability of at least 2e-8.
PART_BYTES = 64
BYTE_SCALE = 1e3


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as a byte trie. Edge i is encoded as 256 * node + byte and leads to node i + 1."""

    edges: pd.Index
    piece_of_node: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Vocabulary":
        """Build a vocabulary from `pieces`, prepending all single bytes so that any text can be segmented."""
        pieces = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces]))
        node_by_edge: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = node_by_edge.setdefault(256 * node + byte, len(node_by_edge) + 1)
            terminal_nodes.append(node)
        piece_of_node = np.full(len(node_by_edge) + 1, -1)
        piece_of_node[terminal_nodes] = np.arange(len(pieces))
        return cls(
            pd.Index(list(node_by_edge), np.int64),
            piece_of_node,
            np.array([len(piece) for piece in pieces]),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        model = SentencePieceProcessor(model_file=path)
        regular_piece_ids = (
            piece_id
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        )
        return cls.of(
            [
                model.id_to_piece(piece_id).replace("▁", " ").encode()
                for piece_id in regular_piece_ids
            ]
        )


class Lattice:
    """A lattice of all vocabulary piece matches in a batch of words. Each word is prefixed with a space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = to_flat_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        n_parts = -(-np.diff(offsets) // PART_BYTES)
        word_indices = np.repeat(np.arange(len(words)), n_parts)
        starts = offsets[word_indices] + PART_BYTES * expand_ranges(
            np.zeros_like(n_parts), n_parts
        )
        lengths = np.minimum(PART_BYTES, offsets[word_indices + 1] - starts)

        # Sort by descending length so that the parts reaching any given position form a prefix of the array.
        order = np.argsort(-lengths, kind="stable")
        starts = starts[order]
        self._lengths = lengths[order]
        self._owners = word_indices[order]
        self._n_reaching = np.searchsorted(
            -self._lengths, -np.arange(PART_BYTES + 2), "right"
        )
        self._n_words = len(words)
        self._scales = BYTE_SCALE**vocabulary.lengths
        self._arcs = []
        for start in range(PART_BYTES):
            parts = np.arange(self._n_reaching[start + 1])
            nodes, end = np.zeros_like(parts), start
            while len(parts):
                nodes = (
                    vocabulary.edges.get_indexer(
                        256 * nodes + data[starts[parts] + end]
                    )
                    + 1
                )
                end = end + 1
                piece_ids = vocabulary.piece_of_node[nodes]
                is_match = piece_ids >= 0
                self._arcs.append(
                    (
                        start,
                        end,
                        parts[is_match].astype(np.int32),
                        piece_ids[is_match].astype(np.int32),
                    )
                )
                can_extend = (nodes > 0) & (parts < self._n_reaching[end + 1])
                parts = parts[can_extend]
                nodes = nodes[can_extend]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of `probabilities`."""
        scaled_likelihoods = self._at_ends(
            self._forward(probabilities * self._scales[:, None])
        )
        part_log_probs = (
            np.log(scaled_likelihoods.clip(min=np.finfo(float).tiny))
            - np.log(BYTE_SCALE) * self._lengths[:, None]
        )
        return np.stack(
            [
                np.bincount(self._owners, column, self._n_words)
                for column in part_log_probs.T
            ],
            axis=1,
        ).astype(float)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under the posterior distribution over segmentations (the E-step)."""
        weights = probabilities * self._scales
        forward = self._forward(weights)
        normalized_counts = word_counts[self._owners] / self._at_ends(forward).clip(
            min=np.finfo(float).tiny
        )
        backward = [
            np.where(
                self._lengths[: len(path_sums)] == pos,
                normalized_counts[: len(path_sums)],
                0,
            )
            for pos, path_sums in enumerate(forward)
        ]
        counts = np.zeros(len(weights))
        for start, end, parts, piece_ids in reversed(self._arcs):
            suffix_weights = weights[piece_ids] * backward[end][parts]
            backward[start][parts] += suffix_weights
            counts += np.bincount(
                piece_ids, forward[start][parts] * suffix_weights, len(weights)
            )
        return counts

    def _forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass: sum the weights of all paths to each position, for every part that reaches it."""
        path_sums = [
            np.zeros((n_parts, *weights.shape[1:])) for n_parts in self._n_reaching[:-1]
        ]
        path_sums[0] += 1
        for start, end, parts, piece_ids in self._arcs:
            path_sums[end][parts] += path_sums[start].take(
                parts, axis=0
            ) * weights.take(piece_ids, axis=0)
        return path_sums

    def _at_ends(self, path_sums: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                path_sums[pos][self._n_reaching[pos + 1] :]
                for pos in range(PART_BYTES, 0, -1)
            ]
        )
