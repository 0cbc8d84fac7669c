"""Binary quantization of vectors, and an index that finds every code within a Hamming radius.

Codes follow Gong and Lazebnik, "Iterative Quantization" (2011); the index follows Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np

from vaultloom.llm.arrays import lengths_to_offsets, expand_ranges

ROTATION_STEPS = 10


@dataclass(frozen=True)
class BinaryCodeConfig:
    """Binary code layout and search radius settings.

    A vector's angle to the query determines its expected Hamming distance. The search radius is `slack` standard
    deviations above the expected distance for the widest angle at which a vector could still be in the top k.
    """

    n_substrings: int = 24
    substring_bits: int = 12
    slack: float = 2.0

    @property
    def n_bits(self) -> int:
        return self.n_substrings * self.substring_bits

    def radius_for(self, cosine: float) -> int:
        flip_probability = math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        stddev = math.sqrt(self.n_bits * flip_probability * (1 - flip_probability))
        return min(
            self.n_bits, math.ceil(self.n_bits * flip_probability + self.slack * stddev)
        )


def learn_rotation(sample: np.ndarray, n_bits: int) -> np.ndarray:
    """Learn an ITQ rotation from the centred sample, concatenating as many orthogonal blocks as `n_bits` requires."""
    rng = np.random.default_rng(0)
    n_dimensions = sample.shape[1]
    centred = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centred -= centred.mean(axis=0)
    blocks = []
    for bit_offset in range(0, n_bits, n_dimensions):
        rotation = np.linalg.qr(
            rng.standard_normal((n_dimensions, min(n_dimensions, n_bits - bit_offset)))
        )[0]
        for _ in range(ROTATION_STEPS):
            # Adding the current rotation preserves the directions that the sample does not constrain.
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ rotation) + rotation, full_matrices=False
            )
            rotation = u @ vt
        blocks.append(rotation)
    return np.hstack(blocks)


class MultiIndex:
    """An index over binary codes (rows of bits), with one hash table per substring.

    With m substrings, step r probes substring r mod m with exactly r div m bits flipped. By the pigeonhole principle,
    steps 0 to r find every code within Hamming distance r.
    """

    def __init__(self, bits: np.ndarray, config: BinaryCodeConfig) -> None:
        self._codes = config
        self._words = _pack_bits(bits).T.copy()
        slots = self._slots(bits).ravel()
        self._rows = (np.argsort(slots, kind="stable") // config.n_substrings).astype(
            np.int32
        )
        self._sizes = np.bincount(
            slots, minlength=config.n_substrings << config.substring_bits
        )
        self._starts = lengths_to_offsets(self._sizes)
        substrings, flip_masks = np.divmod(
            np.arange(len(self._sizes)), 1 << config.substring_bits
        )
        steps = (
            np.bitwise_count(flip_masks).astype(np.int64) * config.n_substrings
            + substrings
        )
        order = np.argsort(steps, kind="stable")
        self._steps = steps[order]
        self._substrings = substrings[order]
        self._flips = flip_masks[order]

    def probe(self, code: np.ndarray, first_step: int, last_step: int) -> np.ndarray:
        """Return a boolean mask of the rows found by steps `first_step` to `last_step`, inclusive."""
        probes = slice(*np.searchsorted(self._steps, (first_step, last_step + 1)))
        slots = (
            self._slots(code[None])[0][self._substrings[probes]] ^ self._flips[probes]
        )
        is_candidate = np.zeros(self._words.shape[1], bool)
        is_candidate[
            self._rows[expand_ranges(self._starts[slots], self._sizes[slots])]
        ] = True
        return is_candidate

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            self._words.take(rows, axis=1) ^ _pack_bits(code[None]).T
        ).sum(axis=0, dtype=np.int32)

    def _slots(self, bits: np.ndarray) -> np.ndarray:
        n_substrings = self._codes.n_substrings
        width = self._codes.substring_bits
        values = bits.reshape(len(bits), n_substrings, width) @ (1 << np.arange(width))
        return values + (np.arange(n_substrings) << width)


class Shard:
    """An indexed subset of the vectors, sorted by id."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        config: BinaryCodeConfig,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._codes = config
        self._index = MultiIndex(vectors @ rotation > 0, config)
        norms = np.linalg.norm(vectors, axis=1)
        self._extreme_norms = np.array([norms.min(), norms.max()])

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and inner products, expanding the radius until a better match beyond it is unlikely."""
        code = query @ self._rotation > 0
        unvisited = self._codes.n_bits + 1
        distances = np.full(len(self._ids), unvisited, np.int32)
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        searched_radius = -1
        target_radius = self._codes.n_bits
        while searched_radius < target_radius:
            radius = min(target_radius, searched_radius + self._codes.n_substrings)
            new_rows = np.flatnonzero(
                self._index.probe(code, searched_radius + 1, radius)
                & (distances == unvisited)
            )
            distances[new_rows] = self._index.distances(code, new_rows)
            rows = np.flatnonzero((distances > searched_radius) & (distances <= radius))
            rows = rows[self._ids[rows] != query_id]
            # Unlike a matrix product, this sum gives identical vectors identical scores regardless of row position.
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, (self._vectors[rows] * query).sum(axis=1))
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            searched_radius = radius
            if len(top_rows) == k:
                target_radius = self._codes.radius_for(
                    np.min(scores[-1] / (np.linalg.norm(query) * self._extreme_norms))
                )
        return self._ids[top_rows], scores


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)
