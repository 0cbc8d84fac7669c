"""Match a document region against many source passages within a task.

A vectorized similarity bound prunes the sources that cannot remove any remaining word. Only the surviving candidates
are compared individually, and the result is the same as an exhaustive comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from vaultloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    expand_ranges,
    runs,
)
from vaultloom.llm.compact_windows import PassageDedupConfig
from vaultloom.llm.near_passages import find_repeated_spans

# Approximate number of shingles per batch when computing the similarity bound.
SHINGLES_PER_BATCH = 1 << 15
# Tolerance well above the rounding error of the bound's cumulative sums. It can only admit extra candidates.
_EPSILON = 1e-3


@dataclass(frozen=True)
class Region:
    """A region's shingles and per-word removal mask. A candidate source must contain at least one of its `probes`."""

    doc_id: int
    shingles: np.ndarray
    probes: np.ndarray
    is_cut: np.ndarray


class SourceIndex:
    """An inverted index over the concatenated, dictionary-encoded shingles of several sources."""

    def __init__(
        self,
        doc_ids: Sequence[int],
        shingles: Sequence[np.ndarray],
        config: PassageDedupConfig,
    ) -> None:
        self._doc_ids = np.array(doc_ids, np.int64)
        self._shingles = shingles
        self._rules = config
        self._sizes = np.array([len(source_shingles) for source_shingles in shingles])
        self._offsets = lengths_to_offsets(self._sizes)
        values = np.concatenate(shingles)
        order = np.argsort(values, kind="stable")
        self._holders = np.repeat(np.arange(len(shingles)), self._sizes)[order]
        self._first_holders, self._n_holders = runs(values[order])
        self._distinct = values[order[self._first_holders]]
        self._numbers = np.empty(len(values), np.int64)
        self._numbers[order] = np.repeat(
            np.arange(len(self._distinct)), self._n_holders
        )
        run_starts, run_lengths = runs(values[order], self._holders)
        self._is_first, self._is_last = np.zeros((2, len(values)), bool)
        self._is_first[order[run_starts]] = self._is_last[
            order[run_starts + run_lengths - 1]
        ] = True
        # First position of each distinct shingle in the current region, or -1 if absent.
        self._places = np.full(len(self._distinct), -1)

    def cut(self, region: Region) -> None:
        """Mark the words in the region that duplicate an earlier source containing one of its probes."""
        if region.is_cut.all() or not len(sources := self._earlier_holders(region)):
            return
        distinct, first_indices, inverse = np.unique(
            region.shingles, return_index=True, return_inverse=True
        )
        shingle_ids, is_indexed = self._numbers_of(distinct)
        self._places[shingle_ids] = first_indices[is_indexed]
        for chunk in chunk_by_weight(
            self._sizes[sources] + len(region.shingles), SHINGLES_PER_BATCH
        ):
            candidates = sources[chunk]
            while len(candidates) and not region.is_cut.all():
                candidates = self._promising(region, first_indices[inverse], candidates)
                candidates = candidates[
                    next(
                        (
                            i + 1
                            for i, source in enumerate(candidates)
                            if self._cuts(region, source)
                        ),
                        len(candidates),
                    ) :
                ]
        self._places[shingle_ids] = -1

    def _cuts(self, region: Region, source: int) -> bool:
        """Mark the words that duplicate one source and return whether any were newly marked."""
        n_marked_before = np.count_nonzero(region.is_cut)
        for start, end in find_repeated_spans(
            region.shingles, self._shingles[source], self._rules
        ):
            region.is_cut[start : end + self._rules.shingle_words - 1] = True
        return np.count_nonzero(region.is_cut) > n_marked_before

    def _numbers_of(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the shingles found in the index, and a mask of which inputs were found."""
        shingle_ids = self._distinct.searchsorted(shingles)
        is_indexed = self._distinct.take(shingle_ids, mode="clip") == shingles
        return shingle_ids[is_indexed], is_indexed

    def _earlier_holders(self, region: Region) -> np.ndarray:
        probe_ids, _ = self._numbers_of(region.probes)
        has_probe = np.zeros(len(self._sizes), bool)
        has_probe[
            self._holders[
                expand_ranges(
                    self._first_holders[probe_ids], self._n_holders[probe_ids]
                )
            ]
        ] = True
        return np.flatnonzero(has_probe & (self._doc_ids < region.doc_id))

    def _promising(
        self, region: Region, first_positions: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return the sources that could meet the similarity threshold for a passage containing an unmarked word.

        The passage's shared shingles must outweigh its unshared ones, plus the source-only shingles that occur between
        the passage's endpoints in the source.
        """
        config = self._rules
        positions = np.arange(len(first_positions))
        last_unmarked = np.maximum.accumulate(
            np.where(region.is_cut, -1, np.arange(len(region.is_cut)))
        )
        latest_starts = np.minimum(
            last_unmarked[config.shingle_words - 1 :], positions + 1 - config.n_shingles
        )
        ends = np.flatnonzero(latest_starts >= 0)

        first_penalty, last_penalty = self._foreign_weights(first_positions, sources)
        is_shared = first_penalty < np.inf
        scores = np.where(
            is_shared,
            1 - config.similarity,
            -config.similarity * (first_positions == positions),
        )
        sum_after = scores.cumsum(axis=1)
        sum_before = sum_after - scores - _EPSILON

        def meets_bound(end_scores: np.ndarray, start_scores: np.ndarray) -> np.ndarray:
            return end_scores.take(ends, axis=1) >= np.minimum.accumulate(
                start_scores, axis=1
            ).take(latest_starts[ends], axis=1)

        is_valid_end = meets_bound(
            sum_after, np.where(is_shared, sum_before, np.inf)
        ) & meets_bound(sum_after - first_penalty, sum_before - last_penalty)
        return sources[is_valid_end.any(axis=1)]

    def _foreign_weights(
        self, first_positions: np.ndarray, sources: np.ndarray
    ) -> list[np.ndarray]:
        """Return cumulative weights of source-only shingles as two matrices, indexed by source and region shingle.

        The matrices hold the weight before the shingle's first and last occurrence in the source, respectively.
        """
        flat_indices = expand_ranges(self._offsets[sources], self._sizes[sources])
        positions = self._places[self._numbers[flat_indices]]
        weights = (
            self._rules.similarity
            * (self._is_first[flat_indices] & (positions < 0)).cumsum()
        )
        cells = (
            np.repeat(
                np.arange(len(sources)) * len(first_positions), self._sizes[sources]
            )
            + positions
        )
        matrices = []
        for occurrence_mask, fill_value in (
            (self._is_first, np.inf),
            (self._is_last, -np.inf),
        ):
            is_match = occurrence_mask[flat_indices] & (positions >= 0)
            matrix = np.full(len(sources) * len(first_positions), fill_value)
            matrix[cells[is_match]] = weights[is_match]
            matrices.append(
                matrix.reshape(len(sources), -1).take(first_positions, axis=1)
            )
        return matrices
