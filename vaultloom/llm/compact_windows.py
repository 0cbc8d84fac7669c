"""Task-local steps of passage deduplication: shingling, compact windows and interval joins.

Compact windows follow Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from vaultloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    expand_ranges,
    runs,
    permute_hashes,
    window_hashes,
    window_minima,
)
from vaultloom.llm.spans import POSITION_BITS
from vaultloom.llm.words import (
    NOT_SPACE,
    byte_membership_mask,
    fold_case,
    to_flat_bytes,
    split_words,
)

# An odd multiplier and its inverse modulo 2**32, used to permute positions and recover them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)
# Target number of window pairs to check per batch.
PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for near-duplicate passages, and the number of matching min-hashes required for a candidate pair.

    With the defaults, candidate recall is 99.3% at the similarity threshold and 100% for exact duplicates.
    """

    n_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 5
    n_agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.n_words
            and 1 <= self.n_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "a shingle must fit in a passage, and at most all hashes can agree"
            )

    @property
    def n_shingles(self) -> int:
        return self.n_words - self.shingle_words + 1


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word shingle hashes and each text's offsets into it.

    Words are split on whitespace and compared ignoring case and one trailing punctuation mark.
    """
    data, offsets = to_flat_bytes(texts)
    words = split_words(fold_case(data), offsets, NOT_SPACE)
    stripped = replace(
        words,
        ends=words.ends
        - byte_membership_mask(data[words.ends - 1], string.punctuation.encode()),
    )
    counts = np.maximum(words.counts - width + 1, 0)
    hashes = window_hashes(stripped.hashes(), width)[
        expand_ranges(words.text_offsets[:-1], counts)
    ]
    return permute_hashes(hashes), lengths_to_offsets(counts)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nodes of each text's Cartesian tree whose subtree spans at least `width` hashes.

    Nodes are returned as (left, center, right) positions. Every range that starts in left..center and ends in
    center..right has the center hash as its min-hash, and every range of length `width` belongs to one node.
    """
    if not len(hashes):
        return (np.zeros(0, np.int64),) * 3
    # Delimit each text with sentinels that sort below any hash. Ties between hashes are broken pseudo-randomly.
    sentinels = offsets + np.arange(len(offsets))
    sort_keys = np.insert(
        (hashes >> np.uint64(33)) + np.uint64(1), offsets, 0
    ) << np.uint64(32)
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint32) * np.uint32(
        _PERMUTATION_MULTIPLIER
    )

    # A subtree is wide enough if and only if its root is a sliding-window minimum, in which case its ancestors are too.
    minima = window_minima(sort_keys, width)
    is_node = np.zeros(len(sort_keys), bool)
    is_node[
        minima[runs(minima)[0]].astype(np.uint32) * np.uint32(_INVERSE_MULTIPLIER)
    ] = True
    is_node[sentinels] = True
    nodes = np.flatnonzero(is_node)
    values = sort_keys[nodes]
    non_sentinels = np.flatnonzero(values >> np.uint64(32))
    left, right = (
        nodes[_nearest_smaller(values, non_sentinels, step)] - step for step in (-1, 1)
    )
    n_sentinels = np.searchsorted(sentinels, nodes[non_sentinels])
    return left - n_sentinels, nodes[non_sentinels] - n_sentinels, right - n_sentinels


def find_spans_with_min_coverage(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, ...]:
    """Return the group, start and end of spans covered by at least `min_coverage` half-open intervals of one group."""
    # The lowest bit flags end events, so starts sort first at the same position and contiguous spans are not split.
    group_offsets = groups << POSITION_BITS
    events = np.sort(
        np.concatenate([(group_offsets + starts) * 2, (group_offsets + ends) * 2 + 1])
    )
    is_end = events & 1
    coverage = np.cumsum(1 - 2 * is_end)
    starts = events[(coverage == min_coverage) & (is_end == 0)] >> 1
    ends = events[(coverage == min_coverage - 1) & (is_end == 1)] >> 1
    starts, ends = starts[starts < ends], ends[starts < ends]
    groups = starts >> POSITION_BITS
    return groups, starts - (groups << POSITION_BITS), ends - (groups << POSITION_BITS)


def iter_overlapping_windows(
    starts: np.ndarray, centers: np.ndarray, ends: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of window pairs that share a passage, along with the span of their shared passages.

    Windows are half-open and sorted by center. Two windows match if their ranges of passage starts overlap and
    their ranges of passage ends overlap. Every window matches itself.
    """
    first_indices = np.searchsorted(centers, starts)
    counts = np.searchsorted(centers, ends) - first_indices
    for batch in chunk_by_weight(counts, PAIRS_PER_BATCH):
        left = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        right = expand_ranges(first_indices[batch], counts[batch])
        is_mutual = (starts[right] <= centers[left]) & (centers[left] < ends[right])
        left, right = left[is_mutual], right[is_mutual]
        overlap_starts = np.maximum(starts[left], starts[right])
        overlap_ends = np.minimum(ends[left], ends[right])
        is_wide_enough = overlap_ends - overlap_starts >= width
        yield left[is_wide_enough], right[is_wide_enough], overlap_starts[
            is_wide_enough
        ], overlap_ends[is_wide_enough]


def _nearest_smaller(
    values: np.ndarray, query_indices: np.ndarray, step: int
) -> np.ndarray:
    """For each query index, find the index of the nearest smaller value in direction `step` by pointer jumping."""
    pointers = np.arange(len(values)) + step
    pending = query_indices
    while len(pending := pending[values[pointers[pending]] > values[pending]]):
        pointers[pending] = pointers[pointers[pending]]
    return pointers[query_indices]
