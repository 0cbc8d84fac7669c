"""Executor-side steps of suffix-array deduplication: grouping suffixes into runs and sorting them."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vaultloom.llm.arrays import (
    expand_ranges,
    runs,
    permute_hashes,
    window_hashes,
    window_minima,
)
from vaultloom.llm.words import sliding_byte_view

# Texts are scanned for anchors in chunks that fit in the CPU cache. This also caps the length of a run.
SCAN_CHUNK_BYTES = 1 << 14
# Maximum size of the token buffer at each level of the sort.
MAX_TOKEN_BUFFER_BYTES = 16 << 20


def find_suffix_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Group suffixes of at least `length` bytes into runs of adjacent suffixes with the same anchor.

    A suffix's anchor is its minimizer: the substring of `length // 3` bytes with the smallest hash within its first
    `length` bytes. Suffixes with the same prefix therefore have the same anchor.

    Each run has its `text` index, its `start` offset in that text, `n_suffixes`, and the anchor's hash (`key`) and
    leading bytes (`head`). `repeated` is true if the run contains its anchor more than once, which is the only way
    two suffixes within a run can have the same prefix.
    """
    anchor_bytes = max(1, length // 3)
    n_candidates = length - anchor_bytes + 1
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    n_short = np.minimum(np.diff(offsets), length - 1)
    has_min_length = np.ones(len(data), bool)
    has_min_length[expand_ranges(offsets[1:] - n_short, n_short)] = False

    chunk_results = []
    for base in range(0, max(1, len(data)), SCAN_CHUNK_BYTES):
        is_valid = has_min_length[base : base + SCAN_CHUNK_BYTES]
        hashes = permute_hashes(
            window_hashes(
                padded[base : base + len(is_valid) + length].astype(np.uint64),
                anchor_bytes,
            )
        )
        min_hashes = window_minima(hashes, n_candidates)[:-1]
        starts, sizes = runs(min_hashes, is_valid)
        starts, sizes = starts[is_valid[starts]], sizes[is_valid[starts]]
        candidates = sliding_window_view(hashes, n_candidates)
        keys = min_hashes[starts]
        last_suffixes = starts + sizes - 1
        anchors = starts + candidates[starts].argmin(axis=1)
        is_repeated = (anchors < last_suffixes) | (
            np.count_nonzero(candidates[last_suffixes] == keys[:, None], axis=1) > 1
        )
        chunk_results.append((base + starts, sizes, keys, base + anchors, is_repeated))

    starts, sizes, keys, anchors, is_repeated = map(np.concatenate, zip(*chunk_results))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    anchor_prefixes = sliding_byte_view(padded, ">u8")[anchors] >> np.uint64(
        64 - 8 * min(7, anchor_bytes)
    )
    return {
        "text": text_indices,
        "start": starts - offsets[text_indices],
        "n_suffixes": sizes,
        "key": keys.view(np.int64),
        "head": anchor_prefixes.astype(np.int64),
        "repeated": is_repeated,
    }


def multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Rank suffixes by their first `length` bytes. Ties share the lowest rank.

    `ranks` is an initial, coarser ranking that the result refines. All unresolved partitions are split at once into
    suffixes whose next token is less than, equal to or greater than the pivot's. Only the equal ones advance to the
    following token. Token width grows with depth, since suffixes with a long common prefix rarely diverge.
    """
    ranks, n = ranks.copy(), len(suffixes)
    tied = np.random.default_rng(0).permutation(n)
    pivots, depth = np.empty(n, np.int64), 0
    while depth < length and len(
        tied := tied[np.bincount(ranks[tied], minlength=n)[ranks[tied]] > 1]
    ):
        width = min(
            length - depth,
            8 * max(1, min(depth, MAX_TOKEN_BUFFER_BYTES // (8 * len(tied)))),
        )
        pending = tied
        partitions = ranks[tied]
        tokens = _read_tokens(data, suffixes[tied] + depth, width)
        while len(pending):
            pivots[partitions] = np.arange(len(pending))
            pivot_indices = pivots[partitions]
            mismatches, is_greater = _compare_to_pivots(
                tokens, tokens.take(pivot_indices, axis=0)
            )
            n_greater = np.bincount(
                pivot_indices[mismatches[is_greater]], minlength=len(pending)
            )
            n_less = (
                np.bincount(pivot_indices[mismatches], minlength=len(pending))
                - n_greater
            )
            n_less_equal = (
                np.bincount(pivot_indices, minlength=len(pending)) - n_greater
            )
            ranks[pending] = partitions + n_less[pivot_indices]
            partitions = (
                partitions[mismatches]
                + is_greater * n_less_equal[pivot_indices[mismatches]]
            )
            pending = pending[mismatches]
            tokens = tokens.take(mismatches, axis=0)
        depth += width
    return ranks


def _read_tokens(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Read `width` bytes at each start offset as a zero-padded row of 64-bit words."""
    tokens = sliding_byte_view(data, f"S{width}")[starts].astype(
        f"S{-(-width // 8) * 8}", copy=False
    )
    return tokens.view(np.uint64).reshape(len(starts), -1)


def _compare_to_pivots(
    tokens: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that differ from their pivot, and whether each is lexicographically greater."""
    n_words = tokens.shape[1]
    mismatches = np.flatnonzero(tokens != pivots)
    if n_words > 1:
        mismatches = mismatches[runs(mismatches // n_words)[0]]
    return mismatches // n_words, tokens.take(mismatches).view(">u8") > pivots.take(
        mismatches
    ).view(">u8")
