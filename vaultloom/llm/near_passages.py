"""Task-local comparison of shingle sequences to find near-duplicate passages of any length.

A target passage duplicates a source passage if the latter contains its first and last shingle and the Jaccard
similarity of their shingle sets meets the threshold. If the source passage is below the minimum length, the shortfall
counts as non-matching shingles.
"""

import numpy as np

from vaultloom.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    lengths_to_offsets,
    expand_ranges,
    permute_hashes,
)
from vaultloom.llm.compact_windows import PassageDedupConfig

# Floating-point tolerance, so that rounding cannot reject a passage exactly at the similarity threshold.
_EPSILON = 1e-7
# Probes are selected iteratively, taking up to about 1 / PROBE_STEP of the candidate shingles each time.
PROBE_STEP = 12


def find_repeated_spans(
    target: np.ndarray, source: np.ndarray, config: PassageDedupConfig
) -> list[tuple[int, int]]:
    """Return half-open spans that together cover every passage of `target` that duplicates one in `source`."""
    if source.tobytes().find(target.tobytes()) % target.itemsize == 0:
        return [(0, len(target))]
    order = np.argsort(source, kind="stable")
    sorted_source = source[order]
    lows = sorted_source.searchsorted(target)
    highs = sorted_source.searchsorted(target, "right")
    n_matches = highs - lows
    is_shared = n_matches > 0
    shared_positions = np.flatnonzero(is_shared)
    if (
        not len(shared_positions)
        or shared_positions[-1] + 1 - shared_positions[0] < config.n_shingles
    ):
        return []
    previous = find_previous_occurrences(target)
    starts, limits = _find_candidate_passages(is_shared, previous < 0, config)
    if not len(starts):
        return []

    # Extending both passages by the same shingle never lowers similarity, so only try boundaries where they diverge.
    n_bigram_matches = _count_occurrences(
        target[:-1] * GOLDEN_RATIO_64 + target[1:],
        source[:-1] * GOLDEN_RATIO_64 + source[1:],
    )
    differs = target[1:] != target[:-1]
    is_start = is_shared & np.append(True, differs & (n_matches[1:] > n_bigram_matches))
    all_ends = 1 + np.flatnonzero(
        is_shared & np.append(differs & (n_matches[:-1] > n_bigram_matches), True)
    )
    starts, limits = starts[is_start[starts]], limits[is_start[starts]]

    # The source passage spans everything between the two boundary shingles, including shingles not in the target.
    source_previous = find_previous_occurrences(source)
    earliest = order.take(lows, mode="clip")
    latest = order[highs - 1]
    is_source_only = source_previous < 0
    is_source_only[earliest[shared_positions]] = False
    n_source_only = lengths_to_offsets(is_source_only)
    n_at_earliest = n_source_only[earliest]
    n_at_latest = n_source_only[latest]
    prefix_scores = _cumulative_overlap_score(is_shared, previous < 0, config)
    spans = []
    covered_end = 0
    # In repetitive text, many passages have the same shingle set. Cache rejections by the sum of the set's hashes.
    hashes = permute_hashes(target.astype(np.uint64))
    rejected_sets = set()
    rejected_passages = set()
    for start, limit in zip(starts.tolist(), limits.tolist()):
        if limit <= covered_end:
            continue
        ends = all_ends[
            slice(
                *all_ends.searchsorted(
                    [max(start + config.n_shingles, covered_end + 1), limit + 1]
                )
            )
        ]
        n_between = np.maximum(
            n_at_earliest[ends - 1] - n_at_latest[start],
            n_at_earliest[start] - n_at_latest[ends - 1],
        )
        penalties = config.similarity * np.maximum(n_between, 0) - _EPSILON
        is_candidate = prefix_scores[ends] - prefix_scores[start] >= penalties
        if not is_candidate.any():
            continue
        ends, penalties = ends[is_candidate], penalties[is_candidate]
        limit = ends[-1]
        is_new = previous[start:limit] < start
        sizes, n_shared = (
            mask.cumsum()[ends - start - 1]
            for mask in (is_new, is_new & is_shared[start:limit])
        )
        is_candidate = n_shared - config.similarity * sizes >= penalties
        if not is_candidate.any():
            continue
        ends, sizes = ends[is_candidate][::-1], sizes[is_candidate][::-1]
        first_positions = start + np.flatnonzero(is_new)
        for end, size, digest in zip(
            ends.tolist(),
            sizes.tolist(),
            hashes[first_positions].cumsum()[sizes - 1].tolist(),
        ):
            if (
                digest in rejected_sets
                or (digest, *(boundaries := (target[start], target[end - 1])))
                in rejected_passages
            ):
                continue
            in_passage = np.zeros(len(source), bool)
            in_passage[
                order[
                    expand_ranges(
                        lows[first_positions[:size]], n_matches[first_positions[:size]]
                    )
                ]
            ] = True
            if _has_similar_passage(
                source, source_previous, in_passage, boundaries, size, config
            ):
                spans.append((start, end))
                covered_end = end
                break
            rejected_passages.add((digest, *boundaries))
            if size < end - start and not _has_similar_passage(
                source, source_previous, in_passage, (), size, config
            ):
                rejected_sets.add(digest)
    return spans


def probes(
    target: np.ndarray,
    frequencies: np.ndarray,
    is_removed: np.ndarray,
    config: PassageDedupConfig,
) -> np.ndarray:
    """Select rare shingles such that a source must contain one to remove a word not yet marked in `is_removed`.

    `frequencies` is 0 for shingles that occur in no earlier document. Probes are added until the remaining shingles
    cannot form a duplicate passage.
    """
    is_remaining = frequencies > 0
    previous = find_previous_occurrences(target)
    n_retained = lengths_to_offsets(~is_removed)
    while True:
        starts, ends = _find_maximal_passages(is_remaining, previous, config)
        has_retained_words = (
            n_retained[ends + config.shingle_words - 1] > n_retained[starts]
        )
        if not has_retained_words.any():
            return np.unique(target[(frequencies > 0) & ~is_remaining])
        starts, ends = merge_spans(starts[has_retained_words], ends[has_retained_words])
        positions = expand_ranges(starts, ends - starts)
        positions = positions[is_remaining[positions]]
        is_fully_removed = (
            n_retained[positions + config.shingle_words] == n_retained[positions]
        )
        rarest = positions[
            np.lexsort((is_fully_removed, frequencies[positions]))[
                : 1 + len(positions) // PROBE_STEP
            ]
        ]
        is_remaining &= ~np.isin(
            target, target[rarest[frequencies[rarest] < 2 * frequencies[rarest[0]]]]
        )


def may_repeat(
    target: np.ndarray, is_known: np.ndarray, config: PassageDedupConfig
) -> bool:
    """Return whether the known shingles could form a duplicate passage."""
    known_positions = np.flatnonzero(is_known)
    if (
        not len(known_positions)
        or known_positions[-1] + 1 - known_positions[0] < config.n_shingles
    ):
        return False
    return (
        len(
            _find_maximal_passages(is_known, find_previous_occurrences(target), config)[
                0
            ]
        )
        > 0
    )


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    duplicates = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous = np.full(len(values), -1)
    previous[order[duplicates + 1]] = order[duplicates]
    return previous


def _cumulative_overlap_score(
    is_shared: np.ndarray, is_first: np.ndarray, config: PassageDedupConfig
) -> np.ndarray:
    """Return a prefix sum with no net decrease over any span in which enough distinct shingles are shared."""
    return (1 - config.similarity) * lengths_to_offsets(
        is_shared
    ) - config.similarity * lengths_to_offsets(is_first & ~is_shared)


def _find_candidate_passages(
    is_shared: np.ndarray, is_first: np.ndarray, config: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and furthest end of each passage bounded by shared shingles that may meet the threshold."""
    prefix_scores = _cumulative_overlap_score(is_shared, is_first, config)
    starts = np.flatnonzero(is_shared)
    suffix_max = np.maximum.accumulate(prefix_scores[starts[::-1] + 1])
    ends = (
        1
        + starts[
            len(starts)
            - 1
            - np.searchsorted(suffix_max, prefix_scores[starts] - _EPSILON)
        ]
    )
    is_long_enough = ends - starts >= config.n_shingles
    return starts[is_long_enough], ends[is_long_enough]


def _find_maximal_passages(
    is_shared: np.ndarray, previous: np.ndarray, config: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate passages that start a run of shared shingles, checked against their exact shingle sets.

    Together they cover every possible duplicate passage.
    """
    starts, ends = _find_candidate_passages(is_shared, previous < 0, config)
    is_run_start = (starts == 0) | ~is_shared[starts - 1]
    starts = starts[is_run_start]
    ends = ends[is_run_start]
    if (previous >= 0).any():
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            is_new = previous[start:end] < start
            is_known = is_shared[start:end]
            meets_threshold = (
                is_new & is_known
            ).cumsum() >= config.similarity * is_new.cumsum() - _EPSILON
            ends[i] = end - (meets_threshold & is_known)[::-1].argmax()
            if not is_shared[ends[i] :].any():
                starts, ends = starts[: i + 1], ends[: i + 1]
                break
    is_long_enough = ends - starts >= config.n_shingles
    return starts[is_long_enough], ends[is_long_enough]


def _has_similar_passage(
    source: np.ndarray,
    previous: np.ndarray,
    is_shared: np.ndarray,
    boundaries: tuple,
    size: int,
    config: PassageDedupConfig,
) -> bool:
    """Return whether a source span is similar to a passage of `size` distinct shingles and has its `boundaries`."""
    prefix_scores = lengths_to_offsets(
        is_shared
    ) - config.similarity * lengths_to_offsets((previous < 0) & ~is_shared)
    starts = np.flatnonzero(is_shared & np.append(True, ~is_shared[:-1]))
    upper_bounds = (
        np.maximum.accumulate(prefix_scores[::-1])[::-1][starts] - prefix_scores[starts]
    )
    boundary_positions = [np.flatnonzero(source == boundary) for boundary in boundaries]
    last_start = min(
        (positions[-1] for positions in boundary_positions), default=len(source)
    )
    for start in starts[
        (upper_bounds >= config.similarity * size - _EPSILON) & (starts <= last_start)
    ].tolist():
        is_new = previous[start:] < start
        min_length = (
            1
            + max(
                (
                    positions[positions.searchsorted(start)]
                    for positions in boundary_positions
                ),
                default=start,
            )
            - start
        )
        n_shared = (is_new & is_shared[start:]).cumsum()[min_length - 1 :]
        n_source_only = (is_new & ~is_shared[start:]).cumsum()[min_length - 1 :]
        n_missing = np.maximum(
            config.n_shingles - np.arange(min_length, len(is_new) + 1), 0
        )
        if (
            n_shared
            >= config.similarity * (size + n_source_only + n_missing) - _EPSILON
        ).any():
            return True
    return False


def _count_occurrences(queries: np.ndarray, values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.searchsorted(sorted_values, queries, "right") - np.searchsorted(
        sorted_values, queries
    )
