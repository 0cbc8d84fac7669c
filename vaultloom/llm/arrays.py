"""Array steps that several operators take inside their tasks."""

from collections.abc import Iterator

import numpy as np

# An odd 64-bit multiplier with evenly spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch in which none of the columns changes."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`. A heavier item gets a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as spans that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > reach[:-1]
    return starts[is_first], reach[np.roll(is_first, -1)]


def permute_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """One of a family of permutations of the unsigned 64-bit numbers."""
    mixed = hashes * np.uint64(pow(int(GOLDEN_RATIO_64), 2 * seed + 1, 1 << 64))
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO_64
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, in a logarithmic number of passes."""
    for step in _doubling_steps(width):
        rest = hashes[step:]
        hashes = hashes[:-step] * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(2 * step + 1)
        hashes += rest
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, in a logarithmic number of passes."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step
