"""Vectorized word tokenization over flat text buffers, avoiding a Python object per word."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from vaultloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    expand_ranges,
    permute_hashes,
)

# Regex character classes that define word characters.
NOT_ASCII_SPACE = r"[^\x20\x09-\x0D]"
NOT_SPACE = r"\S"
LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# Approximate amount of text a task processes at a time. A larger document is processed whole.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, as ordered byte ranges of `data`. `text_offsets[i]` indexes text i's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.text_offsets)

    def strings(self, indices: np.ndarray) -> pa.LargeStringArray:
        lengths = self.ends[indices] - self.starts[indices]
        return from_flat_bytes(
            self.data[expand_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
            pa.large_string(),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = sliding_byte_view(np.append(self.data, np.zeros(8, np.uint8)), "<u8")
        lengths = self.ends - self.starts
        hashes = permute_hashes(
            blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_blocks)
        block_offsets = 8 * expand_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = blocks[
            self.starts[word_indices] + block_offsets
        ] & _LOW_BYTE_MASKS.take(lengths[word_indices] - block_offsets, mode="clip")
        block_hashes = permute_hashes(
            permute_hashes(tail_blocks) + block_offsets.view(np.uint64)
        )
        hashes[long_indices] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return permute_hashes(hashes + lengths.view(np.uint64))


class WordCache:
    """Memoizes an expensive per-word function by 64-bit word hash. The cache is cleared once it exceeds capacity."""

    def __init__(
        self, compute: Callable[[pa.LargeStringArray], pa.Array], capacity: int
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._forget()

    def __call__(self, words: WordSpans) -> pa.Array:
        if len(self._known) > self._capacity:
            self._forget()
        hashes = words.hashes()
        cache_indices = self._known.get_indexer(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            cache_indices[misses] = len(self._known) + inverse
            self._values = pa.concat_arrays(
                [self._values, self._compute(words.strings(misses[first_indices]))]
            )
            self._known = self._known.append(pd.Index(new_hashes))
        return self._values.take(cache_indices)

    def _forget(self) -> None:
        self._known = pd.Index([], np.uint64)
        self._values = self._compute(pa.array([], pa.large_string()))


def iter_text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the `text` column in each."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], max_bytes):
            yield batch[chunk]


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view in which element i is the `dtype` value starting at byte i."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=1
    )


def split_words(data: np.ndarray, offsets: np.ndarray, characters: str) -> WordSpans:
    """Tokenize texts into maximal runs of the given character class."""
    return split_words_by_mask(data, offsets, char_class_mask(data, characters))


def split_words_by_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    apart: np.ndarray | None = None,
) -> WordSpans:
    """Tokenize each text into maximal runs of bytes set in `word_mask`. `apart[i]` forces a boundary after byte i."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    if apart is not None:
        continues_word[1:-1] &= ~apart
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate_bytes(data, bytes(value in members for value in range(256))).view(
        bool
    )


def char_class_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a character in the given class."""
    table = _build_char_class_table(characters)
    mask = translate_bytes(data, table[:256].tobytes()).view(bool)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[lead_positions] >= 0xE0).astype(np.int8)
        + (data[lead_positions] >= 0xF0)
    )
    for width in (2, 3, 4):
        positions = lead_positions[
            (widths == width) & (lead_positions + width <= len(data))
        ]
        in_class = table.take(_decode_code_points(data, positions, width), mode="clip")
        for byte_offset in range(width):
            mask[positions + byte_offset] = in_class
    return mask


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return translate_bytes(data, bytes(range(256)).lower())


def fold_case(data: np.ndarray) -> np.ndarray:
    """Case-fold Latin, Greek, Cyrillic and Armenian letters where doing so preserves byte offsets."""
    folded = ascii_lower(data)
    positions = np.flatnonzero(data[:-1] & 0xE0 == 0xC0)
    folded[positions], folded[positions + 1] = _build_two_byte_fold_table()[
        _decode_code_points(data, positions, 2)
    ].T
    return folded


def _decode_code_points(
    data: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    code_points = data[positions].astype(np.int32) & (0x7F >> width)
    for byte_offset in range(1, width):
        code_points = code_points << 6 | data[positions + byte_offset] & 0x3F
    return code_points


@cache
def _build_char_class_table(characters: str) -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_characters), bool)
    for match in regex.finditer(f"{characters}+", all_characters):
        table[match.start() : match.end()] = True
    return table


@cache
def _build_two_byte_fold_table() -> np.ndarray:
    table = np.zeros((0x800, 2), np.uint8)
    for code_point in range(0x80, 0x800):
        folded = chr(code_point).casefold().encode()
        table[code_point] = list(
            folded if len(folded) == 2 else chr(code_point).encode()
        )
    return table
