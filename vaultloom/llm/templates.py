"""Executor-side steps of decontamination: converting text to templates and validating slot substitutions."""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from vaultloom.llm.arrays import lengths_to_offsets, window_hashes
from vaultloom.llm.words import (
    LETTERS_AND_DIGITS,
    WordSpans,
    byte_membership_mask,
    char_class_mask,
    fold_case,
    to_flat_bytes,
    split_words_by_mask,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
# Matching this fraction of an item counts as contamination, regardless of the number of tokens matched.
SHORT_ITEM_MATCH_RATIO = 0.8

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Slashes separate spellings of the same unit.
UNIT_WORDS = """
    mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
    m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yd/yard/yards
    mi/mile/miles mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms ton/tons/tonne/tonnes oz/ounce/ounces
    lb/lbs/pound/pounds ml/milliliter/milliliters/millilitre/millilitres l/liter/liters/litre/litres cup/cups
    pint/pints gallon/gallons sec/second/seconds min/minute/minutes h/hr/hrs/hour/hours day/days week/weeks
    month/months year/years mph kph/kmh cent/cents usd/dollar/dollars eur/euro/euros yen rupee/rupees percent
    degree/degrees
""".split()
# Common English sentence starters, which are not treated as names even when capitalized.
SENTENCE_START_WORDS = """
    a after all an and are as at before but by calculate can compute did do does during each every find for from given
    he her his how i if in is it its let my no now of on or our she since so solve suppose that the their then there
    these they this those to today was we were what when where which while who why will with yesterday you your
""".split()


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a text.

    Windows contain `window` tokens, or the whole item if it is shorter. Items with fewer than `min_item_tokens` are
    too generic and never match. A verbatim match requires `enough_tokens` tokens or 80% of the item, whichever is
    smaller. A match with different slot values must also cover the fraction `template_share` of the item.
    """

    window: int = 8
    min_item_tokens: int = 4
    enough_tokens: int = 13
    template_share: float = 0.5


@dataclass(frozen=True)
class Tokens:
    """Case-folded hash and kind of each token in a batch of texts. The tokens of text i start at `offsets[i]`."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def window_keys(self, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield window hashes at three masking levels: unmasked, numbers and units masked, and names masked too.

        Names are detected by capitalization alone, so copies with different casing are matched by the first two
        levels. Each result pairs the highest masked token kind with the hashes.
        """
        for max_kind in (LITERAL, UNIT, NAME):
            is_slot = (self.kinds > LITERAL) & (self.kinds <= max_kind)
            yield max_kind, window_hashes(
                np.where(is_slot, self.kinds, self.values), width
            )

    def n_slots(self, starts: np.ndarray, width: int, max_kind: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(
            (self.kinds > LITERAL) & (self.kinds <= max_kind)
        )
        return prefix_sums[starts + width] - prefix_sums[starts]


class WindowMatch(NamedTuple):
    """A text window and a benchmark item window with the same template. `kinds` holds the item's token kinds."""

    position: int
    values: bytes
    item_position: int
    item_values: bytes
    kinds: bytes


class Occurrence(NamedTuple):
    is_verbatim: bool
    n_matched: int


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Tokenize texts into words and numbers, keeping digit separators. Units are only recognized after a number."""
    data, offsets = to_flat_bytes(texts)
    words = _split_tokens(data, offsets)
    values, starts = words.hashes(), words.starts
    lexicon, lexicon_kinds, canonical_hashes = _build_lexicon()
    lexicon_indices = lexicon.get_indexer(values)

    was_folded = np.append(data != words.data, False)
    is_capitalized = was_folded[starts] | (
        was_folded[starts + 1] & (data[starts] >= 0xC0)
    )
    is_name = is_capitalized & ~was_folded[words.ends - 1]
    kinds = np.where(
        lexicon_indices >= 0, lexicon_kinds[lexicon_indices], is_name * np.uint8(NAME)
    )
    kinds[byte_membership_mask(data[starts], string.digits.encode())] = NUMBER
    units = np.flatnonzero(kinds == UNIT)
    values[units] = canonical_hashes[lexicon_indices[units]]
    kinds[units[(kinds[units - 1] != NUMBER) | np.isin(units, words.text_offsets)]] = (
        LITERAL
    )
    return Tokens(values, kinds, words.text_offsets)


def find_best_occurrence(
    matches: Iterable[WindowMatch], n_tokens: int, config: MatchConfig
) -> Occurrence | None:
    """Return the best occurrence of an item of `n_tokens` tokens, or None. Prefer verbatim, then the longest."""
    min_tokens = min(config.enough_tokens, math.ceil(SHORT_ITEM_MATCH_RATIO * n_tokens))
    occurrences = []
    for cluster in _cluster_matches(matches, config.window):
        verbatim: set[int] = set()
        matched: dict[int, tuple[int, bytes, bytes]] = {}
        for match in cluster:
            if match.values == match.item_values:
                verbatim.update(
                    range(match.item_position, match.item_position + len(match.kinds))
                )
            for i, kind in enumerate(match.kinds):
                if match.item_position + i not in matched:
                    hash_slice = slice(8 * i, 8 * i + 8)
                    matched[match.item_position + i] = (
                        kind,
                        match.item_values[hash_slice],
                        match.values[hash_slice],
                    )
        if len(matched) >= max(
            min_tokens, config.template_share * n_tokens
        ) and _is_consistent_substitution(set(matched.values())):
            occurrences.append(Occurrence(len(verbatim) == len(matched), len(matched)))
        elif len(verbatim) >= min_tokens:
            occurrences.append(Occurrence(True, len(verbatim)))
    return max(occurrences, default=None)


def _cluster_matches(
    matches: Iterable[WindowMatch], tolerance: int
) -> Iterator[list[WindowMatch]]:
    """Cluster matches by alignment offset. Within a cluster, the offsets with the most matches come first."""
    by_offset = defaultdict(list)
    for match in matches:
        by_offset[match.position - match.item_position].append(match)
    clusters: list[list[int]] = []
    for offset in sorted(by_offset):
        if not clusters or offset - clusters[-1][-1] > tolerance:
            clusters.append([])
        clusters[-1].append(offset)
    for offsets in clusters:
        yield [
            match
            for offset in sorted(offsets, key=lambda offset: -len(by_offset[offset]))
            for match in by_offset[offset]
        ]


def _is_consistent_substitution(substitutions: set[tuple[int, bytes, bytes]]) -> bool:
    """Return whether name and unit substitutions are one-to-one. Numbers are unconstrained."""
    pairs = {(old, new) for kind, old, new in substitutions if kind in (UNIT, NAME)}
    return (
        len(pairs) == len({old for old, _ in pairs}) == len({new for _, new in pairs})
    )


def _split_tokens(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    is_numeric = byte_membership_mask(data, string.digits.encode())
    is_separator = np.zeros(len(data) + 1, bool)
    is_separator[1:-2] = (
        is_numeric[:-2] & byte_membership_mask(data[1:-1], b".,") & is_numeric[2:]
    )
    is_separator[offsets] = is_separator[offsets - 1] = False
    is_numeric |= is_separator[:-1]
    token_mask = char_class_mask(data, LETTERS_AND_DIGITS) | is_numeric
    return split_words_by_mask(
        fold_case(data), offsets, token_mask, apart=is_numeric[1:] != is_numeric[:-1]
    )


@cache
def _build_lexicon() -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return each lexicon word's hash, its token kind, and the hash of its canonical (first listed) spelling."""
    entries = [
        (spelling, kind, spellings.split("/")[0])
        for kind, word_list in (
            (NUMBER, NUMBER_WORDS),
            (UNIT, UNIT_WORDS),
            (LITERAL, SENTENCE_START_WORDS),
        )
        for spellings in word_list
        for spelling in spellings.split("/")
    ]
    spellings, kinds, canonical_forms = zip(*entries)
    hashes, canonical_hashes = (
        _split_tokens(*to_flat_bytes(pa.array(words))).hashes()
        for words in (spellings, canonical_forms)
    )
    return pd.Index(hashes), np.array(kinds, np.uint8), canonical_hashes
