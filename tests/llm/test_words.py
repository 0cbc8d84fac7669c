import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from vaultloom.llm.arrays import merge_spans, window_hashes, window_minima
from vaultloom.llm.words import (
    LETTERS,
    NOT_SPACE,
    WordCache,
    fold_case,
    to_flat_bytes,
    split_words,
)

hypothesis_settings = settings(deadline=None, derandomize=True, max_examples=60)


def split_texts_into_words(texts, char_class=NOT_SPACE):
    return split_words(
        *to_flat_bytes(pa.array(["skipped", *texts], pa.string())[1:]), char_class
    )


@hypothesis_settings
@given(st.lists(st.none() | st.text()), st.sampled_from([LETTERS, NOT_SPACE]))
def test_split_words_matches_regex(texts, char_class):
    words = split_texts_into_words(texts, char_class)
    expected = [regex.findall(f"{char_class}+", text or "") for text in texts]
    strings = words.strings(np.arange(len(words.starts))).to_pylist()
    assert strings == [word for matches in expected for word in matches]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


def test_fold_case_preserves_byte_offsets():
    data, _ = to_flat_bytes(pa.array(["ÉCOLE Straße ΣΟΦΊΑ МИР İ 語"]))
    assert fold_case(data).tobytes().decode() == "école strasse σοφία мир İ 語"


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_window_hashes_and_minima_match_slices(values, width):
    windows = [
        tuple(values[pos : pos + width]) for pos in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_word_cache_computes_each_word_once_until_full():
    computed = []

    def track_computed(words):
        computed.extend(words.to_pylist())
        return words

    cache = WordCache(track_computed, capacity=2)
    for text in ("a b a", "b c", "a"):
        assert cache(split_texts_into_words([text])).to_pylist() == text.split()
    assert sorted(computed) == ["a", "a", "b", "c"]
