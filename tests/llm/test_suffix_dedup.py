import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from vaultloom.llm import queries, suffix_dedup
from vaultloom.llm.suffix_dedup import remove_repeated_bytes
from vaultloom.llm.suffix_sort import multikey_quicksort


def brute_force_dedup(texts, length):
    """For each text, yield its byte length, removed byte count, removed span count and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + length])
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    for text in encoded:
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                is_removed[pos : pos + length] = True
        n_spans = np.count_nonzero(np.diff(is_removed.astype(int), prepend=0) == 1)
        yield len(text), int(is_removed.sum()), n_spans, np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_matches_brute_force(spark, texts, length, **options):
    rows = remove_repeated_bytes(create_docs(spark, texts), length, **options).collect()
    actual = [
        (row.n_bytes, row.n_removed, len(row.removed_spans), row.kept)
        for row in sorted(rows)
    ]
    assert actual == list(brute_force_dedup(texts, length))


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a" * 9, b"ab"]), min_size=30, max_size=80
    ),
    st.integers(1, 30),
)
def test_multikey_quicksort_ranks_suffixes_by_prefix(parts, length):
    text = b"".join(parts)
    prefixes = [text[pos : pos + length] for pos in range(len(text) - length + 1)]
    ranks = multikey_quicksort(
        np.frombuffer(text, np.uint8),
        np.arange(len(prefixes)),
        np.zeros(len(prefixes), int),
        length,
    )
    assert ranks.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


def test_handles_duplicates_near_min_length_and_edge_case_texts(spark):
    shared = generate_text(0, 400, ["ab", "cd", "ef", "gh", "ij"])
    texts = [
        *(
            f"{generate_text(n, 80)}{delimiter}{shared[500 * k :][: 399 + k]}{delimiter}"
            for k in range(3)
            for n, delimiter in ((k + 1, "<"), (k + 5, ">"))
        ),
        "é" * 200,
        "ü" * 201,
        "z" * 401,
        "la " * 100_000,
        f"{generate_text(9, 90)} {generate_text(10, 20)} {generate_text(9, 90)}",
        generate_text(11, 9000),
        generate_text(11, 9000)[15_000:20_000],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [9, 14])
def test_handles_two_letter_alphabet_with_many_small_buckets(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 10 * length)))
        for _ in range(length * 3)
    ]
    assert_matches_brute_force(spark, texts, length, runs_per_bucket=16)


def test_skewed_anchor_is_split_and_compared_across_bucket_boundaries(
    spark, monkeypatch
):
    splitters = []
    sample_splitters = suffix_dedup._sampled_splitters
    monkeypatch.setattr(
        suffix_dedup,
        "_sampled_splitters",
        lambda *args: splitters.append(sample_splitters(*args)) or splitters[0],
    )
    rng = random.Random(0)
    passage = generate_text(0, 20)[:52]
    texts = [
        "".join([*rng.choices("xyz", k=20), passage, *rng.choices("xyz", k=20)])
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, 60, runs_per_bucket=32)
    assert len(splitters[0].split_keys)


def test_counts_every_row_as_an_occurrence_regardless_of_id_and_columns(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    docs = create_docs_with_ids(
        spark, [(1, first), (1, first), (1, second), (None, third), (2, third)]
    )
    actual = remove_repeated_bytes(
        with_conflicting_columns(docs, "kept", "n_bytes")
    ).collect()
    expected = [(1, b""), (1, b""), (1, second.encode()), (None, b""), (2, b"")]
    assert Counter((row.doc_id, row.kept) for row in actual) == Counter(expected)
    assert {(row.spans, row["odd.name"]) for row in actual} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_docs(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_folder):
    texts = (
        pq.read_table(f"{small_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (*stats, hashlib.sha256(remaining_bytes).hexdigest())
        for *stats, remaining_bytes in brute_force_dedup(texts, 400)
    ]
    assert [
        row[1:]
        for row in sorted(queries.repeated_bytes_removed(spark, small_folder).collect())
    ] == expected
    assert any(stats[1] for stats in expected)
