import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    edited,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from vaultloom.llm import components, queries
from vaultloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_component_labels(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def test_fingerprints_and_groups_match_brute_force(spark):
    original = generate_text(0, 600)
    texts = [
        *(edited(original, n, 7 * n) for n in range(40)),
        original.upper(),
        "Two words",
        "two\fWORDS",
        generate_text(1, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    actual = sorted(near_duplicate_groups(create_docs(spark, texts)).collect())
    fingerprints = [reference_simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert [row.component_id for row in actual] == reference_component_labels(
        fingerprints, 2
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(2, 4096), (2, 60), (3, 4096), (0, 4096)]
)
def test_components_of_dense_fingerprint_clusters_match_brute_force(
    spark, monkeypatch, max_distance, cell_size
):
    monkeypatch.setattr(components, "BLOCK_LINKS", 500)
    rng, fingerprints = random.Random(max_distance), [2**64 - 12345]
    while len(set(fingerprints)) < 400:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    nodes = spark.createDataFrame(
        list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())),
        "node long, fingerprint long",
    )
    parents = collect_by_id(
        components.connected_components(
            fingerprint_links(nodes, max_distance, cell_size)
        ),
        "parent",
        "node",
    )
    assert [
        parents.get(n, n) for n in range(len(fingerprints))
    ] == reference_component_labels(fingerprints, max_distance)


def test_keeps_one_row_per_group_and_preserves_columns(spark, at_any_size):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    rows = [
        (1, first),
        (1, first),
        *((n, first) for n in range(10, 400)),
        (5, second),
        (None, second),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        create_docs_with_ids(spark, rows), "fingerprint", "component_id", "stays"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(1, first), (5, second), (None, second), (6, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_folder):
    documents = pq.read_table(f"{medium_folder}/documents.parquet").sort_by("doc_id")
    ids = documents["doc_id"].to_pylist()
    fingerprints = [reference_simhash(text) for text in documents["text"].to_pylist()]
    expected = [
        (doc_id, f"{value:016x}", ids[label])
        for doc_id, value, label in zip(
            ids, fingerprints, reference_component_labels(fingerprints, 2)
        )
    ]
    assert (
        sorted(queries.near_duplicate_documents(spark, medium_folder).collect())
        == expected
    )
