import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    edited,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from tests.support import get_executed_plan
from vaultloom.llm import queries
from vaultloom.llm.license_notices import NOTICES
from vaultloom.llm.licenses import (
    CHUNK_SHINGLES,
    choose_banding,
    min_jaccard_similarity,
    scan_licenses,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("size", range(1, CHUNK_SHINGLES + 1))
def test_lsh_banding_meets_target_collision_probability_for_every_chunk_size(size):
    similarity = min_jaccard_similarity(size, 0.8)
    assert (
        choose_banding(similarity, 0.9999).collision_probability(similarity) >= 0.9999
    )


def test_detects_every_notice_regardless_of_window_alignment(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    cases = [
        *enumerate(notices),
        *((n, ("All-Rights-Reserved", "ALL rights\nreserved!")) for n in range(40)),
    ]
    texts = [
        f"{generate_text(n, n % 40)} {text} {generate_text(n, 9 * (len(text) > 20))}"
        for n, (_, text) in cases
    ]
    assert collect_by_id(scan_licenses(create_docs(spark, texts)), "licenses") == {
        doc_id: [name] for doc_id, (_, (name, _)) in enumerate(cases)
    }


def test_matches_by_containment_and_finds_no_license_in_edge_case_texts(spark):
    template = generate_text(0, 32)
    texts = [
        edited(template, 10),
        edited(template, 5, 15, 25),
        f"{generate_text(1, 100_000)} {template}",
        *EDGE_CASE_TEXTS,
    ]
    results = sorted(
        scan_licenses(
            create_docs(spark, texts), {"own": [template], "twin": [template]}
        ).collect()
    )
    assert [row[1:] for row in results[:3]] == [
        (["own", "twin"], "own", 0.9),
        ([], None, None),
        (["own", "twin"], "own", 1.0),
    ]
    assert [row[1:] for row in results[3:]] == [([], None, None)] * len(EDGE_CASE_TEXTS)


def test_assigns_licenses_to_rows_with_duplicate_or_null_ids(spark):
    two_notices = "Released under the MIT License. All rights reserved."
    docs = create_docs_with_ids(
        spark,
        [
            (1, two_notices),
            (1, two_notices),
            (None, "Licensed under CC BY-NC 4.0."),
            (2, "Licensed under nothing."),
        ],
    )
    results = scan_licenses(
        with_conflicting_columns(docs, "license", "words", "window")
    ).collect()
    expected = {
        (1, "All-Rights-Reserved", "MIT"): 2,
        (None, "CC-BY-NC-4.0"): 1,
        (2,): 1,
    }
    assert Counter((row.doc_id, *row.licenses) for row in results) == expected


def test_handles_empty_input_and_rejects_template_shorter_than_shingle(spark):
    assert scan_licenses(create_docs(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_docs(spark, []), {"short": ["MIT License"]})


def test_job_matches_brute_force_without_python_udfs(spark, medium_folder):
    templates = [
        (name, shingles(text)) for name, texts in NOTICES.items() for text in texts
    ]
    expected = {}
    for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist():
        doc_shingles = shingles(row["text"])
        missing_ratio, name = min(
            (len(template_shingles - doc_shingles) / len(template_shingles), name)
            for name, template_shingles in templates
        )
        expected[row["doc_id"]] = name if missing_ratio <= 0.2 else None
    result_df = queries.document_licenses(spark, medium_folder)
    assert collect_by_id(result_df, "license") == expected and any(expected.values())
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(result_df))
