import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    with_conflicting_columns,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from vaultloom.llm import queries
from vaultloom.llm.language import identify_language, train_language_model
from vaultloom.llm.lattice import Lattice, Vocabulary
from vaultloom.llm.tokens import get_vocabulary_path

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": "sk ar th ulf str ing".split(),
    "south": "la mé ño ci ue ra".split(),
}
PIECES = [b"ab", b"aba", b" a", b"ba", b" abab", "é".encode()]
WORDS = ["abab", "a", "ababa", "béb", "zz"]


def enumerate_segmentations(text):
    if not text:
        yield []
    for token_id, piece in enumerate(
        [*(bytes([value]) for value in range(256)), *PIECES]
    ):
        if text.startswith(piece):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def train_model(spark, rows, **options):
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    return train_language_model(
        labelled_df, get_vocabulary_path(queries.LANGUAGE_VOCABULARY), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    return train_model(
        spark,
        [*rows, (None, "unlabelled"), ("north", None), ("never written", None)],
        texts_per_language=30,
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(256 + len(PIECES)), 2).T
    lattice = Lattice(pa.array(WORDS), Vocabulary.of(PIECES))
    weights = np.arange(1.0, len(WORDS) + 1)
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, weight in zip(WORDS, weights):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(
            sum(
                probabilities[segmentation].prod(axis=0)
                for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            np.add.at(
                counts,
                segmentation,
                weight * probabilities[segmentation, 0].prod() / likelihoods[-1][0],
            )
    assert np.allclose(lattice.log_likelihoods(probabilities), np.log(likelihoods))
    assert np.allclose(lattice.expected_counts(probabilities[:, 0], weights), counts)


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    north, south = (
        generate_text(99, 50, syllables) for syllables in SYLLABLES.values()
    )
    texts = [
        north,
        south.upper(),
        f"{north} " * 500 + f"{south} " * 5000,
        "lamé" * 100_000,
        None,
        "",
        "12 !? ́",
    ]
    predictions = sorted(
        identify_language(
            with_conflicting_columns(create_docs(spark, texts), "score", "lang"), model
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "north",
        "south",
        "south",
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score, 3) for row in predictions] == [1, 1, 1, 1, 0, 0, 0]


def test_unseen_language_has_zero_familiarity(spark, model):
    north, south = (
        generate_text(99, 50, syllables) for syllables in SYLLABLES.values()
    )
    unseen = generate_text(1, 50, "zy wo ky bo xy dov".split())
    texts = [
        north,
        south,
        f"{north} {south}",
        f"{north} по-русски",
        unseen,
        "Это другой язык",
        "日本語の文章",
        "12",
        None,
    ]
    predictions = sorted(
        identify_language(
            with_conflicting_columns(create_docs(spark, texts), "familiarity"), model
        ).collect()
    )
    assert [round(row.familiarity, 3) for row in predictions] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_ties_resolve_to_first_language_for_every_row(spark):
    tied_model = train_model(
        spark, [("south", generate_text(0, 40)), ("north", generate_text(0, 40))]
    )
    predictions = identify_language(
        create_docs_with_ids(spark, [(1, "bade"), (1, "bade"), (None, "日本語")]),
        tied_model,
    ).collect()
    assert [(row.lang_pred, math.isclose(row.score, 0.5)) for row in predictions] == [
        ("north", True)
    ] * 3


def test_duplicate_texts_do_not_skew_training_sample(spark):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    baseline, with_duplicates = (
        train_model(spark, rows + rows[:1] * n_copies, texts_per_language=20)
        for n_copies in (0, 3000)
    )
    assert with_duplicates.languages == ["north", "south"] and np.array_equal(
        with_duplicates.probabilities, baseline.probabilities
    )


def test_handles_empty_inputs(spark, model):
    assert identify_language(create_docs(spark, []), model).collect() == []
    assert collect_by_id(
        identify_language(create_docs(spark, ["words"]), train_model(spark, [])),
        "lang_pred",
    ) == {0: "und"}


def test_job_is_accurate_on_held_out_documents(spark, medium_folder):
    labels = collect_by_id(
        queries.read_table(spark, medium_folder, "documents"), "lang"
    )
    predictions = queries.document_languages(spark, medium_folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert (
        np.mean([row.familiarity > 0.5 for row in predictions if row.held_out]) > 0.99
    )


def test_job_excludes_held_out_documents_from_training(spark):
    rows = [
        (
            doc_id,
            "secret" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "open",
            generate_text(doc_id, 9),
        )
        for doc_id in range(40)
    ]
    assert queries.language_model(
        spark.createDataFrame(rows, "doc_id long, lang string, text string")
    ).languages == ["open"]
