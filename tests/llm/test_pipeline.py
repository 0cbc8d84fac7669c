import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    with_conflicting_columns,
    create_docs,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(100, 25)
PASSAGE = generate_text(101, 70)


@pytest.fixture
def folder(spark, tmp_path):
    create_docs(spark, [ITEM, None]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = [
        generate_text(0, 80),
        None,
        "123 456",
        generate_text(0, 80),
        f"{generate_text(4, 90)} {PASSAGE}",
        f"{PASSAGE} {generate_text(5, 90)}",
        PASSAGE,
        f"{generate_text(7, 40)} {ITEM}",
        generate_text(8, 30_000),
    ]
    rows = [
        (n, text, "xx" if n % 4 else None, None, text and len(text))
        for n, text in enumerate(texts)
    ]
    docs = input_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA),
        "score",
        "n_removed_words",
        "leaks",
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    ids_by_stage = []
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [0, 0, 3, 4, 5, 6, 7, 8],
        [0, 4, 5, 6, 7, 8],
        [0, 4, 5, 7, 8],
        [0, 4, 5, 8],
    ]
    assert docs.filter("doc_id = 5").first()[:5] == (
        5,
        generate_text(5, 90),
        "xx",
        None,
        len(generate_text(5, 90)),
    )
    assert collect_by_id(packing_stage(spark, docs, folder), "doc_tokens").keys() == {
        0,
        4,
        5,
        8,
    }


def test_drops_documents_in_unknown_languages(spark, folder):
    rows = [(n, generate_text(n, 80), "xx", None, None) for n in range(20)]
    unlabelled = [
        (20, generate_text(20, 80), None, None, None),
        (21, "Это совсем другой язык", None, None, None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows + unlabelled, DOCUMENTS_SCHEMA), folder
    )
    assert sorted(collect_by_id(filtered_df, "text")) == list(range(21))


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_most_sample_documents_are_packed_into_sequences(spark, small_folder):
    n_documents = spark.read.parquet(f"{small_folder}/documents.parquet").count()
    assert (
        0.75 * n_documents
        < len(collect_by_id(corpus_pipeline.run(spark, small_folder), "doc_tokens"))
        < n_documents
    )
