import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    edited,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from vaultloom.llm import decontamination, queries
from vaultloom.llm.decontamination import drop_contaminated, flag_contamination

# Synthetic question written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {5} to the river. "
    "How much further than {1} does {6} walk on the way?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 12, 7, "miles", "miles", "Alice"
)


def benchmark(spark, *texts):
    return create_docs(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_leaks(spark, items, *passages):
    docs = create_docs(
        spark,
        [
            f"{generate_text(100 + i, 20)} {passage} {generate_text(200 + i, 20)}"
            for i, passage in enumerate(passages)
        ],
    )
    results = sorted(flag_contamination(docs, benchmark(spark, *items)).collect())
    assert all(row.contaminated == bool(row.leaks) for row in results)
    return [[(leak.item_id, leak.is_verbatim) for leak in row.leaks] for row in results]


def test_detects_question_variants_only_with_consistent_substitutions(
    spark, at_any_size
):
    leaks = collect_leaks(
        spark,
        [BENCHMARK_ITEM],
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        QUESTION_TEMPLATE.format(
            "Élodie", "Raj", "3.5", "two", "km", "kilometres", "Élodie"
        ),
        QUESTION_TEMPLATE.format("alice", "bob", "1,200", 9, "feet", "feet", "alice"),
        QUESTION_TEMPLATE.format("Carol", "Dan", 3, 2, "km", "km", "Erin"),
        QUESTION_TEMPLATE.format("Carol", "Carol", 3, 2, "km", "km", "Carol"),
        QUESTION_TEMPLATE.format("Carol", "Dan", 3, 2, "km", "hours", "Carol"),
    )
    assert leaks == [[(0, True)], [(0, True)], [(0, False)], [(0, False)], [], [], []]


def test_slot_heavy_windows_count_towards_overlap(spark, at_any_size):
    # Synthetic questions written for this test.
    leaks = collect_leaks(
        spark,
        ["Tom has 3 kg, Ann has 5 kg. How many in all?"],
        "Bob has 4 lb, Sue has 9 lb. How many in all?",
        "Bob has 4 lb, Sue has 9 km. How many in all?",
        "Bob has 4 lb, Sue has 9 lb.",
    )
    assert leaks == [[(0, False)], [], []]


def test_detects_leak_from_common_phrase_combined_with_slot_heavy_windows(spark):
    # Synthetic questions written for this test.
    items = [f"Tom has {n} kg, Ann has 5 kg. How many in all?" for n in range(12)]
    assert collect_leaks(
        spark, items, "Bob has 4 lb, Sue has 9 lb. How many in all?"
    ) == [[(n, False) for n in range(12)]]


def test_leak_requires_minimum_overlap(spark):
    long_item = generate_text(1, 60)
    arithmetic_item = "12 + 7 = 19, 3 x 4 = 12, 40 - 1 = 39"
    words = long_item.split()
    leaks = collect_leaks(
        spark,
        [
            long_item,
            generate_text(2, 5),
            generate_text(3, 3),
            arithmetic_item,
            *EDGE_CASE_TEXTS,
        ],
        edited(long_item, 10, 20, 30, 40, 50),
        " ".join([*words[:12], "inserted", *words[12:24]]),
        " ".join(words[20:33]),
        " ".join(words[20:32]),
        f"{' '.join(words[:9])} {generate_text(4, 99)} {' '.join(words[9:18])}",
        f"{generate_text(5, 100_000)} {generate_text(2, 5)}",
        generate_text(3, 3),
        arithmetic_item,
        "1 + 2 = 3, 5 x 6 = 30, 9 - 2 = 7",
    )
    assert leaks == [
        [(0, True)],
        [(0, True)],
        [(0, True)],
        [],
        [],
        [(1, True)],
        [],
        [(3, True)],
        [],
    ]


def test_common_phrase_counts_towards_overlap_but_generates_no_candidate_pairs(
    spark, at_any_size, monkeypatch
):
    common_prefix = generate_text(1, 11)
    items = [f"{common_prefix} {generate_text(10 + i, 9)}" for i in range(60)]
    at_threshold, below_threshold = (
        " ".join(items[7].split()[:n_words]) for n_words in (13, 12)
    )
    captured_hits = []
    original_leaks = decontamination._leaks
    monkeypatch.setattr(
        decontamination,
        "_leaks",
        lambda hits, rules: captured_hits.append(hits) or original_leaks(hits, rules),
    )
    leaks = collect_leaks(
        spark, items, items[3], at_threshold, below_threshold, *[common_prefix] * 80
    )
    assert leaks == [[(3, True)], [(7, True)], *[[]] * 81]
    assert sorted(
        captured_hits[0].select("doc_id", "item_id").distinct().collect()
    ) == [(0, 3), (1, 7), (2, 7)]


def test_reports_every_id_of_duplicate_benchmark_item(spark):
    item_ids = [None, *range(20)]
    items = create_docs_with_ids(
        spark, [(item_id, BENCHMARK_ITEM) for item_id in item_ids]
    ).withColumnRenamed("doc_id", "item_id")
    (result,) = flag_contamination(
        create_docs(spark, [BENCHMARK_ITEM]), items
    ).collect()
    assert [
        (leak.item_id, leak.n_matched == leak.n_tokens) for leak in result.leaks
    ] == [(item_id, True) for item_id in item_ids]


def test_preserves_clean_rows_regardless_of_ids_and_column_names(spark, at_any_size):
    clean_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = with_conflicting_columns(
        create_docs_with_ids(
            spark,
            [
                *clean_rows,
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (2, BENCHMARK_ITEM),
                (2, BENCHMARK_ITEM),
            ],
        ),
        "contaminated",
        "leaks",
    )
    items = create_docs_with_ids(
        spark, [(0, BENCHMARK_ITEM), (0, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    ).withColumnRenamed("doc_id", "item_id")
    clean_df = drop_contaminated(docs, with_conflicting_columns(items))
    assert clean_df.columns == docs.columns
    assert Counter((*row[:2], row.leaks) for row in clean_df.collect()) == Counter(
        (*row, "mine") for row in clean_rows
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            create_docs(spark, []), benchmark(spark, BENCHMARK_ITEM)
        ).collect()
        == []
    )
    assert collect_leaks(spark, [], BENCHMARK_ITEM) == [[]]


def test_job_flags_documents_with_13_gram_overlap(spark, large_folder):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return zip(*(words[i:] for i in range(13)))

    benchmark_ngrams = {
        ngram
        for text in pq.read_table(f"{large_folder}/benchmark.parquet")[
            "text"
        ].to_pylist()
        for ngram in extract_ngrams(text)
    }
    documents = pq.read_table(f"{large_folder}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
        for row in documents
    }
    assert collect_by_id(
        queries.benchmark_leaks(spark, large_folder), "contaminated"
    ) == expected and any(expected.values())
