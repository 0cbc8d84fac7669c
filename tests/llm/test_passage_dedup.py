import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    edited,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from tests.support import list_data_files
from vaultloom.llm import crowded_passages, queries
from vaultloom.llm.arrays import lengths_to_offsets
from vaultloom.llm.compact_windows import (
    PassageDedupConfig,
    compact_windows,
    find_spans_with_min_coverage,
)
from vaultloom.llm.near_passages import find_repeated_spans
from vaultloom.llm.passage_dedup import remove_repeated_passages
from vaultloom.llm.passage_sources import Region, SourceIndex

hypothesis_settings = settings(deadline=None, derandomize=True, max_examples=60)


def cartesian_tree(values, left, right, min_width):
    if right - left + 1 >= min_width:
        root = min(range(left, right + 1), key=values.__getitem__)
        yield from cartesian_tree(values, left, root - 1, min_width)
        yield left, root, right
        yield from cartesian_tree(values, root + 1, right, min_width)


def surround_with_random_text(seed, passage):
    return (
        f"{generate_text(1000 + seed, 30)} {passage} {generate_text(2000 + seed, 30)}"
    )


def find_exact_duplicate_words(texts, width):
    """For each text, yield the word positions covered by a `width`-word n-gram seen in an earlier text."""
    seen = set()
    for text in texts:
        words = [
            word[:-1] if word[-1] in string.punctuation else word
            for word in text.casefold().split()
        ]
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        yield {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)


def find_near_duplicate_words(texts):
    """For each text, yield the word positions in near-duplicates of passages from earlier texts.

    Only passages with the same first and last shingles are compared. Assumes no repeats within a text.
    """
    shingles_by_doc = [
        list(zip(*(text.split()[n:] for n in range(5)))) for text in texts
    ]
    for doc_index, shingles in enumerate(shingles_by_doc):
        covered = set()
        for source in shingles_by_doc[:doc_index]:
            source_positions = {shingle: pos for pos, shingle in enumerate(source)}
            matches = [
                (pos, source_positions[shingle])
                for pos, shingle in enumerate(shingles)
                if shingle in source_positions
            ]
            for (first, source_first), (last, source_last) in combinations(matches, 2):
                if last - first >= 45:
                    target_set = set(shingles[first : last + 1])
                    source_set = set(source[source_first : source_last + 1])
                    if 5 * len(target_set & source_set) >= 4 * (
                        len(target_set | source_set) + max(0, 46 - len(source_set))
                    ):
                        covered.update(range(first, last + 5))
        yield covered


def collect_removed_words(spark, texts):
    rows = sorted(remove_repeated_passages(create_docs(spark, texts)).collect())
    return [
        {pos for span in row.removed_spans for pos in range(span.start, span.end)}
        for row in rows
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 60), max_size=5), st.integers(1, 12), st.integers(0, 99))
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(
    sizes, width, seed
):
    hashes = np.random.default_rng(seed).integers(0, 2**64, sum(sizes), np.uint64)
    offsets = lengths_to_offsets(sizes)
    expected = [
        node
        for start, end in zip(offsets, offsets[1:])
        for node in cartesian_tree(hashes, start, end - 1, width)
    ]
    assert list(zip(*compact_windows(hashes, offsets, width))) == expected


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 8))),
    st.integers(1, 3),
)
def test_interval_join_finds_spans_with_min_coverage(intervals, min_coverage):
    groups, starts, sizes = np.array(intervals, np.int64).reshape(-1, 3).T
    counts = Counter(
        (group, pos)
        for group, start, size in intervals
        for pos in range(start, start + size)
    )
    spans = zip(
        *find_spans_with_min_coverage(groups, starts, starts + sizes, min_coverage)
    )
    covered = [(group, pos) for group, start, end in spans for pos in range(start, end)]
    assert covered == sorted(key for key, n in counts.items() if n >= min_coverage)


def test_removes_only_later_copies_of_a_passage(spark, at_any_size):
    long = generate_text(1, 200)
    exact = generate_text(2, 50)
    short = generate_text(3, 49)
    texts = [
        surround_with_random_text(0, f"{long} {exact} {short}"),
        surround_with_random_text(1, exact),
        surround_with_random_text(2, short),
        surround_with_random_text(3, edited(long, 60, 130)),
        surround_with_random_text(4, edited(long, *range(0, 200, 12))),
        surround_with_random_text(5, exact.upper().replace(" ", ",\n")),
        surround_with_random_text(6, f"{generate_text(4, 80)} {generate_text(4, 80)}"),
        *EDGE_CASE_TEXTS,
    ]
    deduped_texts = {
        n: f"{generate_text(1000 + n, 30)} {generate_text(2000 + n, 30)}"
        for n in (1, 3, 5)
    }
    actual = remove_repeated_passages(create_docs(spark, texts)).collect()
    assert {row.doc_id: row.text for row in actual} == dict(
        enumerate(texts)
    ) | deduped_texts
    assert {row.doc_id: row.n_removed_words for row in actual if row.removed_spans} == {
        1: 50,
        3: 200,
        5: 50,
    }


def test_earlier_prefix_does_not_mask_exact_duplicate(spark):
    passages = [generate_text(seed, 50) for seed in range(40)]
    prefixes = [passage.rsplit(" ", 1)[0] for passage in passages]
    texts = [
        surround_with_random_text(n, passage)
        for n, passage in enumerate([*prefixes, *passages, *passages])
    ]
    removed_counts = collect_by_id(
        remove_repeated_passages(create_docs(spark, texts)), "n_removed_words"
    )
    assert removed_counts == {n: 50 * (n >= 80) for n in range(120)}


def test_earlier_fragments_do_not_mask_near_duplicate(spark, at_any_size):
    passages = [generate_text(seed, 56).split() for seed in range(90)]
    spans = [[(0, 30)], [(0, 30), (26, 56)], [(0, 45), (11, 56), (5, 48), (20, 40)]]
    fragments = [
        words[start:end]
        for n, words in enumerate(passages)
        for start, end in spans[n // 30]
    ]
    edits = [(["other"], 29), ([], 29), (["other"], 28)] * 30
    near_duplicates = [
        [*words[:28], *inserted, *words[edit_end:]]
        for words, (inserted, edit_end) in zip(passages, edits)
    ]
    texts = [
        surround_with_random_text(n, " ".join(words))
        for n, words in enumerate([*fragments, *passages, *near_duplicates])
    ]
    removed_counts = collect_by_id(
        remove_repeated_passages(create_docs(spark, texts)), "n_removed_words"
    )
    nonzero_counts = {n: n_words for n, n_words in removed_counts.items() if n_words}
    assert min(nonzero_counts) >= len(fragments) + len(passages) and set(
        nonzero_counts.values()
    ) <= set(range(50, 58))
    assert len(nonzero_counts) >= 0.97 * len(near_duplicates)


def test_removed_variant_is_still_a_match_source(spark):
    chains = [
        edited(generate_text(seed, 50), *positions)
        for seed in range(40)
        for positions in ([], [15], [15, 33])
    ]
    texts = [surround_with_random_text(n, passage) for n, passage in enumerate(chains)]
    actual = collect_removed_words(spark, texts)
    expected = list(find_near_duplicate_words(texts))
    assert [len(words) for words in expected] == [0, 50, 50] * 40
    # At the similarity threshold, 0.7% of pairs are missed because too few MinHash values match.
    assert (
        all(map(set.issubset, actual, expected))
        and sum(map(set.__ne__, actual, expected)) <= 2
    )


def test_every_boilerplate_variant_is_a_match_source(spark, at_any_size):
    variants = [
        f"{generate_text(1, 20)} {generate_text(100 + n, 3)} {generate_text(2, 27)}"
        for n in range(40)
    ]
    texts = [
        surround_with_random_text(n, text)
        for n, text in enumerate([*variants, *(edited(text, 35) for text in variants)])
    ]
    expected = list(find_near_duplicate_words(texts))
    assert all(expected[40:]) and collect_removed_words(spark, texts) == expected


def test_finds_source_whose_shingles_all_occur_in_earlier_documents(spark):
    passages = [generate_text(seed, 56) for seed in range(10)]
    fragments = [
        " ".join(passage.split()[start : start + 40])
        for passage in passages
        for start in (0, 16)
    ]
    texts = [
        surround_with_random_text(n, text)
        for n, text in enumerate(
            [*fragments, *passages, *(edited(text, 28) for text in passages)]
        )
    ]
    expected = list(find_near_duplicate_words(texts))
    assert all(expected[30:]) and collect_removed_words(spark, texts) == expected


def test_similarity_is_computed_over_entire_long_passage(spark):
    originals, copies = [], []
    for seed, (n_words, n_deleted, n_inserted) in enumerate(
        product((60, 70, 80, 90, 100), (0, 2, 3), (0, 2, 4))
    ):
        words, middle = generate_text(seed, n_words).split(), n_words // 2
        originals.append(words)
        copies.append(
            [
                *words[:middle],
                *(f"other{n}" for n in range(n_inserted)),
                *words[middle + n_deleted :],
            ]
        )
    texts = [
        surround_with_random_text(n, " ".join(words))
        for n, words in enumerate([*originals, *copies])
    ]
    expected = list(find_near_duplicate_words(texts))
    assert [len(words) for words in expected[-18:]] == [
        len(words) for words in copies[-18:]
    ]
    assert (
        not all(expected[len(originals) :])
        and collect_removed_words(spark, texts) == expected
    )


def test_handles_high_frequency_passage_and_very_long_texts(spark):
    texts = [
        *(surround_with_random_text(n, generate_text(0, 70)) for n in range(400)),
        generate_text(1, 30_000),
        generate_text(1, 20_000),
        "la " * 50_000,
        "la " * 60,
    ]
    removed_counts = collect_by_id(
        remove_repeated_passages(create_docs(spark, texts)), "n_removed_words"
    )
    expected = [len(words) for words in find_exact_duplicate_words(texts, 50)]
    assert [removed_counts[n] for n in range(len(texts))] == expected
    assert min(expected[1:400]) == 70 and expected[400:] == [0, 20_000, 0, 60]


def test_ignores_matches_within_same_id_and_orders_null_ids_last(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    docs = create_docs_with_ids(
        spark, [(None, first), (7, first), (7, first), (7, second), (3, second)]
    )
    actual = remove_repeated_passages(
        with_conflicting_columns(docs, "n_removed_words")
    ).collect()
    expected = [(None, ""), (7, first), (7, first), (7, ""), (3, second)]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {(row.start, row.n_removed_words) for row in actual} == {
        ("mine", 0),
        ("mine", 60),
    }


@hypothesis_settings
@given(st.integers(0, 9999), st.sampled_from([6, 40, 1000]))
def test_source_index_matches_pairwise_comparison(seed, n_values):
    rng = np.random.default_rng(seed)
    config = PassageDedupConfig(n_words=12, shingle_words=3)
    original = rng.integers(0, n_values, 30)

    def generate_variant():
        mutated = np.where(
            rng.random(30) < 0.12, rng.integers(0, 2 * n_values, 30), original
        )
        return np.roll(mutated[rng.random(30) < 0.95], rng.integers(0, 8)).astype(
            np.uint64
        )

    variants = [generate_variant() for _ in range(8)]
    source_index = SourceIndex(range(8), variants, config)
    for doc_index, shingles in enumerate(variants):
        expected = rng.random(len(shingles) + 2) < rng.choice([0, 0.9])
        region = Region(doc_index, shingles, np.unique(shingles), expected.copy())
        for start, end in (
            span
            for source in variants[:doc_index]
            for span in find_repeated_spans(shingles, source, config)
        ):
            expected[start : end + 2] = True
        source_index.cut(region)
        assert region.is_cut.tolist() == expected.tolist()


def test_multi_block_group_finds_all_duplicates_and_leaves_only_spans_on_disk(
    spark, monkeypatch
):
    monkeypatch.setattr(crowded_passages, "BLOCK_BYTES", 2000)
    variants = [
        f"{generate_text(1, 20)} {generate_text(100 + n, 3)} {generate_text(2, 27)}"
        for n in range(40)
    ]
    texts = [
        surround_with_random_text(n, text)
        for n, text in enumerate([*variants, *(edited(text, 35) for text in variants)])
    ]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    deduped_df = remove_repeated_passages(create_docs(spark, texts))
    assert collect_by_id(deduped_df, "n_removed_words") == dict(
        enumerate(map(len, find_near_duplicate_words(texts)))
    )
    assert len(list_data_files(checkpoint_dir) - files_before) == len(
        deduped_df.inputFiles()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_docs(spark, [])).collect() == []


def test_job_removes_all_exact_duplicates_with_few_false_positives(
    spark, medium_folder
):
    texts = (
        pq.read_table(f"{medium_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = sorted(queries.repeated_passages_removed(spark, medium_folder).collect())
    assert any(row.n_removed_words for row in actual)
    for row, exact_matches, shingle_matches in zip(
        actual,
        find_exact_duplicate_words(texts, 50),
        find_exact_duplicate_words(texts, 5),
        strict=True,
    ):
        removed = {
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        }
        assert exact_matches <= removed and len(
            removed - shingle_matches
        ) <= 0.05 * len(removed)
