import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_docs,
    generate_text,
    create_docs_with_ids,
)
from vaultloom.llm import queries
from vaultloom.llm.packing import (
    first_fit,
    pack_pieces,
    build_sequences,
    tokenize_into_pieces,
)
from vaultloom.llm.tokens import Encoder, get_vocabulary_path

hypothesis_settings = settings(deadline=None, derandomize=True, max_examples=200)
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "It",
    *"'aÉΣ\u0301\u0338 \n\xa0\x1c7.;!",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), wordwise=True)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@hypothesis_settings
@given(st.lists(st.integers(1, 20)))
def test_first_fit_selects_first_bin_with_enough_capacity(lengths):
    bin_loads = [0] * len(lengths)
    for length, bin_id, offset in zip(lengths, *first_fit(lengths, 20), strict=True):
        assert (bin_id, offset) == next(
            (i, load) for i, load in enumerate(bin_loads) if load + length <= 20
        )
        bin_loads[bin_id] += length


@hypothesis_settings
@given(parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)))
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, encoder, parts):
    text = "".join(parts)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == encode_with_eos(tokenizer, text)[:-1]
    )


def test_wordwise_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(
            Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json")).to_str(),
            wordwise=True,
        )


@pytest.mark.parametrize("wordwise", [False, True])
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file, wordwise
):
    texts = [
        *(generate_text(n, n) for n in range(60)),
        generate_text(0, 5000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        create_docs(spark, texts), "length", "ids", "offset"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, 1, 128, wordwise), 128, group_size=64
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, pad_id=0, capacity=128).collect()
    }
    restored_ids = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        assert (
            piece.start == len(restored_ids[piece.doc_id])
            and piece.offset in sequences[piece.sequence_id].offsets
        )
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored_ids[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored_ids == [encode_with_eos(tokenizer, text) for text in texts]
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else 128)
        for row in sequences.values()
    )


def test_packing_is_independent_of_partitioning_with_ties_and_duplicates(
    spark, tokenizer_file
):
    rows = [
        *((doc_id, generate_text(doc_id % 5, 6)) for doc_id in range(200)),
        (3, generate_text(3, 6)),
        (None, "no id"),
    ]
    single_partition, multi_partition = (
        Counter(
            pack_pieces(
                tokenize_into_pieces(
                    create_docs_with_ids(spark, rows, n_partitions),
                    tokenizer_file,
                    1,
                    64,
                ),
                64,
                group_size=50,
            ).collect()
        )
        for n_partitions in (1, 4)
    )
    assert single_partition == multi_partition and len(single_partition) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(create_docs(spark, [])).collect() == []


def test_job_packs_every_token_once_with_low_padding(spark, medium_folder, tokenizer):
    tokens_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    }
    pieces = sorted(
        queries.packed_documents(spark, medium_folder).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    )
    assert sorted((row.doc_id, row.start) for row in pieces) == sorted(
        (doc_id, start)
        for doc_id in tokens_by_doc
        for start in range(0, len(tokens_by_doc[doc_id]), 2048)
    )
    for row in pieces:
        expected_ids = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + 2048], "<u4"
        )
        assert (row.length, row.ids_crc32, row.doc_tokens) == (
            len(expected_ids),
            zlib.crc32(expected_ids),
            len(tokens_by_doc[row.doc_id]),
        )
    sequences = [list(rows) for _, rows in groupby(pieces, lambda row: row.sequence_id)]
    for rows in sequences:
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= 2048
    assert sum(map(len, tokens_by_doc.values())) > 0.98 * 2048 * len(sequences)
