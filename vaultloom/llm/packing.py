"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vaultloom.llm.arrays import lengths_to_offsets, expand_ranges
from vaultloom.llm.runtime import materialize, ship_library, repartition_small_input
from vaultloom.llm.tokens import worker_encoder
from vaultloom.llm.words import from_flat_bytes, split_batches_by_size

# Texts are tokenized in batches of this size.
BATCH_BYTES = 4 << 20
# A sequence id stores the index within its group in this many low bits, and the group id in the high bits.
SEQUENCE_BITS = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the ids into pieces of `capacity` tokens plus any remainder.

    `tokenizer_path` points to a `tokenizers` file; see `tokens.Encoder` for `wordwise`. Each piece has `doc_id`,
    `start`, `length`, `doc_tokens` and `ids` (encoded as little-endian uint32). A null or empty text yields one piece
    containing only the EOS token. Rows are split independently, even if they share an id. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            ids, offsets = worker_encoder(tokenizer_json.value, wordwise).encode(
                batch["text"]
            )
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            starts = capacity * expand_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(capacity, doc_tokens[rows] - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "ids": from_flat_bytes(
                        ids,
                        ids.itemsize * lengths_to_offsets(lengths),
                        pa.large_binary(),
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return repartition_small_input(texts).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Pieces are partitioned by a seeded hash of their values into groups of about `group_size`, and each group is packed
    independently. Ties in length are broken by `doc_id` and `start`, so the result does not depend on the input
    partitioning. Sequence ids are not consecutive. Other columns are passed through.
    """
    ship_library(pieces.sparkSession)
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_groups = max(1, round(materialized.count() / group_size))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        sorted_pieces = pa.Table.from_struct_array(group["piece"]).sort_by(sort_keys)
        bins, offsets = first_fit(sorted_pieces["length"].to_pylist(), capacity)
        sequence_ids = (key[0].as_py() << SEQUENCE_BITS) + np.array(bins, np.int64)
        with_sequence_ids = sorted_pieces.append_column("sequence_id", [sequence_ids])
        return with_sequence_ids.append_column("offset", [np.array(offsets, np.int64)])

    nested = materialized.select(F.struct("*").alias("piece"))
    groups = nested.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "piece"), F.lit(n_groups))
    ).groupBy("group")
    position_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return groups.applyInArrow(
        pack_group, StructType([*materialized.schema, *position_fields])
    )


def build_sequences(packed: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return each sequence's concatenated `ids`, its `n_tokens` before padding, and the start `offsets` of its pieces.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_pad_tokens = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.substring(
        F.lit(pad_id.to_bytes(4, "little") * capacity), 1, 4 * n_pad_tokens
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin with enough free space, and return each item's bin index and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding a bin and updating the tree take logarithmic time.
    """
    if lengths and max(lengths) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
