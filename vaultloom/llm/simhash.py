"""Detect near-duplicate documents with SimHash, pruning candidates by the pigeonring principle.

A fingerprint's bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). Fingerprints are grouped into a cell if they match exactly
on a chain whose threshold is zero. Longer chains prune the cell's candidate pairs, and the remaining pairs are verified
by their full Hamming distance.
"""

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.arrays import lengths_to_offsets, expand_ranges
from vaultloom.llm.components import LINK_SCHEMA, connected_components, build_star_links
from vaultloom.llm.runtime import materialize, ship_library, repartition_small_input
from vaultloom.llm.words import (
    NOT_ASCII_SPACE,
    ascii_lower,
    char_class_mask,
    to_flat_bytes,
    split_batches_by_size,
    split_words_by_mask,
)
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.session import get_shuffle_partitions

# Cells are searched in buckets of roughly this many fingerprints.
BUCKET_ENTRIES = 1 << 18

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 4096,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Cells with more than `cell_size`
    fingerprints are subdivided, which does not affect the result. A text that is null or has no words gets fingerprint
    zero and is linked like any other. Rows with the same id share a group; rows with a null id have no group. Other
    columns are ignored.
    """
    ship_library(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": compute_fingerprints(batch["text"], shingle_words),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fingerprints = materialize(
        repartition_small_input(texts).mapInArrow(
            fingerprint_batches, "doc_id long, fingerprint long"
        )
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    labels = nodes.join(
        connected_components(fingerprint_links(nodes, max_distance, cell_size)),
        "node",
        "left",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("parent", "node")).alias(
        "component_id"
    )
    return skew_aware_join(fingerprints, labels, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by ascending text.

    Rows with a null id are always kept. The output has the same columns as the input.
    """
    groups = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
    )
    dedup_status = groups.agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    affected_ids = materialize(dedup_status.filter("NOT stays OR n_rows > 1"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(affected_ids.hint("shuffle_hash"), "doc_id", "left_anti")
    if not (tied_ids := affected_ids.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        first_rows = (
            rows.join(tied_ids, "doc_id", "left_semi")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        deduplicated = deduplicated.union(first_rows.drop("place"))
    return deduplicated.select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes (seed 42).

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """
    data, offsets = to_flat_bytes(texts)
    word_mask = char_class_mask(data, NOT_ASCII_SPACE)
    words = split_words_by_mask(data, offsets, word_mask)
    lengths = words.ends - words.starts
    normalized = np.insert(
        ascii_lower(data)[word_mask], np.cumsum(lengths), ord(" ")
    ).tobytes()
    word_starts = lengths_to_offsets(lengths + 1)

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = expand_ranges(words.text_offsets[:-1], n_shingles)
    ends = (
        word_starts[
            np.minimum(
                first_words + shingle_words, words.text_offsets[text_indices + 1]
            )
        ]
        - 1
    )
    shingles = map(
        normalized.__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(first_words)
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def fingerprint_links(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Build links that connect all distinct fingerprints within `max_distance`, either directly or transitively."""

    def find_bucket_links(bucket: pa.Table) -> pa.Table:
        return build_star_links(
            *_find_close_pairs(bucket.sort_by("cell"), max_distance)
        )

    links = []
    entries = nodes.selectExpr(
        "fingerprint", "node", "int(NULL) AS start", "0L AS mask"
    )
    n_entries = nodes.count()
    while n_entries:
        cell_entries = _subdivide_cells(entries, max_distance)
        oversized_cells = materialize(
            cell_entries.groupBy("cell").count().filter(F.col("count") > cell_size)
        )
        n_buckets = max(
            4 * get_shuffle_partitions(nodes.sparkSession),
            n_entries * _n_segments(max_distance) // BUCKET_ENTRIES,
        )
        if n_entries := oversized_cells.agg(F.sum("count")).first()[0]:
            entries = materialize(
                skew_aware_join(
                    cell_entries, oversized_cells, ["cell"], "left_semi"
                ).drop("cell")
            )
            cell_entries = skew_aware_join(
                cell_entries, oversized_cells, ["cell"], "left_anti"
            )
        buckets = cell_entries.withColumn(
            "bucket", F.pmod("cell", F.lit(n_buckets))
        ).groupBy("bucket")
        links.append(buckets.applyInArrow(find_bucket_links, LINK_SCHEMA))
    return (
        union_all(links)
        if links
        else nodes.select("node", F.col("node").alias("parent"))
    )


def _n_segments(max_distance: int) -> int:
    """Return the minimum number of segments for which a two-segment chain must match exactly."""
    return 2 * max_distance + 1


@cache
def _build_chain_masks(agreed: int, max_distance: int) -> np.ndarray:
    """Build chain bitmasks for the ring of bits not set in `agreed`, indexed by [start segment, chain length - 1]."""
    free_bits = [bit for bit in range(64) if not agreed >> bit & 1]
    segments = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(free_bits, _n_segments(max_distance))
    ]
    rotations = (segments[start:] + segments[:start] for start in range(len(segments)))
    return np.array([list(accumulate(rotation)) for rotation in rotations], np.uint64)


def _subdivide_cells(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one cell per segment of the ring formed by the bits outside its `mask`.

    Fingerprints in a cell differ only in those bits, so the pigeonring principle applies recursively. `start` is the
    entry's starting segment in the top-level ring.
    """
    n_segments = _n_segments(max_distance)
    exact_chain = min(1, max_distance)

    def explode_by_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, mask_indices = np.unique(
                batch["mask"].to_numpy().view(np.uint64), return_inverse=True
            )
            child_masks = np.array(
                [
                    mask | _build_chain_masks(int(mask), max_distance)[:, exact_chain]
                    for mask in masks
                ]
            )
            copies = batch.take(np.repeat(np.arange(len(batch)), n_segments))
            starts = copies["start"].fill_null(
                pa.array(np.tile(np.arange(n_segments, dtype=np.int32), len(batch)))
            )
            columns = [
                copies["fingerprint"],
                copies["node"],
                starts,
                child_masks[mask_indices].ravel().view(np.int64),
            ]
            yield pa.record_batch(columns, batch.schema.names)

    exploded = entries.mapInArrow(
        explode_by_segment, "fingerprint long, node long, start int, mask long"
    )
    return exploded.withColumn(
        "cell", F.xxhash64("start", "mask", F.expr("fingerprint & mask"))
    )


def _find_close_pairs(
    entries: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find node pairs within `max_distance` by comparing the entries of each cell at increasing row offsets."""
    cells, nodes, starts = (
        entries[name].to_numpy() for name in ("cell", "node", "start")
    )
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    chain_masks = _build_chain_masks(0, max_distance)
    pairs, offset = [np.zeros((2, 0), np.int64)], 1
    indices = np.arange(len(cells) - 1)
    while len(indices := indices[cells[indices] == cells[indices + offset]]):
        candidates = indices
        diff_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        for length in range(3, len(chain_masks)):
            threshold = length * max_distance // len(chain_masks)
            within_threshold = (
                np.bitwise_count(
                    diff_bits & chain_masks[starts[candidates], length - 1]
                )
                <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.stack([nodes[matches], nodes[matches + offset]]))
        offset += 1
        indices = indices[indices + offset < len(cells)]
    return tuple(np.hstack(pairs))
