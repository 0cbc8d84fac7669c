"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, a Cartesian tree over a text's shingle hashes groups all its passages into a
   few compact windows, each with one MinHash.
2. Each window whose MinHash also occurs in other documents is linked to the earliest window with it, its source.
3. An interval join finds the passages that enough hash functions link to the same earlier document.
4. These candidates are verified by fetching their shingles and comparing them with those of the source passage.

When more than two windows share a MinHash, the earliest may not contain the passage that the others have in common.
Such a hot window (`is_crowded`) therefore counts towards any source, and `crowded_passages` searches all earlier
passages for matches to those covered by enough hot windows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import permute_hashes
from vaultloom.llm.compact_windows import (
    PassageDedupConfig,
    compact_windows,
    find_spans_with_min_coverage,
    iter_overlapping_windows,
    compute_shingle_hashes,
)
from vaultloom.llm.crowded_passages import (
    deduplicate_regions,
    compare_region_pairs,
    add_hot_region_spans,
)
from vaultloom.llm.documents import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    join_text_results,
    nest_and_join_results,
    select_keyed_texts,
    take_text_keys,
    group_by_text,
    flatten_struct_lists,
    unpack_row_with_result,
)
from vaultloom.llm.repeats import find_duplicate_key_records
from vaultloom.llm.runtime import materialize, release, ship_library
from vaultloom.llm.spans import (
    POSITION_BITS,
    remove_spans,
    merge_spans_per_text,
    total_length,
)
from vaultloom.llm.words import NOT_SPACE, split_batches_by_size, split_words
from vaultloom.operators.joins import skew_aware_join

# A region represents all passages of one text within the half-open shingle range [`start`, `end`).
_REGION_COLUMNS = [*TEXT_KEY, "start", "end"]
_SOURCE_COLUMNS = [f"source_{name}" for name in _REGION_COLUMNS]
_REGION_SCHEMA = f"{TEXT_KEY_SCHEMA}, start long, end long"
_SOURCE_SCHEMA = (
    "source_doc_id long, source_checksum int, source_start long, source_end long"
)


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove each passage that has an exact or near duplicate in a document with a smaller `doc_id`.

    Every row is returned with its remaining `text`, `n_removed_words`, and `removed_spans` (half-open word ranges).
    These replace input columns of the same name. A passage is removed along with its trailing whitespace.

    Null, empty and short texts are unchanged. Rows with the same id are never matched against each other, so duplicate
    rows and repeats within one document are kept. Null ids sort last.
    """
    ship_library(docs.sparkSession)
    texts = select_keyed_texts(docs)
    windows = _find_shared_windows(texts, config)
    regions = materialize(
        _find_candidate_regions(_link_to_earliest_source(windows), config)
    )
    release(windows)
    region_shingles = materialize(_extract_region_shingles(texts, regions, config))
    direct_spans = materialize(
        compare_region_pairs(
            _join_pair_shingles(regions, region_shingles.where("NOT is_crowded")),
            np.uint32,
            config,
        )
    )
    variants, duplicate_spans = deduplicate_regions(
        region_shingles.where("is_crowded").drop("is_crowded"), config
    )
    release(regions, region_shingles)
    spans = add_hot_region_spans(
        direct_spans.unionByName(duplicate_spans), variants, config
    )
    release(variants)
    deduplicated = remove_spans(
        nest_and_join_results(docs, group_by_text(spans, "spans")), _word_spans_in_bytes
    )
    result = F.struct(
        F.col("kept").cast("string").alias("text"),
        total_length("spans").alias("n_removed_words"),
        F.col("spans").alias("removed_spans"),
    )
    return unpack_row_with_result(deduplicated, result)


def _find_shared_windows(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the compact windows whose MinHash `key` is not unique, each as a region with its `centre`."""
    width = config.n_shingles

    def extract_windows(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, offsets = compute_shingle_hashes(batch["text"], config.shingle_words)
        windows = []
        for seed in range(config.n_hashes):
            hashes = permute_hashes(shingles, seed)
            left, centre, right = compact_windows(hashes, offsets, width)
            windows.append((hashes[centre], left, centre, right))
        keys, lefts, centres, rights = map(np.concatenate, zip(*windows))
        rows = np.searchsorted(offsets, lefts, "right") - 1
        region = {
            "start": lefts - offsets[rows],
            "centre": centres - offsets[rows],
            "end": rights + 1 - offsets[rows],
        }
        return {"key": keys.view(np.int64), **take_text_keys(batch, rows), **region}

    return find_duplicate_key_records(
        texts, extract_windows, {"start": "i4", "centre": "i4", "end": "i4"}
    )


def _link_to_earliest_source(windows: DataFrame) -> DataFrame:
    """Join each window whose MinHash occurs in several documents to its source, the earliest window with that key."""
    key_stats = windows.groupBy("key").agg(
        F.min(F.struct(*_REGION_COLUMNS)).alias("source"),
        F.max("doc_id").alias("last_id"),
        (F.count("*") > 2).alias("is_crowded"),
    )
    sources = key_stats.where("source.doc_id < last_id").select(
        "key", "is_crowded", "source.*"
    )
    linked_windows = skew_aware_join(
        windows, sources.toDF("key", "is_crowded", *_SOURCE_COLUMNS), ["key"]
    )
    return linked_windows.where("is_crowded OR doc_id > source_doc_id").drop("key")


def _find_candidate_regions(
    linked_windows: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the regions that enough hashes link to a single source.

    Regions where hot windows may mask such a link are also returned, with a null source.
    """

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fields = flatten_struct_lists(batch["windows"])
            order = np.argsort((rows << POSITION_BITS) + fields["centre"])
            windows = pd.DataFrame(
                {
                    name: values[order]
                    for name, values in {"row": rows, **fields}.items()
                }
            )
            windows["pair"] = windows.groupby(
                ["row", "source_doc_id", "source_checksum"], sort=False
            ).ngroup()
            matched_windows, hot_windows = _clip_to_candidate_spans(windows, config)
            yield _build_matched_regions(batch, matched_windows)
            yield _build_hot_regions(batch, hot_windows)

    return group_by_text(linked_windows, "windows").mapInArrow(
        join_intervals, f"{_REGION_SCHEMA}, {_SOURCE_SCHEMA}"
    )


def _clip_to_candidate_spans(
    windows: pd.DataFrame, config: PassageDedupConfig
) -> list[pd.DataFrame]:
    """Clip the windows to spans where enough could share their source, and separately to spans where enough are hot.

    A hot window counts towards a non-hot window's source, since that source may have the hot key too.
    """
    row_offsets = windows["row"].to_numpy() << POSITION_BITS
    pair_ids = windows["pair"].to_numpy()
    is_hot = windows["is_crowded"].to_numpy()
    positions = (
        row_offsets + windows[name].to_numpy() for name in ("start", "centre", "end")
    )
    matched_spans, hot_spans = [], []
    for target, other, starts, ends in iter_overlapping_windows(
        *positions, config.n_shingles
    ):
        may_share_source = (pair_ids[target] == pair_ids[other]) | (
            is_hot[other] & ~is_hot[target]
        )
        starts, ends = starts - row_offsets[target], ends - row_offsets[target]
        for spans, mask in (
            (matched_spans, may_share_source),
            (hot_spans, is_hot[target] & is_hot[other]),
        ):
            spans.append(
                find_spans_with_min_coverage(
                    target[mask], starts[mask], ends[mask], config.n_agreeing
                )
            )
    columns = (map(np.concatenate, zip(*spans)) for spans in (matched_spans, hot_spans))
    return [
        windows.take(indices).assign(start=starts, end=ends)
        for indices, starts, ends in columns
    ]


def _build_matched_regions(
    batch: pa.RecordBatch, windows: pd.DataFrame
) -> pa.RecordBatch:
    """Merge overlapping windows with the same earlier source into regions."""
    windows = windows[
        batch["doc_id"].to_numpy()[windows["row"].to_numpy()]
        > windows["source_doc_id"].to_numpy()
    ]
    pair_ids, window_starts, window_ends = (
        windows[name].to_numpy(np.int64) for name in ("pair", "start", "end")
    )
    region_pair_ids, starts, ends = merge_spans_per_text(
        pair_ids, window_starts, window_ends
    )
    region_ids = np.searchsorted(
        (region_pair_ids << POSITION_BITS) + starts,
        (pair_ids << POSITION_BITS) + window_starts,
        "right",
    )
    sources = windows.groupby(region_ids).agg(
        dict.fromkeys(["row", *_SOURCE_COLUMNS], "first")
        | {"source_start": "min", "source_end": "max"}
    )
    sources = sources.astype({"source_start": np.int64, "source_end": np.int64})
    targets = {
        **take_text_keys(batch, sources["row"].to_numpy()),
        "start": starts,
        "end": ends,
    }
    return pa.record_batch(
        targets | {name: sources[name].to_numpy() for name in _SOURCE_COLUMNS}
    )


def _build_hot_regions(batch: pa.RecordBatch, windows: pd.DataFrame) -> pa.RecordBatch:
    """Build regions, with a null source, for passages that could match another through hot windows alone."""
    rows, starts, ends = merge_spans_per_text(
        *(windows[name].to_numpy() for name in ("row", "start", "end"))
    )
    targets = pa.record_batch(
        {**take_text_keys(batch, rows), "start": starts, "end": ends}
    )
    return pa.record_batch(
        [
            *targets.columns,
            *(pa.nulls(len(targets), dtype) for dtype in targets.schema.types),
        ],
        _REGION_COLUMNS + _SOURCE_COLUMNS,
    )


def _extract_region_shingles(
    texts: DataFrame, regions: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Extract the `shingles` of each target and source region once, however many documents link to it.

    32-bit hashes are enough for pairwise comparison. Hot regions are compared with all others, so they keep 64 bits.
    """
    targets = regions.select(
        *_REGION_COLUMNS, F.col("source_doc_id").isNull().alias("is_crowded")
    )
    distinct_regions = targets.union(
        regions.select(*_SOURCE_COLUMNS, F.lit(False)).dropna()
    ).distinct()

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            hashes64, offsets = compute_shingle_hashes(
                batch["text"], config.shingle_words
            )
            hashes32 = (hashes64 >> np.uint64(32)).astype(np.uint32)
            rows, fields = flatten_struct_lists(batch["regions"])
            bounds = zip(
                offsets[rows] + fields["start"],
                offsets[rows] + fields["end"],
                fields["is_crowded"],
            )
            serialized = [
                (hashes64 if is_hot else hashes32)[start:end].tobytes()
                for start, end, is_hot in bounds
            ]
            yield pa.record_batch(
                {
                    **take_text_keys(batch, rows),
                    **fields,
                    "shingles": pa.array(serialized, pa.binary()),
                }
            )

    schema = f"{_REGION_SCHEMA}, is_crowded boolean, shingles binary"
    return join_text_results(
        texts, group_by_text(distinct_regions, "regions")
    ).mapInArrow(extract_shingles, schema)


def _join_pair_shingles(regions: DataFrame, region_shingles: DataFrame) -> DataFrame:
    """Join the target and source shingles onto each region that has a source."""
    shingle_lookup = region_shingles.select(*_REGION_COLUMNS, "shingles")
    paired = skew_aware_join(
        regions.dropna(),
        shingle_lookup.toDF(*_SOURCE_COLUMNS, "source_shingles"),
        _SOURCE_COLUMNS,
    )
    return paired.drop(*_SOURCE_COLUMNS).join(shingle_lookup, _REGION_COLUMNS)


def _word_spans_in_bytes(
    data: np.ndarray,
    offsets: np.ndarray,
    texts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    words = split_words(data, offsets, NOT_SPACE)
    byte_offsets = np.append(words.starts, len(data))
    word_offsets = words.text_offsets[texts]
    return byte_offsets[word_offsets + starts], np.minimum(
        byte_offsets[word_offsets + ends], offsets[texts + 1]
    )
