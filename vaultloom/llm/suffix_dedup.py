"""Exact substring deduplication using a distributed suffix sort.

1. Adjacent suffixes that share an anchor form a run and are shuffled as one text segment. Suffixes with the same
   prefix have the same anchor, so runs with a unique anchor can skip the sort.
2. The remaining runs are range-partitioned by anchor prefix, using boundaries computed from a sample.
3. Each bucket sorts all suffixes of its runs with multikey quicksort and marks the duplicates.
4. A skewed anchor that is too frequent for one bucket is split across several. Each of those buckets emits its
   distinct suffixes, which are then compared across buckets.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    chunk_by_weight,
    expand_ranges,
    runs,
    permute_hashes,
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
from vaultloom.llm.runtime import materialize, ship_library
from vaultloom.llm.spans import remove_spans, total_length
from vaultloom.llm.suffix_sort import multikey_quicksort, find_suffix_runs
from vaultloom.llm.words import to_flat_bytes, split_batches_by_size

# Together these limit the sample collected to the driver to about two million narrow rows.
SAMPLES_PER_BUCKET = 8
MAX_BUCKETS = 1 << 18
# Approximate number of suffixes per sort. Within a bucket, all suffixes of an anchor are sorted together.
SUFFIXES_PER_SORT = 1 << 15

_SEGMENT_SCHEMA = f"bucket int, key long, is_split boolean, {TEXT_KEY_SCHEMA}, start int, segment binary"
_MARK_SCHEMA = f"{TEXT_KEY_SCHEMA}, start long, end long, open_suffix binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, runs_per_bucket: int = 8192
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Substrings never cross document boundaries, but may overlap or repeat within
    a document. All occurrences are removed, including the first.

    Returns every row with `n_bytes`, `n_removed`, `removed_spans` (maximal, half-open) and `kept`, the remaining
    bytes, which may be cut mid-character. These overwrite input columns of the same name. Null text is treated as
    empty. Each row counts as a separate occurrence, so duplicate rows have their text removed and null ids do not
    affect the result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    ship_library(docs.sparkSession)
    texts = select_keyed_texts(docs)
    duplicate_runs = _find_duplicate_runs(texts, length)
    segments = _build_bucket_segments(
        texts,
        duplicate_runs,
        _sampled_splitters(duplicate_runs, runs_per_bucket),
        length,
    )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_bucket_duplicates(
            pa.Table.from_batches(batches).sort_by("key"), length
        )

    marks = materialize(
        segments.groupBy("bucket").applyInArrow(sort_bucket, _MARK_SCHEMA)
    )
    bucket_spans = marks.filter(F.col("open_suffix").isNull()).drop("open_suffix")
    docs_with_spans = nest_and_join_results(
        docs,
        group_by_text(
            bucket_spans.unionByName(_find_cross_bucket_duplicates(marks)), "spans"
        ),
    )
    result = F.struct(
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_length("spans").alias("n_removed"),
        F.col("spans").alias("removed_spans"),
        F.coalesce("kept", F.lit(b"")).alias("kept"),
    )
    return unpack_row_with_result(remove_spans(docs_with_spans), result)


@dataclass(frozen=True)
class BucketBoundaries:
    """Range partition boundaries and the keys of anchors that span multiple buckets."""

    bounds: np.ndarray
    split_keys: np.ndarray

    def buckets_of(self, run_columns: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.searchsorted(
            _keys_to_bytes(self.bounds),
            _keys_to_bytes(_build_sort_keys(run_columns)),
            "right",
        ).astype(np.int32)


def _build_sort_keys(run_columns: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build keys that order runs by anchor prefix, anchor hash and a pseudorandom salt."""
    salt = permute_hashes(
        permute_hashes(run_columns["doc_id"].view(np.uint64))
        + run_columns["start"].astype(np.uint64)
    )
    return np.stack(
        [run_columns["head"].view(np.uint64), run_columns["key"].view(np.uint64), salt],
        axis=1,
    )


def _keys_to_bytes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(">u8").view("S24").ravel()


def _find_duplicate_runs(texts: DataFrame, length: int) -> DataFrame:
    def extract_runs(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        run_columns = find_suffix_runs(*to_flat_bytes(batch["text"]), length)
        return take_text_keys(batch, run_columns.pop("text")) | run_columns

    return find_duplicate_key_records(
        texts, extract_runs, {"head": "i8", "start": "i4", "n_suffixes": "i2"}
    )


def _sampled_splitters(shared: DataFrame, runs_per_bucket: int) -> BucketBoundaries:
    n_runs = shared.count()
    n_buckets = min(MAX_BUCKETS, 1 + n_runs // runs_per_bucket)
    sample = shared.sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(1, n_runs)), seed=0
    )
    columns = sample.select("head", "key", "doc_id", "start").toArrow()
    keys = _build_sort_keys(
        {name: columns[name].to_numpy() for name in columns.column_names}
    )
    bounds = keys[np.argsort(_keys_to_bytes(keys))][
        SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET
    ].copy()
    # An anchor with only one boundary fits in a bucket, so zero that boundary's salt to avoid splitting the anchor.
    group_starts, n_bounds = runs(bounds[:, 1])
    bounds[group_starts[n_bounds == 1], 2] = 0
    return BucketBoundaries(
        bounds, bounds[group_starts[n_bounds > 1], 1].view(np.int64)
    )


def _build_bucket_segments(
    texts: DataFrame, shared: DataFrame, boundaries: BucketBoundaries, length: int
) -> DataFrame:
    """Assign each run in `shared` to a bucket and extract the text segment covering its suffixes' prefixes."""
    broadcast_boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            rows, run_columns = flatten_struct_lists(batch["runs"])
            run_columns |= take_text_keys(batch, rows)
            data, offsets = to_flat_bytes(batch["text"])
            starts = offsets[rows] + run_columns["start"]
            yield pa.record_batch(
                {
                    "bucket": broadcast_boundaries.value.buckets_of(run_columns),
                    "key": run_columns["key"],
                    "is_split": np.isin(
                        run_columns["key"], broadcast_boundaries.value.split_keys
                    ),
                    **{name: run_columns[name] for name in (*TEXT_KEY, "start")},
                    "segment": _slice_text(
                        data.tobytes(),
                        starts,
                        starts + run_columns["n_suffixes"] + length - 1,
                    ),
                }
            )

    # Duplicate rows produce identical runs. Deduplicate the runs so each row extracts each segment only once.
    grouped_runs = shared.repartition(*TEXT_KEY).groupBy(*TEXT_KEY)
    runs_by_text = grouped_runs.agg(
        F.collect_set(F.struct("key", "head", "start", "n_suffixes")).alias("runs")
    )
    return join_text_results(texts, runs_by_text).mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )


def _find_bucket_duplicates(bucket: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket, plus each distinct suffix of a split anchor as `open_suffix`."""
    encoded = bucket["segment"].combine_chunks().dictionary_encode()
    row_to_segment = encoded.indices.to_numpy()
    starts = bucket["start"].to_numpy().astype(np.int64)
    data, offsets = to_flat_bytes(encoded.dictionary)
    _, segment_to_row, n_copies = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )

    def build_marks(
        rows: np.ndarray,
        span_offsets: np.ndarray,
        sizes: np.ndarray,
        suffixes: pa.Array | None = None,
    ):
        spans = {
            "start": starts[rows] + span_offsets,
            "end": starts[rows] + span_offsets + sizes,
        }
        suffixes = pa.nulls(len(rows), pa.binary()) if suffixes is None else suffixes
        return pa.record_batch(
            {**take_text_keys(bucket, rows), **spans, "open_suffix": suffixes}
        )

    def resolve_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segments = np.searchsorted(offsets, positions, "right") - 1
        return segment_to_row[segments], positions - offsets[segments]

    duplicate_rows = np.flatnonzero(n_copies[row_to_segment] > 1)
    yield build_marks(
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        np.diff(offsets)[row_to_segment[duplicate_rows]],
    )

    is_split = bucket["is_split"].to_numpy()[segment_to_row]
    n_suffixes = np.diff(offsets) - length + 1
    group_starts, n_segments = runs(bucket["key"].to_numpy()[segment_to_row])
    needs_sort = np.logical_or.reduceat((n_copies == 1) | is_split, group_starts)
    group_starts, n_segments, sizes = (
        group_starts[needs_sort],
        n_segments[needs_sort],
        np.add.reduceat(n_suffixes, group_starts)[needs_sort],
    )
    text = data.tobytes()
    for chunk in chunk_by_weight(sizes, SUFFIXES_PER_SORT):
        selected = expand_ranges(group_starts[chunk], n_segments[chunk])
        suffixes, segments = expand_ranges(
            offsets[selected], n_suffixes[selected]
        ), np.repeat(selected, n_suffixes[selected])
        anchor_ranks = np.repeat(lengths_to_offsets(sizes[chunk])[:-1], sizes[chunk])
        ranks = multikey_quicksort(data, suffixes, anchor_ranks, length)

        duplicate_suffixes = suffixes[
            (np.bincount(ranks)[ranks] > 1) & (n_copies[segments] == 1)
        ]
        span_starts, span_ends = merge_spans(duplicate_suffixes, duplicate_suffixes + 1)
        yield build_marks(
            *resolve_positions(span_starts), span_ends - span_starts + length - 1
        )

        split_indices = np.flatnonzero(is_split[segments])
        distinct_suffixes = suffixes[
            split_indices[np.unique(ranks[split_indices], return_index=True)[1]]
        ]
        for batch_start in range(0, len(distinct_suffixes), SUFFIXES_PER_SORT):
            batch = distinct_suffixes[batch_start : batch_start + SUFFIXES_PER_SORT]
            yield build_marks(
                *resolve_positions(batch),
                np.full(len(batch), length),
                _slice_text(text, batch, batch + length),
            )


def _find_cross_bucket_duplicates(marks: DataFrame) -> DataFrame:
    """Return the spans of suffixes emitted by multiple buckets. Each bucket emits a given suffix at most once."""
    grouped_marks = marks.filter(F.col("open_suffix").isNotNull()).groupBy(
        "open_suffix"
    )
    occurrences = grouped_marks.agg(
        F.collect_list(F.struct(*TEXT_KEY, "start", "end")).alias("places")
    )
    return occurrences.filter(F.size("places") > 1).select(F.inline("places"))


def _slice_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
