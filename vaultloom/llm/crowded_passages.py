"""Deduplication of hot regions: many documents share their min-hashes, and any earlier one may be the source.

1. Deduplicate identical regions, keeping the earliest.
2. Count shingle frequencies in the remaining regions. A passage with too many unseen shingles cannot be a duplicate.
3. For the remaining candidates, select rare probe shingles such that every possible source contains at least one.
4. Compare each region with a few sources containing its probes, which resolves most regions. Compare the rest with
   all other earlier sources containing their probes.

Similar regions are compared together in blocks. Each source is shuffled once per block, and candidate pairs are
never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vaultloom.llm.arrays import expand_ranges, runs
from vaultloom.llm.compact_windows import PassageDedupConfig
from vaultloom.llm.documents import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    take_text_keys,
    group_by_text,
    flatten_struct_lists,
)
from vaultloom.llm.near_passages import (
    may_repeat,
    find_previous_occurrences,
    probes,
    find_repeated_spans,
)
from vaultloom.llm.passage_sources import Region, SourceIndex
from vaultloom.llm.repeats import find_duplicate_key_records
from vaultloom.llm.runtime import materialize, release
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.session import get_shuffle_partitions

# Approximate number of sources sampled per shingle in the first pass, in addition to its earliest document.
# Affects performance only, not results.
N_EARLIEST_DOCS = 3
# Approximate bytes of shingles in a block's regions, and in each batch of sources compared with them.
BLOCK_BYTES = 1 << 20

_SPAN_SCHEMA = f"{TEXT_KEY_SCHEMA}, start long, end long"


def deduplicate_regions(
    hot_regions: DataFrame, config: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct regions and the word spans of their exact duplicates in later documents.

    Input regions must have `start`, `end` and 64-bit `shingles`.
    """
    regions = hot_regions.withColumn("region", F.xxhash64("shingles"))
    occurrences = materialize(regions.drop("shingles"))
    first_occurrences = materialize(
        occurrences.groupBy("region").agg(
            F.min(F.struct(*TEXT_KEY, "start")).alias("first")
        )
    )
    duplicates = skew_aware_join(occurrences, first_occurrences, ["region"]).filter(
        "doc_id > first.doc_id"
    )
    duplicate_spans = materialize(
        duplicates.select(
            *TEXT_KEY, "start", (F.col("end") + config.shingle_words - 1).alias("end")
        )
    )
    distinct_regions = materialize(
        regions.join(
            first_occurrences.select("first.*").hint("shuffle_hash"),
            [*TEXT_KEY, "start"],
            "semi",
        )
    )
    release(occurrences, first_occurrences)
    return distinct_regions, duplicate_spans


def add_hot_region_spans(
    spans: DataFrame, distinct_regions: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Extend `spans`, the word spans to remove, with the near-duplicate spans found among the distinct regions."""
    postings = _find_shared_shingles(distinct_regions)
    shingle_stats = postings.groupBy("key").agg(
        F.count("*").alias("n_holders"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    counts = materialize(shingle_stats.filter("first_id < last_id").drop("last_id"))
    profiles = materialize(
        _build_region_profiles(
            distinct_regions, skew_aware_join(postings, counts, ["key"]), config
        )
    )
    candidates = profiles.filter(F.col("shingles").isNotNull())
    representatives = profiles.groupBy("outline").agg(
        F.min(F.struct("doc_id", "region"))["region"].alias("source")
    )
    sources = postings.selectExpr("key", "doc_id AS source_id", "region AS source")
    in_first_pass = F.expr(
        f"source_id = first_id OR pmod(source, n_holders) < {N_EARLIEST_DOCS}"
    )

    for is_final_pass in (False, True):
        queries = materialize(_select_probes(candidates, spans, config))
        if queries.isEmpty():
            release(queries)
            break
        blocks = materialize(_assign_blocks(queries))
        release(queries)
        region_probes = blocks.select(
            "block", "doc_id", F.explode("probes").alias("key")
        )
        block_probes = materialize(
            region_probes.groupBy("key", "block").agg(F.max("doc_id").alias("doc_id"))
        )
        probe_counts = materialize(counts.join(block_probes, "key", "semi"))
        hits = skew_aware_join(sources, probe_counts, ["key"])
        hits = (
            hits.filter(~in_first_pass).join(representatives, "source", "semi")
            if is_final_pass
            else hits.filter(in_first_pass)
        )
        hits = materialize(hits.select(*sources.columns).distinct())
        matches = skew_aware_join(
            hits, block_probes, ["key"], where=F.expr("doc_id > source_id")
        )
        block_sources = matches.selectExpr("block", "source AS region").distinct()
        spans = union_all(
            [
                spans,
                materialize(
                    _compare_in_blocks(blocks, block_sources, distinct_regions, config)
                ),
            ]
        )
        release(blocks, block_probes, probe_counts, hits)
    release(postings, counts, profiles)
    return spans


def compare_region_pairs(
    pairs: DataFrame, kind: type[np.unsignedinteger], config: PassageDedupConfig
) -> DataFrame:
    """Return the word spans, offset by `start`, where `shingles` is a near-duplicate of `source_shingles`."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_pairs = zip(
                _decode_arrays(batch["shingles"], kind),
                _decode_arrays(batch["source_shingles"], kind),
            )
            spans = [
                (i, *span)
                for i, pair in enumerate(shingle_pairs)
                for span in find_repeated_spans(*pair, config)
            ]
            row_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
            region_starts = batch["start"].to_numpy()[row_indices]
            word_spans = {
                "start": region_starts + starts,
                "end": region_starts + ends + config.shingle_words - 1,
            }
            yield pa.record_batch(take_text_keys(batch, row_indices) | word_spans)

    projected_pairs = pairs.select(*TEXT_KEY, "start", "shingles", "source_shingles")
    return projected_pairs.mapInArrow(compare_pairs, _SPAN_SCHEMA).distinct()


def _assign_blocks(queries: DataFrame) -> DataFrame:
    """Hash-partition the query regions of each `topic` into blocks of up to roughly `BLOCK_BYTES`."""
    block_counts = queries.groupBy("topic").agg(
        F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("n_blocks")
    )
    joined = skew_aware_join(
        queries, block_counts.filter("n_blocks > 1"), ["topic"], "left"
    )
    return joined.withColumn(
        "block", F.xxhash64("topic", F.pmod("region", "n_blocks"))
    ).drop("topic", "n_blocks")


def _compare_in_blocks(
    blocks: DataFrame,
    block_sources: DataFrame,
    distinct_regions: DataFrame,
    config: PassageDedupConfig,
) -> DataFrame:
    """Compare each block's regions with its assigned sources and return the additional word spans to remove."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, itemgetter("block")):
            if new_spans := list(_find_new_spans(block, config)):
                doc_ids, checksums, starts, ends = np.array(new_spans, np.int64).T
                yield pa.record_batch(
                    [doc_ids, checksums.astype(np.int32), starts, ends],
                    [*TEXT_KEY, "start", "end"],
                )

    sources = distinct_regions.join(
        block_sources.hint("shuffle_hash"), "region"
    ).select("block", "doc_id", "shingles")
    combined = union_all([blocks.drop("region"), sources]).repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    return combined.sortWithinPartitions(
        "block", F.isnull("probes"), "doc_id"
    ).mapInArrow(compare_blocks, _SPAN_SCHEMA)


def _find_new_spans(
    block: Iterable[dict], config: PassageDedupConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the text key, start and end of each new span to remove. Query regions must precede sources in `block`."""
    regions: list[tuple[dict, Region]] = []
    for is_source, rows in groupby(block, lambda row: row["probes"] is None):
        if is_source:
            for source_index in _build_source_indexes(rows, config):
                for _, region in regions:
                    source_index.cut(region)
        else:
            regions = [(row, _row_to_region(row)) for row in rows]
    for row, region in regions:
        is_new = region.is_cut & ~np.frombuffer(row["is_cut"], bool)
        for start, end in row["start"] + np.flatnonzero(
            np.diff(is_new, prepend=False, append=False)
        ).reshape(-1, 2):
            yield row["doc_id"], row["checksum"], start, end


def _row_to_region(row: dict) -> Region:
    shingles = np.frombuffer(row["shingles"], np.uint64)
    is_cut = np.frombuffer(row["is_cut"], bool).copy()
    return Region(
        row["doc_id"],
        shingles,
        np.array(row["probes"], np.int64).view(np.uint64),
        is_cut,
    )


def _build_source_indexes(
    rows: Iterable[dict], config: PassageDedupConfig
) -> Iterator[SourceIndex]:
    doc_ids, shingles, n_bytes = [], [], 0
    for row in rows:
        doc_ids.append(row["doc_id"])
        shingles.append(np.frombuffer(row["shingles"], np.uint64))
        n_bytes += len(row["shingles"])
        if n_bytes >= BLOCK_BYTES:
            yield SourceIndex(doc_ids, shingles, config)
            doc_ids, shingles, n_bytes = [], [], 0
    if doc_ids:
        yield SourceIndex(doc_ids, shingles, config)


def _find_shared_shingles(distinct_regions: DataFrame) -> DataFrame:
    """Return postings for shingles that occur more than once: the hash as `key`, with its `region` and `position`."""

    def extract_postings(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles = list(_decode_arrays(batch["text"], np.int64))
        sizes = np.array([len(hashes) for hashes in shingles])
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        locations = {
            "region": batch["region"].to_numpy()[row_indices],
            "position": expand_ranges(np.zeros_like(sizes), sizes),
        }
        return {
            "key": np.concatenate(shingles),
            **take_text_keys(batch, row_indices),
            **locations,
        }

    texts = distinct_regions.select(
        *TEXT_KEY, "region", F.col("shingles").alias("text")
    )
    return find_duplicate_key_records(
        texts, extract_postings, {"region": "i8", "position": "i4"}
    )


def _build_region_profiles(
    distinct_regions: DataFrame, shared_shingles: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Compute the signature (`outline`) of each region that has shared shingles.

    Regions that may contain a duplicate also keep their `shingles` and get `n_holders`, the occurrence count of
    each shingle seen in an earlier document.
    """

    @F.arrow_udf("struct<outline: long, n_holders: binary>")
    def profile_regions(encoded_shingles: pa.Array, entry_lists: pa.Array) -> pa.Array:
        (row_indices, fields), profiles = flatten_struct_lists(entry_lists), []
        for shingles, start, size in zip(
            _decode_arrays(encoded_shingles, np.uint64), *runs(row_indices)
        ):
            positions = fields["position"][start : start + size]
            frequencies = np.zeros(len(shingles), np.int64)
            frequencies[positions] = fields["n_holders"][start : start + size]
            is_candidate = may_repeat(shingles, frequencies > 0, config)
            profiles.append(
                (
                    _hash_shared_shingles(shingles, positions),
                    frequencies.tobytes() if is_candidate else None,
                )
            )
        return pa.array(
            profiles, pa.struct([("outline", pa.int64()), ("n_holders", pa.binary())])
        )

    entry = F.struct(
        "position", F.expr("if(doc_id > first_id, n_holders, 0) AS n_holders")
    )
    entries = shared_shingles.select("region", entry.alias("entry")).repartition(
        "region"
    )
    entries_by_region = entries.groupBy("region").agg(
        F.collect_list("entry").alias("shared")
    )
    profiled = distinct_regions.join(entries_by_region, "region").withColumn(
        "found", profile_regions.asNondeterministic()("shingles", "shared")
    )
    shingles = F.when(F.col("found.n_holders").isNotNull(), F.col("shingles"))
    return profiled.select(
        "region", *TEXT_KEY, "start", "found.*", shingles.alias("shingles")
    )


def _hash_shared_shingles(shingles: np.ndarray, shared_positions: np.ndarray) -> int:
    """Compute a region signature that ignores the values of shingles unique to its document.

    Regions with the same signature are interchangeable as sources.
    """
    start = shared_positions.min()
    trimmed = shingles[start : shared_positions.max() + 1]
    masked = find_previous_occurrences(trimmed).view(np.uint64)
    masked[shared_positions - start] = shingles[shared_positions]
    return xxh3_64_intdigest(masked.tobytes()) >> 1


def _select_probes(
    candidates: DataFrame, spans: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return regions that may have duplicates outside `spans`, with `probes` that match every possible source.

    `is_cut` flags words already marked for removal. `topic` is the blocking key: the smallest shingle hash whose
    frequency is within a factor of two of the most frequent probe's. Regions with the same sources usually share it.
    """

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                _decode_arrays(batch["shingles"], np.int64),
                _decode_arrays(batch["n_holders"], np.int64),
            )
            results = []
            regions = zip(*arrays, batch["start"].to_pylist(), batch["spans"])
            for row_index, (shingles, frequencies, start, cut_spans) in enumerate(
                regions
            ):
                is_cut = np.zeros(len(shingles) + config.shingle_words - 1, bool)
                for span in cut_spans.as_py() or ():
                    is_cut[
                        max(0, span["start"] - start) : max(0, span["end"] - start)
                    ] = True
                if not is_cut.all() and len(
                    probe_keys := probes(shingles, frequencies, is_cut, config)
                ):
                    max_frequency = frequencies[np.isin(shingles, probe_keys)].max()
                    blocking_key = shingles[
                        (2 * frequencies >= max_frequency)
                        & (frequencies <= 2 * max_frequency)
                    ].min()
                    results.append(
                        (row_index, probe_keys, is_cut.tobytes(), blocking_key)
                    )
            if results:
                row_indices, *new_columns = map(pa.array, zip(*results))
                selected = batch.select(
                    ["region", *TEXT_KEY, "start", "shingles"]
                ).take(row_indices)
                yield pa.record_batch(
                    [*selected.columns, *new_columns],
                    [*selected.schema.names, "probes", "is_cut", "topic"],
                )

    candidates_with_spans = candidates.join(
        group_by_text(spans, "spans").hint("shuffle_hash"), TEXT_KEY, "left"
    )
    region_schema = f"region long, {TEXT_KEY_SCHEMA}, start long, shingles binary"
    return candidates_with_spans.mapInArrow(
        add_probes, f"{region_schema}, probes array<long>, is_cut binary, topic long"
    )


def _decode_arrays(column: pa.Array, kind: type[np.integer]) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), kind) for value in column)
