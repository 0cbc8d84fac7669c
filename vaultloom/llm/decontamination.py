"""Detect benchmark contamination in documents, including items with altered numbers, names or units.

Documents and items are normalized to templates with typed placeholders, and their token windows are joined on a hash
key. The matching windows must cover enough of an item and fill its slots consistently. A fixed-size Bloom filter drops
nearly all non-matching windows before the join. Boilerplate (phrases common to many items and too short to be a leak)
and vague windows (mostly placeholders) are only looked up for document-item pairs that match on another window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.arrays import runs
from vaultloom.llm.documents import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    select_keyed_texts,
    take_text_keys,
    flatten_struct_lists,
    with_result_columns,
    exclude_by_text_key,
)
from vaultloom.llm.runtime import materialize, ship_library, repartition_small_input
from vaultloom.llm.templates import (
    SHORT_ITEM_MATCH_RATIO,
    WindowMatch,
    MatchConfig,
    Tokens,
    find_best_occurrence,
    tokenize_texts,
)
from vaultloom.llm.words import from_flat_bytes, split_batches_by_size
from vaultloom.operators.joins import skew_aware_join

# The Bloom filter has 2**20 64-bit words (8 MB). Each key sets two bits in the word indexed by its top bits.
FILTER_BITS = 20
# Windows occurring more often than this across items are boilerplate candidates. The value does not affect results.
BOILERPLATE_OCCURRENCES = 8

_ITEM_COLUMNS = ["item_id", "item_checksum", "n_tokens"]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated` and `leaks` columns, replacing any input columns with the same names.

    `benchmark` must have `item_id` and `text`. Each leak holds `item_id`, `is_verbatim` (ignoring case and
    punctuation) and `n_matched` out of the item's `n_tokens`. Leaks are sorted by item. Null or empty text on either
    side never matches. Each row is evaluated on its own text regardless of its id, and duplicate items count once.
    """
    by_text = _detect_leaks(docs, benchmark, rules).groupBy(*TEXT_KEY)
    leaks = by_text.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    empty_leaks = F.array().cast(leaks.schema["leaks"].dataType)
    return with_result_columns(
        docs,
        leaks,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", empty_leaks),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged."""
    return exclude_by_text_key(
        docs,
        materialize(_detect_leaks(docs, benchmark, rules).select(*TEXT_KEY).distinct()),
    )


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig
) -> DataFrame:
    ship_library(docs.sparkSession)
    item_windows = materialize(_build_item_windows(benchmark, rules))
    return _leaks(
        _match_windows(
            materialize(
                _find_candidate_windows(select_keyed_texts(docs), item_windows)
            ),
            item_windows,
            rules,
        ),
        rules,
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchConfig) -> DataFrame:
    """Build the token windows of each benchmark item. `is_vague` flags windows that are mostly placeholders."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens = tokenize_texts(batch["text"])
            token_counts = np.diff(tokens.offsets)
            widths = np.where(
                token_counts >= rules.min_item_tokens,
                np.minimum(token_counts, rules.window),
                0,
            )
            for width in np.unique(widths[widths > 0]).tolist():
                for last_kind, keys in tokens.window_keys(width):
                    starts, row_indices = _filter_windows_within_texts(
                        tokens, np.arange(len(keys)), width
                    )
                    width_mask = widths[row_indices] == width
                    starts = starts[width_mask]
                    row_indices = row_indices[width_mask]
                    yield pa.record_batch(
                        {
                            "key": keys[starts].view(np.int64),
                            "item_id": batch["item_id"].take(row_indices),
                            "item_checksum": batch["item_checksum"].take(row_indices),
                            "n_tokens": token_counts[row_indices],
                            "item_position": starts - tokens.offsets[row_indices],
                            "item_values": _windows_as_bytes(
                                tokens.values, starts, width
                            ),
                            "kinds": _windows_as_bytes(tokens.kinds, starts, width),
                            "is_vague": 2 * tokens.n_slots(starts, width, last_kind)
                            > width,
                        }
                    )

    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "hash(text) AS item_checksum", "text"
    )
    item_schema = "item_id long, item_checksum int, n_tokens long"
    schema = f"key long, {item_schema}, item_position long, item_values binary, kinds binary, is_vague boolean"
    return items.mapInArrow(extract_windows, schema).distinct()


def _find_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the text windows that pass a Bloom filter built from the item windows."""
    widths = [
        row[0] for row in item_windows.select(F.length("kinds")).distinct().collect()
    ]
    bitmask = F.expr(
        "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63)))"
    )
    by_word = item_windows.groupBy(
        F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("word")
    )
    word_masks = by_word.agg(bitmask.alias("bits")).toArrow()
    bloom_filter = np.zeros(1 << FILTER_BITS, np.uint64)
    bloom_filter[word_masks["word"].to_numpy()] = (
        word_masks["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens = tokenize_texts(batch["text"])
            for width in widths:
                previous_keys = None
                for _, keys in tokens.window_keys(width):
                    filter_words = broadcast_filter.value[
                        (keys >> np.uint64(64 - FILTER_BITS)).view(np.int64)
                    ]
                    candidates = np.flatnonzero(
                        (filter_words >> (keys & 63))
                        & (filter_words >> (keys >> 6 & 63))
                        & 1
                    )
                    if previous_keys is not None:
                        candidates = candidates[
                            keys[candidates] != previous_keys[candidates]
                        ]
                    starts, row_indices = _filter_windows_within_texts(
                        tokens, candidates, width
                    )
                    previous_keys = keys
                    yield pa.record_batch(
                        {
                            "key": keys[starts].view(np.int64),
                            **take_text_keys(batch, row_indices),
                            "position": starts - tokens.offsets[row_indices],
                            "values": _windows_as_bytes(tokens.values, starts, width),
                        }
                    )

    return repartition_small_input(texts).mapInArrow(
        extract_candidates, f"key long, {TEXT_KEY_SCHEMA}, position long, values binary"
    )


def _match_windows(
    text_windows: DataFrame, item_windows: DataFrame, rules: MatchConfig
) -> DataFrame:
    """Join text windows to item windows, skipping text-item pairs that share only boilerplate or vague windows."""
    generic_windows = materialize(
        _find_boilerplate_windows(item_windows, rules).unionByName(
            item_windows.filter("is_vague")
        )
    )
    if generic_windows.isEmpty():
        return skew_aware_join(text_windows, item_windows, ["key"])
    selective_matches = materialize(
        skew_aware_join(
            text_windows, materialize(item_windows.exceptAll(generic_windows)), ["key"]
        )
    )
    item_key = F.struct(*_ITEM_COLUMNS).alias("item")
    generic_candidates = skew_aware_join(
        selective_matches.select(*TEXT_KEY, item_key).distinct(),
        generic_windows.select(item_key, "*"),
        ["item"],
    )
    return selective_matches.unionByName(
        generic_candidates.drop("item").join(text_windows, [*TEXT_KEY, "key"])
    )


def _find_boilerplate_windows(item_windows: DataFrame, rules: MatchConfig) -> DataFrame:
    """Return each item's most frequent windows that, even with its vague windows, stay below the leak threshold.

    Any leak that contains one of these windows must therefore also contain one that is neither boilerplate nor vague.
    """
    vague_windows = item_windows.filter("is_vague")
    specific_windows = item_windows.filter("NOT is_vague")
    frequent_keys = (
        specific_windows.groupBy("key")
        .count()
        .filter(F.col("count") > BOILERPLATE_OCCURRENCES)
    )
    cumulative_spec = Window.partitionBy(*_ITEM_COLUMNS).orderBy(
        F.desc("count"), "item_position", "key"
    )
    span_start = F.min("item_position").over(cumulative_spec)
    span_end = F.max("item_position").over(cumulative_spec) + F.length("kinds")
    item_key = F.struct(*_ITEM_COLUMNS)
    token_position = F.expr(
        "explode(sequence(item_position, item_position + length(kinds) - 1))"
    )
    tokens = vague_windows.select(item_key.alias("item"), token_position.alias("token"))
    vague_tokens = tokens.groupBy("item").agg(
        F.collect_set("token").alias("vague_tokens")
    )
    with_spans = skew_aware_join(specific_windows, frequent_keys, ["key"]).withColumns(
        {"item": item_key, "first": span_start, "end": span_end}
    )

    span_length = F.col("end") - F.col("first")
    vague_outside_span = F.filter(
        "vague_tokens", lambda pos: (pos < F.col("first")) | (pos >= F.col("end"))
    )
    n_covered = span_length + F.coalesce(F.array_size(vague_outside_span), F.lit(0))
    n_required = F.least(
        F.lit(rules.enough_tokens), F.ceil(SHORT_ITEM_MATCH_RATIO * F.col("n_tokens"))
    )
    is_boilerplate = (span_length < n_required) & (
        n_covered < F.greatest(n_required, rules.template_share * F.col("n_tokens"))
    )
    return (
        with_spans.join(vague_tokens, "item", "left")
        .filter(is_boilerplate)
        .select(*item_windows.columns)
    )


def _leaks(hits: DataFrame, rules: MatchConfig) -> DataFrame:
    """Return one `leak` for each text-item pair whose matching windows satisfy `rules`."""

    @F.arrow_udf("struct<is_verbatim: boolean, n_matched: long>")
    def verify_matches(hit_lists: pa.Array, n_tokens: pa.Array) -> pa.Array:
        row_indices, fields = flatten_struct_lists(hit_lists)
        occurrences = [
            find_best_occurrence(
                map(
                    WindowMatch,
                    *(
                        fields[name][start : start + n_hits].tolist()
                        for name in WindowMatch._fields
                    ),
                ),
                item_length,
                rules,
            )
            for start, n_hits, item_length in zip(
                *runs(row_indices), n_tokens.to_pylist()
            )
        ]
        return pa.array(
            occurrences,
            pa.struct([("is_verbatim", pa.bool_()), ("n_matched", pa.int64())]),
        )

    by_pair = hits.groupBy(*TEXT_KEY, *_ITEM_COLUMNS)
    checked_pairs = by_pair.agg(
        F.collect_list(F.struct(*WindowMatch._fields)).alias("hits")
    ).withColumn("found", verify_matches.asNondeterministic()("hits", "n_tokens"))
    leak = F.struct("item_id", "found.is_verbatim", "found.n_matched", "n_tokens")
    return checked_pairs.filter(F.col("found").isNotNull()).select(
        *TEXT_KEY, leak.alias("leak")
    )


def _filter_windows_within_texts(
    tokens: Tokens, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and row indices of the windows that do not cross a text boundary."""
    row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[row_indices + 1]
    return starts[in_bounds], row_indices[in_bounds]


def _windows_as_bytes(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.BinaryArray:
    offsets = np.arange(len(starts) + 1) * width * values.itemsize
    windows = values[starts[:, None] + np.arange(width)]
    return from_flat_bytes(windows.ravel(), offsets, pa.large_binary()).cast(
        pa.binary()
    )
