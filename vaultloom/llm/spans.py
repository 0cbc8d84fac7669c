"""Remove marked spans from texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import merge_spans, lengths_to_offsets
from vaultloom.llm.documents import flatten_struct_lists
from vaultloom.llm.words import to_flat_bytes, from_flat_bytes, iter_text_chunks

SPANS_TYPE = "array<struct<start: long, end: long>>"
# The text index is packed above these low bits so that positions from different texts in a batch cannot collide.
POSITION_BITS = 32

# Maps (flat bytes, text offsets, span text indices, span starts, span ends) to byte ranges in the flat buffer.
type ToBytes = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray],
]


def _to_absolute_byte_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    texts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    return offsets[texts] + starts, offsets[texts] + ends


def remove_spans(
    df: DataFrame, to_bytes: ToBytes = _to_absolute_byte_spans
) -> DataFrame:
    """Remove `spans` from `row.text`, returning `row`, the merged `spans` and the remaining bytes as `kept`.

    `spans` may be null. Only texts that have spans are sent to the Python worker.
    """

    @F.arrow_udf(f"struct<spans: {SPANS_TYPE}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_from_batch(texts[chunk], spans[chunk], to_bytes)
                for chunk in iter_text_chunks(texts)
            ]
        )

    text = F.col("row.text")
    has_spans = F.col("spans").isNotNull()
    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each downstream filter on its result.
    result = remove_spans_udf.asNondeterministic()(F.when(has_spans, text), "spans")
    return df.select("row", has_spans.alias("is_marked"), result.alias("cut")).select(
        "row",
        "cut.spans",
        F.when(F.col("is_marked"), F.col("cut.kept"))
        .otherwise(text.cast("binary"))
        .alias("kept"),
    )


def total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans_per_text(
    texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans within each text and return (text indices, starts, ends)."""
    starts, ends = merge_spans(
        (texts << POSITION_BITS) + starts, (texts << POSITION_BITS) + ends
    )
    texts = starts >> POSITION_BITS
    return texts, starts - (texts << POSITION_BITS), ends - (texts << POSITION_BITS)


def _remove_spans_from_batch(
    texts: pa.Array, spans: pa.ListArray, to_bytes: ToBytes
) -> pa.StructArray:
    text_indices, fields = flatten_struct_lists(spans)
    text_indices, starts, ends = merge_spans_per_text(
        text_indices, fields["start"], fields["end"]
    )
    data, offsets = to_flat_bytes(texts)
    byte_starts, byte_ends = to_bytes(data, offsets, text_indices, starts, ends)
    segment_lengths = np.diff(
        np.stack([byte_starts, byte_ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    output_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    output_offsets = offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans),
            from_flat_bytes(output_data, output_offsets, pa.large_binary()).cast(
                pa.binary()
            ),
        ],
        ["spans", "kept"],
    )
