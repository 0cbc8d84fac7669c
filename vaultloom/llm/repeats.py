"""Find duplicate keys among large numbers of small records extracted from texts.

Most keys are unique, so records are shuffled as packed binary blocks and only duplicates are expanded into rows.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vaultloom.llm.arrays import runs
from vaultloom.llm.documents import TEXT_KEY
from vaultloom.llm.runtime import bucket_count, materialize, repartition_small_input
from vaultloom.llm.words import split_batches_by_size

# Approximate on-disk input size per bucket.
BUCKET_BYTES = 32 << 20
# A task sorts and flushes its buffer once it holds this many records.
RECORDS_PER_BATCH = 500_000

type Extract = Callable[[pa.RecordBatch], Mapping[str, np.ndarray]]


def find_duplicate_key_records(
    texts: DataFrame, extract: Extract, fields: Mapping[str, str]
) -> DataFrame:
    """Return a materialized table of the records whose `key` occurs more than once.

    `extract` takes a batch of keyed texts and returns the columns `key`, `TEXT_KEY` and those in `fields`, which maps
    column names to NumPy dtypes. It may also return a `repeated` flag to keep some records unconditionally.

    Within a flushed batch, only one record per key needs to reach that key's bucket. The rest are already known to be
    duplicates and are distributed round-robin, so hot keys do not cause skew.
    """
    columns = {"key": "i8", "doc_id": "i8", "checksum": "i4", **fields}
    record_dtype = np.dtype([*columns.items(), ("repeated", "?")])
    n_buckets = bucket_count(texts, BUCKET_BYTES)

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = [], 0
        for batch in split_batches_by_size(batches):
            extracted = extract(batch)
            pending.append(np.zeros(len(extracted["key"]), record_dtype))
            for name, values in extracted.items():
                pending[-1][name] = values
            n_pending += len(pending[-1])
            if n_pending >= RECORDS_PER_BATCH:
                yield _blocks(np.concatenate(pending), n_buckets)
                pending, n_pending = [], 0
        if n_pending:
            yield _blocks(np.concatenate(pending), n_buckets)

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        byte_planes = [
            np.frombuffer(block, np.uint8).reshape(record_dtype.itemsize, -1)
            for block in bucket["block"].to_pylist()
        ]
        records = (
            np.ascontiguousarray(np.hstack(byte_planes).T).view(record_dtype).ravel()
        )
        order = np.argsort(records["key"])
        _, counts = runs(records["key"][order])
        duplicate_indices = order[
            np.repeat(counts > 1, counts) | records["repeated"][order]
        ]
        return pa.table({name: records[name][duplicate_indices] for name in columns})

    # Sort within partitions so that a retried task produces the same batches.
    blocks = (
        repartition_small_input(texts)
        .sortWithinPartitions(*TEXT_KEY)
        .mapInArrow(extract_and_pack, "bucket long, block binary")
    )
    schema = pa.schema(
        [
            (name, pa.from_numpy_dtype(np.dtype(dtype)))
            for name, dtype in columns.items()
        ]
    )
    return materialize(
        blocks.groupBy("bucket").applyInArrow(
            select_duplicates, from_arrow_schema(schema)
        )
    )


def _blocks(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack the records into one binary block per bucket, byte-transposed for better compression."""
    order = np.argsort(records["key"], kind="stable")
    starts, counts = runs(records["key"][order])
    records["repeated"][order[np.repeat(counts > 1, counts)]] = True
    rank_within_key = np.empty(len(records), np.int64)
    rank_within_key[order] = np.arange(len(records)) - np.repeat(starts, counts)
    buckets = (records["key"] % n_buckets + rank_within_key) % n_buckets
    order = np.argsort(buckets, kind="stable")
    starts, counts = runs(buckets[order])
    record_bytes = records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
    blocks = [
        record_bytes[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "block": pa.array(blocks, pa.binary())}
    )
