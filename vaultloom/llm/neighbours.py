"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are partitioned into shards and queries into blocks. A task indexes one shard and searches it for one block of
queries, then each query's results are merged into a global top k. Both inputs are hash-partitioned by id, so duplicate
vectors cause no skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.arrays import runs
from vaultloom.llm.multi_index import BinaryCodeConfig, Shard, learn_rotation
from vaultloom.llm.runtime import ship_library

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: BinaryCodeConfig = BinaryCodeConfig(),
    training_rows: int = 8192,
    shard_rows: int = 16384,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The rotation is learned from at most
    `training_rows` vectors, and every vector is indexed. Scores are exact, in double precision. Ties go to the smaller
    id, and a query never matches its own id.

    A row is skipped if its id is null, or its vector is null, zero, not of the most common length, or contains a null
    or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector. The result is
    empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    n_dimensions, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "size"
    ).first() or (0, 0)
    if not n_vectors:
        return _select_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    vectors, queries = (
        _filter_valid_vectors(df).filter(F.size("embedding") == n_dimensions)
        for df in (vectors, queries)
    )

    is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)) < training_rows
    sample = vectors.filter(is_sampled).orderBy("vec_id").limit(training_rows).toArrow()
    rotation = spark.sparkContext.broadcast(
        learn_rotation(_as_matrix(sample, n_dimensions)[1], config.n_bits)
    )

    def search_shard(shard_vectors: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard_vectors) and len(query_block):
            shard = Shard(
                *_as_matrix(shard_vectors, n_dimensions), rotation.value, config
            )
            for query_id, query in zip(*_as_matrix(query_block, n_dimensions)):
                ids, scores = shard.nearest(query_id, query, k)
                matches.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    n_shards = math.ceil(n_vectors / shard_rows)
    n_blocks = math.ceil(
        max(
            queries.count() / block_rows,
            2 * spark.sparkContext.defaultParallelism / n_shards,
        )
    )
    cell_id = (F.col("shard") * n_blocks + F.col("block")).alias("cell")
    shards = vectors.withColumn("shard", _lot(n_shards)).withColumn(
        "block", _explode_range(n_blocks)
    )
    blocks = queries.withColumn("block", _lot(n_blocks)).withColumn(
        "shard", _explode_range(n_shards)
    )
    # Each (shard, block) cell is small but expensive to search, so AQE must not coalesce many into one task.
    n_partitions = (
        min(n_shards * n_blocks, 8 * spark.sparkContext.defaultParallelism) * 2
    )
    shards, blocks = (
        df.select(
            cell_id,
            F.col("vec_id").alias("vec_id"),
            F.col("embedding").alias("embedding"),
        )
        .repartition(n_partitions, "cell")
        .groupBy("cell")
        for df in (shards, blocks)
    )
    return _select_top_k(
        shards.cogroup(blocks).applyInArrow(search_shard, _MATCH_SCHEMA), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _lot(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(n_buckets)), F.lit(n_buckets))


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))


def _as_matrix(table: pa.Table, n_dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_dimensions)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*vectors.T[::-1], ids))
    )
    first_rows = order[runs(ids[order])[0]]
    return ids[first_rows], vectors[first_rows]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
