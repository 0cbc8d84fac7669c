import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from vaultloom.llm import queries
from vaultloom.llm.multi_index import BinaryCodeConfig, MultiIndex, learn_rotation
from vaultloom.llm.neighbours import nearest_neighbours


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def compute_recall(results, vectors):
    """Validate the scores and ranking for each query, then return the mean recall@20."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert np.allclose(
            [row.score for row in neighbours],
            scores[[row.vec_id for row in neighbours]],
            rtol=1e-12,
        )
        recalls.append(
            np.mean([row.score >= np.sort(scores)[-20] - 1e-9 for row in neighbours])
        )
    return np.mean(recalls)


@pytest.mark.parametrize("radius", [0, 3, 4, 9, 24])
def test_probe_returns_all_codes_within_hamming_radius(radius):
    bits = np.random.default_rng(radius).random((3000, 24)) < 0.25
    index = MultiIndex(bits, BinaryCodeConfig(4, 6))
    distances = (bits != bits[0]).sum(axis=1)
    is_candidate = index.probe(bits[0], 0, radius)
    assert is_candidate[distances <= radius].all() and (
        radius == 24 or not is_candidate.all()
    )
    assert np.array_equal(index.distances(bits[0], np.arange(len(bits))), distances)


def test_learned_rotation_is_orthogonal_and_fits_better_than_random():
    rng = np.random.default_rng(1)
    sample = (
        np.sign(rng.standard_normal((500, 8)))
        @ np.linalg.qr(rng.standard_normal((8, 8)))[0]
    )
    learned_rotation = learn_rotation(sample, 8)
    random_rotation = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(8))
    assert (
        np.abs(sample @ learned_rotation).mean()
        > np.abs(sample @ random_rotation).mean()
    )


@pytest.mark.parametrize(
    "shape", ["even", "clusters", "uneven_norms", "off_centre", "a_third_alike"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((3000, 48))
    vectors = {
        "even": noise,
        "clusters": 0.3 * noise
        + rng.standard_normal((12, 48))[rng.integers(12, size=3000)],
        "uneven_norms": noise * rng.lognormal(size=(3000, 1)),
        "off_centre": noise + 3,
        "a_third_alike": np.where(np.arange(3000)[:, None] % 3 == 0, noise[0], noise),
    }[shape]
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert (
        compute_recall(
            nearest_neighbours(
                df, df.filter("vec_id % 20 = 0"), shard_rows=1500
            ).collect(),
            vectors,
        )
        >= 0.95
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 7]),
        (3, [2, 7]),
        (4, [-1, 0]),
        (4, [9, 9]),
    ]
    invalid = [None, [0, 0], [1, None], [math.nan, 1], [1, -math.inf], [], [1, 2, 3]]
    invalid = [*enumerate(invalid, 6), (None, [5, 5])]
    df = with_conflicting_columns(
        embeddings(spark, [*valid, *invalid]), "score", "shard"
    )
    results = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 5")).collect()
    assert sorted(results) == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1, 2])])
    assert [
        nearest_neighbours(*pair).collect()
        for pair in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_job_meets_recall_target(spark, large_folder):
    vectors = (
        pq.read_table(f"{large_folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result_df = queries.embedding_neighbours(spark, large_folder)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df.collect(), vectors) >= 0.95
