"""Test the block matrix join against a brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from failwatch.llm import neighbours, queries
from failwatch.llm.neighbours import nearest_neighbours, quantise_vectors, score_bounds
from tests.llm.corpus import to_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbours(rows, k):
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            candidate_ids = [
                vec_id
                for vec_id in vectors
                if vec_id != query_id and len(vectors[vec_id]) == len(query)
            ]
            ranked = sorted(
                (-(query * vectors[vec_id]).cumsum()[-1], vec_id)
                for vec_id in candidate_ids
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            )


def search(spark, rows, k, **options):
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 as id", "0 as dimension", "'x' as score"
    )
    return to_multiset(
        nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k, **options)
    )


def test_full_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pydict()
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert to_multiset(actual) == to_multiset(
        reference_neighbours(zip(table["vec_id"], table["embedding"]), 20)
    )


@pytest.mark.usefixtures("many_tasks")
def test_ranks_duplicates_and_differences_below_quantisation_step_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)) * 10.0 ** rng.integers(-20, 1, (1500, 1))
    vectors[::3] = base_vector = rng.normal(size=8) * 3
    vectors[1::7] = base_vector + rng.normal(size=vectors[1::7].shape) * 1e-5
    rows = list(enumerate(vectors.tolist(), -40))
    assert search(spark, rows, 5, block_values=160) == to_multiset(
        reference_neighbours(rows, 5)
    )


def test_full_precision_vectors_are_shuffled_only_to_candidate_blocks(
    spark, monkeypatch
):
    def prune_spy(tiles, k):
        assert not [name for name in tiles.columns if "vectors" in name]
        candidate_dfs.append(original_prune(tiles, k))
        return candidate_dfs[0]

    candidate_dfs = []
    original_prune = neighbours._promising
    monkeypatch.setattr(neighbours, "_promising", prune_spy)
    rows = list(enumerate(np.random.default_rng(2).normal(size=(1000, 8)).tolist()))
    assert search(spark, rows, 3, block_values=160) == to_multiset(
        reference_neighbours(rows, 3)
    )
    assert candidate_dfs[0].count() < 50 * 5


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3e38, 3e38]),
        (3, [1e-45, 0.0]),
        (20, [1.0]),
        (40, [1.0] * 2000),
    ]
    valid_rows += [(41, [0.5] * 2000)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = valid_rows * 2 + [
        (60 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)
    ]
    rows += [(None, [9.0, 9.0]), (1, [-2.0, 5.0])]
    assert search(spark, rows, 20) == to_multiset(reference_neighbours(valid_rows, 20))


def test_handles_empty_input(spark):
    assert not search(spark, [], 20)


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_score_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(1).normal(size=(200, dimension)).astype(np.float32)
    block = quantise_vectors(np.arange(200), vectors)
    exact_scores = vectors.astype(float) @ vectors.astype(float).T
    lower, upper = score_bounds(block, block)
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert (upper - lower < 0.06 * np.outer(block.norms, block.norms)).all()
