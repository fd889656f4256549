import math
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from branchtally.llm import neighbours
from branchtally.llm.neighbours import (
    VectorSpace,
    VectorIndex,
    build_index,
    nearest_neighbours,
    filter_valid_vectors,
)
from branchtally.llm.pstable import (
    HashFamily,
    expected_squared_distances,
    perturbations,
)
from branchtally.llm.queries import embedding_neighbours
from tests.llm.corpora import read_sample_rows, add_conflicting_columns
from tests.tables import create_df, collect_sorted_rows


def create_vectors_df(spark, rows):
    return filter_valid_vectors(
        add_conflicting_columns(
            create_df(spark, "vec_id long, embedding array<float>", rows)
        )
    )


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    return [
        (query_id, rank, neighbour_id, pytest.approx(distance, rel=1e-12))
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def test_probes_cover_each_adjacent_bucket_once_in_ascending_cost_order():
    perturbation_sets = perturbations(4, 1000)
    assert sorted(
        map(tuple, perturbation_sets[:, :4] - perturbation_sets[:, :3:-1])
    ) == list(product((-1, 0, 1), repeat=4))
    assert (
        not perturbation_sets[0].any()
        and (np.diff(perturbation_sets @ expected_squared_distances(4)) > -1e-12).all()
    )


def test_recall_against_brute_force_with_exact_distances(spark, sample_root):
    vectors = dict(
        read_sample_rows(sample_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0], 10
    )
    actual = collect_sorted_rows(
        embedding_neighbours(spark, str(sample_root / "sf0.1"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_handles_duplicates_ties_and_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    vectors = {
        n: [5.0, 5.0] if n % 3 == 0 else [1.0 + n % 10, 1.0 + n // 10]
        for n in range(120)
    }
    vectors_df = create_vectors_df(spark, list(vectors.items()))
    result_df = nearest_neighbours(
        build_index(vectors_df, k=4, recall=1.0, max_probes=32), vectors_df
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(vectors, vectors, 4)


@pytest.mark.parametrize("block_rows, by_bucket", [(64, False), (16, True)])
def test_both_blocking_strategies_return_nearest_in_probed_buckets(
    spark, draw, monkeypatch, block_rows, by_bucket
):
    vectors = {n: [float(draw.randint(1, 12)) for _ in range(3)] for n in range(300)}
    family = HashFamily.draw(3, 3, 4, 6.0, 4, seed=1)
    query_ids = range(0, 300, 10)
    keys, probe_keys = (
        hash_fn(np.array(list(vectors.values())))
        for hash_fn in (family.keys, family.probe_keys)
    )
    expected = []
    for query_id in query_ids:
        candidates = {
            n: vector
            for n, vector in vectors.items()
            if np.isin(keys[n], probe_keys[query_id]).any()
        }
        expected += brute_force_knn(
            candidates if len(candidates) > 8 else vectors, [query_id], 8
        )
    assert expected != brute_force_knn(vectors, query_ids, 8)

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(
        neighbours, "_search", search_spy := Mock(wraps=neighbours._search)
    )
    vectors_df = create_vectors_df(spark, list(vectors.items()))
    result_df = nearest_neighbours(
        VectorIndex(vectors_df, 8, (VectorSpace(300, family),)),
        vectors_df.where("id % 10 = 0"),
    )
    assert collect_sorted_rows(result_df) == expected
    entries_df = search_spy.call_args_list[0].args[0]
    assert entries_df.count() == len(vectors) * (family.tables if by_bucket else 1)


def test_drops_invalid_vectors_and_falls_back_to_full_scan_on_empty_buckets(spark):
    vectors = {1: [1.0, 0.0], 2: [2.0**100, 0.0], 3: [-7.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicate_and_null_id_rows = [(None, [1.0, 1.0]), (1, [1.0, 0.0]), (3, [-8.0, 0.0])]
    vectors_df = create_vectors_df(
        spark,
        [
            *vectors.items(),
            *enumerate(invalid_vectors, 10),
            *duplicate_and_null_id_rows,
        ],
    )
    narrow_bucket_index = VectorIndex(
        vectors_df, 10, (VectorSpace(3, HashFamily.draw(2, 2, 8, 0.01, 2, seed=0)),)
    )
    assert collect_sorted_rows(
        nearest_neighbours(narrow_bucket_index, vectors_df)
    ) == brute_force_knn(vectors, vectors, 10)


def test_supports_mixed_vector_dimensions(spark):
    vectors_2d = {0: [1.0, 0.0], 1: [2.0, 0.0]}
    vectors_3d = {n: [1.0, 0.0, float(n)] for n in (2, 3, 4)}
    vectors_df = create_vectors_df(
        spark, [*vectors_2d.items(), *vectors_3d.items(), (5, [1.0])]
    )
    index = build_index(vectors_df, max_probes=32)
    assert [space.rows for space in index.spaces] == [2, 3]
    expected = brute_force_knn(vectors_2d, vectors_2d, 10) + brute_force_knn(
        vectors_3d, vectors_3d, 10
    )
    assert collect_sorted_rows(nearest_neighbours(index, vectors_df)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (1, [1.0, 2.0])]])
def test_returns_empty_result_without_comparable_vectors(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).isEmpty()
