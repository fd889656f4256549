"""Approximate nearest neighbour search by Euclidean distance, using multiprobe p-stable LSH.

Each task holds a block of vectors and their buckets. For each query, it merges the candidates from all hash tables and
ranks them by exact distance. The top results of all blocks are then merged. Two partitioning strategies give identical
results, and the search uses the one that replicates each query less:

- *By vector*, when there are no more blocks than probes per query. A block holds all hash tables for its vectors, so a
  vector is shuffled once for all tables and each pair is scored once. Every query is replicated to every block.
- *By bucket* otherwise. Buckets are hash-partitioned into cells, and oversized cells are split into blocks. A vector is
  sent to the cell of each of its buckets, and a query only to the cells it probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from branchtally.llm.arrays import (
    lists_to_matrix,
    find_sorted_indices,
    list_array,
    matrix_to_lists,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from branchtally.llm.corpus import (
    Batches,
    deduplicate_by_id,
    configure_python_workers,
    materialize,
)
from branchtally.llm.pstable import HashFamily, TuningSample
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism

BLOCK_ROWS = 8192
MIN_CELLS = 32
ROWS_PER_STEP = 32
DENSITY_SAMPLE_ROWS = 4096

_TILE_COLUMNS = ("cell", "entry", "probe")
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class VectorSpace:
    """Row count and hash family for the vectors of one dimension."""

    rows: int
    family: HashFamily


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors (``id``, ``vector``), with a hash family per dimension tuned to find ``k`` neighbours."""

    vectors: DataFrame
    k: int
    spaces: tuple[VectorSpace, ...]


class _Buckets(NamedTuple):
    """A block's bucket ``keys``, the matching vector indices (``rows``), and the keys ``probed`` by each query."""

    keys: np.ndarray
    rows: np.ndarray
    probed: Iterable[np.ndarray]


def filter_valid_vectors(
    rows: DataFrame, key: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or non-finite component.
    Valid rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    is_float32 = rows.schema[vector_col].dataType.simpleString() == "array<float>"
    vectors = rows.select(
        col(key).cast("long").alias("id"),
        col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return deduplicate_by_id(
        vectors.where(is_finite & exists("vector", lambda x: x != 0)), "id", "vector"
    )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tables: int = 8,
    max_probes: int = 1024,
    sample_queries: int = 128,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of ``filter_valid_vectors``, tuning slot width, projections and probes to reach ``recall``.

    Each vector dimension gets its own hash family, the cheapest that reaches the target. Recall is measured for
    ``sample_queries`` vectors against a brute-force search over all rows of that dimension. A rare dimension, whose rows
    fit in one block and make up under 1% of the total, is treated as a single bucket. Only the ``k + 1`` smallest ids
    of a duplicated vector are indexed, since the rest would lose every tie-break.
    """
    configure_python_workers(vectors.sparkSession)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    vectors = materialize(
        vectors.withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .drop("copy"),
        "vectors",
    )
    rare_threshold = max(min(vectors.count() // 100, BLOCK_ROWS), 1)

    def tune_hash_family(dimension: int, rows: int) -> HashFamily:
        subset = vectors.where(size("vector") == dimension)
        random_order = xxhash64("id", lit(seed))
        sample = materialize(
            subset.orderBy(random_order).limit(
                max(DENSITY_SAMPLE_ROWS, sample_queries)
            ),
            "vector-sample",
        )
        queries = sample.orderBy(random_order).limit(sample_queries)
        ground_truth = (
            exact_neighbours(subset, queries, k)
            .join(subset.withColumnRenamed("id", "vec_id"), "vec_id")
            .toArrow()
        )
        query_table = queries.toArrow().sort_by("id")
        query_indices = np.searchsorted(
            query_table["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        tuning_sample = TuningSample(
            _to_matrix(query_table),
            _to_matrix(ground_truth),
            query_indices,
            _to_matrix(sample.toArrow()),
            rows,
        )
        return tuning_sample.tune(tables, max_probes, recall, seed)

    dimension_counts = sorted(
        vectors.groupBy(size("vector"))
        .count()
        .where(col("count") > rare_threshold)
        .collect()
    )
    return VectorIndex(
        vectors,
        k,
        tuple(
            VectorSpace(rows, tune_hash_family(dimension, rows))
            for dimension, rows in dimension_counts
        ),
    )


def nearest_neighbours(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``.

    ``queries`` must come from ``filter_valid_vectors``. Distances are exact, in double precision, and ties are broken
    by the smaller id. Candidates are the vectors with the query's dimension, excluding the row with the query's own id.
    A query with too few candidates in its buckets falls back to brute force, so each query gets ``k`` neighbours if
    that many exist. The result is empty if there are no queries or no vectors.
    """
    configure_python_workers(queries.sparkSession)
    if not index.spaces:
        return exact_neighbours(index.vectors, queries, index.k)
    neighbours = materialize(
        union_by_name(_search_by_cell(index, space, queries) for space in index.spaces),
        "neighbours",
    )
    complete_ids = neighbours.where(col("rank") == index.k).select(
        col("query_id").alias("id")
    )
    fallback_queries = materialize(
        queries.join(complete_ids, "id", "left_anti"), "starved-queries"
    )
    if fallback_queries.isEmpty():
        return neighbours
    complete_results = neighbours.join(
        complete_ids.withColumnRenamed("id", "query_id"), "query_id", "left_semi"
    )
    return complete_results.unionByName(
        exact_neighbours(index.vectors, fallback_queries, index.k)
    )


def _search_by_cell(
    index: VectorIndex, space: VectorSpace, queries: DataFrame
) -> DataFrame:
    family = space.family
    vectors, queries = (
        df.where(size("vector") == len(family.directions))
        for df in (index.vectors, queries)
    )
    if space.rows > BLOCK_ROWS * family.tables * family.probes:
        return _search_by_bucket(vectors, queries, space, index.k)
    vectors, queries = (
        df.withColumn("cell", size("vector")) for df in (vectors, queries)
    )
    return _search(vectors, queries, index.k, partial(_hashed_buckets, family))


def _search_by_bucket(
    vectors: DataFrame, queries: DataFrame, space: VectorSpace, k: int
) -> DataFrame:
    family = space.family
    cells = max(MIN_CELLS, 2 * space.rows * family.tables // BLOCK_ROWS)

    @arrow_udf("array<long>")
    def bucket_keys_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(_keys(family, vectors))

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                yield _probes_by_cell(batch.slice(start, ROWS_PER_STEP), family, cells)

    entries = vectors.withColumn("key", explode(bucket_keys_udf("vector"))).withColumn(
        "cell", pmod("key", cells)
    )
    vector_type = queries.schema["vector"].dataType.simpleString()
    probe_schema = f"id long, vector {vector_type}, cell long, keys array<long>"
    probes = queries.select("id", "vector").mapInArrow(generate_probes, probe_schema)
    return _search(entries, probes, k, _precomputed_buckets)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return exact nearest neighbours by comparing each query block with each vector block of the same dimension.

    This is the brute-force counterpart of ``nearest_neighbours``.
    """
    dimension = size("vector").cast("long")
    entries = vectors.withColumns({"key": dimension, "cell": dimension})
    return _search(
        entries,
        queries.withColumns({"cell": dimension, "keys": array(dimension)}),
        k,
        _precomputed_buckets,
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return lists_to_matrix(rows["vector"]).astype(np.float64)


def _iter_matrix_chunks(vectors: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (
        lists_to_matrix(vectors.slice(start, ROWS_PER_STEP))
        for start in range(0, len(vectors), ROWS_PER_STEP)
    )


def _keys(family: HashFamily, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [family.keys(chunk) for chunk in _iter_matrix_chunks(vectors)]
    )


def _hashed_buckets(
    family: HashFamily, members: pa.Table, visitors: pa.Table
) -> _Buckets:
    """Hash the indexed vectors and the queries inside the task, to avoid shuffling bucket keys."""
    probe_keys = (
        keys.ravel()
        for chunk in _iter_matrix_chunks(visitors["vector"])
        for keys in family.probe_keys(chunk)
    )
    return _Buckets(
        _keys(family, members["vector"]).ravel(),
        np.arange(len(members)).repeat(family.tables),
        probe_keys,
    )


def _precomputed_buckets(members: pa.Table, visitors: pa.Table) -> _Buckets:
    probe_keys = (keys.values.to_numpy() for keys in visitors["keys"])
    return _Buckets(members["key"].to_numpy(), np.arange(len(members)), probe_keys)


def _probes_by_cell(
    queries: pa.RecordBatch, family: HashFamily, cells: int
) -> pa.RecordBatch:
    keys = family.probe_keys(_to_matrix(queries)).reshape(len(queries), -1)
    keys = np.take_along_axis(keys, np.argsort(keys % cells, axis=1), axis=1)
    query_indices = offsets_to_segment_ids(np.arange(len(queries) + 1) * keys.shape[1])
    keys = keys.ravel()
    offsets = run_offsets(query_indices, keys % cells)
    query_cells = queries.take(query_indices[offsets[:-1]]).append_column(
        "cell", pa.array(keys[offsets[:-1]] % cells)
    )
    return query_cells.append_column("keys", list_array(keys, offsets))


def _search(
    entries: DataFrame,
    probes: DataFrame,
    k: int,
    buckets_of: Callable[[pa.Table, pa.Table], _Buckets],
) -> DataFrame:
    """Compare every probe block with every entry block in the same cell, and merge the top ``k`` results per query."""

    def count_blocks(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(count("*") / BLOCK_ROWS).alias(f"{prefix}_blocks")
        )

    grid = materialize(
        count_blocks(entries, "entry").join(count_blocks(probes, "probe"), "cell"),
        "cell-sizes",
    )
    # Tiles are expensive relative to their size in bytes, so AQE must not coalesce many of them into one task.
    num_partitions = get_target_parallelism(entries.sparkSession)

    def group_by_tile(rows: DataFrame, hash_axis: str, replica_axis: str):
        replicated = (
            lookup_join(rows, grid, "cell")
            .withColumn(hash_axis, pmod(xxhash64("id"), col(f"{hash_axis}_blocks")))
            .withColumn(
                replica_axis,
                explode(
                    sequence(lit(0).cast("long"), col(f"{replica_axis}_blocks") - 1)
                ),
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(num_partitions, *_TILE_COLUMNS)
            .groupBy(*_TILE_COLUMNS)
        )

    def rerank_tile(members: pa.Table, visitors: pa.Table) -> pa.Table:
        if not (len(members) and len(visitors)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        return _rerank(members, visitors, buckets_of(members, visitors), k)

    tiles = group_by_tile(entries, "entry", "probe").cogroup(
        group_by_tile(probes, "probe", "entry")
    )
    candidates = tiles.applyInArrow(rerank_tile, from_arrow_schema(_NEIGHBOUR_SCHEMA))
    # dense_rank gives a pair found in several cells a single rank, and rows beyond k are dropped before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        .where(col("rank") <= k)
        .distinct()
    )


def _rerank(
    members: pa.Table, visitors: pa.Table, buckets: _Buckets, k: int
) -> pa.Table:
    ids, first_indices, inverse = np.unique(
        members["id"].to_numpy(), return_index=True, return_inverse=True
    )
    key_order = np.argsort(buckets.keys)
    vectors = _to_matrix(members)[first_indices]
    entries = inverse[buckets.rows[key_order]]
    offsets = run_offsets(buckets.keys[key_order])
    keys = buckets.keys[key_order[offsets[:-1]]]
    sizes = np.diff(offsets)
    results = []
    for query_id, query, probe_keys in zip(
        visitors["id"].to_pylist(), _to_matrix(visitors), buckets.probed
    ):
        hits = find_sorted_indices(keys, probe_keys)
        hits = hits[hits >= 0]
        candidates = np.flatnonzero(
            np.bincount(entries[concat_ranges(offsets[hits], sizes[hits])])
        )
        candidates = candidates[ids[candidates] != query_id]
        distances = _euclidean_distances(vectors, candidates, query)
        top_k = _top_k_indices(distances, k)
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_NEIGHBOUR_SCHEMA)


def _euclidean_distances(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    diffs = vectors.take(rows, axis=0)
    diffs -= query
    return np.sqrt(np.square(diffs, out=diffs).sum(axis=1))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values in order, without a full sort. Ties go to the lower index."""
    threshold = np.partition(values, k - 1)[k - 1] if len(values) > k else np.inf
    indices = np.flatnonzero(values <= threshold)
    return indices[np.argsort(values[indices], kind="stable")[:k]]
