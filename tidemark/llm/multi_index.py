"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and a pair of centroids defines a *cell*.
A query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact distance. The candidate count is calibrated against brute-force search on a sample
of queries, so recall holds for any distribution: clustered data needs only a few cells, while
unclustered data needs most of them.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_values,
    positions_within_items,
    run_offsets,
)
from tidemark.llm.corpus import cache_per_worker, read_table
from tidemark.session import create_empty_df, register_pickle_by_value, stage

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Limit per codebook. Caps the broadcast table of cell sizes at 8 MB.
MAX_CENTROIDS = 1024

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"
_PROBE_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "vector": pa.binary(),
        "shard": pa.int64(),
        "cells": pa.binary(),
    }
)
_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 10
_MIN_ENTRIES = 256
_DISTANCES_PER_BATCH = 1 << 22


class MultiIndex(NamedTuple):
    """One codebook per vector half, and the `entries` (`vec_id`, packed `vector` and `cell`)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    entries: DataFrame


def build_index(vectors: DataFrame, sample_values: int = 2_000_000) -> MultiIndex:
    """Build a multi-index from the `vec_id` and `embedding` of all valid rows.

    Codebooks are trained on the rows with the lowest hashes, `sample_values` components in total.
    A row is dropped if its id is null or its vector is null, all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    dim_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dim, n_rows = dim_counts_df.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    shuffled_df = valid_df.orderBy(F.xxhash64("vec_id", "embedding"))
    sample_table = shuffled_df.limit(max(sample_values // dim, 1)).toArrow()
    sample = (
        sample_table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )
    n_centroids = min(math.ceil(math.sqrt(n_rows / _ROWS_PER_CELL)), MAX_CENTROIDS)
    codebooks = tuple(_fit_kmeans(half, n_centroids) for half in _halves(sample))
    return MultiIndex(
        codebooks, stage(_quantise_vectors(_deduplicate_by_id(vectors, dim), codebooks))
    )


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_queries: int = 200,
    shard_rows: int = 4096,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding self-matches.

    `queries` follows the schema and validation rules of `build_index`. `score` is the Euclidean
    distance, with ties broken by ascending `vec_id`. A small index may return fewer than `k` rows
    per query, and an empty index or query set returns none. Enough cells are probed to reach the
    target `recall` on a sample of `sample_queries` queries. Each task compares about `shard_rows`
    entries with as many queries, regardless of skew in cell size or query load.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    if index.entries.isEmpty():
        return create_empty_df(spark, NEIGHBOUR_SCHEMA)
    dim = sum(codebook.shape[1] for codebook in codebooks)
    queries = stage(_quantise_vectors(_deduplicate_by_id(queries, dim), codebooks))
    # Ties are broken by id, so only the first k + 1 duplicates of a vector can appear in a result.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stage(
        index.entries.withColumn("copy", duplicate_rank)
        .filter(f"copy <= {k + 1}")
        .drop("copy")
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries).toArrow()
    estimated_candidates = _estimate_entries_for_recall(
        entries, sample, codebooks, cell_sizes, k, recall
    )
    n_candidates = max(estimated_candidates, _MIN_ENTRIES + k)
    get_layout = cache_per_worker(
        spark, _CellShardLayout, codebooks, cell_sizes, shard_rows
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(
                batch["vec_id"].to_pylist(), _unpack_matrix(batch["vector"])
            ):
                cells_by_shard = get_layout().visits(vector, n_candidates)
                rows = [
                    (query_id, vector.tobytes(), shard, cells.tobytes())
                    for shard, cells in cells_by_shard
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _PROBE_TYPE))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = get_layout().shards(
                batch["cell"].to_numpy(), batch["salt"].to_numpy()
            )
            yield batch.drop_columns("salt").append_column("shard", pa.array(shards))

    probes = queries.mapInArrow(
        generate_probes, "query_id bigint, vector binary, shard bigint, cells binary"
    )
    sharded_df = entries.withColumn("salt", F.xxhash64("vec_id")).mapInArrow(
        assign_shards, "vec_id bigint, vector binary, cell bigint, shard bigint"
    )
    matches = _rerank(stage(probes), sharded_df, k, shard_rows)
    return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def iter_cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield cell ids in ascending order of `first_distances[i] + second_distances[j]`.

    A cell's id is `i * len(second_distances) + j`. This is the multi-sequence algorithm: with both
    inputs sorted, a heap holds the frontier, which is the next pair of each started row and the
    first pair of the next row.
    """
    rows, columns = (
        np.argsort(distances, kind="stable")
        for distances in (first_distances, second_distances)
    )
    row_costs = first_distances[rows].tolist()
    column_costs = second_distances[columns].tolist()
    row_offsets = (rows * len(second_distances)).tolist()
    columns = columns.tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield row_offsets[row] + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_offsets):
            heapq.heappush(frontier, (row_costs[row + 1] + column_costs[0], row + 1, 0))


def find_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


class _CellShardLayout:
    """Range-partitions entries into shards by cell, so a large cell can span several shards."""

    def __init__(self, codebooks: tuple, cell_sizes: np.ndarray, shard_rows: int):
        self._codebooks = codebooks
        self._shard_rows = shard_rows
        self._sizes = cell_sizes.tolist()
        self._bounds = lengths_to_offsets(cell_sizes)

    def shards(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard id of each entry."""
        starts = self._bounds[cells]
        ends = self._bounds[cells + 1]
        return (starts + salts % (ends - starts)) // self._shard_rows

    def visits(
        self, vector: np.ndarray, n_candidates: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return the nearest whole cells that cover `n_candidates` entries, grouped by shard."""
        probed_cells = []
        n_candidates = min(n_candidates, int(self._bounds[-1]))
        for cell in iter_cells_by_distance(
            *_compute_centroid_distances(vector, self._codebooks)
        ):
            if self._sizes[cell]:
                probed_cells.append(cell)
                n_candidates -= self._sizes[cell]
                if n_candidates <= 0:
                    break
        cells = np.sort(np.array(probed_cells, np.int32))
        first_shards = self._bounds[cells] // self._shard_rows
        shard_counts = (
            (self._bounds[cells + 1] - 1) // self._shard_rows - first_shards + 1
        )
        shards = np.repeat(first_shards, shard_counts) + positions_within_items(
            lengths_to_offsets(shard_counts)
        )
        offsets = run_offsets(shards, np.array([0]))
        return zip(
            shards[offsets[:-1]].tolist(),
            np.split(np.repeat(cells, shard_counts), offsets[1:-1]),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda v: v != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, dim: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _quantise_vectors(vectors: DataFrame, codebooks: tuple) -> DataFrame:
    register_pickle_by_value()
    get_codebooks = cache_per_worker(vectors.sparkSession, tuple, codebooks)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy()
            matrix = values.reshape(len(batch), -1)
            first_codes, second_codes = map(
                _assign_nearest_centroids, _halves(matrix), get_codebooks()
            )
            packed = binary_array(values, np.arange(len(batch) + 1) * matrix.shape[1])
            cells = first_codes * len(get_codebooks()[1]) + second_codes
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": packed, "cell": cells}
            )

    return vectors.mapInArrow(quantise, "vec_id bigint, vector binary, cell bigint")


def _estimate_entries_for_recall(
    entries: DataFrame,
    sample: pa.Table,
    codebooks: tuple,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many entries a query must scan to reach the target `recall` on the sample."""
    query_ids = sample["vec_id"].to_pylist()
    vectors = _unpack_matrix(sample["vector"].combine_chunks())
    get_queries = cache_per_worker(
        entries.sparkSession, list, list(zip(query_ids, vectors))
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_scan_probes = (
                (query_id, vector, slice(None)) for query_id, vector in get_queries()
            )
            yield from _search_top_k(pa.table(batch), full_scan_probes, k).to_batches()

    ground_truth = _select_top_k(
        entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    ).toArrow()
    scan_depths = [0] * (not len(ground_truth))
    for query_id, vector in zip(query_ids, vectors):
        distances = np.add.outer(
            *_compute_centroid_distances(vector, codebooks)
        ).ravel()
        for cell in ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]:
            scan_depths.append(
                cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            )
    return int(np.quantile(scan_depths, recall, method="higher"))


def _rerank(
    probes: DataFrame, entries: DataFrame, k: int, probes_per_task: int
) -> DataFrame:
    """Return the `k` nearest entries per query and shard, replicating hot shards across tasks."""

    def search_shard(shard_probes: pa.Table, shard_entries: pa.Table) -> pa.Table:
        entry_cells = shard_entries["cell"].to_numpy()
        decoded_probes = (
            (
                query_id,
                np.frombuffer(vector),
                np.isin(entry_cells, np.frombuffer(cells, np.int32)),
            )
            for query_id, vector, cells in zip(
                *(
                    shard_probes[name].to_pylist()
                    for name in ("query_id", "vector", "cells")
                )
            )
        )
        return _search_top_k(shard_entries, decoded_probes, k)

    n_replicas = F.ceil(F.count("*") / probes_per_task).alias("copies")
    replica_counts_df = stage(probes.groupBy("shard").agg(n_replicas))
    replica_id = F.pmod(F.xxhash64("query_id"), "copies")
    probes = probes.join(replica_counts_df, "shard").withColumn("copy", replica_id)
    entries = entries.join(replica_counts_df.toDF("shard", "last"), "shard")
    entries = entries.withColumn("copy", F.expr("explode(sequence(0, last - 1))"))
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        entries.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)


def _search_top_k(entries: pa.Table, probes: Iterator[tuple], k: int) -> pa.Table:
    """Return the `k` nearest entries for each probe, excluding self-matches.

    A probe is a query id, its vector, and a mask or slice that selects candidates from `entries`.
    """
    ids = entries["vec_id"].to_numpy()
    matrix = _unpack_matrix(entries["vector"].combine_chunks())
    query_ids, row_indices, scores = [], [], []
    for query_id, vector, selection in probes if len(entries) else ():
        candidates = np.arange(len(ids))[selection]
        candidates = candidates[ids[candidates] != query_id]
        differences = matrix[candidates]
        differences -= vector
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        if len(candidates) > k:
            in_top_k = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[in_top_k]
            distances = distances[in_top_k]
        top_k = np.lexsort((ids[candidates], distances))[:k]
        query_ids += [query_id] * len(top_k)
        row_indices += candidates[top_k].tolist()
        scores += distances[top_k].tolist()
    matches = entries.select(["vec_id", "cell"]).take(pa.array(row_indices, pa.int64()))
    matches = matches.add_column(0, "query_id", pa.array(query_ids, pa.int64()))
    return matches.append_column("score", pa.array(scores, pa.float64()))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _unpack_matrix(packed: pa.Array) -> np.ndarray:
    values, offsets = flat_values(packed, "f8")
    return values.reshape(len(packed), offsets[min(1, len(packed))])


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _compute_centroid_distances(
    vector: np.ndarray, codebooks: tuple
) -> list[np.ndarray]:
    return [
        ((codebook - half) ** 2).sum(axis=1)
        for half, codebook in zip(_halves(vector), codebooks)
    ]


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` centroids to the deduplicated points using Lloyd's algorithm."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
