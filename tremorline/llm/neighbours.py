"""Approximate nearest neighbour search using an inverted file (IVF) index and adaptive dimension pruning.

After a random rotation, the first d of D dimensions account for about d/D of any squared distance. A candidate whose
partial distance is far above that fraction of the search radius can be pruned with little risk (Gao and Long,
"High-dimensional approximate nearest neighbor search", 2023). Lists use a columnar layout, so the scan reads one block
of dimensions at a time and continues only for the remaining candidates (Kuffo, Krippner and Boncz, "PDX", 2025).

A search scans each query's nearest list to get a radius, then its other lists within that radius. Queries and vectors
are shuffled into cogroups of bounded size. Neither side is broadcast, and large lists are split into cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tremorline.llm.arrays import list_column, lengths_to_offsets, concat_ranges
from tremorline.llm.corpus import bounded_sample, checkpoint_step
from tremorline.scratch import ScratchSpace

NUM_NEIGHBOURS = 10
# Maximum sample size for fitting the centroids and the probe count. All vectors are still indexed.
MAX_TRAINING_VECTORS = 32_768
# The number of lists probed per query is calibrated to reach this recall on the training sample.
TARGET_RECALL = 0.98
CELL_VECTORS = 1024
BLOCK_DIMENSIONS = 16
# The pruning test's epsilon_0. The probability of pruning a true neighbour decays exponentially with its square.
CONFIDENCE = 2.1

_TRAINING_VECTORS_PER_LIST = 64
_CLUSTERING_PASSES = 10
_CALIBRATION_QUERIES = 256
_QUERY_VALUES_PER_GROUP = 2**22
_DISTANCES_PER_BATCH = 2**16
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` (cast to doubles) for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index with one list per centroid. Each row of `cells` holds part of one list and is a unit of work."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    cell_offsets: np.ndarray
    probes: int
    cells: DataFrame
    scratch: ScratchSpace

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scratch: ScratchSpace,
        max_training_vectors: int = MAX_TRAINING_VECTORS,
        target_recall: float = TARGET_RECALL,
        cell_vectors: int = CELL_VECTORS,
    ) -> Self:
        """Index the vectors that pass `filter_valid_vectors` and have the most common dimension (the lower on a tie).

        Other columns are ignored. Searching an empty index returns no rows.
        """
        valid_vectors = filter_valid_vectors(vectors)
        dim_counts = valid_vectors.groupBy(size("embedding").alias("width")).count()
        dim, num_vectors = dim_counts.orderBy(desc("count"), "width").first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dim)
        sample = _to_matrix(
            bounded_sample(
                valid_vectors, "vec_id", max_training_vectors, num_vectors
            ).toArrow()["embedding"],
            dim,
        )
        centroids = _fit_kmeans(
            sample,
            min(math.isqrt(num_vectors), len(sample) // _TRAINING_VECTORS_PER_LIST),
        )
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0]

        @arrow_udf("long")
        def nearest_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(_to_matrix(embeddings, dim), centroids)
            )

        assigned_vectors = checkpoint_step(
            scratch, valid_vectors.withColumn("list", nearest_list("embedding"))
        )
        list_counts = assigned_vectors.rows.groupBy("list").count().toArrow()
        list_sizes = np.bincount(
            list_counts["list"].to_numpy(),
            list_counts["count"].to_numpy(),
            len(centroids),
        ).astype(np.int64)
        cell_offsets = lengths_to_offsets(-(-list_sizes // cell_vectors))
        cells = checkpoint_step(
            scratch, _build_index_cells(assigned_vectors.rows, cell_offsets, rotation)
        ).rows
        scratch.discard(assigned_vectors)
        num_probes = _calibrate_probe_count(target_recall, sample, centroids)
        return cls(
            rotation, centroids, list_sizes, cell_offsets, num_probes, cells, scratch
        )

    def search(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS, exhaustive: bool = False
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

        The score is the Euclidean distance between the original vectors in double precision, with ties broken by the
        lower vec_id. A query never matches its own id, and gets fewer than `k` neighbours only if fewer exist. Queries
        have the same schema and validation as indexed vectors; invalid queries produce no rows. Rows with duplicate
        ids count as one, using their minimum distance.

        Args:
            exhaustive: Run a brute-force search that scans every list without approximate pruning.
        """
        valid_queries = filter_valid_vectors(queries).filter(
            size("embedding") == len(self.rotation)
        )
        query_checkpoint = checkpoint_step(
            self.scratch, valid_queries.withColumnRenamed("vec_id", "query_id")
        )
        num_groups = (
            query_checkpoint.row_count * len(self.rotation) // _QUERY_VALUES_PER_GROUP
            + 1
        )
        scan = _Scan(self.rotation, k, math.inf if exhaustive else CONFIDENCE)

        initial_probes = self._probes(
            query_checkpoint.rows.withColumn("radius", lit(math.inf)), k, up_to=None
        )
        initial_results = checkpoint_step(
            self.scratch, _select_top_k(self._scan(initial_probes, scan, num_groups), k)
        ).rows
        radii = initial_results.filter(col("rank") == k).select(
            "query_id", col("score").alias("radius")
        )
        queries_with_radius = query_checkpoint.rows.join(
            radii, "query_id", "left"
        ).fillna({"radius": math.inf})
        remaining_probes = self._probes(
            queries_with_radius,
            k,
            up_to=len(self.centroids) if exhaustive else self.probes,
        )
        return _select_top_k(
            initial_results.drop("rank").union(
                self._scan(remaining_probes, scan, num_groups)
            ),
            k,
        )

    def recall(self, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> float:
        """Return the recall@k of `search` against a brute-force search, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth = self.search(queries, k, exhaustive=True).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(expr("coalesce(avg(coalesce(found, 0)), 1D)")).first()[
            0
        ]

    def _probes(self, queries: DataFrame, k: int, up_to: int | None) -> DataFrame:
        """Replicate each query once per cell to probe.

        If `up_to` is None, probe the initial lists: the nearest ones that together hold enough vectors to set a radius.
        Otherwise, probe the remaining lists among the nearest `up_to`.
        """
        centroids = self.centroids
        list_sizes = self.list_sizes
        cell_offsets = self.cell_offsets
        chunk_size = _DISTANCES_PER_BATCH // max(len(centroids), cell_offsets[-1]) + 1

        def route_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[start : start + chunk_size]
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                distances = _squared_distances(
                    _to_matrix(chunk["embedding"], centroids.shape[1]), centroids
                )
                list_order = np.argsort(distances, axis=1, kind="stable")
                is_initial = (
                    np.cumsum(list_sizes[list_order], axis=1) - list_sizes[list_order]
                    <= k
                )
                query_idx, list_ranks = np.nonzero(
                    is_initial if up_to is None else ~is_initial[:, :up_to]
                )
                list_ids = list_order[query_idx, list_ranks]
                cell_counts = np.diff(cell_offsets)[list_ids]
                cell_ids = pa.array(concat_ranges(cell_offsets[list_ids], cell_counts))
                yield chunk.take(np.repeat(query_idx, cell_counts)).append_column(
                    "cell", cell_ids
                )

        return queries.mapInArrow(
            route_to_cells,
            "query_id long, embedding array<double>, radius double, cell long",
        )

    def _scan(self, probes: DataFrame, scan: "_Scan", num_groups: int) -> DataFrame:
        salted_probes = probes.withColumn(
            "group", pmod(F.hash("query_id"), lit(num_groups))
        )
        replicated_cells = self.cells.withColumn(
            "group", explode(sequence(lit(0), lit(num_groups - 1)))
        )
        cogrouped = salted_probes.groupBy("cell", "group").cogroup(
            replicated_cells.groupBy("cell", "group")
        )
        return cogrouped.applyInArrow(
            lambda queries, cell: scan.search_cell(queries, cell), _SEARCH_RESULT_SCHEMA
        )


@dataclass(frozen=True)
class _Scan:
    rotation: np.ndarray
    neighbours: int
    confidence: float

    def search_cell(self, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Return each query's nearest neighbours in one cell, limited to its search radius."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        dim = len(self.rotation)
        vec_ids, columns, originals = (
            cell[name][0].values.to_numpy() for name in ("ids", "columns", "originals")
        )
        chunk_size = _DISTANCES_PER_BATCH // len(vec_ids) + 1
        for chunk in (
            queries.slice(start, chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            query_ids = chunk["query_id"].to_numpy()
            radii = chunk["radius"].to_numpy()
            query_vectors = _to_matrix(chunk["embedding"], dim)
            query_idx, candidate_idx = self.survivors(
                query_vectors @ self.rotation, radii, columns.reshape(dim, -1)
            )
            scores = np.sqrt(
                np.square(
                    query_vectors[query_idx] - originals.reshape(-1, dim)[candidate_idx]
                ).sum(axis=1)
            )
            matches = np.flatnonzero(
                (scores <= radii[query_idx])
                & (query_ids[query_idx] != vec_ids[candidate_idx])
            )
            matches = matches[
                np.lexsort(
                    (
                        vec_ids[candidate_idx[matches]],
                        scores[matches],
                        query_idx[matches],
                    )
                )
            ]
            _, unique_idx = np.unique(
                query_idx[matches] * len(vec_ids)
                + np.searchsorted(vec_ids, vec_ids[candidate_idx[matches]]),
                return_index=True,
            )
            matches = matches[np.sort(unique_idx)]
            top_k = matches[
                concat_ranges(0, np.bincount(query_idx[matches])) < self.neighbours
            ]
            results.append(
                (
                    query_ids[query_idx[top_k]],
                    vec_ids[candidate_idx[top_k]],
                    scores[top_k],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def survivors(
        self, rotated_queries: np.ndarray, radii: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs that pass the pruning test after every block of dimensions."""
        dim = len(columns)
        tolerance = 1e-9 * (np.square(rotated_queries).sum(axis=1) + radii**2)

        def get_pruning_thresholds(dims_scanned: int) -> np.ndarray:
            return (radii**2 + tolerance) * min(
                1,
                dims_scanned
                / dim
                * (1 + self.confidence / math.sqrt(dims_scanned)) ** 2,
            )

        partial_distances = _squared_distances(
            rotated_queries[:, :BLOCK_DIMENSIONS], columns[:BLOCK_DIMENSIONS].T
        )
        query_idx, candidate_idx = np.nonzero(
            partial_distances <= get_pruning_thresholds(BLOCK_DIMENSIONS)[:, None]
        )
        partial_distances = partial_distances[query_idx, candidate_idx]
        for start in range(BLOCK_DIMENSIONS, dim, BLOCK_DIMENSIONS):
            block = slice(start, start + BLOCK_DIMENSIONS)
            partial_distances += np.square(
                rotated_queries[query_idx, block] - columns[block, candidate_idx].T
            ).sum(axis=1)
            within_threshold = (
                partial_distances <= get_pruning_thresholds(block.stop)[query_idx]
            )
            query_idx = query_idx[within_threshold]
            candidate_idx = candidate_idx[within_threshold]
            partial_distances = partial_distances[within_threshold]
        return query_idx, candidate_idx


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _build_index_cells(
    assigned_vectors: DataFrame, cell_offsets: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    """Hash-partition each list into cells of sorted `ids`, rotated dimension-major `columns` and unrotated `originals`."""

    def build_cell(members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        points = _to_matrix(members["embedding"], len(rotation))
        flat_arrays = (
            members["vec_id"].to_numpy(),
            (points @ rotation).T.ravel(),
            points.ravel(),
        )
        list_arrays = [
            list_column(values, lengths_to_offsets([len(values)]))
            for values in flat_arrays
        ]
        return pa.table(
            [members["cell"][:1], *list_arrays], ["cell", "ids", "columns", "originals"]
        )

    start_cell, end_cell = (
        get(lit(cell_offsets), col("list").cast("int") + shift) for shift in (0, 1)
    )
    return (
        assigned_vectors.withColumn(
            "cell",
            start_cell + pmod(xxhash64("vec_id", "embedding"), end_cell - start_cell),
        )
        .distinct()
        .groupBy("cell")
        .applyInArrow(
            build_cell,
            "cell long, ids array<long>, columns array<double>, originals array<double>",
        )
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings)).reshape(-1, dim)


def _squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ other_points.T
        + np.square(other_points).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means, initialised from the first vectors of the randomly ordered sample. Empty clusters are dropped."""
    centroids = (
        sample[:num_clusters] if num_clusters else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_CLUSTERING_PASSES if num_clusters else 0):
        _, labels, cluster_sizes = np.unique(
            _find_nearest_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(labels, column) for column in sample.T])
            / cluster_sizes[:, None]
        )
    return centroids


def _calibrate_probe_count(
    target_recall: float, sample: np.ndarray, centroids: np.ndarray
) -> int:
    """Return the number of lists to probe to reach `target_recall` on the sample.

    The estimate is conservative, since neighbours are closer in a larger dataset.
    """
    list_ids = _find_nearest_centroids(sample, centroids)
    squared_norms = np.square(sample).sum(axis=1)
    required_ranks = [0]
    for query in sample[-_CALIBRATION_QUERIES:]:
        neighbour_idx = np.argsort(squared_norms - 2 * (sample @ query))[
            1 : NUM_NEIGHBOURS + 1
        ]
        list_ranks = np.argsort(
            np.argsort(_squared_distances(query[None], centroids)[0])
        )
        required_ranks.extend(list_ranks[list_ids[neighbour_idx]])
    return int(np.quantile(required_ranks, target_recall, method="higher")) + 1
