import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tremorline.llm import neighbours
from tremorline.llm.neighbours import VectorIndex


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids
) -> list[tuple[int, int, int, float]]:
    expected = []
    for query_id in query_ids:
        distances = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:10], 1)
        ]
    return expected


def assert_same_neighbours(actual, expected):
    actual = sorted(map(tuple, actual.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


def test_recall_against_brute_force(spark, scratch):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(3000, 40))
        + rng.normal(size=(8, 40))[rng.integers(8, size=3000)]
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df, scratch, max_training_vectors=2000)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    assert index.list_sizes.sum() == 3000 and index.probes < len(index.centroids) / 2
    assert_same_neighbours(
        index.search(queries_df, exhaustive=True),
        brute_force_neighbours(vectors, range(0, 3000, 50)),
    )
    assert index.recall(queries_df) >= 0.9


def test_scan_prunes_distant_vectors_and_keeps_nearest():
    points = np.random.default_rng(2).normal(size=(2000, 128))
    distances = np.linalg.norm(points[1:] - points[0], axis=1)
    scan = neighbours._Scan(np.eye(128), 10, neighbours.CONFIDENCE)
    _, candidate_indices = scan.survivors(
        points[:1], np.sort(distances)[19:20], points[1:].T
    )
    assert set(candidate_indices) == set(np.argsort(distances)[:20])


def test_splits_identical_vectors_across_cells_and_breaks_ties_by_lowest_id(
    spark, scratch
):
    points = np.random.default_rng(3).normal(size=(900, 20))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df, scratch, cell_vectors=40)
    assert index.cells.agg(F.max(size("ids"))).first()[0] < 80
    assert_same_neighbours(
        index.search(embeddings_df.filter("vec_id IN (0, 300)")),
        brute_force_neighbours(vectors, [0, 300]),
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark, scratch):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [5.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.1]),
    ]
    embeddings_df = make_embeddings_df(spark, rows).withColumns(
        dict.fromkeys(["list", "cell", "score", "query_id"], lit("clash"))
    )
    assert_same_neighbours(
        VectorIndex.build(embeddings_df, scratch).search(embeddings_df),
        brute_force_neighbours(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, scratch, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert (
        VectorIndex.build(embeddings_df, scratch).search(embeddings_df).collect() == []
    )
