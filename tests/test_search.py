"""Tests that force the large-scale vector search code paths on small datasets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acervo.matrices import to_matrix, to_vectors
from acervo.search.counting import count_higher_scoring_points, count_close_matches
from acervo.storage.scratch import stage
from tests.by_hand.basics import cosine_similarity_matrix
from tests.support import assert_same_rows, collect_sorted_rows

WIDTH = 12


@pytest.fixture(scope="module")
def vectors():
    """Generate 900 vectors around 30 centroids, with a third of the vectors identical."""
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((30, WIDTH))[rng.integers(30, size=900)]
    matrix = centroids + rng.standard_normal((900, WIDTH)) / 4
    matrix[::3] = matrix[0]
    return matrix


@pytest.fixture(scope="module")
def scores(vectors):
    return cosine_similarity_matrix(vectors, vectors)


@pytest.fixture(scope="module")
def points(spark, vectors):
    ids = np.arange(len(vectors))
    arrow_table = pa.table(
        {"id": ids, "ticket": ids % 50, "vector": to_vectors(vectors)}
    )
    return stage(spark.createDataFrame(arrow_table).repartition(5), "points").rows


@pytest.fixture(scope="module")
def queries(points):
    return points.selectExpr("id AS query_id", "vector")


def exact_top_k(scores, k):
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k].tolist()
    return [
        (query_id, rank, point_id)
        for query_id, point_ids in enumerate(top_k_ids)
        for rank, point_id in enumerate(point_ids, 1)
    ]


def recall_at_k(hits_df, scores, k):
    rows = collect_sorted_rows(hits_df, "query_id", "id", "score")
    thresholds = np.sort(scores)[:, -k]
    assert_same_rows(
        rows,
        {
            (query_id, point_id, scores[query_id, point_id])
            for query_id, point_id, _ in rows
        },
    )
    return sum(score >= thresholds[query_id] for query_id, _, score in rows) / (
        k * len(scores)
    )


def test_counts_matches_without_broadcast(queries, points, scores):
    match_counts_df = count_close_matches(
        queries, points, "ticket", 0.75, WIDTH, broadcast_bytes=0
    )
    matches = [np.flatnonzero(query_scores >= 0.75) for query_scores in scores]
    assert collect_sorted_rows(match_counts_df) == [
        (n, len(m), len(set(m % 50)), 1.0) for n, m in enumerate(matches)
    ]
    higher_score_counts_df = count_higher_scoring_points(
        queries.withColumn("bar", F.lit(0.5)), points, WIDTH, 0
    )
    assert collect_sorted_rows(higher_score_counts_df) == list(
        enumerate((scores > 0.5).sum(axis=1))
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_counts_duplicate_points_with_and_without_broadcast(
    queries, points, broadcast_bytes
):
    duplicates_df = points.where("id IN (0, 3, 6)").select(
        "vector", F.lit(1).alias("ticket")
    )
    query_df = queries.where("query_id = 0")
    match_counts_df = count_close_matches(
        query_df, duplicates_df, "ticket", 0.75, WIDTH, broadcast_bytes
    )
    assert collect_sorted_rows(match_counts_df) == [(0, 3, 1, 1.0)]
