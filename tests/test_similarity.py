"""Tests for nearest-neighbour search and clustering against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import at, result, results, table
from tests.compare import sorted_rows, run_sql, sorted_values
from threadmill import layouts
from threadmill.models.clustering import cluster
from threadmill.models.convergence import ConvergenceWarning
from threadmill.operators import similarity
from threadmill.plans import models
from threadmill.plans.models_sql import USABLE_VECTORS


def make_embeddings_df(spark, matrix):
    return table(
        spark,
        "comment_id bigint, embedding array<float>",
        list(enumerate(np.asarray(matrix).tolist())),
    )


def load_embeddings(data_dir):
    ids, vectors = zip(
        *sorted_rows(run_sql(USABLE_VECTORS, data_dir), "comment_id", "embedding")
    )
    return np.array(ids), np.array(vectors)


def compute_recall(neighbours_df, ids, vectors, k=5):
    """Validate neighbour uniqueness, ranks and similarities, and return recall@k on a sample of the vectors."""
    actual = neighbours_df.toArrow().to_pandas().sort_values(["comment_id", "place"])
    assert not actual.duplicated(["comment_id", "neighbour_id"]).any()
    assert actual.equals(
        actual.sort_values(
            ["comment_id", "similarity", "neighbour_id"], ascending=[True, False, True]
        )
    )
    assert (
        actual["place"] == actual.groupby("comment_id").cumcount() + 1
    ).all() and actual["place"].max() <= k

    sample = slice(None, None, max(1, len(ids) // 1000))
    cosines = brute_force.cosine_similarities(vectors, sample)
    actual = actual[actual["comment_id"].isin(ids[sample])]
    row_indices = ids[sample].searchsorted(actual["comment_id"])
    true_cosines = cosines[row_indices, ids.searchsorted(actual["neighbour_id"])]
    assert actual["similarity"].to_numpy() == pytest.approx(true_cosines, abs=1e-6)
    effective_k = min(k, len(ids) - 1)
    return np.sum(
        true_cosines >= np.sort(cosines)[row_indices, -effective_k] - 1e-9
    ) / (effective_k * len(cosines))


def test_selects_only_latest_results_with_valid_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, -float("inf")],
    ]
    records = [
        result(key, embedding=vector) for key, vector in enumerate(invalid_vectors)
    ]
    records += [
        result(0, processed_at=at(-1), embedding=[1.0, 1.0]),
        result(20, embedding=[0.0, -1e-40]),
    ]
    assert sorted_values(
        similarity.get_results_with_embeddings(results(spark, *records), "v1", size=2),
        "comment_id",
    ) == [20]


def test_exact_neighbours_break_ties_by_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [[1, 0], [0, 1], [3, 3], [1, 1], [2, 2], [5, 0]]
    )
    neighbours_df = similarity.exact_neighbours(
        embeddings_df, [F.asc("comment_id")], probes=1, count=3
    )
    assert sorted_rows(neighbours_df, "place", "neighbour_id") == [
        (1, 5),
        (2, 2),
        (3, 3),
    ]


def test_recall_on_stored_embeddings(spark, data_dir):
    assert (
        compute_recall(
            models.approx_nearest_comments(spark, data_dir), *load_embeddings(data_dir)
        )
        >= 0.8
    )


def test_recall_on_random_vectors_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAF_ROWS", 40)
    vectors = np.random.default_rng(8).standard_normal((900, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    assert (
        compute_recall(
            similarity.find_approximate_neighbours(make_embeddings_df(spark, vectors)),
            np.arange(900),
            vectors,
        )
        >= 0.8
    )


def test_comparisons_per_vector_grow_slowly_with_dataset_size(spark, monkeypatch):
    """Count rounds as a proxy for comparisons, since each round compares a fixed number of pairs per vector."""
    rounds, original_recall = [], similarity._recall
    monkeypatch.setattr(
        similarity, "_recall", lambda *dfs: rounds.append(size) or original_recall(*dfs)
    )
    for size in (1000, 8000):
        vectors = (
            np.random.default_rng(8).standard_normal((size, 12)).astype(np.float32)
        )
        neighbours_df = similarity.find_approximate_neighbours(
            make_embeddings_df(spark, vectors)
        )
        assert (
            neighbours_df.count() == 5 * size
            and compute_recall(neighbours_df, np.arange(size), vectors) >= 0.8
        )
    assert rounds.count(8000) <= rounds.count(1000) + 1 <= 3


def test_search_and_clustering_warn_at_iteration_limit(spark, new_table):
    embeddings_df = make_embeddings_df(
        spark, np.random.default_rng(8).standard_normal((1000, 30))
    )
    with pytest.warns(UserWarning, match="recall is only"):
        similarity.find_approximate_neighbours(embeddings_df, max_rounds=1)
    with pytest.warns(ConvergenceWarning):
        cluster(embeddings_df, new_table(layouts.CLUSTER_CENTROIDS), max_passes=2)


def test_low_recall_falls_back_to_exact_search(spark):
    vectors = np.random.default_rng(8).standard_normal((1500, 64)).astype(np.float32)
    with pytest.warns(UserWarning, match="recall is only"):
        neighbours_df = similarity.find_approximate_neighbours(
            make_embeddings_df(spark, vectors), max_rounds=1
        )
    assert compute_recall(neighbours_df, np.arange(1500), vectors) == 1


@pytest.mark.parametrize("size, block_rows", [(0, 1), (3, 1), (300, 60)])
def test_exact_search_compares_each_block_pair_once(
    spark, monkeypatch, size, block_rows
):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", block_rows)
    vectors = np.random.default_rng(8).standard_normal((size, 64)).astype(np.float32)
    vectors[::3] = vectors[:1]
    top_k_ids = np.argsort(
        -brute_force.cosine_similarities(vectors, slice(None)).round(9), kind="stable"
    )[:, : min(5, size - 1)]
    expected = [
        (key, rank + 1, neighbour_id)
        for (key, rank), neighbour_id in np.ndenumerate(top_k_ids)
    ]
    neighbours_df = similarity.find_exact_neighbours(
        make_embeddings_df(spark, vectors), 5
    )
    assert sorted_rows(neighbours_df, "comment_id", "place", "neighbour_id") == expected


def test_sampled_recall_estimate_is_conservative(spark):
    ground_truth_df = spark.range(100).selectExpr(
        "id AS comment_id", "1 AS wanted", "0.5D AS least"
    )
    neighbours_df = spark.range(91).selectExpr(
        "id AS comment_id", "1 AS place", "0.5D AS similarity"
    )
    assert 0.8 < similarity._recall(neighbours_df, ground_truth_df) < 0.9


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_input_returns_all_pairs_as_neighbours(spark, size):
    assert similarity.find_approximate_neighbours(
        make_embeddings_df(spark, np.eye(size))
    ).count() == size * (size - 1)


def test_centroids_converge_to_cluster_means(spark, data_dir):
    ids, vectors = load_embeddings(data_dir)
    actual_ids, labels, distances = map(
        np.array, zip(*sorted_rows(models.cluster_embeddings(spark, data_dir)))
    )
    assert (actual_ids == ids).all() and set(labels) <= set(range(16))

    cluster_ids = np.unique(labels)
    centroid_distances = np.stack(
        [
            ((vectors - vectors[labels == label].mean(0)) ** 2).sum(1)
            for label in cluster_ids
        ],
        axis=1,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster_ids.searchsorted(labels)],
        abs=1e-6,
    )
    assert np.mean(distances <= centroid_distances.min(1) + 1e-6) >= 0.98
    assert distances.sum() <= 0.4 * ((vectors - vectors.mean(0)) ** 2).sum()


@pytest.mark.parametrize("copies", [0, 3])
def test_fewer_distinct_points_than_clusters(spark, new_table, copies):
    centroids = new_table(layouts.CLUSTER_CENTROIDS)
    assignments_df = cluster(
        make_embeddings_df(spark, [[1.0, 2.0]] * copies), centroids
    )
    assert sorted_values(assignments_df, "squared_distance") == [0.0] * copies
    assert sorted_rows(centroids.read(), "size", "centre") == (
        [(copies, [1.0, 2.0])] if copies else []
    )
