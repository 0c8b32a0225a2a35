"""Tests for cross-polytope LSH and near-duplicate vector grouping."""

from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from threadmill.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    l2_normalize,
)
from threadmill.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, kept string"


def vectors_at_cosine(vectors, cosine, rng):
    """Generate unit vectors with exactly the given cosine similarity to `vectors`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_duplicate_groups(spark, rows, **options):
    df = spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)
    actual = near_duplicate_vectors(df, **options).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    return sorted(
        (row[:3] for row in actual), key=lambda row: brute_force.order_of(row[0])
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(8)) == np.kron(h2, np.kron(h2, h2))).all()


@pytest.mark.parametrize(
    "dimensions, least_recall", [(3, 0.999), (64, 0.999), (300, 0.995)]
)
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(
    dimensions, least_recall
):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3000, dimensions)))
    base, near, far = (
        CrossPolytopeLSH().buckets(vectors_at_cosine(vectors, cosine, rng))
        for cosine in (1, 0.98, 0)
    )
    assert (base[:, :, :1] == near).any(axis=(1, 2)).mean() >= least_recall
    assert (base[:, :, :1] == near).any(axis=2).mean() > 1.5 * (
        base[:, :, 0] == near[:, :, 0]
    ).mean()
    assert (base[:, :, :1] == far).any(axis=(1, 2)).mean() < 0.002


def test_neighbour_counts_and_groups_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(40, 64)))
    chain = [centres[:1]]
    for _ in range(8):
        chain.append(vectors_at_cosine(chain[-1], 0.985, rng))
    cluster = vectors_at_cosine(np.repeat(centres[1:2], 90, axis=0), 0.9895, rng)
    borderline = vectors_at_cosine(centres[2:12], 0.9801, rng), vectors_at_cosine(
        centres[12:22], 0.9799, rng
    )
    vectors = np.vstack(
        [
            centres,
            *chain,
            cluster,
            cluster[:5],
            cluster[:2],
            7 * centres[30:33],
            *borderline,
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()

    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    edges = [
        (ids[a], ids[b])
        for a, b in np.argwhere(cosines >= 0.98)
        if a != b and labels[a] == labels[b]
    ]
    groups = brute_force.components(ids, edges)
    degrees = Counter(vec_id for vec_id, _ in edges)
    actual = collect_duplicate_groups(
        spark, zip(ids, vectors.tolist(), labels), tile_size=8
    )
    assert actual == [
        (vec_id, degrees[vec_id], min(groups[vec_id])) for vec_id in sorted(ids)
    ]


def test_invalid_vectors_have_no_neighbours_and_duplicate_rows_count_once(spark):
    valid = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, -inf, 3.0],
    ] * 2
    rows = [
        (1, valid, 0),
        (1, valid, 0),
        (2, [1e38, 2e38, 3e38], 0),
        (None, [1e-30, 2e-30, 3e-30], 0),
    ]
    rows += [
        (3, valid, None),
        (4, valid, None),
        (5, valid, 1),
        (6, [*valid, 0.0], 0),
        (7, [1.0] * 5000, 0),
    ]
    rows += [(8 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    assert collect_duplicate_groups(spark, rows) == [
        (1, 2, 1),
        (2, 2, 1),
        *((vec_id, 0, vec_id) for vec_id in range(3, 20)),
        (None, 2, 1),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, [], within=None) == []
