"""Brute-force reference implementations of calculations that the library optimizes."""

import math

import numpy as np


def byte_embedding(text, dimensions=64):
    data = text.encode()
    sums = [
        sum(byte % 13 for byte in data[start::dimensions]) / 13
        for start in range(dimensions)
    ]
    return [total / (math.hypot(*sums) + 1e-6) for total in sums]


def auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels, dtype=bool)
    negatives = scores[~labels]
    return np.mean(
        [
            (negatives < score).mean() + (negatives == score).mean() / 2
            for score in scores[labels]
        ]
    )


def cosine_similarities(vectors, rows=slice(None)):
    """Return the cosine similarity of the selected rows to all rows, with self-similarity set to -inf."""
    unit_vectors = np.array(vectors, dtype=float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    row_indices = np.arange(len(unit_vectors))[rows]
    similarities = unit_vectors[row_indices] @ unit_vectors.T
    similarities[np.arange(len(row_indices)), row_indices] = -np.inf
    return similarities
