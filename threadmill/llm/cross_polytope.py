"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from dataclasses import dataclass

import numpy as np

# Rounds of random sign flips and Hadamard transforms used to approximate a random rotation.
_ROUNDS = 3
_NEAREST_VERTICES = 3
# Below this transform width, low-dimensional vectors often produce tied coordinates.
_MIN_WIDTH = 64


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Locality-sensitive hash whose tables bucket a vector by its nearest signed axis under each of their `rotations`.

    At 64 dimensions, the defaults give over 99.9% recall for pairs with a cosine similarity of 0.98. Lower thresholds
    need more `tables` or `probes`. More `rotations` make buckets smaller.
    """

    tables: int = 8
    rotations: int = 3
    probes: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tables, self.rotations, self.probes) < 1
            or self.probes > _NEAREST_VERTICES**self.rotations
        ):
            raise ValueError(
                f"need a table, a rotation and 1 to {_NEAREST_VERTICES}^rotations probes, not {self}"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return distinct bucket codes indexed by (vector, table, probe): the primary bucket, then the next nearest."""
        n_vectors, dimensions = vectors.shape
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        padded = np.pad(
            l2_normalize(vectors), ((0, 0), (0, width - dimensions))
        ).T.astype(np.float32)
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (self.tables, self.rotations, _ROUNDS, width, 1)
        )

        bucket_codes = np.empty((n_vectors, self.tables, self.probes), np.int64)
        for table, rotations in enumerate((signs / np.sqrt(width)).astype(np.float32)):
            codes, costs = np.zeros((n_vectors, 1), np.int64), np.zeros(
                (n_vectors, 1), np.float32
            )
            for signs_by_round in rotations:
                vertices, gaps = _nearest_vertices(_rotate(padded, signs_by_round).T)
                codes = (
                    codes[:, :, None] * (2 * width) + vertices[:, None, :]
                ).reshape(n_vectors, -1)
                costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                    n_vectors, -1
                )
                best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                codes, costs = (
                    np.take_along_axis(values, best_probes, 1)
                    for values in (codes, costs)
                )
            bucket_codes[:, table] = codes
        return bucket_codes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column. The column length must be a power of two."""
    shape = columns.shape
    for level in range(shape[0].bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(shape)


def _rotate(columns: np.ndarray, signs_by_round: np.ndarray) -> np.ndarray:
    for signs in signs_by_round:
        columns = hadamard_transform(columns * signs)
    return columns


def _nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes and their gaps to the row's largest absolute coordinate."""
    magnitudes = np.abs(rotated, order="C")
    axes = np.empty((len(rotated), _NEAREST_VERTICES), np.int64)
    for rank in range(_NEAREST_VERTICES):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(rotated)), axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, 1)
    return 2 * axes + (values < 0), np.abs(values[:, :1]) - np.abs(values)
