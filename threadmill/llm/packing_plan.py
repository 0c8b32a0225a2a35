"""Plan sequence packing from a histogram of chunk sizes using non-negative least squares (Krell et al., 2021).

Only the histogram is needed, so the cost depends on the window size rather than the corpus size.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """The chunk sizes that make up a sequence, and the number of sequences packed that way."""

    sizes: tuple[int, ...]
    repeats: int


def plan_recipes(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[size]` chunks of each size from 1 to capacity (the last index)."""
    remaining = histogram.astype(np.int64)
    strategies = enumerate_exact_fits(len(histogram) - 1)
    repeats = np.rint(solve_repeats(strategies, histogram)).astype(np.int64)
    patterns = []
    for strategy in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = [size for size in strategies[strategy].tolist() if size]
        if count := int(
            min(
                repeats[strategy],
                *(remaining[size] // sizes.count(size) for size in sizes),
            )
        ):
            np.subtract.at(remaining, sizes, count)
            patterns.append(PackingPattern(tuple(sizes), count))
    return patterns + best_fit(remaining)


def enumerate_exact_fits(capacity: int) -> np.ndarray:
    """Return all combinations of up to three sizes that sum to `capacity`, as descending, zero-padded rows."""
    second, third = np.tril_indices(capacity // 2 + 1)
    first = capacity - second - third
    return np.column_stack([first, second, third])[first >= second]


def solve_repeats(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count of each strategy, minimising squared error against the histogram.

    Uses the Lawson-Hanson active set method. It selects at most one strategy per size, so rounding error is
    small. Any non-negative solution leads to a valid packing; the iteration limit only guards against cycling.
    """
    target = np.append(0.0, histogram[1:])
    active = _ActiveSet(target)
    repeats = np.zeros(0)
    for _ in range(20 * len(target)):
        gains = (target - repeats @ active.columns)[strategies.T].sum(axis=0)
        entering = int(gains.argmax())
        column = np.append(
            0.0, np.bincount(strategies[entering], minlength=len(target))[1:]
        )
        if gains[entering] <= 1e-9 * target.max() or not active.add(entering, column):
            break
        repeats = np.append(repeats, 0.0)
        while len(
            infeasible := np.flatnonzero((candidate := active.least_squares()) < 0)
        ):
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - candidate[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            repeats = np.delete(
                np.maximum(repeats + step_sizes.min() * (candidate - repeats), 0),
                leaving,
            )
            active.remove(leaving)
        repeats = candidate
    return np.bincount(
        np.array(active.strategies, int), repeats, minlength=len(strategies)
    )


def best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            space = next(
                (space for space in range(size, capacity) if by_free_space[space]),
                capacity,
            )
            pattern = (
                by_free_space[space].pop()
                if space < capacity
                else PackingPattern((), remaining)
            )
            per_seq = min(space // size, remaining)
            num_filled = min(pattern.repeats, remaining // per_seq)
            by_free_space[space - per_seq * size].append(
                PackingPattern(pattern.sizes + (size,) * per_seq, num_filled)
            )
            if pattern.sizes and num_filled < pattern.repeats:
                by_free_space[space].append(
                    PackingPattern(pattern.sizes, pattern.repeats - num_filled)
                )
            remaining -= per_seq * num_filled
    return [pattern for patterns in by_free_space.values() for pattern in patterns]


class _ActiveSet:
    """The active strategies and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, target: np.ndarray):
        self.strategies: list[int] = []
        self._wanted = target
        self._columns = np.zeros((len(target), len(target)))
        self._inverse = np.zeros((len(target), len(target)))

    @property
    def columns(self) -> np.ndarray:
        return self._columns[: len(self.strategies)]

    def least_squares(self) -> np.ndarray:
        count = len(self.strategies)
        return self._inverse[:count, :count] @ (self.columns @ self._wanted)

    def add(self, strategy: int, column: np.ndarray) -> bool:
        """Add a strategy unless it is linearly dependent on the active ones. Return whether it was added."""
        count = len(self.strategies)
        dot_products = self.columns @ column
        weights = self._inverse[:count, :count] @ dot_products
        schur_complement = column @ column - dot_products @ weights
        if schur_complement < 1e-9:
            return False
        self._inverse[count, :], self._inverse[:, count] = 0, 0
        update_vector = np.append(weights, -1.0)
        self._inverse[: count + 1, : count + 1] += np.outer(
            update_vector, update_vector / schur_complement
        )
        self._columns[count] = column
        self.strategies.append(strategy)
        return True

    def remove(self, index: int) -> None:
        count = len(self.strategies)
        inverse = self._inverse[:count, :count]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index:-1] = inverse[index + 1 :]
        inverse[:, index:-1] = inverse[:, index + 1 :]
        self._columns[index : count - 1] = self._columns[index + 1 : count]
        del self.strategies[index]
