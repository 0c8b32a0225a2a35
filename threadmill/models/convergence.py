"""Convergence checks for iterative model training."""

import warnings


class ConvergenceWarning(UserWarning):
    """Training stopped before the model converged."""


def check_convergence(
    description: str, iterations: int, max_iterations: int
) -> dict[str, int | bool]:
    """Warn if training reached the iteration limit, and return convergence metadata to store with the model."""
    if iterations >= max_iterations:
        warnings.warn(
            f"{description} hadn't settled after {max_iterations} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    return {"passes": iterations, "converged": iterations < max_iterations}
