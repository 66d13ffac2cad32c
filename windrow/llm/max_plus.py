"""Highest-scoring paths through a chain of transfer matrices, using max-plus algebra."""

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product: the best score from each entry state to each exit state."""
    is_feasible = np.isfinite(left).any(axis=0) & np.isfinite(right).any(axis=1)
    return (left[:, is_feasible, None] + right[None, is_feasible, :]).max(
        axis=1, initial=-np.inf
    )


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the states on the best path: the initial state, then the state after each matrix.

    The product is associative, so adjacent matrices are multiplied pairwise until one remains.
    Its argmax gives both endpoints, and backtracking recovers each pair's intermediate state.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    coarse_path = find_best_path(
        [*(product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, coarse_path, coarse_path[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + coarse_path[len(pairs) :]
