"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on count and size.

Inclusion probabilities follow a random walk to a vertex of the unit cube. Every step has zero mean, which
preserves each unit's inclusion probability, and lies in the null space of the two constraints, which
preserves the expected number of units and their expected total size.
"""

from itertools import product

import numpy as np

# Units are updated in groups of this size. Each step is vectorized across all groups.
GROUP_SIZE = 64

_TOLERANCE = 1e-9


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is neither 0 nor 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the random walk until at most two units are undecided. Units must be sorted by descending size.

    Each step offsets a change to a group's largest unit against the rest of the group, so large units
    are decided first and only small ones remain for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := find_undecided_units(probs)) > 2:
        group_size = min(GROUP_SIZE, len(undecided))
        groups = (
            undecided[: len(undecided) // group_size * group_size]
            .reshape(group_size, -1)
            .T
        )
        current = probs[groups]
        direction = _null_space_direction(current, sizes[groups].astype(float))
        max_forward = _max_step_size(current, direction)
        max_backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(max_forward.shape) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step * direction
        probs[groups] = np.where(
            np.abs(updated - np.rint(updated)) < _TOLERANCE, np.rint(updated), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the units left undecided by the flight phase, minimizing the error in total size and then in count."""
    undecided = find_undecided_units(probs)

    def rounding_error(vertex: tuple[int, ...]) -> tuple[float, float]:
        delta = vertex - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return rounded


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction per group: +1 for the first unit, and the least-squares offsetting change for the rest."""
    weights = probs[:, 1:] * (1 - probs[:, 1:])
    weights /= weights.sum(axis=1, keepdims=True)
    deviation = sizes - (weights * sizes[:, 1:]).sum(axis=1, keepdims=True)
    variance = (weights * deviation[:, 1:] ** 2).sum(axis=1, keepdims=True)
    # Equal-sized units can't offset a unit of a different size, so shift probability between two of them instead.
    same_size = sizes[:, 1] == sizes[:, -1]
    variance[same_size] = 1
    direction = np.ones_like(probs)
    direction[:, 1:] = -weights * (1 + deviation[:, :1] * deviation[:, 1:] / variance)
    direction[same_size] = 0
    direction[same_size, 1:3] = 1, -1
    return direction


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each group can take before one of its probabilities reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1, keepdims=True
        )
