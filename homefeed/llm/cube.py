"""The cube method for one block of units (Deville and Tillé, "Efficient balanced sampling", 2004).

The inclusion probabilities form a point in the unit cube. The *flight phase* is a random walk to
the cube's faces that preserves the expected sample size, the expected total size of the sampled
units and, in expectation, each unit's inclusion probability. When no feasible direction remains, at
most two units are undecided. The *landing phase* then picks the vertex closest in total size.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def _find_null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, pivot: int
) -> np.ndarray | None:
    """Return a vector in the constraints' null space that moves the pivot, or None if none exists.

    The other units offset the pivot with the smallest changes relative to their ``p * (1 - p)``.
    """
    if len(sizes) == 1:
        return None
    weights = probs * (1 - probs)
    weights[pivot] = 0
    direction = -weights / weights.sum()
    # Center on the non-pivot mean. Subtracting a non-pivot size first makes equal sizes exactly zero.
    deviations = sizes - sizes[pivot - 1]
    deviations += direction @ deviations
    if pivot_deviation := deviations[pivot]:
        weighted_deviations = weights * deviations
        variance = weighted_deviations @ deviations
        if not variance:
            return None
        direction -= weighted_deviations * (pivot_deviation / variance)
    direction[pivot] = 1
    return direction


def _take_random_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step forward or backward along ``direction`` to a cube face, preserving the expected value."""
    rate_to_one = direction / (1 - probs)
    rate_to_zero = direction / probs
    forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
    backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
    step = (
        forward_step
        if rng.random() * (forward_step + backward_step) < backward_step
        else -backward_step
    )
    return probs + step * direction


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the inclusion probabilities after the flight phase. At most two remain fractional.

    The largest units are decided first, while many others can still offset them. This leaves small
    units for the landing phase, which is the only source of error in the total.
    """
    result = probs.astype(np.float64)
    indices = np.argsort(-sizes, kind="stable")
    probs, sizes = result[indices], sizes[indices].astype(np.float64)
    while True:
        undecided = np.abs(probs - 0.5) < 0.5 - _TOLERANCE
        result[indices] = np.where(undecided, probs, probs > 0.5)
        indices, probs, sizes = indices[undecided], probs[undecided], sizes[undecided]
        candidates = (
            _find_null_space_direction(probs, sizes, pivot)
            for pivot in range(len(indices))
        )
        direction = next(
            (candidate for candidate in candidates if candidate is not None), None
        )
        if direction is None:
            return result
        probs = _take_random_step(probs, direction, rng)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1. The total size is off by at most half a unit."""
    vertices = np.array(list(product(*({np.floor(p), np.ceil(p)} for p in probs))))
    deltas = vertices - probs
    return vertices[np.lexsort([np.abs(deltas).sum(axis=1), np.abs(deltas @ sizes)])[0]]
