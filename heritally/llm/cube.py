"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of units.

Inclusion probabilities form a point in the unit cube, and a sample is one of its vertices. The flight phase
is a random walk towards a vertex along directions that preserve two balancing totals. The walk has no
drift, so every unit keeps its inclusion probability. At most two units remain for the landing phase.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9
_WHOLE_BLOCK_STEPS = 64


def run_flight_phase(
    probs: np.ndarray, aux_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two ``probs`` to 0 or 1, preserving ``probs @ aux_vars`` for both auxiliary variables.

    Units are processed in descending order of the first variable, so those left undecided tend to be small.
    Most steps update triples of units. Two small units can barely offset a very large one, so the initial
    steps balance the largest unit against the whole block.
    """
    probs = probs.astype(np.float64)
    pending = np.argsort(-aux_vars[:, 0], kind="stable")
    for _ in range(_WHOLE_BLOCK_STEPS):
        pending = pending[is_fractional(probs[pending])]
        if (
            len(pending) < 3
            or (
                direction := _least_squares_direction(probs[pending], aux_vars[pending])
            )
            is None
        ):
            break
        [probs[pending]] = _random_walk_step(probs[None, pending], direction[None], rng)

    active = pending[:0]
    while len(pending):
        batch, pending = np.split(pending, [len(pending) - len(pending) // 4])
        active = np.concatenate((active, batch))
        while len(active := active[is_fractional(probs[active])]) >= 3:
            triples = active[: len(active) // 3 * 3].reshape(-1, 3)
            probs[triples] = _random_walk_step(
                probs[triples], _null_space_directions(aux_vars[triples]), rng
            )
    return probs


def run_landing_phase(probs: np.ndarray, aux_vars: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to the vertex that best matches the first total; the second breaks ties."""
    undecided = np.flatnonzero(is_fractional(probs))
    vertices = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = np.abs((vertices - probs[undecided]) @ aux_vars[undecided]).round(6)
    rounded = probs.copy()
    rounded[undecided] = vertices[np.lexsort(errors.T[::-1])[0]]
    return rounded


def is_fractional(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def _least_squares_direction(
    probs: np.ndarray, aux_vars: np.ndarray
) -> np.ndarray | None:
    """Return a direction that moves the first unit and preserves both totals, or None if the system is rank-deficient.

    The other units compensate by least squares, weighted by the variance of their inclusion indicators.
    """
    std_devs = np.sqrt(probs[1:] * (1 - probs[1:]))
    solution, _, rank, _ = np.linalg.lstsq(
        aux_vars[1:].T * std_devs, -aux_vars[0], rcond=_TOLERANCE
    )
    return np.append(1, solution * std_devs) if rank == 2 else None


def _null_space_directions(aux_vars: np.ndarray) -> np.ndarray:
    """Return a direction that preserves both totals for each triple of units. The second variable must be positive."""
    first = aux_vars[:, :, 0].astype(np.float64)
    second = aux_vars[:, :, 1].astype(np.float64)
    directions = np.cross(first, second)
    is_collinear = ~directions.any(axis=1)
    directions[is_collinear] = np.cross(second[is_collinear], (0, 0, 1))
    return directions


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step forward or backward to a face of the cube, choosing at random so that the expected change is zero."""

    def get_max_step(direction: np.ndarray) -> np.ndarray:
        gaps = np.where(direction > 0, 1 - probs, probs)
        return np.divide(
            gaps,
            np.abs(direction),
            out=np.full_like(gaps, np.inf),
            where=direction != 0,
        ).min(axis=1)

    forward = get_max_step(directions)
    backward = get_max_step(-directions)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )
