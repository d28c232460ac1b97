"""Balanced sampling by the cube method (Deville and Tillé, 2004), with two balancing totals.

The flight phase moves the inclusion probabilities in a random walk within the null space of the balancing constraints,
preserving both totals. Each step ends when a probability reaches 0 or 1 and has zero mean, which preserves every unit's
inclusion probability. At most two units remain undecided, and the landing phase rounds them.

Throughout this module, ``chances`` holds the inclusion probabilities, and ``totals`` has one row per unit with its
contribution to the document count and the token count.
"""

from itertools import product

import numpy as np

N_CONSTRAINTS = 2
CAREFUL_UNITS = 192
MAX_FLIGHTS = 24
FLIGHTS_PER_ROUNDING = 4
TOLERANCE = 1e-9


def fly(
    chances: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase: move all but at most two probabilities to 0 or 1, preserving ``chances @ totals``.

    While many units remain, disjoint triples are updated in parallel, each along its null-space direction. The last
    units are updated jointly to decide the largest first, which leaves small units and a small landing error.
    """
    chances = chances.copy()
    while len(units := _undecided_indices(chances)) > CAREFUL_UNITS:
        triples = rng.permutation(units)[
            : (len(units) - CAREFUL_UNITS // 2) // 3 * 3
        ].reshape(-1, 3)
        directions = np.cross(totals[triples, 0], totals[triples, 1])
        # For equal-sized units the constraints are collinear, so preserving the document count satisfies both.
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = np.cross(
            totals[triples[is_collinear], 0], [0.0, 0.0, 1.0]
        )
        chances[triples] = _step(chances[triples], directions, rng)
    while len(units := _undecided_indices(chances)) > N_CONSTRAINTS:
        chances[units] = _step(
            chances[None, units],
            _find_null_space_direction(chances[units], totals[units])[None],
            rng,
        )[0]
    return chances


def run_landing_phase(chances: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the remaining undecided units to minimise the token count error, then the document count error."""
    units = _undecided_indices(chances)
    rounded = chances.copy()
    roundings = product((0.0, 1.0), repeat=len(units))
    rounded[units] = min(
        roundings,
        key=lambda choice: tuple(
            np.abs((choice - chances[units]) @ totals[units])[::-1]
        ),
    )
    return rounded


def fly_and_land(
    chances: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight and landing phases and return a 0/1 inclusion indicator for every unit.

    A unit too large for the others to offset may remain undecided until landing. If the token error then exceeds a
    quarter of the median unit size, the flight is retried. If retries do not help, the largest unit is rounded
    up front. Both fallbacks favour the token total over exact inclusion probabilities.
    """
    tokens = totals[:, 1]
    initial_probs = chances
    samples_by_error = {}
    for attempt in range(1, MAX_FLIGHTS + 1):
        sample = run_landing_phase(fly(initial_probs, totals, rng), totals)
        samples_by_error[abs((sample - chances) @ tokens)] = sample
        if (
            min(samples_by_error) <= np.median(tokens) / 4
            or len(_undecided_indices(initial_probs)) <= N_CONSTRAINTS
        ):
            break
        if attempt % FLIGHTS_PER_ROUNDING == 0:
            initial_probs = _round_largest_unit(initial_probs, tokens)
    return samples_by_error[min(samples_by_error)]


def _round_largest_unit(chances: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Round the largest undecided unit and adjust the other undecided units to preserve the expected token count."""
    *others, largest = sorted(_undecided_indices(chances), key=tokens.__getitem__)
    adjusted = chances.copy()
    adjusted[largest] = np.rint(chances[largest])
    adjusted[others] += (chances - adjusted) @ tokens / max(1, tokens[others].sum())
    return adjusted.clip(0, 1)


def _undecided_indices(chances: np.ndarray) -> np.ndarray:
    return np.flatnonzero((chances > 0) & (chances < 1))


def _find_null_space_direction(chances: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return a null-space direction that moves the largest movable unit, scaled down for units close to 0 or 1."""
    scale = np.sqrt(chances * (1 - chances))
    basis, _ = np.linalg.qr(totals * scale[:, None])
    can_move = np.square(basis).sum(axis=1) < 1 - 1e-6
    largest = np.argmax(np.where(can_move, totals[:, 1], -1))
    direction = -basis @ basis[largest]
    direction[largest] += 1
    return direction * scale


def _step(
    chances: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to the unit cube's boundary at random, with zero expected displacement."""

    def max_step_size(direction: np.ndarray) -> np.ndarray:
        gap = np.where(direction > 0, 1 - chances, chances)
        return np.divide(
            gap, np.abs(direction), out=np.full(gap.shape, np.inf), where=direction != 0
        ).min(axis=1)

    forward = max_step_size(directions)
    backward = max_step_size(-directions)
    step_size = np.where(
        rng.random(len(chances)) < backward / (forward + backward), forward, -backward
    )
    updated = chances + step_size[:, None] * directions
    return np.where(
        np.abs(updated - np.rint(updated)) < TOLERANCE, np.rint(updated), updated
    )
