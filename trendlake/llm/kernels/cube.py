"""Flight and landing phases of the cube method, balancing samples on total size and unit count.

See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (Biometrika 2004).
"""

import numpy as np

# Weight of the imbalance penalty relative to the log-likelihood in the landing phase.
_BALANCE_WEIGHT = 20.0
# Probabilities within this tolerance of 0 or 1 are rounded to that value.
_BOUNDARY_TOLERANCE = 1e-9


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (>= 2) remain.

    Preserves their sum, their sum weighted by ``sizes``, and the expectation of each. Every step
    moves within the null space of the two sum constraints to a face of the unit cube. It targets
    the largest unit while many others can still compensate, leaving small units undecided.
    """
    probs = probs.copy()
    by_size = np.argsort(-sizes, kind="stable")
    while len(by_size := by_size[undecided_indices(probs[by_size])]) > max_undecided:
        current = probs[by_size]
        direction = _null_space_direction(current * (1 - current), sizes[by_size])
        up_rate = direction / (1 - current)
        down_rate = direction / current
        forward = 1 / max(up_rate.max(), -down_rate.min())
        backward = 1 / max(down_rate.max(), -up_rate.min())
        updated = current + direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        probs[by_size] = np.where(
            np.abs(updated - 0.5) > 0.5 - _BOUNDARY_TOLERANCE, updated > 0.5, updated
        )
    return probs


def land(
    probs: np.ndarray,
    sizes: np.ndarray,
    size_tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resolve the few units left undecided by the flight phase by enumerating all outcomes.

    Samples an outcome by its likelihood, penalized by its imbalance. An error of
    ``size_tolerance`` in total size has the same penalty as an error of one in the unit count.
    """
    undecided = undecided_indices(probs)
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = outcomes - probs[undecided]
    imbalance = (errors @ sizes[undecided] / size_tolerance) ** 2 + errors.sum(
        axis=1
    ) ** 2
    scores = np.log1p(-np.abs(errors)).sum(axis=1) - _BALANCE_WEIGHT * imbalance
    sample = probs.copy()
    sample[undecided] = outcomes[np.argmax(scores + rng.gumbel(size=len(scores)))]
    return sample


def _null_space_direction(variances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pivot's basis vector minus its weighted projection onto the two constraints.

    ``sizes`` must be in descending order. The pivot is the first unit, unless all other sizes are
    equal. In that case the first unit is fixed, and the second is the pivot.
    """
    pivot = int(sizes[1] == sizes[-1])
    total = variances.sum()
    residual = np.full(len(sizes), -1 / total)
    if sizes[0] > sizes[-1]:
        centered = sizes - variances @ sizes / total
        residual -= centered * centered[pivot] / (variances @ centered**2)
    direction = variances * residual
    direction[pivot] += 1
    return direction
