"""Model evaluation points in a study's unit cube: 2D response surface grids and a hill-climbing maximiser."""

from collections.abc import Callable, Sequence

import numpy as np

# Off-grid search settings: the number of starting points, the number of random candidates, and the step sizes.
NUM_STARTS = 8
_NUM_RANDOM_CANDIDATES = 1_024
_STEP_SIZES = (0.3, 0.1, 0.03, 0.01, 0.003)
_MIN_IMPROVEMENT = 1e-5


def surface_grid(
    best_point: np.ndarray, n_ticks: int, anchors: Sequence[str]
) -> dict[str, np.ndarray]:
    """Build square grids over the first two axes, fixing the others at the 'best' point or the cube's 'midpoint'."""
    anchor_points = {"best": best_point, "midpoint": np.full(len(best_point), 0.5)}
    points = np.repeat(
        [anchor_points[anchor] for anchor in anchors], n_ticks**2, axis=0
    )
    i1, i2 = grid_indices = np.tile(
        np.indices((n_ticks, n_ticks)).reshape(2, -1), len(anchors)
    )
    points[:, :2] = grid_indices.T[:, : len(best_point)] / (n_ticks - 1)
    return {
        "anchor": np.repeat(anchors, n_ticks**2),
        "i1": i1,
        "i2": i2,
        "point": points,
    }


def project_onto_fixed_axes(points: np.ndarray, fixed_coords: np.ndarray) -> np.ndarray:
    """Set each fixed axis to its value in ``fixed_coords`` (NaN for free axes) and deduplicate the points."""
    return np.unique(np.where(np.isnan(fixed_coords), points, fixed_coords), axis=0)


def maximise_by_hill_climbing(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_guesses: np.ndarray,
    fixed_coords: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Hill-climb along the free axes from the best initial guesses and random candidates until no step improves."""
    random_points = (
        np.random.default_rng(seed)
        .uniform(-0.25, 1.25, (_NUM_RANDOM_CANDIDATES, len(fixed_coords)))
        .clip(0, 1)
    )
    candidates = project_onto_fixed_axes(
        np.vstack([random_points, initial_guesses]), fixed_coords
    )
    free_axes = np.eye(len(fixed_coords))[np.isnan(fixed_coords)]
    steps = np.vstack(
        [
            np.zeros(len(fixed_coords)),
            *(sign * size * free_axes for size in _STEP_SIZES for sign in (1, -1)),
        ]
    )
    active_points = candidates[
        np.argsort(-objective(candidates), kind="stable")[:NUM_STARTS]
    ]
    local_maxima = []
    while len(active_points):
        neighbours = (active_points[:, None] + steps).clip(0, 1)
        values = objective(neighbours.reshape(-1, len(fixed_coords))).reshape(
            len(active_points), -1
        )
        improved = values.max(axis=1) > values[:, 0] + _MIN_IMPROVEMENT
        local_maxima.extend(active_points[~improved])
        active_points = neighbours[improved, values[improved].argmax(axis=1)]
    return local_maxima[objective(np.array(local_maxima)).argmax()]
