"""Reference implementations of textbook formulas, written for clarity and sharing no code with the library."""

import itertools
import math

import numpy as np
import pandas as pd

from heliosweep.schema import PARAMETERS
from tests.support import C

NOISE = 1e-4


def matern_kernel(a, b, length_scale=1.0, amplitude=1.0) -> np.ndarray:
    s = (
        math.sqrt(5)
        * np.linalg.norm(np.asarray(a, float)[:, None] - np.asarray(b, float), axis=2)
        / length_scale
    )
    return amplitude**2 * (1 + s + s**2 / 3) * np.exp(-s)


def covariance(observed: pd.DataFrame, *kernel_params, noise=NOISE) -> np.ndarray:
    return matern_kernel(observed[C], observed[C], *kernel_params) + noise * np.eye(
        len(observed)
    )


def posterior(
    observed: pd.DataFrame,
    points,
    length_scale=1.0,
    amplitude=1.0,
    xi=0.01,
    kappa=2.576,
    noise=NOISE,
) -> pd.DataFrame:
    """Return the posterior mean, standard deviation and acquisition scores (EI, UCB, PI) at each point."""
    k = matern_kernel(observed[C], points, length_scale, amplitude)
    weights = np.linalg.solve(
        covariance(observed, length_scale, amplitude, noise=noise), k
    )
    mean = weights.T @ observed.pce_pct.to_numpy()
    std = np.sqrt(np.maximum(amplitude**2 - (k * weights).sum(axis=0), 0))
    improvement = mean - observed.pce_pct.max() - xi
    cdf = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in improvement / std])
    ei = improvement * cdf + std * np.exp(-((improvement / std) ** 2) / 2) / math.sqrt(
        2 * math.pi
    )
    scores = {
        "post_mean": mean,
        "post_std": std,
        "ei": ei,
        "ucb": mean + kappa * std,
        "p_improve": cdf,
    }
    return pd.DataFrame(
        scores, index=points.index if isinstance(points, pd.DataFrame) else None
    )


def log_likelihood(
    observed: pd.DataFrame, length_scale: float, amplitude: float, noise: float = NOISE
) -> float:
    cov = covariance(observed, length_scale, amplitude, noise=noise)
    y = observed.pce_pct.to_numpy()
    return (
        -(
            y @ np.linalg.solve(cov, y)
            + np.linalg.slogdet(cov)[1]
            + len(y) * math.log(2 * math.pi)
        )
        / 2
    )


def assert_tuned(observed: pd.DataFrame, length_scale: float, amplitude: float) -> None:
    """Assert that no grid point has a higher log-likelihood, and no nearby point has a significantly higher one."""
    assert np.all(np.abs(np.log([length_scale, amplitude])) <= 3 + 1e-12)
    tuned_ll = log_likelihood(observed, length_scale, amplitude)
    tuned_ll += 1e-3 + 1e-8 * abs(tuned_ll)
    assert all(
        log_likelihood(observed, *np.exp(point)) <= tuned_ll
        for point in itertools.product(range(-3, 4), repeat=2)
    )
    for factors in ((1.1, 1), (1 / 1.1, 1), (1, 1.1), (1, 1 / 1.1)):
        nearby = np.clip(
            np.multiply((length_scale, amplitude), factors), math.exp(-3), math.exp(3)
        )
        assert log_likelihood(observed, *nearby) <= tuned_ll + 0.1


def coalition_values(
    trees: list[dict], runs: pd.DataFrame
) -> dict[frozenset, np.ndarray]:
    """Return the model's expected prediction for each run, conditioned on each coalition (subset) of features."""
    feature_values = {name: runs[name].to_numpy() for name in PARAMETERS}

    def expected_value(nodes: list[dict], index: int, subset: tuple):
        node = nodes[index]
        if node["feature"] is None:
            return np.full(len(runs), node["leaf_value"])
        left, right = (
            expected_value(nodes, node[side], subset)
            for side in ("left_child", "right_child")
        )
        if node["feature"] in subset:
            return np.where(
                feature_values[node["feature"]] > node["threshold"], right, left
            )
        return (
            left * nodes[node["left_child"]]["cover"]
            + right * nodes[node["right_child"]]["cover"]
        ) / node["cover"]

    subsets = itertools.chain.from_iterable(
        itertools.combinations(PARAMETERS, size) for size in range(8)
    )
    return {
        frozenset(s): sum(
            tree["weight"] * expected_value(tree["nodes"], 0, s) for tree in trees
        )
        for s in subsets
    }


def shapley_values(values: dict[frozenset, np.ndarray]) -> pd.DataFrame:
    def shapley_value(name: str) -> np.ndarray:
        return sum(
            (values[s | {name}] - values[s]) / (7 * math.comb(6, len(s)))
            for s in values
            if name not in s
        )

    return pd.DataFrame({name: shapley_value(name) for name in PARAMETERS})


def shapley_interaction(
    values: dict[frozenset, np.ndarray], a: str, b: str
) -> np.ndarray:
    subsets = [s for s in values if not s & {a, b}]
    joint_effects = {
        s: values[s | {a, b}] - values[s | {a}] - values[s | {b}] + values[s]
        for s in subsets
    }
    return sum(
        effect / (12 * math.comb(5, len(s))) for s, effect in joint_effects.items()
    )
