"""Tests that tuning prunes only kernel hyperparameters that cannot be optimal."""

import numpy as np

from heliosweep.models.gaussian_process import (
    LOG_GRID,
    DEFAULT_NOISE,
    LogMarginalLikelihood,
    HyperparameterTuner,
    build_likelihood,
)
from tests.support import assert_close


def test_pruned_hyperparameters_skip_full_factorisation(monkeypatch):
    points = np.random.default_rng(0).random((300, 5))
    cholesky = np.linalg.cholesky
    sizes = []
    values = 15 + 3 * np.sin(5 * points).sum(axis=1)
    monkeypatch.setattr(
        np.linalg,
        "cholesky",
        lambda matrix: sizes.append(len(matrix)) or cholesky(matrix),
    )
    full_grid_result = np.exp(
        HyperparameterTuner().search(build_likelihood(points, values), 300, (1, 1))
    )
    n_baseline_calls = len(sizes)
    assert_close(HyperparameterTuner().tune(points, values, (1, 1)), full_grid_result)
    assert sizes[n_baseline_calls:].count(301) < n_baseline_calls - len(LOG_GRID) // 2


def test_repeated_hyperparameters_reuse_cached_factors(monkeypatch):
    points = np.random.default_rng(1).random((301, 5))
    cholesky = np.linalg.cholesky
    sizes = []
    values = 15 + 3 * np.sin(5 * points).sum(axis=1)
    tuner = HyperparameterTuner()
    warm_start = tuner.tune(points[:300], values[:300], (1, 1))
    expected = np.exp(
        HyperparameterTuner().search(build_likelihood(points, values), 301, warm_start)
    )
    monkeypatch.setattr(
        np.linalg,
        "cholesky",
        lambda matrix: sizes.append(len(matrix)) or cholesky(matrix),
    )
    assert_close(tuner.tune(points, values, warm_start), expected)
    assert max(sizes) == 1


def test_incremental_likelihood_matches_full_recomputation():
    points = np.random.default_rng(2).integers(0, 6, (150, 3)) / 5
    values = 15 + np.sin(5 * points).sum(axis=1)
    incremental = LogMarginalLikelihood(DEFAULT_NOISE, len(LOG_GRID))
    for n in (1, 70, 71, 150):
        actual_fn, expected_fn = incremental.observe(
            points[:n], values[:n]
        ), build_likelihood(points[:n], values[:n])
        assert_close(
            [actual_fn(*params) for params in LOG_GRID],
            [expected_fn(*params) for params in LOG_GRID],
            1e-3,
        )
