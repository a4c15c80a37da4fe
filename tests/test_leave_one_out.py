"""Leave-one-out cross-validation tests for sweeps with thousands of runs."""

import numpy as np
import pandas as pd

from heliosweep.models.gaussian_process import (
    DEFAULT_NOISE,
    GaussianProcess,
    exact_pairwise_distances,
    matern,
)
from heliosweep.operators.leave_one_out import leave_one_out
from heliosweep.operators.space import SearchSpace
from heliosweep.operators.tiled_process import TiledProcess
from tests.support import assert_close, to_pandas

N_RUNS = 2_100


def test_large_sweep_is_exact_without_shuffling_kernel_matrix(spark, monkeypatch):
    points = np.random.default_rng(0).integers(0, 41, (N_RUNS, 2)) / 40
    values = 15 + np.sin(4 * points).sum(axis=1)
    runs = pd.DataFrame(points, columns=["a", "b"]).assign(
        run_id=range(N_RUNS), study_id=1, source_file="grid"
    )
    monkeypatch.delattr(TiledProcess, "fit")
    space = SearchSpace.of(
        spark.createDataFrame(runs.assign(pce_pct=values)), ["a", "b"]
    )
    actual = to_pandas(leave_one_out(space)).sort_values("run_id")
    inverse = np.linalg.inv(
        matern(exact_pairwise_distances(points, points), 1)
        + DEFAULT_NOISE * np.eye(N_RUNS)
    )
    assert_close(actual.residual, inverse @ values / inverse.diagonal(), 1e-7)
    assert_close(actual.loo_std, np.sqrt(1 / inverse.diagonal() - DEFAULT_NOISE), 1e-7)
    log_likelihood = (
        np.linalg.slogdet(inverse)[1]
        - values @ inverse @ values
        - N_RUNS * np.log(2 * np.pi)
    ) / 2
    assert_close(actual.log_likelihood, log_likelihood, 1e-4)


def test_large_singular_covariance_is_retried_with_jitter():
    mean, _ = GaussianProcess(
        np.zeros((N_RUNS, 2)), np.full(N_RUNS, 3.0), 1, 1, noise=0
    ).leave_one_out()
    assert_close(mean, 3, 1e-6)
