import math
import re

import numpy as np
import pandas as pd
import pytest

from heliosweep.models.gaussian_process import (
    IncrementalPosterior,
    GaussianProcess,
    score,
)
from heliosweep.operators.posterior import with_acquisition_scores
from heliosweep.plans import gaussian_process as queries
from tests import brute_force
from tests.support import assert_close, to_pandas

MOMENT_COLUMNS = ["post_mean", "post_std"]
ACQUISITION_COLUMNS = ["ei", "ucb", "p_improve"]


def test_singular_covariance_is_retried_with_jitter():
    points = np.zeros((40, 2))
    values = np.full(40, 3.0)
    assert_close(
        GaussianProcess(points, values, 1.0, 1.0, noise=0).predict(points[:1])[0],
        3,
        1e-6,
    )
    with pytest.raises(np.linalg.LinAlgError, match="stays singular"):
        GaussianProcess(points, values, 1.0, 1.0, noise=-0.1)


def test_sql_acquisition_scores_match_numpy_including_extremes(spark):
    mean = np.append(np.linspace(-45, 55, 401), [4, 6, 6])
    std = np.append(np.ones(401), [0, 1e-8, 2e-8])
    posterior = pd.DataFrame({"post_mean": mean, "post_std": std, "best_pce": 5.0})
    actual = to_pandas(with_acquisition_scores(spark.createDataFrame(posterior)))
    for acquisition in ACQUISITION_COLUMNS:
        assert_close(actual[acquisition], score(acquisition, mean, std, 5.0), 1e-13)
    assert_close(
        actual.p_improve[:401],
        [math.erfc((5.01 - m) / math.sqrt(2)) / 2 for m in mean[:401]],
        1e-14,
    )
    assert_close(actual[["ei", "p_improve"]][401:], [(0, 0.5), (0, 0.5), (0.99, 1)])


def test_incremental_posterior_matches_full_refit():
    rng = np.random.default_rng(0)
    points = rng.random((200, 3))
    values = rng.random(200)
    posterior = IncrementalPosterior(
        GaussianProcess(points[:150], values[:150], 0.4, 3.0), points, 20
    )
    for index in range(150, 170):
        posterior.observe(index, values[index])
    refitted = GaussianProcess(points[:170], values[:170], 0.4, 3.0)
    assert_close(
        posterior.scores("ucb"),
        score("ucb", *refitted.predict(points), refitted.best),
        1e-8,
    )
