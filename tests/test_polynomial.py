import itertools

import numpy as np
import pandas as pd
import pytest

from heliosweep.models.polynomial import fit_polynomials
from tests.support import Z, to_pandas


def least_squares(training: pd.DataFrame, target: str, degree: int) -> pd.Series:
    """Return the least-squares fitted values, which are unique even when the coefficients are not."""
    rows = training.dropna(subset=target)
    features = rows[Z].dropna(axis=1).assign(one=1.0)
    terms = itertools.combinations_with_replacement(features, degree)
    design = np.column_stack([features[list(term)].prod(axis=1) for term in terms])
    return pd.Series(
        design @ np.linalg.lstsq(design, rows[target], 1e-13)[0], rows.run_id
    )


def test_tree_aggregation_recovers_known_polynomial(spark):
    df = spark.range(9_000, numPartitions=24).selectExpr(
        "sin(id) AS a", "cos(id * 0.37) AS b", "id"
    )
    df = df.selectExpr(
        "a",
        "b",
        "2 - a * b * b + 0.5 * b AS y",
        "if(id % 3 = 0, 7 * a * a, NULL) AS gappy",
    )
    models = fit_polynomials(df, ["a", "b"], ["y", "gappy"], 3)
    for target, expected in (
        ("y", {(): 2, ("a", "b", "b"): -1, ("b",): 0.5}),
        ("gappy", {("a", "a"): 7}),
    ):
        actual = models[target].coefficients
        assert len(actual) == 10 and actual == pytest.approx(
            dict.fromkeys(actual, 0) | expected, abs=1e-10
        )
