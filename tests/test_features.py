import math

import numpy as np
import pandas as pd
import pytest
from heliosweep.operators import splits
from heliosweep.operators.features import FeatureTransform
from heliosweep.schema import PARAMETERS
from tests.support import to_pandas

LOG_ELIGIBLE_PARAMETERS = [name for name in PARAMETERS if "thickness" not in name]


def reference_transform(runs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Apply the log transform and median imputation fitted on ``runs`` to ``rows``."""
    runs = runs[list(PARAMETERS)].copy()
    rows = rows[list(PARAMETERS)].astype(float)
    for name in LOG_ELIGIBLE_PARAMETERS:
        if (runs[name] > 0).all():
            runs[name], rows[name] = np.log10(runs[name]), np.log10(
                rows[name].where(rows[name] > 0)
            )
    return rows.where(np.isfinite(rows)).fillna(runs.dropna(axis=1, how="all").median())


def scaled(train_rows: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    return (rows - train_rows.mean()) / train_rows.std(ddof=0).where(
        train_rows.nunique() > 1, 1
    )


def test_medians_can_be_fitted_on_training_rows_only(spark):
    runs = spark.range(11).selectExpr(
        "id AS run_id", "if(id < 10, double(id), NULL) AS width"
    )
    [feature] = FeatureTransform.fit(
        runs, ["width"], scale_on="run_id < 3", impute_on="run_id < 4"
    ).features
    assert (feature.median, feature.mean) == (1.5, 1.0)


@pytest.mark.parametrize("percent", [10, 35, 50, 99])
def test_study_splits_are_exact_for_any_fraction_and_size(spark, percent):
    runs = spark.range(1, 60).selectExpr(
        "id AS study_id", "explode(sequence(100 * id, 101 * id - 1)) AS run_id"
    )
    actual = to_pandas(
        splits.with_study_split(runs, percent / 100).where("split = 'test'")
    )
    assert actual.groupby("study_id").size().to_dict() == {
        n: -(-n * percent // 100) for n in range(1, 60)
    }


@pytest.mark.parametrize(
    ("assign", "chosen"),
    [
        (splits.with_split, "split = 'test'"),
        (splits.with_study_split, "split = 'test'"),
        (splits.with_stable_split, "split = 'test'"),
        (splits.with_folds, "fold = 2"),
    ],
)
def test_split_assignments_are_uncorrelated_with_run_ids(spark, assign, chosen):
    runs = spark.range(50_000).selectExpr("id AS run_id", "id DIV 30000 AS study_id")
    flags = to_pandas(
        assign(runs).selectExpr("run_id", f"double({chosen}) AS mark")
    ).sort_values("run_id")
    correlations = [
        flags.mark.corr(flags.run_id),
        *(flags.mark.autocorr(lag) for lag in range(1, 65)),
    ]
    assert np.abs(correlations).max() < 4 / len(flags) ** 0.5
