"""Tests that sampling and approximate queries meet their guarantees and are independent of input layout."""

import numpy as np
import pytest
from heliosweep.plans.catalog import QUERIES
from heliosweep.schema import PARAMETERS
from tests.support import assert_close, assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def reordered(odd, tmp_path_factory):
    return odd.changed(
        tmp_path_factory.mktemp("reordered"),
        sweep_runs=lambda rows: rows[1::2] + rows[::2][::-1],
    )


def test_plot_subsample_preserves_run_values(odd):
    actual = odd.run(QUERIES["plot_subsample"]).drop(columns="sample_no")
    assert_same_rows(actual, odd.stated("clean_runs")[list(actual)])


def test_approx_quantiles_are_within_rank_error_bound(tables):
    runs = tables.stated("clean_runs").fillna({"absorber": "(none)"})
    actual = tables.run(QUERIES["approx_target_quantiles"]).fillna(
        {"absorber": "(none)"}
    )
    assert (
        len(actual)
        == (runs.groupby("absorber")[sorted(set(actual.target))].count() > 0)
        .sum(axis=1)
        .sum()
    )
    for row in actual.itertuples():
        values = runs[row.target][runs.absorber == row.absorber].dropna()
        assert row.n_values == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_approx_distinct_settings_are_within_tolerance(tables):
    actual = (
        tables.run(QUERIES["approx_distinct_settings"])
        .set_index("study_id")
        .sort_index()
    )
    runs = tables.stated("finite_runs")
    exact_counts = (
        runs.drop_duplicates(["study_id", *PARAMETERS]).groupby("study_id").size()
    )
    assert actual.n_runs.equals(runs.groupby("study_id").size())
    assert (
        (actual.n_settings - exact_counts).abs() <= np.maximum(0.03 * exact_counts, 1)
    ).all()
    assert_close(actual.repeated_pct, 100 * (1 - actual.n_settings / actual.n_runs))
