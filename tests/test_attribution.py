import itertools

import numpy as np
import pandas as pd
import pytest
from heliosweep.plans import saved_models
from heliosweep.schema import PARAMETERS
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    InputTables,
    assert_close,
    assert_same_rows,
    session_options,
    to_pandas,
)


class BruteForceExplainer:
    """Reference Shapley values for the saved boosted models, computed by enumerating all parameter coalitions."""

    def __init__(self, tables: InputTables):
        self.tables = tables
        self.runs = tables.stated("clean_runs").set_index("run_id").sort_index()
        trees = [
            tree for tree in tables.rows("model_trees") if tree["family"] == "boosted"
        ]
        trees.sort(key=lambda tree: tree["target"])
        models = itertools.groupby(trees, lambda tree: tree["target"])
        self.worth = {
            target: brute_force.coalition_values(list(model), self.runs)
            for target, model in models
        }
        self.values = {
            t: brute_force.shapley_values(w).set_index(self.runs.index)
            for t, w in self.worth.items()
        }

    def importance(self, target: str) -> pd.Series:
        return (
            self.values[target]
            .abs()
            .mean()
            .sort_values(key=lambda means: -means.round(9), kind="stable")
        )


@pytest.fixture(
    scope="module", params=["odd", pytest.param("sample", marks=pytest.mark.thorough)]
)
def known(request) -> BruteForceExplainer:
    return BruteForceExplainer(request.getfixturevalue(request.param))


def test_shapley_values(known):
    actual = known.tables.run(saved_models.shapley_values).pivot(
        index="run_id", columns="param_name"
    )
    assert actual.index.equals(known.runs.index)
    assert_close(actual.shapley_value[list(PARAMETERS)], known.values["pce_pct"], 1e-11)
    assert_close(actual.param_value[list(PARAMETERS)], known.runs[list(PARAMETERS)])
    assert_close(actual.base_value[PARAMETERS[0]], known.worth["pce_pct"][frozenset()])
    assert_close(
        actual.predicted[PARAMETERS[0]], known.worth["pce_pct"][frozenset(PARAMETERS)]
    )


def test_importance(known, tmp_path):
    actual = known.tables.run(saved_models.shapley_importance, tmp_path).sort_values(
        "importance_rank"
    )
    assert set(actual.target) == set(known.values)
    for target, rows in actual.groupby("target"):
        means = known.importance(target)
        assert list(rows.param_name) == list(means.index) and list(
            rows.importance_rank
        ) == list(range(1, 8))
        assert_close(
            [rows.mean_abs_value, rows.percent_of_total],
            [means, 100 * means / means.sum()],
        )
        [csv_path] = tmp_path.glob(f"importance_csv/*/target={target}/*.csv")
        assert_close(pd.read_csv(csv_path).mean_abs_value, means.round(5))


def test_dependence(known):
    actual = known.tables.run(saved_models.shapley_dependence).sort_values("run_id")
    assert len(actual) == 2 * len(known.values) * len(known.runs)
    for (target, rank), rows in actual.groupby(["target", "importance_rank"]):
        param, colour_param = known.importance(target).index[[rank - 1, 2 - rank]]
        assert set(rows.param_name) == {param} and set(rows.colour_param) == {
            colour_param
        }
        expected = [
            known.runs[param],
            known.values[target][param],
            known.runs[colour_param],
        ]
        assert_close(
            [rows.param_value, rows.shapley_value, rows.colour_value], expected
        )


def test_interactions(known):
    actual = known.tables.run(saved_models.shapley_interactions)
    assert sorted(zip(actual.param_a, actual.param_b)) == sorted(
        itertools.combinations(PARAMETERS, 2)
    )
    for row in actual.itertuples():
        effects = brute_force.shapley_interaction(
            known.worth["pce_pct"], row.param_a, row.param_b
        )
        assert_close(
            row[3:], [len(effects), effects.mean(), np.abs(effects).mean()], 1e-11
        )


def test_importance_is_unchanged_when_models_exceed_broadcast_limit(spark, sample):
    expected = sample.run(saved_models.shapley_importance)
    with session_options(spark, NO_BROADCAST_CONF):
        assert_same_rows(sample.run(saved_models.shapley_importance), expected)


def tree_to_nodes(tree) -> dict:
    """Convert a tree table row to the ``model_trees`` format."""
    nodes = [
        {
            "feature": PARAMETERS[f] if f >= 0 else None,
            "left_child": left,
            "right_child": right,
            "cover": cover,
        }
        | {"threshold": value, "leaf_value": value}
        for f, left, right, value, cover in zip(
            tree.feature, tree.left, tree.right, tree.value, tree.cover
        )
    ]
    return {"weight": 1.0, "nodes": nodes}
