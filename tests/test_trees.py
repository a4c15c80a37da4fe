"""Tests that bitvector leaf lookup matches node-by-node tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from heliosweep.models.trees import (
    Tree,
    find_exit_leaves,
    predict_sum,
    trees_to_columns,
)


@pytest.mark.parametrize(
    "depths", [(6, 6, 5, 4, 3, 2, 1, 0), (8, 7, 6, 2), (3, 3, 3), (0,)]
)
def test_packed_bitvectors_match_traversal_for_mixed_depths(depths):
    rng = np.random.default_rng(0)
    shape = (len(depths), 255)
    bins = rng.integers(0, 40, (3, 5_000))
    feature = rng.integers(-1, 3, shape)
    threshold = rng.integers(0, 30, shape)
    feature[np.arange(255) >= 2 ** np.array(depths)[:, None] - 1] = -1
    for tree, actual in enumerate(find_exit_leaves(bins, feature, threshold, depths)):
        node = np.zeros(5_000, int)
        for _ in range(depths[tree]):
            split_feature = feature[tree, node]
            node = (
                2 * node
                + 1
                + (
                    (split_feature >= 0)
                    & (bins[split_feature, np.arange(5_000)] > threshold[tree, node])
                )
            )
        assert np.array_equal(actual, node + 1 - 2 ** depths[tree])


def test_predict_sum_avoids_traversal_for_shallow_trees(monkeypatch):
    rng, trees = np.random.default_rng(1), []
    for _ in range(300):
        feature, width = [], 1
        for level in range(7):
            level_features = rng.choice([-1, 0, 2, 3, 3] if level < 6 else [-1], width)
            feature = [*feature, *level_features]
            width = 2 * (level_features >= 0).sum()
        trees.append(
            Tree.in_level_order(
                np.array(feature), rng.normal(size=len(feature)).round(1), np.ones(1)
            )
        )
    x = rng.choice([np.nan, np.inf, -np.inf, *np.arange(-20, 20) / 10], (3_000, 4))
    expected = sum(tree.predict(x) for tree in trees)
    monkeypatch.delattr(Tree, "predict")
    assert np.array_equal(
        predict_sum(pa.table(trees_to_columns(trees, range(300))), x), expected
    )
