"""Regression trees stored as table rows. A model is a set of such rows and predicts the sum of their leaf values."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heliosweep.operators.kernels import Columns

TREE_SCHEMA = "feature array<int>, left array<int>, right array<int>, value array<double>, cover array<double>"
# A row holds a whole tree, so row groups are kept small enough for readers that load one at a time.
WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}

_LEVELS_PER_PASS = 6
_ROWS_PER_BATCH = 2_048
# Up to this depth, a tree's leaf bitmask fits in one 64-bit word.
_MAX_SHALLOW_DEPTH = 6
_TREES_AT_ONCE, _WORDS_AT_ONCE = 256, 16


class Tree(NamedTuple):
    """A tree as per-node arrays, root first. A row goes left if its value is null or at most the threshold."""

    feature: np.ndarray  # index of the split feature; -1 for a leaf
    left: np.ndarray
    right: np.ndarray
    value: (
        np.ndarray
    )  # split threshold, or a leaf's contribution with the tree's weight applied
    cover: (
        np.ndarray
    )  # number of training rows that reached the node; empty if the tree is not used for explanations

    @classmethod
    def in_level_order(
        cls, feature: np.ndarray, value: np.ndarray, cover: np.ndarray
    ) -> "Tree":
        """Build a tree from nodes in level order, deriving the child indices from that order."""
        right = np.where(feature >= 0, 2 * np.cumsum(feature >= 0), -1)
        return cls(feature, np.maximum(right - 1, -1), right, value, cover)

    def without_links(self) -> "Tree":
        """Drop the child indices of a level-order tree for storage; `read_trees` restores them."""
        return self._replace(left=np.empty(0, np.int32), right=np.empty(0, np.int32))

    def predict(self, x: np.ndarray) -> np.ndarray:
        is_leaf = self.feature < 0
        feature = self.feature.astype(np.intp)
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.left, self.right]
        ).T.ravel()
        flat_x, result = x.ravel(), np.empty(len(x))
        rows = np.arange(len(x))
        nodes = np.zeros(len(x), dtype=np.intp)
        while len(rows):
            row_offsets = rows * x.shape[1]
            for _ in range(_LEVELS_PER_PASS):
                nodes = children[
                    2 * nodes
                    + (flat_x[row_offsets + feature[nodes]] > self.value[nodes])
                ]
            result[rows] = self.value[nodes]
            active = np.flatnonzero(~is_leaf[nodes])
            rows, nodes = rows[active], nodes[active]
        return result


def find_exit_leaves(
    bins: np.ndarray,
    feature: np.ndarray,
    split_bin: np.ndarray,
    depths: tuple[int, ...],
) -> np.ndarray:
    """Find each row's exit leaf in a few small trees without traversing them (QuickScorer; Lucchese et al., 2015).

    ``feature`` and ``split_bin`` have one row per tree, in heap order. A row whose bin exceeds a node's split bin cannot
    reach the left subtree, and it exits at the first leaf that no split excludes. This takes one lookup per feature for
    all trees. Each leaf is one bit; ``depths`` must be non-increasing so that shallow trees never cross a word boundary.
    """
    (tree, node), left_masks = np.nonzero(feature >= 0), _left_leaf_masks(depths)
    exclusion_masks = np.zeros(
        (len(bins), int(split_bin.max(initial=0)) + 2, left_masks.shape[2]), np.uint64
    )
    np.bitwise_or.at(
        exclusion_masks,
        (feature[tree, node], split_bin[tree, node] + 1),
        left_masks[tree, node],
    )
    np.bitwise_or.accumulate(exclusion_masks, axis=1, out=exclusion_masks)
    words = np.empty((exclusion_masks.shape[2], bins.shape[1]), np.uint64)
    for rows in (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, bins.shape[1], _ROWS_PER_BATCH)
    ):
        excluded = exclusion_masks[0].take(bins[0, rows], axis=0, mode="clip")
        for feature_masks, feature_bins in zip(exclusion_masks[1:], bins[1:]):
            excluded |= feature_masks.take(feature_bins[rows], axis=0, mode="clip")
        words[:, rows] = excluded.T
    leaves = np.zeros(
        (len(depths), bins.shape[1]), np.min_scalar_type(2 ** max(depths, default=0))
    )
    for leaf, depth, offset in zip(leaves, depths, _leaf_offsets(depths)):
        for start in range(0, 2**depth, 64):
            word = words[(offset + start) // 64]
            word = word >> offset % 64 if offset % 64 else word
            word = word.astype(
                np.min_scalar_type(2 ** min(2**depth, 64) - 1), copy=False
            )
            trailing_ones = (
                np.bitwise_count(word ^ word + 1)
                - 1
                + (depth > 6 and word == 2**64 - 1)
            )
            leaf += trailing_ones * (leaf == start) if start else trailing_ones
    return leaves


def _leaf_offsets(depths: tuple[int, ...]) -> list[int]:
    return list(itertools.accumulate((2**depth for depth in depths), initial=0))


@lru_cache(256)
def _left_leaf_masks(depths: tuple[int, ...]) -> np.ndarray:
    """Return, for each tree and heap node, a bitmask of the leaves in its left subtree, packed into 64-bit words."""
    *offsets, n_leaves = _leaf_offsets(depths)
    leaves = np.arange(n_leaves + -n_leaves % 64)
    masks = np.zeros(
        (len(depths), 2 ** max(depths, default=0), len(leaves) // 64), np.uint64
    )
    for tree_masks, depth, offset in zip(masks, depths, offsets):
        for level in range(depth):
            starts = offset + (np.arange(2**level)[:, None] << depth - level)
            is_left = (starts <= leaves) & (leaves < starts + 2 ** (depth - level - 1))
            tree_masks[2**level - 1 : 2 ** (level + 1) - 1] = np.packbits(
                is_left, axis=1, bitorder="little"
            ).view(np.uint64)
    return masks


def read_trees(table: pa.Table) -> Iterator[Tree]:
    """Yield a table's trees ordered by ``tree_no``, so that sums do not depend on the physical row order."""
    columns = [table[name] for name in Tree._fields]
    for row in np.argsort(table["tree_no"].to_numpy()):
        tree = Tree(
            *(column[row].values.to_numpy(zero_copy_only=False) for column in columns)
        )
        yield (
            tree
            if len(tree.left)
            else Tree.in_level_order(tree.feature, tree.value, tree.cover)
        )


def trees_to_columns(trees: Iterable[Tree], tree_numbers: Iterable[int]) -> Columns:
    return dict(zip(Tree._fields, zip(*trees))) | {"tree_no": list(tree_numbers)}


def predict_sum(trees: pa.Table, x: np.ndarray) -> np.ndarray:
    return predict_trees(read_trees(trees), x)


def predict_trees(trees: Iterable[Tree], x: np.ndarray) -> np.ndarray:
    groups = itertools.batched(trees, _TREES_AT_ONCE)
    return sum(values for group in groups for values in _predict_tree_group(group, x))


def _predict_tree_group(trees: Sequence[Tree], x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's predictions. If all trees are shallow, bin the rows by threshold once and use `find_exit_leaves`."""
    if (heaps := _to_heap_arrays(trees)) is None:
        yield from (tree.predict(x) for tree in trees)
        return
    feature, threshold, leaf_values = heaps
    used_features = np.unique(feature[feature >= 0])
    split_bin = np.zeros(feature.shape, np.intp)
    bins = np.empty((len(used_features), len(x)), np.intp)
    feature_index = np.where(feature >= 0, used_features.searchsorted(feature), -1)
    for feature_bins, feature_id in zip(bins, used_features):
        edges, split_bin[feature == feature_id] = np.unique(
            threshold[feature == feature_id], return_inverse=True
        )
        feature_bins[:] = np.where(
            np.isnan(x[:, feature_id]), 0, edges.searchsorted(x[:, feature_id])
        )
    for batch in (
        slice(start, start + _WORDS_AT_ONCE)
        for start in range(0, len(trees), _WORDS_AT_ONCE)
    ):
        depths = (feature.shape[1].bit_length(),) * len(split_bin[batch])
        yield from map(
            np.take,
            leaf_values[batch],
            find_exit_leaves(bins, feature_index[batch], split_bin[batch], depths),
        )


def _to_heap_arrays(
    trees: Sequence[Tree],
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return features, thresholds and leaf values padded to a common depth, or None if that depth is 0 or too large."""
    if max(sizes := [len(tree.feature) for tree in trees]) >= 2 << _MAX_SHALLOW_DEPTH:
        return None
    feature, left, right, value = map(
        np.concatenate, zip(*(tree[:4] for tree in trees))
    )
    levels = [roots := np.cumsum([0, *sizes[:-1]])[:, None]]
    while (is_internal := feature[nodes := levels[-1]] >= 0).any():
        if len(levels) > _MAX_SHALLOW_DEPTH:
            return None
        children = [
            np.where(is_internal, roots + side[nodes], nodes) for side in (left, right)
        ]
        levels.append(np.stack(children, axis=2).reshape(len(trees), -1))
    if len(levels) == 1:
        return None
    split_nodes = np.hstack(levels[:-1])
    return feature[split_nodes], value[split_nodes], value[levels[-1]]


def choose_num_trees(n_rows: int, min_trees: int = 100) -> int:
    """Return the ensemble size for a training set: one tree per 20 rows, clamped between ``min_trees`` and 500."""
    return min(500, max(min_trees, n_rows // 20))
