"""Distributed union-find over an edge table, and an in-memory version that prunes redundant edges within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.scratch import ScratchDir, MaterializedTable

_JUMPS_PER_PASS = 4


def union_find(
    edges_df: DataFrame,
    scratch: ScratchDir,
    initial_roots: MaterializedTable | None = None,
) -> MaterializedTable:
    """Return ``(node, root)`` for every node in the edges ``(a, b)`` except the smallest in each connected component.

    Each iteration attaches every root to its smallest neighbour, compresses paths by pointer jumping, and rewrites the
    edges in terms of the new roots. The number of iterations is logarithmic, and no step collects an adjacency list.
    ``initial_roots`` is a previous result to extend, in which case the edges must connect its roots.
    """
    roots = initial_roots
    active_edges = scratch.save(_canonicalize_edges(edges_df))
    while active_edges.rows:
        parents_df = (
            active_edges.compact()
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("root"))
        )
        new_roots = _compress_paths(scratch.save(parents_df), scratch)
        if roots is None:
            roots = new_roots
        else:
            roots = scratch.save(
                find(roots.compact(), "root", new_roots).unionByName(new_roots.frame)
            )
        if active_edges.rows == new_roots.rows:
            break
        active_edges = scratch.save(
            _canonicalize_edges(
                find(find(active_edges.compact(), "a", new_roots), "b", new_roots)
            )
        )
    return roots or MaterializedTable(active_edges.frame.toDF("node", "root"), 0, {})


def find(df: DataFrame, column: str, roots: MaterializedTable) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup_df = roots.lookup(roots.frame.toDF("_node", "_root"))
    select_exprs = (
        f"coalesce(_root, {name}) AS {name}" if name == column else name
        for name in df.columns
    )
    return df.join(lookup_df, F.expr(f"{column} = _node"), "left").selectExpr(
        *select_exprs
    )


def assign_component_ids(
    nodes_df: DataFrame, roots: MaterializedTable, scratch: ScratchDir
) -> DataFrame:
    """Add ``component_id`` to ``(node, first_id, ...)``: the smallest ``first_id`` in each node's component."""
    with_root_df = find(nodes_df.withColumn("root", F.col("node")), "root", roots)
    components_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size")
    )
    component_ids = scratch.save(components_df.filter("size > 1").drop("size"))
    joined_df = with_root_df.join(component_ids.lookup(), "root", "left")
    return joined_df.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _compress_paths(
    parents: MaterializedTable, scratch: ScratchDir
) -> MaterializedTable:
    while True:
        compressed_df = parents.compact()
        for _ in range(_JUMPS_PER_PASS):
            compressed_df = find(
                compressed_df.selectExpr("node", "root", "root AS parent"),
                "root",
                parents,
            )
        materialized = scratch.save(
            compressed_df, moved=F.expr("count_if(root != parent)")
        )
        parents = MaterializedTable(
            materialized.frame.drop("parent"), materialized.rows, {}
        )
        if not materialized.measured["moved"]:
            return parents


class SpanningForest:
    """In-memory union-find over array indices. Reduces any number of edges to a forest of fewer than ``size`` edges."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each index, which is the smallest index in its component."""
        return self._root
