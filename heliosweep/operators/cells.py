"""Spatial partitioning of each group's points into cells of bounded size, using a k-d tree stored as a table.

Spatially local operations, such as nearest-neighbour search, can then run per cell regardless of the group's size.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from heliosweep.functions.draws import uniform
from heliosweep.functions.numbers import ceil_div
from heliosweep.functions.sql import array, named
from heliosweep.operators.joins import LookupTable, union_all
from heliosweep.runtime import SLICE_ROWS

_MAX_PARTS = 16
_SAMPLE_SIZE = 1_000


@dataclass(frozen=True)
class SpatialIndex:
    """The k-d tree cells of all groups, with one table per level. Each group's root cell has the ID ''.

    A level has one row per cell with its bounding box ``lo`` to ``hi``. An oversized cell also has the split
    ``axis`` and the ``edges`` between its children, none of which is empty.
    """

    keys: list[str]
    levels: list[LookupTable]

    @classmethod
    def build(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        n_dims: int,
        max_cell_size: int | None = None,
        max_children: int = _MAX_PARTS,
    ) -> Self:
        """Index ``points``, whose ``point`` arrays must be distinct within a group. Input partitioning has no effect.

        A split has up to ``max_children`` children. A lower value gives more levels but less elongated bounding boxes.
        """
        cell_keys = [*keys, "cell"]
        max_cell_size = max_cell_size or SLICE_ROWS.of(points)
        bounds = {
            bound: array(f"{agg}(point[{i}])" for i in range(n_dims))
            for bound, agg in (("lo", "min"), ("hi", "max"))
        }
        assigned_df = points.selectExpr(*keys, "point", "'' AS cell")
        levels = []
        for level in itertools.count():
            axis_order = array(str((level + i) % n_dims) for i in range(n_dims))
            axis = f"if(n_rows > {max_cell_size}, get(filter({axis_order}, i -> lo[i] < hi[i]), 0), NULL)"
            boxes = assigned_df.groupBy(*cell_keys).agg(
                *named(bounds, n_rows="count(*)")
            )
            boxes = LookupTable.of(
                boxes.select("*", *named(axis=axis, level=str(level))), cell_keys
            )
            if boxes.frame.filter("axis IS NOT NULL").isEmpty():
                leaves_df = boxes.frame.selectExpr(
                    "*", "CAST(NULL AS ARRAY<DOUBLE>) AS edges"
                )
                return cls(
                    list(keys),
                    [*levels, LookupTable(leaves_df, cell_keys, boxes.n_rows)],
                )
            levels.append(
                LookupTable.of(
                    _with_split_edges(boxes, assigned_df, max_cell_size, max_children),
                    cell_keys,
                )
            )
            oversized_df = (
                levels[-1]
                .attach(assigned_df, row_id="point")
                .filter("axis IS NOT NULL")
            )
            assigned_df = oversized_df.select(
                *keys,
                "point",
                *named(cell=_child_cell_expr(_bin_index_expr("point[axis]"))),
            )

    def to_frame(self) -> DataFrame:
        return union_all(level.frame for level in self.levels)

    def place(self, df: DataFrame, row_id: str = "run_id") -> DataFrame:
        """Add ``cell``, the leaf cell whose region contains each row's ``point``."""
        assigned_df = df.selectExpr("*", "'' AS cell")
        for level in self.levels[:-1]:
            assigned_df = level.attach(assigned_df, "left", row_id).select(
                *df.columns, *named(cell=_next_cell_expr())
            )
        return assigned_df

    def with_reach(
        self, df: DataFrame, min_points: int, radius: str, row_id: str
    ) -> DataFrame:
        """Cap ``radius`` at the distance to the farthest corner of each ancestor cell with at least ``min_points`` points."""
        squared_spans = (
            "transform(point, (x, i) -> pow(greatest(x - lo[i], hi[i] - x), 2))"
        )
        max_distance = f"if(n_rows >= {min_points}, sqrt(aggregate({squared_spans}, 0D, (total, span) -> total + span)), NULL)"
        updates = {
            radius: f"least({radius}, {max_distance})",
            "cell": _next_cell_expr(),
        }
        assigned_df = df.selectExpr("*", "'' AS cell")
        for level in self.levels[:-1]:
            assigned_df = level.attach(assigned_df, "left", row_id).select(
                *df.drop(radius).columns, *named(updates)
            )
        return assigned_df.select(*df.columns)

    def within(self, df: DataFrame, radius: str, row_id: str) -> DataFrame:
        """Explode each row into one row per leaf ``cell`` whose bounding box is within ``radius`` of its point."""
        squared_gaps = (
            "transform(point, (x, i) -> pow(greatest(lo[i] - x, x - hi[i], 0D), 2))"
        )
        is_within_radius = f"sqrt(aggregate({squared_gaps}, 0D, (total, gap) -> total + gap)) <= {radius}"
        child_indices = f"sequence({_bin_index_expr(f'point[axis] - {radius}')}, {_bin_index_expr(f'point[axis] + {radius}')})"
        cells = f"explode(if(axis IS NULL, array(cell), transform({child_indices}, part -> {_child_cell_expr('part')})))"
        matched_df = df.selectExpr("*", "'' AS cell")
        for level in self.levels:
            matched_df = (
                level.attach(matched_df, "left", row_id)
                .filter(is_within_radius)
                .select(*df.columns, *named(cell=cells))
            )
        return matched_df


def _with_split_edges(
    boxes: LookupTable, assigned_df: DataFrame, max_cell_size: int, max_children: int
) -> DataFrame:
    """Add split ``edges`` at the quantiles of a small sample. Edges are data values below the maximum, so no child is empty."""
    is_sampled = f"point[axis] < hi[axis] AND {uniform('edges', 'cell', 'point')} * n_rows < {_SAMPLE_SIZE}"
    sampled_df = boxes.attach(assigned_df, row_id="point").filter(is_sampled)
    cell_samples_df = sampled_df.groupBy(*boxes.keys).agg(
        *named(sample="array_sort(collect_list(point[axis]))")
    )
    n_children = f"least({ceil_div('3 * n_rows', 2 * max_cell_size)}, {max_children})"
    quantiles = f"transform(sequence(1, {n_children} - 1), i -> sample[int(size(sample) * i DIV {n_children})])"
    edges = f"if(sample IS NULL, array(lo[axis]), array_distinct({quantiles}))"
    return boxes.frame.join(cell_samples_df, boxes.keys, "left").select(
        *boxes.frame.columns, *named(edges=edges)
    )


def _next_cell_expr() -> str:
    return f"if(axis IS NULL, cell, {_child_cell_expr(_bin_index_expr('point[axis]'))})"


def _bin_index_expr(value: str) -> str:
    return f"size(filter(edges, edge -> edge < {value}))"


def _child_cell_expr(child_index: str) -> str:
    return f"concat(cell, hex({child_index}))"
