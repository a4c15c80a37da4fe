"""Exact k-nearest-neighbour join within each study, and the run neighbourhoods built from it.

Each query first searches its home cell in a k-d tree. The k-th distance there bounds the search radius, so only the
other cells within that radius are probed. Each cell emits only the candidates that could still be selected, and these
are merged per query. Among runs with an identical point, only the k lowest ids can ever be selected.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from heliosweep.functions.sql import double, named
from heliosweep.operators.cells import SpatialIndex
from heliosweep.operators.kernels import (
    Columns,
    table_to_columns,
    column_to_matrix,
    build_output_schema,
    vector,
)
from heliosweep.operators.nearest import TIE_TOLERANCE
from heliosweep.operators.ranking import top_n_per_group
from heliosweep.operators.slices import GroupSlices
from heliosweep.operators.space import SearchSpace
from heliosweep.runtime import SLICE_ROWS, materialise

_CELL_KEYS = ["study_id", "cell"]
# A radius search overlaps few cells only if their aspect ratio is close to 1.
_PARTS_PER_SPLIT = 4
_MAX_DISTANCES_PER_BATCH = 1 << 22
_QUERIES_PER_HUDDLE, _HUDDLES_AT_ONCE = 128, 16
_SEARCH_RESULT_SCHEMA = "contenders array<struct<distance double, run_id bigint, value double>>, radius double"


def find_nearest_neighbours(
    queries: DataFrame, space: SearchSpace, query_id: str, k: int
) -> DataFrame:
    """Add ``neighbours`` to each query: the ``k`` runs in its study that are nearest to its ``point``.

    Each neighbour has ``distance``, ``run_id`` and the ``value`` of the space's target. At each rank, ties among the
    remaining runs are broken by lowest id. A query with a ``run_id`` is excluded from its own neighbours. Studies with
    too few runs yield fewer than ``k`` neighbours, and queries whose study has no runs are dropped.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for; got {k}")
    exclude_self = "run_id" in queries.columns
    needed = k + exclude_self
    runs = space.candidates.withColumnRenamed(space.target, "value")
    runs = materialise(
        top_n_per_group(runs, ["study_id", "point"], "run_id", needed, "copy")
    )
    cell_size = max(SLICE_ROWS.of(runs), needed)
    index = SpatialIndex.build(
        runs.where("copy = 1"),
        ["study_id"],
        len(space.parameters),
        cell_size,
        _PARTS_PER_SPLIT,
    )

    def search_cells(probes: DataFrame, cell_filter: str) -> DataFrame:
        probes = probes.where(cell_filter)
        kernel = partial(_contenders, needed=needed)
        schema = build_output_schema(
            probes, [*queries.columns, "cell"], _SEARCH_RESULT_SCHEMA
        )
        return GroupSlices.of(probes, _CELL_KEYS).apply(
            probes, index.place(runs).where(cell_filter), kernel, schema, query_id
        )

    home_probes = materialise(index.place(queries, query_id)).select(
        "*", *named(reach="double('inf')")
    )
    matches = search_cells(home_probes, "cell = ''")
    if len(index.levels) > 1:
        home_matches = materialise(search_cells(home_probes, "cell != ''"))
        radii = home_matches.drop("contenders").withColumnRenamed("cell", "home")
        bounded = index.with_reach(radii, needed, "radius", query_id)
        bounded = bounded.select(
            "*", *named(reach=f"radius * (1 + 1e-12) + {double(2 * TIE_TOLERANCE)}")
        ).drop("radius")
        nearby_probes = materialise(
            index.within(bounded, "reach", query_id).where("cell != home").drop("home")
        )
        by_query = home_matches.union(
            search_cells(nearby_probes, "cell != ''").where("size(contenders) > 0")
        ).groupBy(*queries.columns)
        merged = by_query.agg(*named(contenders="flatten(collect_list(contenders))"))
        matches = matches.select(*merged.columns).union(merged)
    candidates_expr = (
        "filter(contenders, other -> other.run_id != run_id)"
        if exclude_self
        else "contenders"
    )
    return matches.select(
        *queries.columns,
        *named(neighbours=_select_k_nearest_expr(f"sort_array({candidates_expr})", k)),
    )


def build_neighbourhoods(space: SearchSpace, k: int = 5) -> DataFrame:
    """Return one row per run and neighbour with the target's ``change``. ``is_peak`` means no neighbour is higher."""
    neighbours_df = find_nearest_neighbours(space.candidates, space, "run_id", k)
    flagged_df = neighbours_df.select(
        "*", *named(is_peak=f"array_max(neighbours.value) <= {space.target}")
    )
    # posexplode_outer stops Spark from evaluating the neighbour selection again just to filter out empty arrays.
    edges = flagged_df.selectExpr(
        "*", "posexplode_outer(neighbours) AS (place, other)"
    ).where("place IS NOT NULL")
    return edges.select(
        *("run_id", *named(neighbour_no="place + 1L"), "study_id", space.target),
        *named(
            neighbour_run_id="other.run_id",
            distance="other.distance",
            change=f"other.value - {space.target}",
        ),
        "is_peak",
    )


def _select_k_nearest_expr(sorted_candidates: str, k: int) -> str:
    lowest_id = f"array_min(filter(state.rest, run -> run.distance <= state.rest[0].distance + {double(TIE_TOLERANCE)}).run_id)"
    next_state = """struct(concat(state.chosen, filter(state.rest, run -> run.run_id = id)) AS chosen,
                      filter(state.rest, run -> run.run_id != id) AS rest)"""
    initial_state = (
        f"struct(slice(contenders, 1, 0) AS chosen, {sorted_candidates} AS rest)"
    )
    merge_fn = f"(state, turn) -> transform(array({lowest_id}), id -> {next_state})[0]"
    return f"aggregate(sequence(1, {k}), {initial_state}, {merge_fn}, state -> state.chosen)"


def _contenders(queries: pa.Table, runs: pa.Table, needed: int) -> Columns | None:
    """Return a cell's runs within ``reach`` that may be among each query's ``needed`` nearest, and their ``radius``."""
    if not runs.num_rows:
        return None
    runs, matches = runs.sort_by("run_id"), []
    query_points = column_to_matrix(queries, "point")
    run_points = column_to_matrix(runs, "point")
    for pairs in itertools.batched(
        _iter_candidate_pairs(
            query_points, vector(queries, "reach"), run_points, needed
        ),
        _HUDDLES_AT_ONCE,
    ):
        query_idx, run_idx, distance = map(np.concatenate, zip(*pairs))
        keep = _undominated_mask(query_idx, distance, needed)
        matches.append((query_idx[keep], run_idx[keep], distance[keep]))
    query_idx, run_idx, distance = map(np.concatenate, zip(*matches))
    order = np.lexsort([distance, query_idx])
    run_idx, distance, offsets = (
        run_idx[order],
        distance[order],
        np.searchsorted(query_idx[order], np.arange(len(query_points) + 1)),
    )
    radius = np.full(len(query_points), np.inf)
    has_enough = np.diff(offsets) >= needed
    radius[has_enough] = distance[offsets[:-1][has_enough] + needed - 1]
    fields = {"distance": distance} | {
        name: vector(runs, name)[run_idx] for name in ("run_id", "value")
    }
    candidates = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )
    return table_to_columns(queries) | {"contenders": candidates, "radius": radius}


def _iter_candidate_pairs(
    query_points: np.ndarray,
    max_radius: np.ndarray,
    run_points: np.ndarray,
    needed: int,
) -> Iterator[tuple]:
    """Yield candidate (query index, run index, distance) arrays. Each batch of close queries scans only nearby runs."""
    axes = np.ascontiguousarray(run_points.T)
    half_sq_norms = (run_points * run_points).sum(axis=1) / 2

    def score_runs(
        batch: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = half_sq_norms[indices] - batch @ run_points[indices].T
        kth = min(needed, len(indices)) - 1
        return scores, np.partition(scores, kth, axis=1)[:, kth]

    for batch_idx in _kd_partition(
        query_points,
        min(_QUERIES_PER_HUDDLE, _MAX_DISTANCES_PER_BATCH // len(run_points) + 1),
    ):
        batch, radius, n_closest = (
            query_points[batch_idx],
            max_radius[batch_idx],
            2 * len(batch_idx) + needed,
        )
        bbox_sq_dist = sum(
            (axis - axis.clip(lo, hi)) ** 2
            for axis, lo, hi in zip(axes, batch.min(axis=0), batch.max(axis=0))
        )
        if n_closest < len(run_points):
            sq_norms, (_, kth_score) = (batch * batch).sum(axis=1), score_runs(
                batch, bbox_sq_dist.argpartition(n_closest)[:n_closest]
            )
            radius = np.fmin(
                radius,
                np.sqrt(2 * kth_score + sq_norms + TIE_TOLERANCE * (1 + sq_norms))
                + 2 * TIE_TOLERANCE,
            )
        if len(nearby_idx := np.flatnonzero(~(np.sqrt(bbox_sq_dist) > radius.max()))):
            # A matrix product gives a fast approximate ranking; exact distances are computed only for the closest runs.
            scores, kth_score = score_runs(batch, nearby_idx)
            query_idx, run_idx = np.nonzero(
                ~(
                    scores
                    > (kth_score + 4 * TIE_TOLERANCE * (1 + np.abs(batch)).sum(axis=1))[
                        :, None
                    ]
                )
            )
        else:
            query_idx = run_idx = nearby_idx
        distance = np.linalg.norm(
            batch[query_idx] - run_points[nearby_idx[run_idx]], axis=1
        )
        in_radius = ~(distance > radius[query_idx])
        yield batch_idx[query_idx[in_radius]], nearby_idx[run_idx[in_radius]], distance[
            in_radius
        ]


def _kd_partition(points: np.ndarray, leaf_size: int) -> Iterator[np.ndarray]:
    """Yield groups of at most ``leaf_size`` point indices, using median splits on the highest-variance axis."""
    stack = [np.arange(len(points))]
    while stack:
        if len(indices := stack.pop()) <= leaf_size:
            yield indices
        else:
            values, mid = points[indices], len(indices) // 2
            stack += np.split(
                indices[values[:, values.var(axis=0).argmax()].argpartition(mid)], [mid]
            )


def _undominated_mask(
    query_idx: np.ndarray, distance: np.ndarray, needed: int
) -> np.ndarray:
    """Mask out runs dominated by ``needed`` others with lower ids that are at least as close. Runs must be in id order.

    Each pass keeps the runs closer than all earlier remaining ones, so every leftover run is dominated once per pass.
    """
    keep = np.bincount(query_idx)[query_idx] <= needed
    for _ in range(0 if keep.all() else needed):
        remaining = pd.Series(distance[~keep], np.flatnonzero(~keep))
        previous_min = (
            remaining.groupby(query_idx[~keep])
            .cummin()
            .groupby(query_idx[~keep])
            .shift()
        )
        keep[remaining.index[~(remaining >= previous_min)]] = True
    return keep
