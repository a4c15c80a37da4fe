"""Exact nearest-neighbour join within each study, using a spatial index to search only nearby cells."""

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
from heliosweep.operators.slices import GroupSlices
from heliosweep.operators.space import SearchSpace
from heliosweep.runtime import materialise

# Distances that differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-9

_MAX_DISTANCES_PER_BATCH = 1 << 20
_CELL_KEYS = ["study_id", "cell"]


def find_nearest_runs(
    queries: DataFrame, space: SearchSpace, query_id: str
) -> DataFrame:
    """Return the ``run_id``, ``distance`` and ``pce_pct`` of the nearest run in the study for each query ``point``.

    Ties are broken by lowest run id. Queries whose study has no runs are dropped.
    """
    keys = ["study_id", query_id]
    queries = materialise(queries.select(*keys, "point"))
    if space.slices.oversize is None:
        candidates = _search_within_groups(
            queries, space.candidates, ["study_id"], query_id
        )
    else:
        candidates = _search_by_cell(queries, space, query_id)
    with_min_distance = candidates.select(
        "*", *named(least=f"min(distance) OVER (PARTITION BY {', '.join(keys)})")
    )
    return (
        with_min_distance.where(f"distance <= least + {double(TIE_TOLERANCE)}")
        .groupBy(*keys, "point")
        .agg(
            *named(
                run_id="min(run_id)",
                distance="min(distance)",
                pce_pct="min_by(pce_pct, run_id)",
            )
        )
    )


def _search_by_cell(queries: DataFrame, space: SearchSpace, query_id: str) -> DataFrame:
    """Search each query's home cell to get a search radius, then search the other cells within that radius."""
    dedup_aggs = named(run_id="min(run_id)", pce_pct="min_by(pce_pct, run_id)")
    large_study_runs = materialise(
        space.slices.large(space.candidates)
        .groupBy("study_id", "point")
        .agg(*dedup_aggs)
    )
    index = SpatialIndex.build(large_study_runs, ["study_id"], len(space.parameters))
    runs = index.place(
        large_study_runs.unionByName(space.slices.small(space.candidates))
    )

    home_matches = materialise(
        _search_within_groups(
            index.place(queries, query_id), runs, _CELL_KEYS, query_id
        )
    )
    radius_expr = f"min(distance) * (1 + 1e-12) + {double(2 * TIE_TOLERANCE)}"
    radii = (
        home_matches.where("cell != ''")
        .groupBy(*queries.columns, *named(home="cell"))
        .agg(*named(radius=radius_expr))
    )
    probes = materialise(
        index.within(radii, "radius", query_id)
        .where("cell != home")
        .drop("radius", "home")
    )
    return home_matches.unionByName(
        _search_within_groups(
            probes, index.place(large_study_runs), _CELL_KEYS, query_id
        )
    )


def _search_within_groups(
    queries: DataFrame, runs: DataFrame, keys: list[str], query_id: str
) -> DataFrame:
    schema = build_output_schema(
        queries, queries.columns, "run_id bigint, distance double, pce_pct double"
    )
    return GroupSlices.of(queries, keys).apply(
        queries, runs, _contenders, schema, query_id
    )


def _contenders(queries: pa.Table, runs: pa.Table) -> Columns | None:
    """Return one cell's candidate runs per query: those tied for nearest and closer than every run with a lower id."""
    if not runs.num_rows:
        return None
    runs = runs.sort_by("run_id")
    query_points = column_to_matrix(queries, "point")
    run_points = column_to_matrix(runs, "point")
    half_sq_norms = (run_points * run_points).sum(axis=1) / 2
    matches = []
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(run_points))
    for start in range(0, len(query_points), batch_size):
        # A matrix product gives a fast approximate ranking; exact distances are computed only for the closest runs.
        batch = query_points[start : start + batch_size]
        scores = half_sq_norms - batch @ run_points.T
        tolerance = 4 * TIE_TOLERANCE * (1 + np.abs(batch)).sum(axis=1, keepdims=True)
        query_idx, run_idx = np.nonzero(
            ~(scores > scores.min(axis=1, keepdims=True) + tolerance)
        )
        distance = pd.Series(
            np.linalg.norm(batch[query_idx] - run_points[run_idx], axis=1)
        )
        is_new_min = ~(
            distance >= distance.groupby(query_idx).cummin().groupby(query_idx).shift()
        )
        matches.append(
            (start + query_idx[is_new_min], run_idx[is_new_min], distance[is_new_min])
        )
    query_idx, run_idx, distance = map(np.concatenate, zip(*matches))
    run_columns = {name: vector(runs, name)[run_idx] for name in ("run_id", "pce_pct")}
    return (
        table_to_columns(queries.take(query_idx)) | run_columns | {"distance": distance}
    )
