import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from heliosweep.operators.neighbours import (
    _contenders,
    find_nearest_neighbours,
    build_neighbourhoods,
)
from heliosweep.operators.space import SearchSpace
from tests.support import to_pandas


def reference_k_nearest(runs: pd.DataFrame, point: np.ndarray, k: int) -> list[int]:
    distances = pd.Series(np.linalg.norm(runs[["a", "b"]] - point, axis=1), runs.run_id)
    nearest_ids = []
    while len(nearest_ids) < k and len(remaining := distances.drop(nearest_ids)):
        nearest_ids.append(remaining[remaining <= remaining.min() + 1e-9].index.min())
    return nearest_ids


@pytest.fixture(scope="module")
def runs() -> pd.DataFrame:
    """Return a grid with tied distances, duplicate points, a sequence of near-ties, and one outlier."""
    rng = np.random.default_rng(0)
    points = [
        *itertools.product(np.linspace(0, 0.5, 12), repeat=2),
        *[(0.2, 0.3)] * 120,
        (1, 1),
    ]
    points += [(0.3 + 4e-10 * step, 0.1) for step in range(70)]
    pdf = pd.DataFrame(points, columns=["a", "b"])
    return pdf.assign(
        run_id=rng.permutation(len(pdf)),
        study_id=1,
        pce_pct=rng.integers(0, 9, len(pdf)) * 1.0,
    )


@pytest.mark.parametrize("k", [1, 60])
def test_neighbours_across_cells_match_brute_force(spark, runs, tight_limits, k):
    actual = to_pandas(
        build_neighbourhoods(SearchSpace.of(spark.createDataFrame(runs), ["a", "b"]), k)
    )
    actual = actual.sort_values("neighbour_no").groupby("run_id")
    values = runs.set_index("run_id").pce_pct
    for run in runs[:: 1 if k == 1 else 6].itertuples():
        edges = actual.get_group(run.run_id)
        expected = reference_k_nearest(
            runs.drop(run.Index), np.array([run.a, run.b]), k
        )
        assert list(edges.neighbour_run_id) == expected and list(edges.change) == list(
            values[expected] - run.pce_pct
        )
        assert set(edges.is_peak) == {values[expected].max() <= run.pce_pct}


def test_finds_neighbours_for_arbitrary_query_points(spark, runs, tight_limits):
    points = np.random.default_rng(1).uniform(-1, 2, (40, 2))
    queries = pd.DataFrame(
        {"query": range(40), "study_id": [2, *[1] * 39], "point": points.tolist()}
    )
    space = SearchSpace.of(spark.createDataFrame(runs), ["a", "b"])
    actual = find_nearest_neighbours(
        spark.createDataFrame(queries), space, "query", 5
    ).select("query", "neighbours.run_id")
    assert dict(actual.collect()) == {
        query: reference_k_nearest(runs, points[query], 5) for query in range(1, 40)
    }


def test_probed_cell_returns_only_candidates_within_search_radius():
    cell = pa.table(
        {
            "run_id": range(500),
            "value": [1.0] * 500,
            "point": [[n / 500, 0.0] for n in range(500)],
        }
    )
    probes = pa.table(
        {"point": [[0.0, 0.0], [0.5, 0.9], [1.0, 0.0]], "reach": [0.003, 0.1, np.inf]}
    )
    actual = _contenders(probes, cell, 3)["contenders"].to_pylist()
    assert [sorted(run["run_id"] for run in candidates) for candidates in actual] == [
        [0, 1],
        [],
        [497, 498, 499],
    ]
    assert _contenders(probes.slice(1, 1), cell, 3)["contenders"].to_pylist() == [[]]
