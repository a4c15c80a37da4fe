"""Tests that models too large for one task give the same results tiled as they would in a single task."""

import numpy as np
import pandas as pd
import pytest

from heliosweep.functions.acquisition import ACQUISITION_FUNCTIONS
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.tiles import (
    TILE_SCHEMA,
    TileAxis,
    TiledMatrix,
    cholesky_factorise,
    deserialise_tiles,
)
from heliosweep.plans import gaussian_process as queries
from heliosweep.runtime import OBSERVED_RUNS
from tests import brute_force
from tests.awkward import START_TIME, device
from tests.support import (
    NO_BROADCAST_CONF,
    assert_close,
    assert_same_rows,
    session_options,
    to_pandas,
)

TILE_SIZE = 4


def to_tiled(spark, matrices: dict[int, np.ndarray]) -> TiledMatrix:
    def build_axis(axis: int) -> TileAxis:
        counts = [
            (name, -(-matrix.shape[axis] // TILE_SIZE))
            for name, matrix in matrices.items()
        ]
        counts_df = spark.createDataFrame(
            pd.DataFrame(counts), "name long, n_tiles int"
        )
        return TileAxis(
            LookupTable.of(counts_df, ["name"]), max(count for _, count in counts)
        )

    rows = [
        (
            name,
            i // TILE_SIZE,
            j // TILE_SIZE,
            len(tile := matrix[i : i + TILE_SIZE, j : j + TILE_SIZE]),
            False,
            tile.tobytes(),
        )
        for name, matrix in matrices.items()
        for i in range(0, matrix.shape[0], TILE_SIZE)
        for j in range(0, matrix.shape[1], TILE_SIZE)
    ]
    tiles_df = spark.createDataFrame(rows, f"name long, i int, j int, {TILE_SCHEMA}")
    return TiledMatrix(tiles_df, ["name"], build_axis(0), build_axis(1)).materialised()


def to_dense(tiles: TiledMatrix, shapes: dict[int, tuple]) -> dict[int, np.ndarray]:
    matrices = {name: np.zeros(shape) for name, shape in shapes.items()}
    table = tiles.frame.toArrow()
    for index, row in enumerate(table.select(["name", "i", "j"]).to_pylist()):
        [tile] = deserialise_tiles(table.slice(index, 1), "i").values()
        matrices[row["name"]][row["i"] * TILE_SIZE :, row["j"] * TILE_SIZE :][
            :TILE_SIZE, :TILE_SIZE
        ] = tile
    return matrices


def lower_triangle(tiles: TiledMatrix) -> TiledMatrix:
    return TiledMatrix(
        tiles.frame.where("i >= j"), tiles.keys, tiles.rows, tiles.columns
    )


def test_products_and_norms_match_numpy_for_mixed_shapes(spark):
    rng = np.random.default_rng(0)
    left = {1: rng.normal(size=(70, 9)), 2: rng.normal(size=(3, 1))}
    right = {1: rng.normal(size=(70, 5)), 2: rng.normal(size=(3, 11))}
    with session_options(spark, NO_BROADCAST_CONF):
        products = to_dense(
            to_tiled(spark, left).transposed().times(to_tiled(spark, right)),
            {1: (9, 5), 2: (1, 11)},
        )
    norms = to_dense(to_tiled(spark, left).squared_norms(), {1: (1, 9), 2: (1, 1)})
    for name in left:
        assert_close(products[name], left[name].T @ right[name])
        assert_close(norms[name][0], (left[name] ** 2).sum(axis=0))


def test_cholesky_adds_jitter_only_to_singular_matrices(spark):
    gram_factor = np.random.default_rng(1).normal(size=(10, 30))
    matrices = {1: gram_factor @ gram_factor.T, 2: np.ones((6, 6)), 3: np.eye(1)}
    jitters = {1: 0, 2: 1e-6, 3: 0}
    rhs = {
        name: np.arange(len(matrix), dtype=float)[:, None]
        for name, matrix in matrices.items()
    }
    factors = cholesky_factorise(
        lower_triangle(to_tiled(spark, matrices)), to_tiled(spark, rhs), noise=0
    )
    whiteners = to_dense(
        factors.whitener, {name: matrix.shape for name, matrix in matrices.items()}
    )
    for name, size, log_det, quad_form in factors.figures.collect():
        matrix, y = matrices[name] + jitters[name] * np.eye(size), rhs[name][:, 0]
        assert_close(whiteners[name], np.linalg.inv(np.linalg.cholesky(matrix)), 1e-6)
        assert [log_det, quad_form] == pytest.approx(
            [np.linalg.slogdet(matrix)[1], y @ np.linalg.solve(matrix, y)]
        )
    with pytest.raises(np.linalg.LinAlgError, match="1 matrices stay singular"):
        cholesky_factorise(
            to_tiled(spark, {1: -np.eye(2)}),
            to_tiled(spark, {1: np.ones((2, 1))}),
            noise=0,
        )


@pytest.mark.parametrize(
    "query, limit",
    [
        (queries.gp_predict_recipes, 40),
        (queries.gp_saved_means, 40),
        (queries.gp_likelihood_grid, 20),
        (queries.gp_tune_kernel, 40),
        (queries.gp_surface_slice, 40),
        (queries.next_simulations, 40),
        (queries.gp_full_sweep_fit, 40),
        (queries.gp_leave_one_out, 200),
        *(
            pytest.param(query, 20, marks=pytest.mark.thorough)
            for query in (
                queries.gp_holdout_error,
                queries.propose_off_grid_point,
                queries.optimal_recipe,
            )
        ),
    ],
)
def test_tiled_results_match_single_task_results(odd, query, limit):
    with session_options(odd.spark, {OBSERVED_RUNS.key: limit}):
        tiled_result = odd.run(query)
    assert_same_rows(tiled_result, odd.run(query), atol=1e-6, rtol=1e-7)


@pytest.mark.parametrize(
    "query",
    [
        queries.propose_off_grid_point,
        pytest.param(queries.optimal_recipe, marks=pytest.mark.thorough),
    ],
)
def test_tiled_optimisation_finds_same_optimum(odd, tmp_path, query):
    runs = [
        device(1, step, step / 10) | {"run_id": step, "simulated_at": START_TIME}
        for step in range(1, 17)
    ]
    eval_log = [
        {"study_id": 1, "n_eval": run_id, "run_id": run_id}
        for run_id in (1, 4, 7, 12, 16)
    ]
    tables = odd.changed(
        tmp_path, sweep_runs=lambda _: runs, evaluations=lambda _: eval_log
    )
    with session_options(odd.spark, {OBSERVED_RUNS.key: 4}):
        tiled_result = tables.run(query)
    assert_same_rows(tiled_result, tables.run(query), atol=1e-6)
