"""Tiled implementation of `posterior.StudyModels` for studies with too many observed runs to fit in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliosweep.functions.acquisition import AcquisitionConfig, scores
from heliosweep.functions.sql import array, named, explode_records, text
from heliosweep.models.climbing import (
    NUM_STARTS,
    maximise_by_hill_climbing,
    surface_grid,
)
from heliosweep.models.gaussian_process import LOG_GRID, score
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.kernels import (
    Columns,
    apply_grouped_kernel,
    column_to_matrix,
    build_output_schema,
    get_scalar,
)
from heliosweep.operators.questions import Ask, solve_with_batched_evaluations
from heliosweep.operators.ranking import top_n_per_group
from heliosweep.operators.space import SearchSpace
from heliosweep.operators.tiled_process import (
    HYPERPARAMETERS,
    PointBlocks,
    TiledProcess,
    TiledSparseProcess,
    evaluate_hyperparameters,
    tune_hyperparameters,
)
from heliosweep.runtime import materialise, parallelism

_STUDY_KEYS = ["study_id"]


@dataclass(frozen=True)
class TiledStudyModels:
    """Per-study models backed by tiled matrices. See `StudyModels` for ``observed`` and the methods of the same name."""

    space: SearchSpace
    observed: DataFrame

    @cached_property
    def studies(self) -> LookupTable:
        best_point = "max_by(point, struct(pce_pct, ~run_id))"
        summary_aggs = named(
            n_observed="count(*)", best_pce="max(pce_pct)", best_point=best_point
        )
        hyperparameter_aggs = named({name: f"max({name})" for name in HYPERPARAMETERS})
        return LookupTable.of(
            self.observed.groupBy(*_STUDY_KEYS).agg(
                *summary_aggs, *hyperparameter_aggs
            ),
            _STUDY_KEYS,
        )

    def predict(self, df: DataFrame, row_id: str = "run_id") -> DataFrame:
        """Filter ``df`` to these studies and add ``post_mean``, ``post_std`` and the per-study summary columns."""
        return self._predict(
            self._process, self.studies.attach(df, "left_semi", row_id), row_id
        )

    def predict_candidates(self) -> DataFrame:
        return self._predict(self._process, self._candidates, "run_id")

    def weights(self) -> DataFrame:
        return self._process.weights()

    def likelihood_grid(self) -> DataFrame:
        grid = array(
            f"array({log_length}D, {log_amplitude}D)"
            for log_length, log_amplitude in LOG_GRID
        )
        trials = self.studies.frame.selectExpr(
            *_STUDY_KEYS, f"posexplode({grid}) AS (position, point)"
        )
        exponents = named(log_length="int(point[0])", log_amplitude="int(point[1])")
        return evaluate_hyperparameters(self._blocks, trials).select("*", *exponents)

    def tuned_kernels(self) -> DataFrame:
        return tune_hyperparameters(self._blocks, self.studies.frame).join(
            self.studies.frame.drop(*HYPERPARAMETERS), _STUDY_KEYS
        )

    def surfaces(
        self,
        n_ticks: int,
        anchors: Sequence[str],
        acquisition_config: AcquisitionConfig,
    ) -> DataFrame:
        def build_grid(study: pa.Table) -> Columns:
            grid = surface_grid(
                column_to_matrix(study, "best_point")[0], n_ticks, anchors
            )
            return grid | {"position": range(len(grid["point"]))}

        studies = self.studies.frame
        schema = build_output_schema(
            studies,
            _STUDY_KEYS,
            "position bigint, anchor string, i1 int, i2 int, point array<double>",
        )
        grids = apply_grouped_kernel(
            [studies], _STUDY_KEYS, build_grid, schema, parallelism(studies)
        )
        predictions = self._predict(
            TiledProcess.fit(self._blocks, studies, acquisition_config.noise),
            grids,
            "position",
        )
        return predictions.select("*", *named(ei=scores(acquisition_config)["ei"]))

    def scored(self, points: DataFrame, acquisitions: Sequence[str]) -> DataFrame:
        """Run ``predict`` and explode to one row per acquisition function, adding ``acquisition`` and ``score``."""
        scores_expr = explode_records(
            {"acquisition": text(name), "score": scores()[name]}
            for name in acquisitions
        )
        return self.predict(points).selectExpr("*", scores_expr)

    def best_points(self, seed: int) -> DataFrame:
        return self._summits(
            self._process,
            scores()["ei"],
            lambda mean, std, best: score("ei", mean, std, best),
            seed,
        )

    def fit_all_runs(self) -> DataFrame:
        fitted = self._sparse_process.predict(self._run_blocks)
        return fitted.withColumnsRenamed(
            {"value": "pce_pct", "post_mean": "fit_mean", "post_std": "fit_std"}
        )

    def fitted_optima(self, seed: int) -> DataFrame:
        return self._summits(
            self._sparse_process, "post_mean", lambda mean, std, best: mean, seed
        )

    @cached_property
    def _blocks(self) -> PointBlocks:
        return PointBlocks.of(
            self.observed.selectExpr(
                *_STUDY_KEYS, "run_id", "point", "pce_pct AS value"
            ),
            _STUDY_KEYS,
        )

    @cached_property
    def _process(self) -> TiledProcess:
        return TiledProcess.fit(self._blocks, self.studies.frame)

    @cached_property
    def _candidates(self) -> DataFrame:
        observed_flags = self.observed.selectExpr(
            *_STUDY_KEYS, "run_id", "true AS is_observed"
        )
        candidates = self.studies.attach(self.space.candidates, "left_semi")
        return candidates.join(observed_flags, [*_STUDY_KEYS, "run_id"], "left").fillna(
            False, ["is_observed"]
        )

    @cached_property
    def _run_blocks(self) -> PointBlocks:
        candidates = self.studies.attach(self.space.candidates, "left_semi")
        return PointBlocks.of(
            candidates.withColumnRenamed("pce_pct", "value"), _STUDY_KEYS
        )

    @cached_property
    def _sparse_process(self) -> TiledSparseProcess:
        return TiledSparseProcess.fit(self._process, self._run_blocks)

    def _predict(
        self, process: TiledProcess | TiledSparseProcess, df: DataFrame, row_id: str
    ) -> DataFrame:
        return self.studies.attach(
            process.predict(PointBlocks.of(df, _STUDY_KEYS, row_id)), row_id="position"
        )

    def _summits(
        self,
        process: TiledProcess | TiledSparseProcess,
        objective_expr: str,
        objective_fn: Callable[..., np.ndarray],
        seed: int,
    ) -> DataFrame:
        """Maximise an objective for each study by hill climbing.

        ``objective_expr`` is the objective as a SQL expression. ``objective_fn(mean, std, best)`` must compute the
        same value in NumPy, for use inside the hill-climbing tasks.
        """

        def maximise(starts: pa.Table, evaluate: Ask) -> np.ndarray:
            best = get_scalar(starts, "best_pce")
            fixed = column_to_matrix(starts, "fixed")[0]
            return maximise_by_hill_climbing(
                lambda points: objective_fn(*evaluate(points).T, best),
                column_to_matrix(starts, "point"),
                fixed,
                seed,
            )

        def evaluate_batch(query_points: DataFrame) -> DataFrame:
            predictions = process.predict(PointBlocks.of(query_points, _STUDY_KEYS))
            return predictions.select("*", *named(answer="array(post_mean, post_std)"))

        fixed = LookupTable.of(
            self.studies.attach(
                self.space.fixed_coordinates(), "left_semi", "study_id"
            ),
            _STUDY_KEYS,
        )
        projected_point = named(
            point="zip_with(fixed, point, (only, own) -> coalesce(only, own))"
        )
        projected_df = fixed.attach(self._candidates).withColumn(
            "point", *projected_point
        )
        distinct_points = projected_df.groupBy(*_STUDY_KEYS, "point").agg(
            *named(is_observed="bool_or(is_observed)")
        )
        scored_df = materialise(
            self._predict(process, distinct_points, "point").select(
                "*", *named(worth=objective_expr)
            )
        )
        best_run = top_n_per_group(
            scored_df, _STUDY_KEYS, "worth DESC, point", 1, "place"
        )
        best_observed = top_n_per_group(
            scored_df.filter("is_observed"),
            _STUDY_KEYS,
            "worth DESC, point",
            NUM_STARTS,
            "place",
        )
        optima = solve_with_batched_evaluations(
            fixed.attach(best_run.union(best_observed), row_id="point"),
            _STUDY_KEYS,
            maximise,
            evaluate_batch,
        )
        moments = optima.select(
            "*", *named(post_mean="answer[0]", post_std="answer[1]")
        )
        output_cols = named(worth=objective_expr, mean="post_mean", std="post_std")
        return self.studies.attach(moments, row_id="point").select("*", *output_cols)
