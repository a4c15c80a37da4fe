"""Gaussian process jobs across all studies: prediction, hyperparameter tuning and selecting the next runs to simulate.

A study usually has few observed runs but any number of candidates. Candidates are therefore split into slices, and
each slice is cogrouped with its study's observations in a task that fits the model and scores the slice. Studies with
too many observed runs for a single task are handled by `tiled_posterior`, which produces the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heliosweep.functions import acquisition
from heliosweep.functions.acquisition import AcquisitionConfig
from heliosweep.functions.draws import SEED
from heliosweep.functions.sql import named
from heliosweep.models.climbing import (
    maximise_by_hill_climbing,
    project_onto_fixed_axes,
    surface_grid,
)
from heliosweep.models.gaussian_process import (
    LOG_GRID,
    GaussianProcess,
    SparseGaussianProcess,
    HyperparameterTuner,
    build_likelihood,
    score,
)
from heliosweep.operators.joins import union_all
from heliosweep.operators.kernels import (
    Columns,
    Kernel,
    apply_grouped_kernel,
    table_to_columns,
    column_to_matrix,
    build_output_schema,
    get_scalar,
    vector,
)
from heliosweep.operators.metrics import METRIC_EXPRS
from heliosweep.operators.slices import GroupSlices
from heliosweep.operators.space import SearchSpace
from heliosweep.operators.tiled_posterior import TiledStudyModels
from heliosweep.operators.tiled_process import split_by_model_size
from heliosweep.runtime import materialise

# Objective function: maps points to (objective value, mean, standard deviation) under a study's model.
type _Judge = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_OPTIMUM_SCHEMA = (
    "study_id bigint, point array<double>, worth double, mean double, std double"
)


def get_observed_runs(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Return the candidates that appear in their study's search log."""
    return candidates.join(
        log.select("study_id", "run_id").distinct(), ["study_id", "run_id"], "left_semi"
    )


def get_unobserved_runs(candidates: DataFrame, log: DataFrame) -> DataFrame:
    return candidates.join(
        log.select("study_id", "run_id").distinct(), ["study_id", "run_id"], "left_anti"
    )


def summarise_observed_runs(observed: DataFrame) -> DataFrame:
    """Return the number of observed runs and their maximum efficiency for each study."""
    return observed.groupBy("study_id").agg(
        *named(n_observed="count(*)", best_pce="max(pce_pct)")
    )


def with_acquisition_scores(
    posterior: DataFrame, config: AcquisitionConfig = AcquisitionConfig()
) -> DataFrame:
    """Add the three acquisition scores to rows that have ``post_mean``, ``post_std`` and ``best_pce``."""
    return posterior.select("*", *named(acquisition.scores(config)))


@dataclass(frozen=True)
class StudyModels:
    """An exact Gaussian process model of efficiency for each study with observed runs, regardless of their number.

    ``observed`` holds those runs with the candidate columns plus their study's ``length_scale`` and ``amplitude``.
    """

    space: SearchSpace
    observed: DataFrame

    @classmethod
    def from_log(cls, space: SearchSpace, log: DataFrame) -> Self:
        """Build models from the runs in a search log, with length scale and amplitude set to 1."""
        observed = get_observed_runs(space.candidates, log).selectExpr(
            "*", "1D AS length_scale", "1D AS amplitude"
        )
        return cls(space, materialise(observed))

    def predict_candidates(self) -> DataFrame:
        """Return each modelled study's candidates with ``post_mean``, ``post_std``, ``best_pce`` and ``is_observed``."""

        def kernel(rows: pa.Table, observed: pa.Table) -> Columns | None:
            if not observed.num_rows:
                return None
            is_observed = np.isin(vector(rows, "run_id"), vector(observed, "run_id"))
            return _predict_posterior(rows, observed) | {"is_observed": is_observed}

        candidates = self.space.candidates
        extra_fields = (
            "is_observed boolean, best_pce double, post_mean double, post_std double"
        )
        schema = build_output_schema(
            candidates, ["run_id", "study_id", "pce_pct"], extra_fields
        )
        predictions = self.space.slices.apply(
            candidates, self._in_tasks, kernel, schema
        )
        return self._with_tiled(predictions, TiledStudyModels.predict_candidates)

    def predict_settings(self, settings: DataFrame, row_id: str) -> DataFrame:
        """Predict ``post_mean`` and ``post_std`` for rows of parameter values; null if their study has no model."""
        points = self.space.locate(settings, row_id).select(row_id, "study_id", "point")
        schema = build_output_schema(
            points, [row_id, "study_id"], "post_mean double, post_std double"
        )
        untiled_points = (
            self._tiled.studies.attach(points, "left_anti", row_id)
            if self._tiled
            else points
        )
        predictions = GroupSlices.of(settings, ["study_id"]).apply(
            untiled_points, self._in_tasks, _predict_posterior, schema, row_id
        )
        return self._with_tiled(predictions, TiledStudyModels.predict, points, row_id)

    def weights(self) -> DataFrame:
        """Return the observed runs with their kernel ``weight`` in the posterior mean, as input for `kernel_sums`."""

        def kernel(observed: pa.Table) -> Columns:
            weight_columns = {
                "position": range(observed.num_rows),
                "weight": _process(observed).kernel_weights(),
            }
            return table_to_columns(observed.sort_by("run_id")) | weight_columns

        run_fields = "position bigint, run_id bigint, point array<double>"
        weights = self._per_study(
            kernel,
            f"{run_fields}, length_scale double, amplitude double, weight double",
        )
        return self._with_tiled(weights, TiledStudyModels.weights)

    def holdout_error(self) -> DataFrame:
        """Compute each study's prediction error metrics on its unobserved runs."""
        predictions = self.predict_candidates().select(
            "*", *named(actual="if(is_observed, NULL, pce_pct)", predicted="post_mean")
        )
        return predictions.groupBy("study_id").agg(
            *named(n_observed="count_if(is_observed)", n_held_out="count(actual)"),
            *named({name: METRIC_EXPRS[name] for name in ("mae", "rmse", "r2")}),
            *named(mean_std="avg(if(is_observed, NULL, post_std))"),
        )

    def likelihood_grid(self) -> DataFrame:
        """Evaluate each study's log marginal likelihood on the hyperparameter grid."""

        def kernel(observed: pa.Table) -> Columns:
            log_likelihood = build_likelihood(*_extract_observations(observed))
            log_length, log_amplitude = zip(*LOG_GRID)
            return {
                "log_length": log_length,
                "log_amplitude": log_amplitude,
                "n_observed": observed.num_rows,
                "log_likelihood": [
                    log_likelihood(*grid_point) for grid_point in LOG_GRID
                ],
            }

        grid = self._per_study(
            kernel,
            "log_length int, log_amplitude int, n_observed bigint, log_likelihood double",
        )
        return self._with_tiled(grid, TiledStudyModels.likelihood_grid)

    def tuned_kernels(self) -> DataFrame:
        """Return the kernel hyperparameters that maximise each study's marginal likelihood."""

        def kernel(observed: pa.Table) -> Columns:
            points, values = _extract_observations(observed)
            length_scale, amplitude = HyperparameterTuner().tune(
                points, values, _get_hyperparameters(observed)
            )
            return {
                "n_observed": observed.num_rows,
                "length_scale": length_scale,
                "amplitude": amplitude,
                "log_likelihood": build_likelihood(points, values)(
                    np.log(length_scale), np.log(amplitude)
                ),
            }

        extra_fields = "n_observed bigint, length_scale double, amplitude double, log_likelihood double"
        return self._with_tiled(
            self._per_study(kernel, extra_fields), TiledStudyModels.tuned_kernels
        )

    def surfaces(
        self,
        n_ticks: int = 60,
        anchors: Sequence[str] = ("best", "midpoint"),
        config: AcquisitionConfig = AcquisitionConfig(),
    ) -> DataFrame:
        """Evaluate the posterior mean, standard deviation and ``ei`` on a square grid over the first two axes.

        The other axes are fixed at the 'best' observed run or at the 'midpoint' of the unit cube.
        """

        def kernel(observed: pa.Table) -> Columns:
            points, values = _extract_observations(observed)
            grid = surface_grid(points[values.argmax()], n_ticks, anchors)
            mean, std = _process(observed, config.noise).predict(grid["point"])
            return grid | {
                "post_mean": mean,
                "post_std": std,
                "ei": score("ei", mean, std, values.max(), config),
            }

        grids = self._per_study(
            kernel,
            "anchor string, i1 int, i2 int, post_mean double, post_std double, ei double",
        )
        return self._with_tiled(
            grids, TiledStudyModels.surfaces, n_ticks, anchors, config
        )

    def best_candidates(
        self, acquisition_functions: Sequence[str] = acquisition.ACQUISITION_FUNCTIONS
    ) -> DataFrame:
        """Return the top-scoring unobserved run per study and acquisition function.

        Runs with identical settings are deduplicated, keeping the lowest ``run_id``.
        """

        def kernel(settings: pa.Table, observed: pa.Table) -> Columns | None:
            if not observed.num_rows:
                return None
            settings = settings.sort_by("run_id")
            gp = _process(observed)
            mean, std = gp.predict(column_to_matrix(settings, "point"))
            scores = np.array(
                [score(name, mean, std, gp.best) for name in acquisition_functions]
            )
            best_indices = scores.argmax(axis=1)
            score_columns = {
                "score": scores.max(axis=1),
                "post_mean": mean[best_indices],
                "post_std": std[best_indices],
            }
            n_runs = vector(settings, "n_runs").sum()
            return (
                table_to_columns(settings.take(best_indices))
                | score_columns
                | {"acquisition": acquisition_functions, "n_runs": n_runs}
            )

        unobserved = get_unobserved_runs(self.space.candidates, self.observed)
        settings = unobserved.groupBy("study_id", "point").agg(
            *named(run_id="min(run_id)", n_runs="count(*)")
        )
        extra_fields = (
            "acquisition string, score double, post_mean double, post_std double"
        )
        schema = build_output_schema(settings, settings.columns, extra_fields)
        best_per_slice = self.space.slices.apply(
            settings, self._in_tasks, kernel, schema
        )
        best_per_slice = self._with_tiled(
            best_per_slice, TiledStudyModels.scored, settings, acquisition_functions
        )
        best_expr = "max_by(struct(score, run_id, post_mean, post_std, point), struct(score, ~run_id))"
        best_per_study = best_per_slice.groupBy("study_id", "acquisition").agg(
            *named(n_candidates="sum(n_runs)", winner=best_expr)
        )
        return best_per_study.select(
            "study_id", "acquisition", "n_candidates", "winner.*"
        )

    def best_points(self, seed: int = SEED) -> DataFrame:
        """Return the ``point`` in the unit cube that maximises ``ei`` for each study, on or off the grid."""

        def build_ei_objective(model: pa.Table) -> _Judge:
            def objective(points: np.ndarray) -> tuple:
                mean, std = gp.predict(points)
                return score("ei", mean, std, gp.best), mean, std

            gp = _process(model)
            return objective

        optima = self._summits(
            self.space.candidates, self._in_tasks, build_ei_objective, seed
        )
        optima = self._with_tiled(optima, TiledStudyModels.best_points, seed)
        return optima.toDF("study_id", "point", "ei", "post_mean", "post_std")

    def fit_all_runs(self) -> DataFrame:
        """Return ``fit_mean`` and ``fit_std`` from a sparse Gaussian process trained on all runs of each study."""

        def predict_slice(rows: pa.Table, model: pa.Table) -> Columns | None:
            if not model.num_rows:
                return None
            gp = (
                _fit_single_slice(rows, model)
                if get_scalar(rows, "n_slices") == 1
                else _sparse_process(model)
            )
            mean, std = gp.predict(column_to_matrix(rows, "point"))
            return table_to_columns(rows) | {"fit_mean": mean, "fit_std": std}

        runs = self.space.candidates
        slices = self.space.slices
        models = self._in_tasks
        if slices.oversize is not None:
            models = union_all(
                [
                    slices.small(models),
                    self._sparse_models(slices.large(runs), slices.large(models)),
                ]
            )
        schema = build_output_schema(
            runs, ["run_id", "study_id", "pce_pct"], "fit_mean double, fit_std double"
        )
        predictions = slices.apply(runs, models, predict_slice, schema)
        return self._with_tiled(predictions, TiledStudyModels.fit_all_runs)

    def fitted_optima(self, seed: int = SEED) -> DataFrame:
        """Return the ``point`` in the unit cube that maximises the mean of each study's ``fit_all_runs`` model."""

        def build_mean_objective(gp: SparseGaussianProcess) -> _Judge:
            def objective(points: np.ndarray) -> tuple:
                mean, std = gp.predict(points)
                return mean, mean, std

            return objective

        def fit_and_maximise(runs: pa.Table, observed: pa.Table) -> Columns | None:
            if not observed.num_rows:
                return None
            objective = build_mean_objective(_fit_single_slice(runs, observed))
            return _maximise_objective(
                observed,
                objective,
                _find_best_run(runs, observed, objective)["point"],
                seed,
            )

        slices = self.space.slices
        fixed = self.space.fixed_coordinates()
        single_slice_dfs = [
            slices.small(df)
            for df in (self.space.candidates, self._in_tasks.join(fixed, "study_id"))
        ]
        optima = apply_grouped_kernel(
            single_slice_dfs,
            ["study_id"],
            fit_and_maximise,
            StructType.fromDDL(_OPTIMUM_SCHEMA),
            slices.n_tasks,
        )
        if slices.oversize is not None:
            runs = slices.large(self.space.candidates)
            observed = slices.large(self._in_tasks)
            models = materialise(self._sparse_models(runs, observed))
            optima = optima.union(
                self._summits(
                    runs,
                    models,
                    lambda rows: build_mean_objective(_sparse_process(rows)),
                    seed,
                )
            )
        optima = self._with_tiled(optima, TiledStudyModels.fitted_optima, seed)
        return optima.drop("worth").toDF("study_id", "point", "fit_mean", "fit_std")

    @cached_property
    def _by_length(self) -> tuple[DataFrame, DataFrame | None]:
        return split_by_model_size(self.observed, ["study_id"])

    @property
    def _in_tasks(self) -> DataFrame:
        return self._by_length[0]

    @cached_property
    def _tiled(self) -> TiledStudyModels | None:
        return self._by_length[1] and TiledStudyModels(self.space, self._by_length[1])

    def _with_tiled(
        self, result: DataFrame, tiled_method: Callable[..., DataFrame], *args
    ) -> DataFrame:
        """Union ``result`` with the same columns from ``tiled_method`` for the studies that need tiling."""
        return (
            result.union(tiled_method(self._tiled, *args).select(*result.columns))
            if self._tiled
            else result
        )

    def _sparse_models(self, runs: DataFrame, inducing: DataFrame) -> DataFrame:
        """Return the inducing runs plus one row per study with the Gram ``sums`` aggregated over its slices."""

        def compute_partial_gram(rows: pa.Table, observed: pa.Table) -> Columns | None:
            if not observed.num_rows:
                return None
            sums = SparseGaussianProcess.gram_of(
                _process(observed),
                column_to_matrix(rows, "point"),
                vector(rows, "pce_pct"),
            )
            return {"slice": get_scalar(rows, "slice"), "sums": [sums]}

        slices = self.space.slices
        partial_schema = build_output_schema(
            runs, ["study_id"], "slice bigint, sums array<double>"
        )
        return union_all(
            [
                inducing,
                slices.add_up(
                    slices.apply(runs, inducing, compute_partial_gram, partial_schema)
                ),
            ]
        )

    def _summits(
        self,
        runs: DataFrame,
        models: DataFrame,
        build_objective: Callable[[pa.Table], _Judge],
        seed: int,
    ) -> DataFrame:
        """Find a local maximum over each study's free axes, no worse than any run projected onto the fixed axes."""

        def find_best_in_slice(rows: pa.Table, model: pa.Table) -> Columns | None:
            return (
                _find_best_run(rows, model, build_objective(model))
                if model.num_rows
                else None
            )

        def maximise(model: pa.Table, warm_start: pa.Table) -> Columns:
            return _maximise_objective(
                model,
                build_objective(model),
                column_to_matrix(warm_start, "point"),
                seed,
            )

        models = models.join(self.space.fixed_coordinates(), "study_id")
        schema = build_output_schema(models, ["study_id", "point"], "worth double")
        best_per_slice = self.space.slices.apply(
            runs, models, find_best_in_slice, schema
        )
        warm_starts = best_per_slice.groupBy("study_id").agg(
            *named(point="max(struct(worth, point)).point")
        )
        schema = StructType.fromDDL(_OPTIMUM_SCHEMA)
        return apply_grouped_kernel(
            [models, warm_starts],
            ["study_id"],
            maximise,
            schema,
            self.space.slices.n_tasks,
        )

    def _per_study(self, kernel: Kernel, extra_fields: str) -> DataFrame:
        schema = build_output_schema(self.observed, ["study_id"], extra_fields)
        return apply_grouped_kernel(
            [self._in_tasks], ["study_id"], kernel, schema, self.space.slices.n_tasks
        )


def _extract_observations(observed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return points and values sorted by ``run_id``, so that every task fits an identical model."""
    ordered = observed.sort_by("run_id")
    return column_to_matrix(ordered, "point"), vector(ordered, "pce_pct")


def _get_hyperparameters(observed: pa.Table) -> tuple[float, float]:
    return get_scalar(observed, "length_scale"), get_scalar(observed, "amplitude")


def _process(
    observed: pa.Table, noise: float = AcquisitionConfig.noise
) -> GaussianProcess:
    return GaussianProcess(
        *_extract_observations(observed), *_get_hyperparameters(observed), noise
    )


def _predict_posterior(rows: pa.Table, observed: pa.Table) -> Columns:
    if not observed.num_rows:
        return table_to_columns(rows) | {"post_mean": None, "post_std": None}
    gp = _process(observed)
    mean, std = gp.predict(column_to_matrix(rows, "point"))
    return table_to_columns(rows) | {
        "post_mean": mean,
        "post_std": std,
        "best_pce": gp.best,
    }


def _sparse_process(model: pa.Table) -> SparseGaussianProcess:
    inducing = _process(model.filter(model["sums"].is_null()))
    return SparseGaussianProcess(
        inducing, column_to_matrix(model.filter(model["sums"].is_valid()), "sums")
    )


def _fit_single_slice(runs: pa.Table, observed: pa.Table) -> SparseGaussianProcess:
    """Fit a sparse Gaussian process for a study that fits in one slice.

    Its Gram matrix is larger than its runs, so it is used in the task that computes it rather than shuffled.
    """
    inducing = _process(observed)
    return SparseGaussianProcess(
        inducing,
        SparseGaussianProcess.gram_of(
            inducing, column_to_matrix(runs, "point"), vector(runs, "pce_pct")
        ),
    )


def _find_best_run(runs: pa.Table, model: pa.Table, objective: _Judge) -> Columns:
    points = project_onto_fixed_axes(
        column_to_matrix(runs, "point"), column_to_matrix(model, "fixed")[0]
    )
    scores = objective(points)[0]
    return {"point": [points[scores.argmax()]], "worth": scores.max()}


def _maximise_objective(
    model: pa.Table, objective: _Judge, warm_starts: Sequence[np.ndarray], seed: int
) -> Columns:
    start_points = np.vstack(
        [
            column_to_matrix(model.filter(model["point"].is_valid()), "point"),
            warm_starts,
        ]
    )
    point = maximise_by_hill_climbing(
        lambda points: objective(points)[0],
        start_points,
        column_to_matrix(model, "fixed")[0],
        seed,
    )
    return {"point": [point]} | dict(
        zip(("worth", "mean", "std"), objective(point[None]))
    )
