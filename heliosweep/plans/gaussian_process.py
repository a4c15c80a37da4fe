"""Queries on each study's Gaussian process, fitted to the runs in its evaluation log."""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.functions.acquisition import ACQUISITION_FUNCTIONS
from heliosweep.jobs.search import write_recipes
from heliosweep.operators.kernel_sums import kernel_sums
from heliosweep.operators.leave_one_out import leave_one_out
from heliosweep.operators.posterior import get_unobserved_runs, with_acquisition_scores
from heliosweep.operators.space import coordinate_columns
from heliosweep.plans.inputs import (
    load_clean_runs,
    load_distinct_recipes,
    load_search_space,
    load_study_models,
)
from heliosweep.runtime import ensure_min_partitions
from heliosweep.schema import PARAMETERS
from heliosweep.sources.store import Store
from heliosweep.sources.tables import read_table


def gp_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict efficiency and its uncertainty for every candidate run."""
    posterior = load_study_models(spark, data_dir).predict_candidates()
    return posterior.select(
        "run_id", "study_id", "is_observed", "post_mean", "post_std"
    )


def gp_predict_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict efficiency and its uncertainty for recipes that have not been simulated."""
    return load_study_models(spark, data_dir).predict_settings(
        load_distinct_recipes(spark, data_dir), "recipe_id"
    )


def gp_saved_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save ``kernel_weights`` and predict every candidate run's efficiency from them, using only SQL functions."""
    models = load_study_models(spark, data_dir)
    weights = Store(spark, out_dir).write("kernel_weights", models.weights())
    means = kernel_sums(
        ensure_min_partitions(models.space.candidates),
        weights,
        ["study_id"],
        "run_id",
        "post_mean",
    )
    return means.select("run_id", "study_id", "post_mean")


def gp_leave_one_out(spark: SparkSession, data_dir: str, **kernel: float) -> DataFrame:
    """Predict each clean run from the rest of its sweep. Accepts ``length_scale``, ``amplitude`` and ``noise``."""
    return leave_one_out(load_search_space(spark, data_dir), **kernel)


def gp_likelihood_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal likelihood of each study's observations on a grid of 49 hyperparameter combinations."""
    return load_study_models(spark, data_dir).likelihood_grid()


def gp_tune_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the length scale and amplitude that maximise each study's marginal likelihood."""
    return load_study_models(spark, data_dir).tuned_kernels()


def gp_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's prediction error on its unobserved runs."""
    return load_study_models(spark, data_dir).holdout_error()


def gp_full_sweep_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse Gaussian process to all of each study's clean runs, which are too many for an exact fit."""
    return load_study_models(spark, data_dir).fit_all_runs()


def gp_surface_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted efficiency, uncertainty and expected improvement on a grid over the first two parameters."""
    return load_study_models(spark, data_dir).surfaces()


def unobserved_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate runs that each study's search has not evaluated yet."""
    unobserved_df = get_unobserved_runs(
        load_clean_runs(spark, data_dir), read_table(spark, data_dir, "evaluations")
    )
    return unobserved_df.select("run_id", "study_id", *PARAMETERS)


def acquisition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unobserved run by expected improvement, upper confidence bound and probability of improvement."""
    scored_df = with_acquisition_scores(
        load_study_models(spark, data_dir)
        .predict_candidates()
        .filter("NOT is_observed")
    )
    return scored_df.select(
        "run_id",
        "study_id",
        "best_pce",
        "post_mean",
        "post_std",
        *ACQUISITION_FUNCTIONS
    )


def next_simulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next run to evaluate for each study and acquisition function."""
    return load_study_models(spark, data_dir).best_candidates().drop("point")


def propose_off_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each study, propose a new off-grid point that maximises the expected improvement."""
    models = load_study_models(spark, data_dir)
    proposals = models.space.physical(models.best_points())
    return proposals.selectExpr(
        "study_id", *coordinate_columns(), *PARAMETERS, "post_mean", "post_std", "ei"
    )


def optimal_recipe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each study, find the off-grid point that maximises the surface fitted to all of its runs."""
    recipes = write_recipes(load_study_models(spark, data_dir), Store(spark, out_dir))
    return recipes.selectExpr(
        "study_id",
        *coordinate_columns(),
        *PARAMETERS,
        "fit_mean",
        "fit_std",
        "best_pce"
    )
