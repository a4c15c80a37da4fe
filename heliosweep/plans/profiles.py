"""Query plans for profiling simulation runs."""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.operators import profiles
from heliosweep.operators.cleaning import nullify_non_finite
from heliosweep.plans.inputs import load_clean_runs
from heliosweep.schema import PARAMETERS, TARGETS
from heliosweep.sources.tables import read_table


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, exact median and spread of each target per study."""
    return profiles.target_profile(load_clean_runs(spark, data_dir))


def best_device_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most efficient device in each study, with its parameters and targets."""
    columns = (
        "study_id",
        "run_id",
        "absorber",
        "source_file",
        "step",
        *PARAMETERS,
        *TARGETS,
    )
    return profiles.best_per_study(load_clean_runs(spark, data_dir).select(*columns))


def top_devices_per_absorber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 distinct parameter combinations per absorber across all studies."""
    runs = load_clean_runs(spark, data_dir).select(
        "run_id", "absorber", "study_id", *PARAMETERS, *TARGETS
    )
    return profiles.top_settings(runs).select(
        "run_id", "absorber", "device_rank", "study_id", *PARAMETERS, *TARGETS
    )


def pce_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an efficiency histogram with 60 equal-width bins for each study."""
    return profiles.histogram(load_clean_runs(spark, data_dir), ["study_id"])


def plot_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 5,000 clean runs for scatter plots."""
    return profiles.subsample(
        load_clean_runs(spark, data_dir).select(
            "run_id", "study_id", *PARAMETERS, *TARGETS
        )
    )


def first_steps_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five steps of each stored sweep as a preview."""
    preview = profiles.first_steps(
        nullify_non_finite(read_table(spark, data_dir, "sweep_runs"))
    )
    return preview.select(
        "run_id", "study_id", "source_file", "row_no", "n_rows", "step", *TARGETS
    )


def approx_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each target per absorber in a single pass, without sorting."""
    return profiles.approx_quantiles(load_clean_runs(spark, data_dir))


def approx_distinct_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parameter combinations and the amount of duplication per study."""
    return profiles.approx_settings(
        nullify_non_finite(read_table(spark, data_dir, "sweep_runs"))
    )
