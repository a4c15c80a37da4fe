"""Query plans for cleaning and validating stored runs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from heliosweep.operators import cleaning, convergence, profiles, validation
from heliosweep.plans.inputs import load_clean_runs
from heliosweep.sources.store import Store
from heliosweep.sources.tables import read_raw_table, read_table

log = logging.getLogger(__name__)


def clean_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the successful runs that are within their absorber's physical limit."""
    return Store(spark, out_dir).write(
        "clean", load_clean_runs(spark, data_dir).drop("simulated_at")
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that cleaning removes from each sweep, by reason."""
    runs, absorbers = (
        read_table(spark, data_dir, name) for name in ("sweep_runs", "absorbers")
    )
    return cleaning.count_verdicts(runs, absorbers, ["study_id", "source_file"])


def validate_sweeps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each study for missing targets, unphysical values and row counts that do not match its sweep plans."""
    absorbers, plans = (
        read_table(spark, data_dir, name) for name in ("absorbers", "sweep_plans")
    )
    report = validation.check_rules(
        read_raw_table(spark, data_dir, "sweep_runs"), absorbers, plans
    )
    return Store(spark, out_dir).write("rule_report", report)


def verify_optimum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    claims: DataFrame | None = None,
    tolerances: Mapping[str, validation.Tolerance] = validation.TOLERANCES,
) -> DataFrame:
    """Check each study's claimed optimum against the best device in its full sweep and write ``failed_checks``.

    ``claims`` must contain ``study_id`` and the columns to check. It defaults to the best result of each logged search.
    """
    clean_df = load_clean_runs(spark, data_dir)
    store = Store(spark, out_dir)
    if claims is None:
        runs = cleaning.nullify_non_finite(
            read_table(spark, data_dir, "sweep_runs")
        ).drop("pce_pct")
        search_results = convergence.savings(
            convergence.entries(read_table(spark, data_dir, "evaluations")),
            runs,
            clean_df,
        )
        claims = search_results.filter("best_pce IS NOT NULL").withColumnRenamed(
            "best_pce", "pce_pct"
        )
    checks = store.write(
        "optimum_checks",
        validation.check_optima(claims, profiles.best_per_study(clean_df), tolerances),
    )
    if n_failed := store.write(
        "failed_checks", checks.filter("NOT passed"), "csv"
    ).count():
        log.warning(
            "%d checks of claimed optima failed; see %s",
            n_failed,
            store.path("failed_checks"),
        )
    return checks
