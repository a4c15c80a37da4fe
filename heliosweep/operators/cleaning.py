"""Data quality checks that separate valid runs from failed and unphysical ones."""

from pyspark.sql import DataFrame

from heliosweep.functions.numbers import finite_or_null
from heliosweep.functions.sql import double, named, quoted
from heliosweep.operators.joins import join_dimension_table

# The efficiency limit of a single-junction cell, used when a material's own limit is unknown.
DEFAULT_LIMIT_PCT = 33.0

QUALITY_STATUSES = ("flagged", "no_pce", "negative", "above_limit", "clean")
_QUALITY_STATUS_SQL = """
    CASE WHEN simulation_failed THEN 'flagged' WHEN pce_pct IS NULL THEN 'no_pce'
         WHEN pce_pct < 0 THEN 'negative' WHEN pce_pct > limit_pct THEN 'above_limit' ELSE 'clean' END"""


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    columns = [
        (quoted(name), dtype in ("double", "float")) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if is_float else name
            for name, is_float in columns
        )
    )


def with_efficiency_limit(runs: DataFrame, absorbers: DataFrame) -> DataFrame:
    """Add ``limit_pct``, the theoretical maximum efficiency of each run's absorber."""
    joined_df = join_dimension_table(
        runs, absorbers.select("absorber", "sq_limit_pct"), ["absorber"]
    )
    limit_expr = (
        f"coalesce({finite_or_null('sq_limit_pct')}, {double(DEFAULT_LIMIT_PCT)})"
    )
    return joined_df.selectExpr(
        *map(quoted, runs.columns), f"{limit_expr} AS limit_pct"
    )


def clean(runs: DataFrame, absorbers: DataFrame) -> DataFrame:
    """Return the runs that are not flagged as failed and have an efficiency between 0 and their limit."""
    # Filter on the raw column values to allow predicate pushdown. NaN fails the comparison with the limit.
    converged_df = _with_failure_flag(runs).filter(
        "NOT (simulation_failed <=> true) AND pce_pct >= 0"
    )
    valid_df = with_efficiency_limit(
        converged_df.drop("simulation_failed"), absorbers
    ).filter("pce_pct <= limit_pct")
    return nullify_non_finite(valid_df)


def with_cleaning_verdict(runs: DataFrame, absorbers: DataFrame) -> DataFrame:
    """Return all runs with ``limit_pct`` and ``verdict``, the first matching status in ``QUALITY_STATUSES``."""
    return with_efficiency_limit(
        nullify_non_finite(_with_failure_flag(runs)), absorbers
    ).select("*", *named(verdict=_QUALITY_STATUS_SQL))


def count_verdicts(runs: DataFrame, absorbers: DataFrame, keys: list[str]) -> DataFrame:
    """Count each group's runs by quality status and compute the percentage that cleaning removes."""
    count_exprs = {
        f"n_{status}": f"count_if(verdict = '{status}')" for status in QUALITY_STATUSES
    }
    counts_df = (
        with_cleaning_verdict(runs, absorbers)
        .groupBy(*keys)
        .agg(*named({"n_runs": "count(*)", **count_exprs}))
    )
    return counts_df.select(
        "*", *named(removed_pct="try_divide(100D * (n_runs - n_clean), n_runs)")
    )


def _with_failure_flag(runs: DataFrame) -> DataFrame:
    return (
        runs
        if "simulation_failed" in runs.columns
        else runs.selectExpr("*", "false AS simulation_failed")
    )
