"""Streaming aggregations over simulation runs.

No watermark is set, because runs can arrive weeks late and must still be counted. The state store holds
one row per output row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliosweep.functions.sql import named
from heliosweep.operators import cleaning
from heliosweep.operators.profiles import MERIT
from heliosweep.schema import TARGETS
from heliosweep.sources.store import Store
from heliosweep.streaming import sinks

BEST_SO_FAR = sinks.Output("best_so_far", ["study_id"])
DAILY_QUALITY = sinks.Output("daily_quality", ["run_date", "absorber"])

# The UTC date, independent of the session time zone.
_RUN_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(simulated_at) / 86400)))"


def track_best(
    runs: DataFrame, absorbers: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each study's clean run count and best device into ``BEST_SO_FAR``."""
    best_run_expr = (
        f"max_by(struct(run_id, {', '.join(TARGETS)}, simulated_at), {MERIT})"
    )
    best = (
        cleaning.clean(runs, absorbers)
        .groupBy("study_id")
        .agg(*named(n_clean="count(*)", device=best_run_expr))
    )
    return _start_upsert_stream(
        best.select("study_id", "n_clean", "device.*"), BEST_SO_FAR, store, interval
    )


def track_quality(
    runs: DataFrame, absorbers: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily failed, above-limit and clean run counts and PCE statistics per absorber into ``DAILY_QUALITY``."""
    clean_pce_expr = "if(verdict = 'clean', pce_pct, NULL)"
    grouped = cleaning.with_cleaning_verdict(runs, absorbers).groupBy(
        *named(run_date=_RUN_DATE_EXPR), "absorber"
    )
    daily_metrics = grouped.agg(
        *named(
            n_runs="count(*)",
            n_failed="count_if(verdict NOT IN ('above_limit', 'clean'))",
            n_above_limit="count_if(verdict = 'above_limit')",
            n_clean="count_if(verdict = 'clean')",
            mean_pce=f"avg({clean_pce_expr})",
            max_pce=f"max({clean_pce_expr})",
        )
    )
    return _start_upsert_stream(daily_metrics, DAILY_QUALITY, store, interval)


def _start_upsert_stream(
    agg_df: DataFrame, output: sinks.Output, store: Store, interval: str | None
) -> StreamingQuery:
    return sinks.start(
        agg_df,
        lambda batch_df: output.add(store, batch_df),
        store,
        output.name,
        interval,
    )
