"""Streaming jobs that monitor running searches from their evaluations.

A late evaluation can change every subsequent result. Evaluations are therefore persisted to a log table, and
each micro-batch recomputes the affected studies with the same operators as the batch queries. Tables are
partitioned by study, so a micro-batch reads only the partitions of the affected studies.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliosweep.functions.sql import quoted
from heliosweep.operators import convergence
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.posterior import StudyModels, summarise_observed_runs
from heliosweep.operators.space import SearchSpace
from heliosweep.runtime import materialise
from heliosweep.sources.store import Store
from heliosweep.streaming import sinks

SEARCH_PROGRESS = sinks.Output("search_progress", ["study_id"])
SUGGESTIONS = sinks.Output("suggestions", ["study_id"])

_CANDIDATES = sinks.Output("suggestion_runs", by_study=True)


def track_progress(
    evaluations: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each search's progress and stall length into ``SEARCH_PROGRESS``."""

    def process_batch(batch_df: DataFrame) -> None:
        _, log_df = _append_and_load_study_logs(batch_df, store, "progress_log")
        SEARCH_PROGRESS.add(store, convergence.progress(convergence.entries(log_df)))

    return sinks.start(
        evaluations, process_batch, store, SEARCH_PROGRESS.name, interval
    )


def suggest_next(
    evaluations: DataFrame,
    space: SearchSpace,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each study's candidate run with the highest expected improvement into ``SUGGESTIONS``."""

    def process_batch(batch_df: DataFrame) -> None:
        batch_studies, log_df = _append_and_load_study_logs(
            batch_df, store, "suggestion_log"
        )
        runs = batch_studies.attach(
            _CANDIDATES.of_studies(store, batch_studies.frame), "left_semi"
        )
        models = StudyModels.from_log(replace(space, runs=materialise(runs)), log_df)
        observed_summary = summarise_observed_runs(models.observed)
        best = models.best_candidates(["ei"]).selectExpr(
            "study_id", "score AS ei", "run_id AS next_run_id"
        )
        SUGGESTIONS.add(store, observed_summary.join(best, "study_id", "left"))

    required_cols = ("run_id", "study_id", *map(quoted, space.parameters), "pce_pct")
    _CANDIDATES.rewrite(store, space.runs.select(*required_cols))
    return sinks.start(evaluations, process_batch, store, SUGGESTIONS.name, interval)


def _append_and_load_study_logs(
    batch_df: DataFrame, store: Store, name: str
) -> tuple[LookupTable, DataFrame]:
    """Append a micro-batch to a log table and return its studies and their full logs. Duplicates are harmless."""
    studies = LookupTable.of(batch_df.select("study_id").distinct(), ["study_id"])
    log_table = sinks.Output(name, by_study=True)
    log_table.add(store, batch_df)
    return studies, studies.attach(
        log_table.of_studies(store, studies.frame), "left_semi", row_id="n_eval"
    )
