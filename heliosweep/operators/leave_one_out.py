"""Leave-one-out prediction within each sweep, used to detect suspect results that pass cleaning."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame

from heliosweep.functions.sql import double, named
from heliosweep.models.gaussian_process import DEFAULT_NOISE, GaussianProcess
from heliosweep.operators.joins import LookupTable, union_all
from heliosweep.operators.kernels import (
    Columns,
    apply_grouped_kernel,
    table_to_columns,
    column_to_matrix,
    build_output_schema,
    vector,
)
from heliosweep.operators.space import SearchSpace
from heliosweep.operators.tiled_process import (
    PointBlocks,
    TiledProcess,
    split_by_model_size,
)
from heliosweep.runtime import OBSERVED_RUNS, materialise

SWEEP_KEYS = ["study_id", "source_file"]

# Each sweep is factorised once and predicts no other points, so a task can hold a triangular factor of about 420 MB.
_SWEEP_RUNS_LIMIT = replace(OBSERVED_RUNS, default=10_240)


def leave_one_out(
    space: SearchSpace,
    length_scale: float = 1.0,
    amplitude: float = 1.0,
    noise: float = DEFAULT_NOISE,
) -> DataFrame:
    """Return each run with ``loo_mean``, ``loo_std`` and ``residual`` from an exact GP on the rest of its sweep.

    ``n_runs`` and ``log_likelihood`` describe the whole sweep, which is factorised once, in a single task or in tiles.
    All five columns are null for runs without a ``source_file``.
    """

    def predict_sweep(table: pa.Table) -> Columns:
        table = table.sort_by("run_id")
        gp = GaussianProcess(
            column_to_matrix(table, "point"),
            vector(table, "value"),
            length_scale,
            amplitude,
            noise,
        )
        sweep_stats = {
            "n_observed": table.num_rows,
            "log_likelihood": gp.log_likelihood(),
        }
        return (
            table_to_columns(table)
            | sweep_stats
            | dict(zip(("loo_mean", "loo_std"), gp.leave_one_out()))
        )

    runs = materialise(
        space.locate(space.runs).select(
            "run_id", *SWEEP_KEYS, "point", *named(value=space.target)
        )
    )
    small_sweeps, large_sweeps = split_by_model_size(
        runs.dropna(subset=SWEEP_KEYS), SWEEP_KEYS, limit=_SWEEP_RUNS_LIMIT
    )
    result_ddl = (
        "n_observed bigint, loo_mean double, loo_std double, log_likelihood double"
    )
    schema = build_output_schema(runs, ["run_id", *SWEEP_KEYS, "value"], result_ddl)
    results = [
        apply_grouped_kernel(
            [small_sweeps], SWEEP_KEYS, predict_sweep, schema, space.slices.n_tasks
        ),
        runs.filter("source_file IS NULL"),
    ]
    if large_sweeps is not None:
        blocks = PointBlocks.of(large_sweeps, SWEEP_KEYS)
        hyperparams = named(
            length_scale=double(length_scale), amplitude=double(amplitude)
        )
        tiled_gp = TiledProcess.fit(
            blocks, blocks.side.counts.frame.select(*SWEEP_KEYS, *hyperparams), noise
        )
        results.append(
            LookupTable.of(tiled_gp.likelihoods(), SWEEP_KEYS).attach(
                tiled_gp.leave_one_out()
            )
        )
    return union_all(results).select(
        *("run_id", *SWEEP_KEYS),
        *named(
            {space.target: "value"},
            n_runs="n_observed",
            loo_mean="loo_mean",
            loo_std="loo_std",
        ),
        *named(residual="value - loo_mean", log_likelihood="log_likelihood"),
    )
