"""Exact Gaussian processes with more observations than one task can hold, on a kernel matrix of tiles.

They compute what those of `models.gaussian_process` do. Every step is a job over the tiles of all such models.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliosweep.functions.sql import double, named
from heliosweep.models.gaussian_process import (
    DEFAULT_NOISE,
    HyperparameterTuner,
    exact_pairwise_distances,
    matern,
)
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.kernels import Columns, get_scalar
from heliosweep.operators.questions import Ask, solve_with_batched_evaluations
from heliosweep.operators.ranking import with_position
from heliosweep.operators.tiles import (
    CholeskyFactors,
    TileAxis,
    TiledMatrix,
    cholesky_factorise,
    cogroup_tiles,
    serialise_tile,
)
from heliosweep.runtime import OBSERVED_RUNS, ConfigLimit, materialise

HYPERPARAMETERS = ("length_scale", "amplitude")

# Points along the side of a tile, which then takes 8 MB.
_POINTS_PER_TILE = 1_024


def split_by_model_size(
    observed: DataFrame,
    keys: Sequence[str],
    length: str = "count(*)",
    limit: ConfigLimit = OBSERVED_RUNS,
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of the models that fit one task, and those of the others if there are any."""
    lengths = observed.groupBy(*keys).agg(*named(length=length))
    too_long = lengths.filter(f"length > {limit.of(observed)}").select(*keys)
    if too_long.isEmpty():
        return observed, None
    models = LookupTable.of(too_long, keys)
    return models.attach(observed, "left_anti"), materialise(
        models.attach(observed, "left_semi")
    )


@dataclass(frozen=True)
class PointBlocks:
    """Rows with a ``point``, gathered as the ``members`` of numbered blocks, one for each tile along a ``side``."""

    frame: DataFrame
    keys: list[str]
    side: TileAxis

    @classmethod
    def of(cls, rows: DataFrame, keys: list[str], row_id: str = "run_id") -> Self:
        """Rows that lack a ``position`` in their model get one by ``row_id``."""
        placed = (
            rows if "position" in rows.columns else with_position(rows, keys, [row_id])
        )
        member = ", ".join(["position", *placed.drop("position", *keys).columns])
        block = named(
            block=f"int(position DIV {min(OBSERVED_RUNS.of(rows), _POINTS_PER_TILE)})"
        )
        members = named(members=f"sort_array(collect_list(struct({member})))")
        frame = materialise(placed.groupBy(*keys, *block).agg(*members))
        counts = materialise(frame.groupBy(*keys).agg(*named(n_tiles="max(block) + 1")))
        n_models, most = counts.selectExpr(
            "count(*)", "coalesce(max(n_tiles), 1)"
        ).first()
        return cls(frame, keys, TileAxis(LookupTable(counts, keys, n_models), most))

    def column(self, name: str) -> TiledMatrix:
        parts = self.frame.select(
            *self.keys, *named(i="block", values=f"members.{name}")
        )
        return TiledMatrix.of_vectors(parts, self.keys, self.side)

    def rows_with(self, **vectors: TiledMatrix) -> DataFrame:
        """The rows again, each with its entries of some vectors along this side."""
        joined = self.frame
        for name, tiles in vectors.items():
            joined = joined.join(tiles.to_vectors(name), [*self.keys, "block"])
        rows = joined.selectExpr(
            *self.keys, f"inline(arrays_zip(members, {', '.join(vectors)}))"
        )
        return rows.select(*self.keys, "members.*", *vectors)


@dataclass(frozen=True)
class TiledProcess:
    """The posteriors given ``observed``, whose rows have a ``value``. ``kernels`` has each model's ``KERNEL``."""

    observed: PointBlocks
    kernels: LookupTable
    noise: float
    factors: CholeskyFactors

    @classmethod
    def fit(
        cls, observed: PointBlocks, kernels: DataFrame, noise: float = DEFAULT_NOISE
    ) -> Self:
        kernels = LookupTable.of(
            kernels.select(*observed.keys, *HYPERPARAMETERS), observed.keys
        )
        prior = _build_covariance_tiles(observed, observed, kernels, "i >= j")
        return cls(
            observed,
            kernels,
            noise,
            cholesky_factorise(prior, observed.column("value"), noise),
        )

    def whiten(self, points: PointBlocks) -> TiledMatrix:
        """L⁻¹k for each point as a column, where LLᵀ is the observations' covariance."""
        return self.factors.whiten(
            _build_covariance_tiles(self.observed, points, self.kernels)
        ).materialised()

    def predict(self, points: PointBlocks) -> DataFrame:
        """The rows of ``points`` with ``post_mean`` and ``post_std``."""
        whitened = self.whiten(points)
        means = self.factors.whitened.transposed().times(whitened)
        return self.with_deviation(
            points.rows_with(post_mean=means, explained=whitened.squared_norms())
        )

    def with_deviation(self, rows: DataFrame) -> DataFrame:
        """Replace the ``explained`` part of the prior variance by ``post_std``."""
        deviation = named(
            post_std="sqrt(greatest(amplitude * amplitude - explained, 0D))"
        )
        return self.kernels.attach(rows, row_id="position").select(
            *rows.drop("explained").columns, *deviation
        )

    def weights(self, towards: PointBlocks | None = None) -> DataFrame:
        """The observed rows with their ``KERNEL`` and ``weight``: K⁻¹y, or K⁻¹k ``towards`` one point per model."""
        weights = self.factors.finish_solving(
            self.whiten(towards) if towards else self.factors.whitened
        )
        return self.kernels.attach(
            self.observed.rows_with(weight=weights), row_id="position"
        )

    def leave_one_out(self) -> DataFrame:
        """The observed rows with ``loo_mean`` and ``loo_std``, from the diagonal of the inverse covariance."""
        weights = self.factors.finish_solving(self.factors.whitened)
        rows = self.observed.rows_with(
            weight=weights, precision=self.factors.whitener.squared_norms()
        )
        variance = f"greatest(1 / precision - {double(self.noise)}, 0D)"
        return rows.select(
            "*",
            *named(loo_mean="value - weight / precision", loo_std=f"sqrt({variance})"),
        )

    def likelihoods(self) -> DataFrame:
        return _compute_log_likelihoods(self.factors)


@dataclass(frozen=True)
class TiledSparseProcess:
    """Like `SparseProcess`: the posteriors given any number of runs, with observations as inducing points."""

    inducing: TiledProcess
    factors: CholeskyFactors

    @classmethod
    def fit(cls, inducing: TiledProcess, runs: PointBlocks) -> Self:
        whitened = inducing.whiten(runs)
        gram = whitened.times(whitened.transposed(), "i >= j")
        moments = whitened.times(runs.column("value"))
        return cls(inducing, cholesky_factorise(gram, moments, inducing.noise))

    def predict(self, points: PointBlocks) -> DataFrame:
        once = self.inducing.whiten(points)
        twice = self.factors.whiten(once).materialised()
        means = self.factors.whitened.transposed().times(twice)
        rows = points.rows_with(
            post_mean=means, explained=once.squared_norms(), doubt=twice.squared_norms()
        )
        explained = named(
            explained=f"explained - {double(self.inducing.noise)} * doubt"
        )
        return self.inducing.with_deviation(
            rows.withColumn("explained", *explained).drop("doubt")
        )


def evaluate_hyperparameters(
    observed: PointBlocks, trials: DataFrame, noise: float = DEFAULT_NOISE
) -> DataFrame:
    """Add ``n_observed`` and ``log_likelihood`` to ``trials``, which has any number of kernel settings per model.

    They are numbered by ``position``, and ``point`` holds the logarithms of the ``KERNEL``. The position is just one
    more key of the matrices, so all settings are factored in the same steps.
    """
    keys = [*observed.keys, "position"]
    settings = named(length_scale="exp(point[0])", amplitude="exp(point[1])")
    kernels = LookupTable.of(trials.select(*keys, *settings), observed.keys)
    values = observed.column("value")
    values = replace(
        values,
        frame=kernels.attach(values.frame, row_id="i").drop(*HYPERPARAMETERS),
        keys=keys,
    )
    factors = cholesky_factorise(
        _build_covariance_tiles(observed, observed, kernels, "i >= j"),
        values,
        noise,
        invert=False,
    )
    return trials.join(_compute_log_likelihoods(factors), keys)


def tune_hyperparameters(
    observed: PointBlocks, starts: DataFrame, noise: float = DEFAULT_NOISE
) -> DataFrame:
    """Each model's ``KERNEL`` of highest ``log_likelihood``, sought on the grid and from that in ``starts``."""

    def tune(start: pa.Table, ask: Ask) -> np.ndarray:
        settings = tuple(get_scalar(start, name) for name in HYPERPARAMETERS)
        return HyperparameterTuner(noise).search(
            lambda *logs: ask(np.array([logs]))[0, 0], 0, settings, announce=ask
        )

    def answer(trials: DataFrame) -> DataFrame:
        return evaluate_hyperparameters(observed, trials, noise).selectExpr(
            "*", "array(log_likelihood) AS answer"
        )

    best = solve_with_batched_evaluations(starts, observed.keys, tune, answer)
    figures = named(
        length_scale="exp(point[0])",
        amplitude="exp(point[1])",
        log_likelihood="answer[0]",
    )
    return best.select(*observed.keys, *figures)


def _build_covariance_tiles(
    rows: PointBlocks, columns: PointBlocks, kernels: LookupTable, needed: str = "true"
) -> TiledMatrix:
    """The kernel between two sets of points, once for each row of ``kernels``, whose further columns become keys."""

    def points_of(block: pa.Table) -> np.ndarray:
        points = block["points"][0].values
        return points.flatten().to_numpy().reshape(len(points), -1)

    def kernel(left: pa.Table, right: pa.Table) -> Columns:
        apart = exact_pairwise_distances(points_of(left), points_of(right))
        return serialise_tile(
            matern(apart, *(get_scalar(left, name) for name in HYPERPARAMETERS))
        )

    def copies(
        blocks: PointBlocks, own: str, across: TileAxis, other: str
    ) -> DataFrame:
        points = blocks.frame.select(
            *blocks.keys, *named({own: "block"}, points="members.point")
        )
        return across.copies(kernels.attach(points, row_id=own), own, other).filter(
            needed
        )

    keys = kernels.frame.drop(*HYPERPARAMETERS).columns
    sides = [copies(rows, "i", columns.side, "j"), copies(columns, "j", rows.side, "i")]
    return TiledMatrix(
        cogroup_tiles(sides, [*keys, "i", "j"], kernel), keys, rows.side, columns.side
    )


def _compute_log_likelihoods(factors: CholeskyFactors) -> DataFrame:
    constant = f"size * {double(math.log(2 * math.pi))}"
    figures = named(
        n_observed="size", log_likelihood=f"-(misfit + log_det + {constant}) / 2"
    )
    return factors.figures.select(*factors.whitened.keys, *figures)
