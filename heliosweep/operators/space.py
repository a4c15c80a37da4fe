"""Each study's search space: its axes, their physical bounds, and normalisation to the unit cube used for search."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from heliosweep.functions.names import feature_name, has_log_keyword
from heliosweep.functions.numbers import clip, finite_or_null
from heliosweep.functions.sql import array, double, named, quoted, explode_records, text
from heliosweep.operators.joins import LookupTable, join_dimension_table
from heliosweep.operators.slices import GroupSlices
from heliosweep.schema import PARAMETERS

# An axis is log-scaled only if its max/min ratio exceeds this; values are clipped to the floor before taking the log.
_LOG_SCALE_MIN_RATIO = 100
_LOG_FLOOR = 1e6
# The coordinate imputed for a missing value.
_MIDPOINT = "0.5D"
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSpace:
    """The parameter ranges covered by each study's clean runs.

    ``studies`` has one row per study with ``n_rows`` and, for the i-th parameter, ``logged<i>``, ``lo<i>``
    and ``hi<i>``. The bounds are logarithms on a log-scaled axis, and null if the parameter has no values.
    """

    runs: DataFrame
    parameters: tuple[str, ...]
    studies: LookupTable
    target: str = "pce_pct"

    @classmethod
    def of(cls, runs: DataFrame, parameters: Sequence[str] = PARAMETERS) -> Self:
        axis_exprs = {}
        for i, name in enumerate(parameters, 1):
            lo = f"double(min({quoted(name)}))"
            hi = f"double(max({quoted(name)}))"
            has_wide_range = f"coalesce({lo} > 0 AND try_divide({hi}, {lo}) > {_LOG_SCALE_MIN_RATIO}, false)"
            is_log_scale = has_wide_range if has_log_keyword(name) else "false"
            axis_exprs |= {
                f"logged{i}": is_log_scale,
                f"lo{i}": _to_axis_scale(lo, is_log_scale),
                f"hi{i}": _to_axis_scale(hi, is_log_scale),
            }
        studies = runs.groupBy("study_id").agg(*named(axis_exprs, n_rows="count(*)"))
        return cls(runs, tuple(parameters), LookupTable.of(studies, ["study_id"]))

    def aimed_at(self, target: str) -> Self:
        """Return a space with the same axes whose candidates carry ``target``, limited to runs where it is not null."""
        if target == self.target:
            return self
        runs = self.runs.filter(f"{target} IS NOT NULL")
        run_counts = runs.groupBy("study_id").agg(*named(n_rows="count(*)"))
        studies = self.studies.frame.drop("n_rows").join(run_counts, "study_id")
        return replace(
            self,
            runs=runs,
            studies=LookupTable.of(studies, ["study_id"]),
            target=target,
        )

    @cached_property
    def slices(self) -> GroupSlices:
        return GroupSlices.from_sizes(self.studies.frame, ["study_id"])

    @cached_property
    def candidates(self) -> DataFrame:
        """The runs as ``run_id``, ``study_id``, ``point`` in the unit cube, and the target."""
        return self.locate(self.runs).select("run_id", "study_id", "point", self.target)

    def locate(self, settings: DataFrame, row_id: str = "run_id") -> DataFrame:
        """Add the min-max normalised ``point``, without clipping. Missing values map to 0.5 and constant axes to 0."""
        point_expr = array(
            f"""CASE WHEN {value} IS NULL OR lo{i} IS NULL THEN {_MIDPOINT} WHEN lo{i} = hi{i} THEN 0D
                     ELSE ({value} - lo{i}) / (hi{i} - lo{i}) END"""
            for i, value in self._axis_values()
        )
        return self.studies.attach(settings, "left", row_id).select(
            *map(quoted, settings.columns), *named(point=point_expr)
        )

    def physical(self, points: DataFrame) -> DataFrame:
        """Denormalise ``point`` into parameter columns in physical units; the inverse of ``locate``."""
        param_exprs = {
            name: denormalise_expr(f"point[{i - 1}]", f"lo{i}", f"hi{i}", f"logged{i}")
            for i, name in enumerate(self.parameters, 1)
        }
        return self.studies.attach(points, row_id="point").select(
            *points.columns, *named(param_exprs)
        )

    def fixed_coordinates(self) -> DataFrame:
        """Return the array ``fixed`` per study: the coordinate of each axis that cannot vary, or null for free axes."""
        param_numbers = range(1, len(self.parameters) + 1)
        fixed_expr = array(
            f"CASE WHEN lo{i} IS NULL THEN {_MIDPOINT} WHEN lo{i} = hi{i} THEN 0D END"
            for i in param_numbers
        )
        return self.studies.frame.select("study_id", *named(fixed=fixed_expr))

    def axes(self) -> DataFrame:
        """Return one row per study and parameter with non-null values, giving its range on the axis scale."""
        records = (
            {
                "param_no": str(i),
                "param_name": text(name),
                "feature": feature_name(text(name), f"logged{i}"),
                "is_logged": f"logged{i}",
                "data_lo": f"lo{i}",
                "data_hi": f"hi{i}",
            }
            for i, name in enumerate(self.parameters, 1)
        )
        return self.studies.frame.selectExpr(
            "study_id", explode_records(records)
        ).filter("data_lo IS NOT NULL")

    def absorbers(self) -> DataFrame:
        """Return each study's absorber material, taken from its first run."""
        return self.runs.groupBy("study_id").agg(
            *named(absorber="min_by(absorber, run_id)")
        )

    def bounds(self, param_bounds: DataFrame) -> DataFrame:
        """Return ``axes`` with ``lo`` and ``hi``: the material's physical bounds, falling back to the data range."""
        axes = self.axes().join(self.absorbers(), "study_id")
        return join_dimension_table(
            axes, param_bounds, ["absorber", "feature"], "study_id"
        ).select(
            *(
                "study_id",
                "param_no",
                "param_name",
                "feature",
                "is_logged",
                "data_lo",
                "data_hi",
            ),
            *named(
                {
                    bound: finite_or_null(f"coalesce({bound}, data_{bound})")
                    for bound in ("lo", "hi")
                }
            ),
            *named(is_overridden="lo IS NOT NULL"),
        )

    def resolve(self, param_bounds: DataFrame) -> DataFrame:
        """Match a material's bound names to each study's features by exact name, falling back to the unit suffix."""
        features = (
            self.axes()
            .groupBy("study_id")
            .agg(
                *named(
                    features="array_sort(collect_list(struct(param_no, feature))).feature"
                )
            )
        )
        bound_names = param_bounds.selectExpr("absorber", "feature AS bound_name")
        study_bounds = join_dimension_table(
            features.join(self.absorbers(), "study_id"),
            bound_names,
            ["absorber"],
            "study_id",
        )
        is_exact = "array_contains(features, bound_name)"
        unit_matches = "filter(features, feature -> contains(feature, substring_index(bound_name, '_', -1)))"
        status = f"""CASE WHEN {is_exact} THEN 'exact' WHEN size(matches) = 0 THEN 'unmatched'
                          WHEN size(matches) = 1 THEN 'fallback' ELSE 'ambiguous' END"""
        return (
            study_bounds.filter("bound_name IS NOT NULL")
            .select(
                "*",
                *named(matches=f"if({is_exact}, array(bound_name), {unit_matches})"),
            )
            .select(
                "study_id",
                "bound_name",
                *named(
                    matched_feature="get(matches, 0)",
                    n_candidates="bigint(size(matches))",
                    status=status,
                ),
            )
        )

    def within_bounds(self, param_bounds: DataFrame) -> DataFrame:
        """Normalise each run to its study's bounds as ``u<i>`` columns and count the out-of-bounds values."""
        bound_exprs = {
            f"bound_{bound}{i}": f"max(if(param_no = {i}, {bound}, NULL))"
            for i in range(1, len(self.parameters) + 1)
            for bound in ("lo", "hi")
        }
        study_bounds = (
            self.bounds(param_bounds)
            .groupBy("study_id")
            .agg(*named(bound_exprs))
            .join(self.studies.frame, "study_id")
        )
        normalised_exprs = {
            f"u{i}": f"try_divide({value} - bound_lo{i}, bound_hi{i} - bound_lo{i})"
            for i, value in self._axis_values()
        }
        tolerance = double(_BOUND_TOLERANCE)
        n_outside = " + ".join(
            f"if({u} < -{tolerance} OR {u} > 1 + {tolerance}, 1L, 0L)"
            for u in normalised_exprs
        )
        normalised_runs = (
            LookupTable.of(study_bounds, ["study_id"])
            .attach(self.runs)
            .select("run_id", "study_id", *named(normalised_exprs))
        )
        return normalised_runs.select("*", *named(n_outside=n_outside))

    def _axis_values(self) -> list[tuple[int, str]]:
        return [
            (i, _to_axis_scale(quoted(name), f"logged{i}"))
            for i, name in enumerate(self.parameters, 1)
        ]


def denormalise_expr(coordinate: str, lo: str, hi: str, is_log_scale: str) -> str:
    """Build a SQL expression that converts a coordinate between 0 and 1 to physical units."""
    value = f"({lo} + {coordinate} * ({hi} - {lo}))"
    return f"if({is_log_scale}, pow(10, {value}), {value})"


def coordinate_columns(n_dims: int = len(PARAMETERS)) -> list[str]:
    """Return SQL expressions that unpack ``point`` into the columns c1, c2 and so on."""
    return [f"point[{i}] AS c{i + 1}" for i in range(n_dims)]


def _to_axis_scale(value: str, is_log_scale: str) -> str:
    return (
        f"if({is_log_scale}, log10({clip(value, double(_LOG_FLOOR), 'NULL')}), {value})"
    )
