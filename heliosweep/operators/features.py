"""Feature engineering for parameters: log transform, median imputation and standard scaling.

Features are named by position: ``x1`` is the first parameter after log transform and imputation, and ``z1``
is ``x1`` scaled. A parameter is log-transformed if its name has a log keyword and every run has a positive value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heliosweep.functions.names import display_name, feature_name, has_log_keyword
from heliosweep.functions.numbers import finite_or_null
from heliosweep.functions.sql import double, named, quoted, explode_records, text
from heliosweep.operators.joins import LookupTable
from heliosweep.operators.medians import exact_medians
from heliosweep.schema import numbered_columns


@dataclass(frozen=True)
class FeatureStats:
    """Fitted statistics for one parameter. The statistics are None if it had no values."""

    param_name: str
    is_logged: bool
    median: float | None = None
    mean: float | None = None
    deviation: float | None = None

    @property
    def unfilled(self) -> str:
        value = finite_or_null(f"double({quoted(self.param_name)})")
        return f"log10({value})" if self.is_logged else value

    @property
    def filled(self) -> str:
        return f"coalesce({self.unfilled}, {double(self.median)})"

    def scaled(self, imputed_expr: str) -> str:
        return f"({imputed_expr} - {double(self.mean)}) / {double(self.deviation)}"


@dataclass(frozen=True)
class FeatureTransform:
    """A feature transform that is fitted on one DataFrame and applied unchanged to others."""

    features: tuple[FeatureStats, ...]

    @classmethod
    def fit(
        cls,
        runs: DataFrame,
        parameters: Sequence[str],
        scale_on: str = "true",
        impute_on: str = "true",
    ) -> Self:
        """Fit on cleaned runs. ``scale_on`` and ``impute_on`` filter the rows used for scaling and for the medians."""
        log_flags = runs.selectExpr(*map(_should_log_expr, parameters)).first()
        features = [
            FeatureStats(name, bool(is_logged))
            for name, is_logged in zip(parameters, log_flags)
        ]

        unpivot_expr = explode_records(
            {"place": str(i), "value": feature.unfilled}
            for i, feature in enumerate(features)
        )
        medians = dict(
            exact_medians(
                runs.filter(impute_on).selectExpr("run_id", unpivot_expr), ["place"]
            ).collect()
        )
        features = [
            replace(feature, median=medians.get(i))
            for i, feature in enumerate(features)
        ]

        columns = numbered_columns("x", len(features))
        imputed_df = runs.filter(scale_on).select(
            *named({x: feature.filled for x, feature in zip(columns, features)})
        )
        moments = imputed_df.selectExpr(
            *(
                f"if(min({x}) = max({x}), array(min({x}), 1), array(avg({x}), stddev_pop({x})))"
                for x in columns
            )
        ).first()
        return cls(
            tuple(
                replace(f, mean=mean, deviation=std or 1.0)
                for f, (mean, std) in zip(features, moments)
            )
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Self:
        ordered_df = stats_df.orderBy("param_no").select(
            "param_name", "is_logged", "median", "mean", "deviation"
        )
        return cls(tuple(FeatureStats(*row) for row in ordered_df.collect()))

    @property
    def parameters(self) -> list[str]:
        return [feature.param_name for feature in self.features]

    @property
    def n_imputed(self) -> str:
        """SQL expression that counts the imputed features in a row."""
        return " + ".join(
            [
                "0L",
                *(
                    f"bigint({f.unfilled} IS NULL)"
                    for f in self.features
                    if f.median is not None
                ),
            ]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``x`` and ``z`` columns. Values with an undefined logarithm are imputed like missing values."""
        indexed = list(enumerate(self.features, 1))
        other_cols = map(
            quoted,
            df.drop(
                *numbered_columns("x", len(indexed)),
                *numbered_columns("z", len(indexed)),
            ).columns,
        )
        imputed_df = df.select(
            *other_cols, *named({f"x{i}": feature.filled for i, feature in indexed})
        )
        return imputed_df.select(
            "*", *named({f"z{i}": feature.scaled(f"x{i}") for i, feature in indexed})
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of names and statistics per feature. ``feature_no`` orders log-transformed features last."""
        sorted_features = sorted(self.features, key=lambda feature: feature.is_logged)
        records = (
            {
                "param_no": str(self.features.index(feature) + 1),
                "feature_no": str(feature_no),
                "param_name": text(feature.param_name),
                "is_logged": str(feature.is_logged),
                "median": double(feature.median),
                "mean": double(feature.mean),
                "deviation": double(feature.deviation),
            }
            for feature_no, feature in enumerate(sorted_features, 1)
        )
        return _with_feature_names(
            spark.range(1, numPartitions=1).selectExpr(explode_records(records))
        )


def feature_catalog(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return each study's features with their log flag, order, labels, null count and value range."""
    stats_exprs = {
        f"parameter{i}": f"""struct(
            {i} AS param_no, {text(name)} AS param_name, {_should_log_expr(name)} AS is_logged,
            count_if({quoted(name)} IS NULL) AS n_missing,
            double(min({quoted(name)})) AS raw_min, double(max({quoted(name)})) AS raw_max)"""
        for i, name in enumerate(parameters, 1)
    }
    wide_df = runs.groupBy("study_id").agg(*named(stats_exprs))
    long_df = wide_df.selectExpr(
        "study_id", f"inline(array({', '.join(stats_exprs)}))"
    ).filter("raw_min IS NOT NULL")
    return _with_feature_names(long_df).select(
        *("study_id", "param_name", "feature"),
        *named(
            feature_no="bigint(row_number() OVER (PARTITION BY study_id ORDER BY is_logged, param_no))"
        ),
        *("display_name", "is_logged", "n_missing", "raw_min", "raw_max"),
        *named(
            {
                f"feature_{bound}": f"if(is_logged, log10(raw_{bound}), raw_{bound})"
                for bound in ("min", "max")
            }
        ),
    )


def with_study_features(runs: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Add the ``x`` columns and ``n_imputed``, fitting the log transforms and medians per study."""
    indexed = list(enumerate(map(quoted, parameters), 1))
    log_flags = {
        f"logged{i}": _should_log_expr(name) for i, name in enumerate(parameters, 1)
    }
    null_flags = {f"gaps{i}": f"count({column}) < count(*)" for i, column in indexed}
    study_flags = LookupTable.of(
        runs.groupBy("study_id").agg(*named(log_flags | null_flags)), ["study_id"]
    )

    # Only columns with nulls need a median, and those are never log-transformed.
    unpivot_expr = explode_records(
        {"place": str(i), "value": f"if(gaps{i}, double({column}), NULL)"}
        for i, column in indexed
    )
    medians = (
        exact_medians(
            study_flags.attach(runs).selectExpr("run_id", "study_id", unpivot_expr),
            ["study_id", "place"],
        )
        .groupBy("study_id")
        .agg(
            *named(
                {
                    f"median{i}": f"max(if(place = {i}, median, NULL))"
                    for i, _ in indexed
                }
            )
        )
    )
    study_stats = LookupTable.of(
        study_flags.frame.drop(*null_flags).join(medians, "study_id", "left"),
        ["study_id"],
    )
    return study_stats.attach(runs).select(
        *map(quoted, runs.columns),
        *named(
            {
                f"x{i}": f"if(logged{i}, log10({column}), coalesce({column}, median{i}))"
                for i, column in indexed
            }
        ),
        *named(
            n_imputed=" + ".join(
                f"bigint({column} IS NULL AND median{i} IS NOT NULL)"
                for i, column in indexed
            )
        ),
    )


def _should_log_expr(name: str) -> str:
    return (
        f"bool_and(coalesce({quoted(name)} > 0, false))"
        if has_log_keyword(name)
        else "bool_and(false)"
    )


def _with_feature_names(features: DataFrame) -> DataFrame:
    name_expr = feature_name("param_name", "is_logged")
    return features.select(
        "*", *named(feature=name_expr, display_name=display_name(name_expr))
    )
