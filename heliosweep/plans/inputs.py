"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.operators import cleaning
from heliosweep.operators.posterior import StudyModels
from heliosweep.operators.space import SearchSpace
from heliosweep.runtime import ensure_min_partitions
from heliosweep.sources.tables import read_table


def load_clean_runs(
    spark: SparkSession, data_dir: str, use_all_cores: bool = False
) -> DataFrame:
    """Load and clean the runs. Set ``use_all_cores`` for queries with heavy per-row work before their first shuffle."""
    runs = read_table(spark, data_dir, "sweep_runs")
    return cleaning.clean(
        ensure_min_partitions(runs) if use_all_cores else runs,
        read_table(spark, data_dir, "absorbers"),
    )


def load_search_space(spark: SparkSession, data_dir: str) -> SearchSpace:
    return SearchSpace.of(load_clean_runs(spark, data_dir))


def load_study_models(spark: SparkSession, data_dir: str) -> StudyModels:
    return StudyModels.from_log(
        load_search_space(spark, data_dir), read_table(spark, data_dir, "evaluations")
    )


def load_distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the proposed recipes, deduplicated by ``recipe_id``."""
    return cleaning.nullify_non_finite(
        read_table(spark, data_dir, "recipes")
    ).dropDuplicates(["recipe_id"])


def load_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_trees").filter("family = 'boosted'")
